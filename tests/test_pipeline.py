"""End-to-end CLI tests that run the pipeline from a config file and raw input files."""

import json
from datetime import date
from pathlib import Path

import pytest
import yaml

from ledgerloom import cli, schemas
from ledgerloom.config import CONFIG_ENV_VAR, load_config
from ledgerloom.errors import ConfigError
from ledgerloom.jobs import JOBS
from ledgerloom.plans import star
from ledgerloom.storage.table import read_table
from tests.support import rows_of, transaction

# The truncated CSV record and JSON line below are synthetic test data.
ACCOUNTS = [
    ",".join(schemas.ACCOUNT_FIELDS),
    "A1,C1,CHEQUE,ACTIVE,2020-01-01,BASIC,APP,,100.00,2026-03-01",
    "A1,C2,CHEQUE,ACTIVE,2020-01-01,BASIC,APP,,999.00,2026-03-01",
    "A2,C9,CHEQUE,ACTIVE,2020-01-01,BASIC,APP,,5,2026-03-01",
    ",C1,CHEQUE,ACTIVE,2020-01-01,BASIC,APP,,5,2026-03-01",
    "A3,C1",
]
CUSTOMERS = [
    ",".join(schemas.CUSTOMER_FIELDS),
    "C1,F,North,LOW,MASS,3,VERIFIED,1990-05-05",
]
TRANSACTIONS = [
    json.dumps(transaction(1, seq_no=None)),
    json.dumps(transaction(1, seq_no=None, amount=77)),
    json.dumps(transaction(2, seq_no=None, account_id="A2")),
    '{"transaction_id": "T3", "acc',
]


class Site:
    """A test workspace containing input files, a pipeline config and the output tables."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        files = {
            "accounts": ACCOUNTS,
            "customers": CUSTOMERS,
            "transactions": TRANSACTIONS,
        }
        for name, lines in files.items():
            (folder / name).write_text("\n".join(lines))
        self.config = {
            "input": {f"{name}_path": f"{folder}/{name}" for name in files},
            "output": {
                f"{layer}_path": f"{folder}/{layer}"
                for layer in ("bronze", "silver", "gold")
            },
            "as_of": date(2026, 4, 1),
            "streaming": {
                "stream_input_path": f"{folder}/events",
                "stream_gold_path": f"{folder}/live",
            },
        }

    def run(self, mode, *args):
        (self.folder / "config.yaml").write_text(yaml.safe_dump(self.config))
        return cli.main(
            ["run", "--config", f"{self.folder}/config.yaml", "--mode", mode, *args]
        )

    def rows(self, table, *columns):
        return rows_of(read_table(self.spark, f"{self.folder}/{table}"), *columns)


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def test_run_publishes_or_quarantines_every_record(site):
    (site.folder / "events").mkdir()
    (site.folder / "events/1.jsonl").write_text(json.dumps(transaction(7, seq_no=None)))
    assert site.run("both") == 0

    assert site.rows("gold/fact_transactions", "transaction_id", "amount") == [
        ("T1", 10)
    ]
    assert site.rows("gold/dim_customers", "customer_id", "age_band") == [
        ("C1", "26-35")
    ]
    assert site.rows(
        "quarantine/duplicate_transactions", "amount", "kept_seq_no", "dq_flag"
    ) == [("77", 1, "DUPLICATE_DEDUPED")]
    assert site.rows("quarantine/orphan_transactions", "transaction_id", "reason") == [
        ("T2", "UNKNOWN_CUSTOMER")
    ]
    assert site.rows("quarantine/rejected_accounts", "seq_no", "reason") == [
        (3, "DUPLICATE_DEDUPED"),
        (5, "NO_ID"),
    ]
    assert site.rows("quarantine/malformed_lines", "file_name", "seq_no") == [
        ("accounts", 6),
        ("transactions", 4),
    ]
    balances = site.rows("live/current_balances", "account_id", "current_balance")
    assert balances == [("A1", 90), ("A2", 5)]


def test_layers_can_be_run_individually_and_rerun(site, capsys):
    assert site.run("silver") == 1
    assert "table not found" in capsys.readouterr().out
    assert [site.run(mode) for mode in ("bronze", "silver", "gold", "gold")] == [0] * 4
    assert site.rows("gold/fact_transactions", "transaction_id") == [("T1",)]

    capsys.readouterr()
    assert (
        cli.main(["stale", f"{site.folder}/gold/fact_transactions", "--keep", "1"]) == 0
    )
    assert "data/write=00000001-" in capsys.readouterr().out
    assert cli.main(["show", f"{site.folder}/gold/dim_accounts", "--version", "1"]) == 0
    assert "CHEQUE" in capsys.readouterr().out


def test_incremental_load_updates_catalog_and_persists_after_rebuild(site, capsys):
    def read_catalog_rows():
        return rows_of(
            site.spark.table("site.fact_transactions"),
            "transaction_id",
            "merchant_subcategory",
        )

    site.config["output"]["catalog_database"] = "site"
    assert site.run("batch") == 0
    assert read_catalog_rows() == [("T1", None)]
    new_records = [
        transaction(1, amount="3"),
        transaction(4, merchant_subcategory="BAKERY"),
    ]
    (site.folder / "transactions").write_text("\n".join(map(json.dumps, new_records)))
    del site.config["output"]["catalog_database"]
    assert site.run("delivery") == 1
    assert site.run("delivery", "--number", "1") == 0
    assert read_catalog_rows() == [("T1", None), ("T4", "BAKERY")]
    assert [
        site.run("silver"),
        site.run("gold"),
        site.run("delivery", "--number", "1"),
    ] == [0] * 3
    assert read_catalog_rows() == [("T1", None), ("T4", "BAKERY")]

    (site.folder / "events").mkdir()
    (site.folder / "events/1.jsonl").write_text(
        "\n".join(json.dumps(transaction(n)) for n in (4, 6))
    )
    assert site.run("stream") == 0
    assert site.rows("live/current_balances", "account_id", "current_balance")[0] == (
        "A1",
        90,
    )

    (site.folder / "transactions").write_text(json.dumps(transaction(5)))
    assert site.run("delivery", "--number", "1") == 1
    assert "needs a number above 1" in capsys.readouterr().out


@pytest.mark.parametrize("fault", [lambda df: df.limit(1), lambda df: df.union(df)])
def test_missing_or_duplicated_fact_rows_fail_run(site, capsys, monkeypatch, fault):
    original_fn = star.facts_and_orphans
    monkeypatch.setattr(
        star, "facts_and_orphans", lambda linked_df: fault(original_fn(linked_df))
    )
    assert site.run("batch") == 1
    assert "don't add up" in capsys.readouterr().out
    with pytest.raises(FileNotFoundError):
        site.rows("gold/fact_transactions")


def test_missing_input_fails_run_before_any_table_is_written(site, capsys):
    site.config["input"]["customers_path"] += ".missing"
    assert site.run("both") == 1
    status_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[:2] for line in status_lines] == [
        ["bronze", "failed"],
        ["run", "failed"],
    ]
    assert "input not found" in status_lines[0]
    assert not (site.folder / "bronze").exists()


def test_streaming_is_skipped_without_input_dir_or_config(site, capsys):
    assert site.run("stream") == 0
    assert "doesn't exist" in capsys.readouterr().out
    del site.config["streaming"]
    assert site.run("stream") == 0
    assert "no streaming section" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"dq": {"rules_path": "/no/such/rules.yaml"}}, "rule file not found"),
        ({"output": {}}, "gold_path"),
        ({"as_of": "soon"}, "not valid"),
        ({"streaming": {"poll": 1}}, "poll"),
        ({"streming": {}}, "streming"),
    ],
)
def test_invalid_config_reports_error(site, capsys, change, complaint):
    site.config |= change
    assert site.run("batch") == 1
    assert complaint in capsys.readouterr().err


def test_missing_config_reports_error(capsys):
    assert cli.main(["run", "--config", "/no/such/config.yaml"]) == 1
    assert "configuration file not found" in capsys.readouterr().err


def test_config_is_resolved_from_env_var_or_default_path(site, monkeypatch):
    monkeypatch.chdir(site.folder)
    with pytest.raises(ConfigError, match=CONFIG_ENV_VAR):
        load_config(environment={})
    for name, year in (("ledgerloom.yaml", 2030), ("other.yaml", 2031)):
        (site.folder / name).write_text(
            yaml.safe_dump(site.config | {"as_of": date(year, 1, 1)})
        )
    assert load_config(environment={}).as_of.year == 2030
    assert load_config(environment={CONFIG_ENV_VAR: "other.yaml"}).as_of.year == 2031


def test_example_config_round_trips_through_yaml(tmp_path):
    config = load_config(str(Path(__file__).parents[1] / "examples/pipeline.yaml"))
    assert config.streaming.poll_interval_seconds == 10
    assert config.streaming.quiesce_timeout_seconds == 60
    (tmp_path / "copy.yaml").write_text(config.to_yaml())
    assert load_config(str(tmp_path / "copy.yaml")) == config


def test_job_accepts_options_and_saves_result(spark, sample_dir, tmp_path):
    args = ["--data", sample_dir, "--set", "n=1", "--save", str(tmp_path / "top")]
    assert cli.main(["job", "top_spend_categories", *args]) == 0
    assert set(rows_of(read_table(spark, str(tmp_path / "top")), "spend_rank")) == {
        (1,)
    }


def test_job_options_are_parsed_and_validated():
    job = JOBS["dormant_accounts"]
    assert cli.parse_job_options(job, ["as_of=2026-05-01"]) == {
        "as_of": date(2026, 5, 1)
    }
    for invalid_option in ("as_of=May", "data_dir=x"):
        with pytest.raises(ConfigError):
            cli.parse_job_options(job, [invalid_option])


def test_jobs_command_lists_all_jobs(capsys):
    assert cli.main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
