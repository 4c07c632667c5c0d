"""Test data quality rule files and the integrity checks that must fail a run."""

import json
from decimal import Decimal

import pytest

from ledgerloom.crosscheck import get_result_sql
from ledgerloom.errors import ConfigError, IntegrityError
from ledgerloom.plans.ledger import Ledger
from ledgerloom.quality import rule_table
from ledgerloom.quality.audits import audit_keys
from ledgerloom.quality.conservation import require_balanced
from ledgerloom.quality.rules import load_rules
from tests.support import (
    assert_matches_sql,
    create_df,
    rows_of,
    transaction,
    write_feeds,
)

SECTIONED_RULES = """
referential_integrity:
  fact_transactions: [{field: account_id, dq_flag: STRAY}]
domain_checks:
  currency: {allowed: [ZAR, 710], dq_flag: FOREIGN}
type_checks:
  fact_transactions: {amount: decimal, transaction_timestamp: timestamp}
null_checks:
  fact_transactions: [channel]
"""


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write feeds where each transaction after the first fails a rule and all lower-priority ones."""
    invalid_values = {
        "account_id": "A9",
        "currency": "zar",
        "transaction_time": "8h",
        "channel": None,
    }
    rows = [
        transaction(count, **dict(list(invalid_values.items())[:count]))
        for count in range(5)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("feeds"),
        raw_transactions=rows,
        raw_accounts=[
            {"seq_no": n, "account_id": f"A{n}", "customer_ref": "C1"} for n in (1, 2)
        ],
        raw_customers=[{"seq_no": 1, "customer_id": "C1"}],
    )


def get_dq_flags(spark, data_dir, rules_path=None):
    flagged_df = Ledger(spark, data_dir, rules_path).flagged
    return [flag for _, flag in rows_of(flagged_df, "seq_no", "dq_flag")]


def test_first_failed_rule_sets_dq_flag(spark, data_dir):
    expected = [
        None,
        "ORPHANED_ACCOUNT",
        "CURRENCY_VARIANT",
        "TYPE_MISMATCH",
        "NULL_REQUIRED",
    ]
    assert get_dq_flags(spark, data_dir) == expected


def test_rules_can_be_grouped_into_sections(spark, data_dir, tmp_path):
    (tmp_path / "rules.yaml").write_text(SECTIONED_RULES)
    expected = [None, "STRAY", "FOREIGN", "TYPE_MISMATCH", "NULL_REQUIRED"]
    assert get_dq_flags(spark, data_dir, str(tmp_path / "rules.yaml")) == expected


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "malformed"),
        ("rules: [", "malformed"),
        ("rules: []", "no rules"),
        (
            "rules: [{kind: domain, fields: [channel], allowed: [], flag: X}]",
            "empty list",
        ),
        (
            "rules: [{kind: domain, fields: [channel], allowed: POS, flag: X}]",
            "must be a list",
        ),
        ("rules: [{kind: pretty, fields: [channel], flag: X}]", "unknown kind"),
        ("rules: [{kind: required, fields: [colour], flag: X}]", "unknown field"),
        ("rules: [{kind: required, fields: [channel]}]", "no flag"),
    ],
)
def test_invalid_rule_file_raises_config_error(tmp_path, text, complaint):
    (tmp_path / "rules.yaml").write_text(text)
    with pytest.raises(ConfigError, match=complaint):
        load_rules(str(tmp_path / "rules.yaml"))


def test_large_rule_table_is_applied_in_multiple_passes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(rule_table, "RULES_PER_PASS", 3)
    for job in (rule_table.dq_rule_hits, rule_table.dq_rule_change_impact):
        assert_matches_sql(job(spark, odd_dir), odd_dir, get_result_sql(job.__name__))


def test_missing_rule_file_raises_file_not_found(tmp_path):
    with pytest.raises(FileNotFoundError, match="rule file not found"):
        load_rules(str(tmp_path / "rules.yaml"))


def test_key_audit_counts_colliding_ids(spark):
    keys_df = create_df(
        spark, [("a", 5), ("a", 5), ("b", 5), ("c", 3)], "id string, key long"
    )
    assert rows_of(audit_keys(keys_df)) == [(3, 2, 2, 3, 5, 3)]


@pytest.mark.parametrize(("rows", "amount"), [(1, "5.00"), (2, "4.99")])
def test_row_count_or_amount_mismatch_fails_reconciliation(spark, rows, amount):
    schema = (
        "source_table string, row_count long, total_amount decimal(38, 2), "
        "source_rows long, source_amount decimal(38, 2)"
    )
    totals_df = create_df(
        spark, [("raw_accounts", rows, Decimal(amount), 2, Decimal(5))], schema
    )
    with pytest.raises(IntegrityError, match="raw_accounts"):
        require_balanced(totals_df)
