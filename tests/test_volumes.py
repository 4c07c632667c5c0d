"""Test shuffle and write volumes of batch jobs when lookup tables are too large to broadcast."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.jobs import JOBS
from ledgerloom.operators import screens
from ledgerloom.operators.skew import TASK_ROWS_SETTING
from ledgerloom.storage.merge import merge_into
from ledgerloom.storage.table import Table
from tests.support import (
    create_df,
    rows_of,
    transaction,
    create_session_with_config,
    write_feeds,
)

ROW_COUNT = 900


@pytest.fixture
def session(spark):
    settings = {TASK_ROWS_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    return create_session_with_config(spark, settings)


@pytest.fixture
def feeds(tmp_path):
    """Write synthetic feeds with ``ROW_COUNT`` valid transactions, one duplicate and one orphan."""
    invalid_rows = [
        transaction(ROW_COUNT, transaction_id="T0"),
        transaction(ROW_COUNT + 1, account_id="A2"),
    ]
    return write_feeds(
        tmp_path / "feeds",
        raw_transactions=[*map(transaction, range(ROW_COUNT)), *invalid_rows],
        raw_accounts=[{"seq_no": 1, "account_id": "A1", "customer_ref": "C1"}],
        raw_customers=[{"seq_no": 1, "customer_id": "C1"}],
    )


@contextmanager
def shuffled_for(column):
    """Record the shuffled row count of each Parquet write in the block that includes ``column``."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        if column in writer._df.columns:
            writer._df.collect()
            with redirect_stdout(io.StringIO()) as plan:
                writer._df.explain("formatted")
            stage_row_counts = re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()
            )
            shuffle_counts.append(sum(map(float, stage_row_counts)))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count)
        yield shuffle_counts


@pytest.mark.parametrize(
    ("most_words", "most_caught"), [(screens.MAX_WORDS, 130), (1, ROW_COUNT)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    session, monkeypatch, most_words, most_caught
):
    monkeypatch.setattr(screens, "MAX_WORDS", most_words)
    df = session.range(ROW_COUNT).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id < 100")
    candidates, unmatched = map(
        rows_of,
        screens.split_by_key_filters(df, screens.build_key_filter(keys_df, ["id"])),
    )
    assert set(rows_of(keys_df)) <= set(candidates)
    assert len(candidates) <= most_caught
    assert (
        len(candidates) + len(unmatched) == len({*candidates, *unmatched}) == ROW_COUNT
    )


def test_silver_shuffles_valid_transactions_only_by_date(session, feeds):
    with shuffled_for("currency_raw") as shuffle_counts:
        silver_df = JOBS["silver_transactions"](session, feeds)
    assert ROW_COUNT < sum(shuffle_counts) < 1.2 * ROW_COUNT
    assert silver_df.count() == ROW_COUNT + 1
    assert rows_of(silver_df.filter("dq_flag IS NOT NULL"), "account_id") == [("A2",)]


def test_catalog_summary_shuffles_accounts_instead_of_fact_rows(session, feeds):
    with shuffled_for("fact_rows") as shuffle_counts:
        summary_df = JOBS["gold_catalog_publish"](session, feeds)
    assert 0 < sum(shuffle_counts) < 0.1 * ROW_COUNT
    assert rows_of(summary_df, "fact_rows", "account_count", "total_amount") == [
        (ROW_COUNT, 1, 10 * ROW_COUNT)
    ]


def test_merge_avoids_shuffling_unchanged_rows(session, tmp_path):
    table = Table(session, str(tmp_path / "table"), "day")
    table.replace(session.range(ROW_COUNT).selectExpr("id", "id % 2 AS day"))
    with shuffled_for("id") as shuffle_counts:
        merge_result = merge_into(
            table,
            create_df(session, [(0, 1), (ROW_COUNT, 2)], "id long, day long"),
            "id",
        )
    assert 0 < sum(shuffle_counts) < 0.1 * ROW_COUNT
    changed_df = merge_result.with_actions().filter("merge_action != 'KEPT'")
    assert rows_of(changed_df) == [(0, 1, "UPDATED"), (ROW_COUNT, 2, "INSERTED")]
    assert merge_result.with_actions().count() == ROW_COUNT + 1


def test_quarantine_shuffles_full_rows_only_for_candidate_duplicates(session, feeds):
    with shuffled_for("surplus") as shuffle_counts:
        duplicates_df = JOBS["duplicate_quarantine"](session, feeds)
    assert 0 < sum(shuffle_counts) < 0.1 * ROW_COUNT
    assert rows_of(duplicates_df, "seq_no", "kept_seq_no") == [(ROW_COUNT, 0)]
