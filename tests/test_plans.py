"""Test how physical plans scan and shuffle transactions, since this determines job cost."""

import re

import pytest

from ledgerloom.jobs import JOBS
from ledgerloom.operators.dedup import mark_duplicates
from ledgerloom.plans import star
from ledgerloom.plans.ledger import Ledger
from ledgerloom.plans.shaping import with_ingestion_timestamp
from ledgerloom.plans.silver import flag_and_reject_duplicates
from tests.support import get_physical_plan, create_session_with_config


def get_transaction_operators(df):
    """Return the physical operators from the single transaction feed scan up to the plan root."""
    lines = get_physical_plan(df).splitlines()
    (scan_index,) = (
        i for i, line in enumerate(lines) if re.search("Scan.*transaction_id", line)
    )
    operators, depth = [], float("inf")
    for line in reversed(lines[: scan_index + 1]):
        if (indent := re.search(r"\w", line).start()) < depth:
            operators.append(line[indent:])
            depth = indent
    return operators


def count_shuffles(df):
    return sum(
        operator.startswith("Exchange") for operator in get_transaction_operators(df)
    )


@pytest.mark.parametrize(("threshold", "expected"), [("10m", 1), (-1, 2)])
def test_silver_and_facts_shuffle_once_with_broadcast_and_twice_without(
    spark, sample_dir, threshold, expected
):
    session = create_session_with_config(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    )
    ledger = Ledger(session, sample_dir)
    marked_df = mark_duplicates(ledger.feed("raw_transactions"), "transaction_id")
    assert (
        count_shuffles(
            flag_and_reject_duplicates(marked_df, ledger.accounts, ledger.rules)
        )
        == expected
    )
    assert (
        count_shuffles(star.facts_and_orphans(with_ingestion_timestamp(ledger.linked)))
        == expected
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("account_cohort_activity", {"account_id", "transaction_date"}),
        ("daily_volume_forecast", {"channel", "transaction_date"}),
        ("dimension_link_check", {"account_id", "amount"}),
        ("dormant_accounts", {"account_id", "transaction_date", "transaction_type"}),
        (
            "top_spend_categories",
            {"account_id", "amount", "merchant_category", "transaction_type"},
        ),
    ],
)
def test_report_scans_feed_once_with_column_pruning(spark, sample_dir, job, columns):
    scan = get_transaction_operators(JOBS[job](spark, sample_dir))[0]
    assert set(re.findall(r"(\w+)#\d+", scan)) == {"seq_no", "transaction_id", *columns}
