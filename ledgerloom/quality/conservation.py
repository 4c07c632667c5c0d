"""Reconciliation checks that every source row and its amount land in exactly one output table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from ledgerloom.errors import IntegrityError
from ledgerloom.functions.money import TOTAL_TYPE, total
from ledgerloom.functions.parsing import parse_money
from ledgerloom.maintenance.facts import build_missing
from ledgerloom.operators.dedup import DUPLICATE_FLAG
from ledgerloom.plans.bronze import get_valid_records
from ledgerloom.plans.ledger import Ledger
from ledgerloom.plans.warehouse import Warehouse, replace_and_read
from ledgerloom.sources.feeds import BATCH_FEED_IDS

OUTCOMES = ("PUBLISHED", "DUPLICATE", "REJECTED")

_AMOUNT_COLUMNS = {"raw_accounts": "current_balance", "raw_transactions": "amount"}


def reconcile_feed_totals(warehouse: Warehouse, ledger: Ledger) -> DataFrame:
    """Return the row count and total amount per feed and outcome, alongside the source totals.

    Each outcome is measured independently on the table that stores it, so a row that was dropped
    or duplicated during or after the load shows up as a mismatch.
    """
    gold = warehouse.gold
    quarantine = warehouse.quarantine
    quarantine_outcome = f"if(reason = '{DUPLICATE_FLAG}', 'DUPLICATE', 'REJECTED')"
    inputs = [
        ("raw_accounts", gold("dim_accounts").read(), "'PUBLISHED'"),
        ("raw_accounts", quarantine("rejected_accounts").read(), quarantine_outcome),
        ("raw_customers", gold("dim_customers").read(), "'PUBLISHED'"),
        ("raw_customers", quarantine("rejected_customers").read(), quarantine_outcome),
        ("raw_transactions", gold("fact_transactions").read(), "'PUBLISHED'"),
        (
            "raw_transactions",
            quarantine("duplicate_transactions").read(),
            "'DUPLICATE'",
        ),
        ("raw_transactions", quarantine("orphan_transactions").read(), "'REJECTED'"),
        *((feed, ledger.feed(feed), "'SOURCE'") for feed in BATCH_FEED_IDS),
    ]
    # Zero-count placeholder rows keep empty outcomes in the result.
    zero_rows = ", ".join(
        f"('{feed}', '{outcome}', NULL, 0)"
        for feed in BATCH_FEED_IDS
        for outcome in (*OUTCOMES, "SOURCE")
    )
    entry_dfs = [
        *(_entries(*args) for args in inputs),
        ledger.spark.sql(f"VALUES {zero_rows}"),
    ]
    source_total_sql = (
        "max(if(outcome = 'SOURCE', {}, NULL)) OVER (PARTITION BY source_table)"
    )
    return (
        reduce(DataFrame.union, entry_dfs)
        .groupBy("source_table", "outcome")
        .agg(
            expr("sum(row_count) AS row_count"),
            when(col("source_table").isin(*_AMOUNT_COLUMNS), total("money")).alias(
                "total_amount"
            ),
        )
        .selectExpr(
            "*",
            f"{source_total_sql.format('row_count')} AS source_rows",
            f"{source_total_sql.format('total_amount')} AS source_amount",
        )
        .filter("outcome != 'SOURCE'")
    )


def require_balanced(figures: DataFrame) -> None:
    """Raise ``IntegrityError`` unless each feed's outcomes sum to its source totals."""
    balanced_sql = (
        "sum(row_count) = max(source_rows) AND sum(total_amount) <=> max(source_amount)"
    )
    results = figures.groupBy("source_table").agg(expr(balanced_sql)).collect()
    if failed_feeds := sorted(feed for feed, is_balanced in results if not is_balanced):
        raise IntegrityError(
            f"rows or money are unaccounted for in {', '.join(failed_feeds)}"
        )


def require_each_transaction_once(warehouse: Warehouse) -> None:
    """Require one silver row and one fact or orphan row per delivered or merged transaction.

    This invariant holds after any sequence of jobs. Rows with a null id are compared by count.
    """
    bronze_df = get_valid_records(warehouse.bronze("transactions").read())
    gold_tables = (
        warehouse.gold("fact_transactions"),
        warehouse.quarantine("orphan_transactions"),
    )
    layer_dfs = [
        bronze_df.filter("transaction_id IS NULL")
        .dropDuplicates(["seq_no"])
        .selectExpr("transaction_id", "'bronze' AS layer"),
        bronze_df.filter("transaction_id IS NOT NULL").selectExpr(
            "transaction_id", "'bronze'"
        ),
        warehouse.silver("transactions")
        .read()
        .selectExpr("transaction_id", "'silver'"),
        *(table.read().selectExpr("transaction_id", "'gold'") for table in gold_tables),
    ]
    layer_counts = (
        expr(f"count_if(layer = '{layer}') AS {layer}")
        for layer in ("bronze", "silver", "gold")
    )
    mismatch = (
        reduce(DataFrame.union, layer_dfs)
        .groupBy("transaction_id")
        .agg(*layer_counts)
        .filter("silver != if(transaction_id IS NULL, bronze, 1) OR gold != silver")
        .first()
    )
    if mismatch:
        raise IntegrityError(f"a transaction is lost or doubled: {mismatch.asDict()}")


def conservation_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each feed's published, duplicate and rejected totals; fail if they don't reconcile."""
    warehouse = Warehouse.under(spark, out_dir)
    ledger = Ledger(spark, data_dir)
    build_missing(warehouse, ledger)
    totals_df = reconcile_feed_totals(warehouse, ledger)
    return replace_and_read(
        warehouse.report("conservation"), totals_df, check=require_balanced
    )


def _entries(feed: str, df: DataFrame, outcome_sql: str) -> DataFrame:
    field = _AMOUNT_COLUMNS.get(feed)
    amount = (
        parse_money(field)
        if dict(df.dtypes).get(field) == "string"
        else expr(field or "0")
    )
    return df.select(
        lit(feed).alias("source_table"),
        expr(outcome_sql).alias("outcome"),
        amount.cast(TOTAL_TYPE).alias("money"),
        expr("1L AS row_count"),
    )
