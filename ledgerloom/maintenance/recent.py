"""Maintain each account's recent transactions, seeded from batch history to avoid a cold start."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.ranking import top_n
from ledgerloom.plans.shaping import cast_transactions
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.feeds import read_feed
from ledgerloom.storage.table import Table
from ledgerloom.streaming.recent import RECENT_DEPTH, newest

_COLUMNS = (
    "account_id",
    "transaction_id",
    "transaction_timestamp",
    "transaction_type",
    "merchant_category",
    "merchant_subcategory",
    "amount",
)


def merge_recent(
    table: Table, transactions: DataFrame, origin: str, depth: int
) -> None:
    """Upsert typed transactions into ``table``, keeping the latest ``depth`` rows per account.

    The first occurrence of an incoming transaction replaces any stored row with the same account
    and transaction id. Columns missing from either side are filled with nulls.
    """
    columns = [name for name in _COLUMNS if name in transactions.columns]
    candidates = transactions.dropna(
        subset=["account_id", "transaction_id"]
    ).selectExpr(*columns, "seq_no", f"'{origin}' AS origin", "false AS stored")
    if table.exists():
        stored = table.read().selectExpr("* EXCEPT (recency)", "true AS stored")
        candidates = candidates.unionByName(stored, allowMissingColumns=True)
    deduplicated = top_n(
        candidates, ["account_id", "transaction_id"], "stored, seq_no", 1
    )
    table.replace(newest(deduplicated.drop("stored"), depth))


def merge_recent_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = RECENT_DEPTH,
) -> DataFrame:
    """Seed ``recent_transactions`` from the batch extract if needed, then upsert live events."""
    table = Warehouse.under(spark, out_dir).gold("recent_transactions")
    if not table.exists():
        history = cast_transactions(read_feed(spark, data_dir, "raw_transactions"))
        merge_recent(table, history, "BATCH", depth)
    events = cast_transactions(read_feed(spark, data_dir, "stream_events"))
    merge_recent(table, events, "STREAM", depth)
    return table.read().select("account_id", "recency", *_COLUMNS[1:], "origin")
