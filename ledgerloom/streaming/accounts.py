"""Maintain a copy of the account dimension from the stream of account updates."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.maintenance.accounts import (
    snapshot_to_versions,
    newest_versions,
    get_invalid_updates,
    updates_to_versions,
)
from ledgerloom.plans.ledger import Ledger
from ledgerloom.storage.merge import combine_into_partitions, open_bucketed_table
from ledgerloom.storage.parquet import run_concurrently
from ledgerloom.storage.table import Table
from ledgerloom.streaming.replay import Replay
from ledgerloom.streaming.runner import MicroBatch, Sink


class AccountDimensionSink(Sink):
    """Sink that upserts into the stream's ``dim_accounts`` table, seeded from ``accounts``.

    Each row stores its version's timestamp and sequence number, and only a newer update replaces
    it. Duplicate and stale updates have no effect, so the stream needs no deduplication state.
    """

    ids = None

    def __init__(self, spark: SparkSession, folder: str, accounts: DataFrame):
        self.table = open_bucketed_table(spark, f"{folder}/dim_accounts", "account_id")
        self.rejected = Table(spark, f"{folder}/rejected_updates")
        self.accounts = accounts

    def open(self) -> None:
        if not self.table.exists():
            self.table.replace(snapshot_to_versions(self.accounts))

    def apply(self, batch: MicroBatch) -> None:
        versions_df = updates_to_versions(batch.records)
        run_concurrently(
            self.table.spark,
            lambda: combine_into_partitions(
                self.table, versions_df, newest_versions, batch.step
            ),
            lambda: self.rejected.append(
                get_invalid_updates(batch.records), batch.step
            ),
        )


def stream_account_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream account upserts into the dimension, keeping the latest by event time, not arrival."""
    replay = Replay(spark, out_dir)
    sink = AccountDimensionSink(spark, replay.tables, Ledger(spark, data_dir).accounts)
    replay.run(data_dir, sink, feed="account_updates")
    return sink.table.read().drop("seq_no")
