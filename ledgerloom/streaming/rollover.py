"""Run the balance stream across daily extract loads into the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.maintenance.accounts import get_or_create_account_dimension
from ledgerloom.maintenance.increments import (
    archived_deliveries,
    land_source,
    load_dimension,
)
from ledgerloom.plans import bronze
from ledgerloom.plans.ledger import Ledger
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.storage.parquet import run_concurrently
from ledgerloom.streaming.balances import CurrentBalances
from ledgerloom.streaming.replay import Replay
from ledgerloom.streaming.runner import run_stream


def stream_extract_rollover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the live feed in batches between daily deliveries, rolling over to each extract."""
    replay = Replay(spark, out_dir)
    ledger = Ledger(spark, data_dir)
    warehouse = Warehouse.under(spark, replay.out_dir)
    deliveries = archived_deliveries(ledger, ("accounts", "transactions"))
    replay.batches = len(deliveries) + 1
    account_dimension, _, staged_paths = run_concurrently(
        spark,
        lambda: get_or_create_account_dimension(warehouse, ledger),
        lambda: bronze.write_bronze(
            warehouse, "transactions", ledger.feed("raw_transactions")
        ),
        lambda: replay.stage(ledger.feed("stream_events")),
    )
    *earlier_batches, last_batch = replay.waves(staged_paths)

    def stream_files(paths: list[str]) -> CurrentBalances:
        sink = CurrentBalances(
            spark, replay.tables, account_dimension, warehouse.bronze("transactions")
        )
        replay.deliver(paths)
        run_stream(spark, replay.settings(), [sink])
        return sink

    for delivery in deliveries:
        stream_files(earlier_batches.pop(0) if earlier_batches else [])
        land_source(warehouse, delivery, "transactions")
        load_dimension(warehouse, delivery, "accounts")
    return stream_files(last_batch).table.read().drop("booked_through")
