"""Run the warehouse maintenance jobs in sequence and publish gold tables to the catalog."""

from datetime import date
from functools import partial, reduce
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.maintenance.accounts import apply_updates
from ledgerloom.maintenance.facts import merge_events, restate_month
from ledgerloom.maintenance.increments import archived_deliveries, load_delivery
from ledgerloom.plans.ledger import Ledger
from ledgerloom.plans.pipeline import rebuild_from_feeds
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.quality.conservation import require_each_transaction_once
from ledgerloom.storage.scratch import materialize

_STAR_SUMMARY_SQL = """
WITH per_account AS (
    SELECT account_sk, customer_sk, count(*) AS fact_rows, sum(amount) AS amount
    FROM IDENTIFIER(:database || '.fact_transactions')
    GROUP BY account_sk, customer_sk
)
SELECT account_type, segment, sum(fact_rows) AS fact_rows,
    count(DISTINCT account_sk) AS account_count,
    count(DISTINCT customer_sk) AS customer_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS total_amount
FROM per_account
JOIN IDENTIFIER(:database || '.dim_accounts') USING (account_sk)
JOIN IDENTIFIER(:database || '.dim_customers') USING (customer_sk)
GROUP BY account_type, segment
"""


def warehouse_maintenance_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = date(2026, 3, 1),
    update_portions: int = 3,
) -> DataFrame:
    """Run the batch, account updates, event merge, daily loads and backfill, validating each."""
    warehouse = Warehouse.under(spark, out_dir)
    ledger = Ledger(spark, data_dir)

    def update_accounts() -> None:
        updates = ledger.feed("account_updates")
        seq_no = col("seq_no")
        probabilities = [i / update_portions for i in range(1, update_portions)]
        boundaries = (
            updates.approxQuantile("seq_no", probabilities, 0.01)
            if probabilities
            else []
        )
        for low, high in pairwise([float("-inf"), *boundaries, float("inf")]):
            apply_updates(warehouse, updates.filter((seq_no > low) & (seq_no <= high)))

    def load_deliveries() -> None:
        for delivery in archived_deliveries(ledger):
            load_delivery(warehouse, delivery, ledger.rules)

    jobs = (
        partial(rebuild_from_feeds, warehouse, data_dir, ledger.as_of),
        update_accounts,
        partial(merge_events, warehouse, ledger.events, ledger.rules),
        load_deliveries,
        partial(restate_month, warehouse, month),
    )
    for job in jobs:
        job()
        require_each_transaction_once(warehouse)
    return (
        warehouse.gold("fact_transactions")
        .read()
        .selectExpr(
            "transaction_id",
            "account_sk",
            "customer_sk",
            "transaction_date",
            "transaction_timestamp",
            "transaction_type",
            "merchant_subcategory",
            "amount",
            "coalesce(origin, 'BATCH') AS origin",
        )
    )


def gold_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the gold tables to the catalog and summarize them with SQL after each load.

    If ``database`` is not given, a uniquely named one is created.
    """
    database = database or f"ledgerloom_{uuid4().hex[:12]}"
    warehouse = Warehouse.under(spark, out_dir, database)
    ledger = Ledger(spark, data_dir)

    def capture_summary(delivery_no: int | None) -> DataFrame:
        summary = spark.sql(_STAR_SUMMARY_SQL, args={"database": database})
        return materialize(
            summary.select(lit(delivery_no).cast("long").alias("delivery_no"), "*")
        )

    rebuild_from_feeds(warehouse, data_dir, ledger.as_of)
    summaries = [capture_summary(None)]
    for delivery in archived_deliveries(ledger):
        load_delivery(warehouse, delivery, ledger.rules)
        summaries.append(capture_summary(delivery.number))
    return reduce(DataFrame.union, summaries)
