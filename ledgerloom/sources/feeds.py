"""Feeds that have already been landed as Parquet, one ``<name>.parquet`` per feed."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas

FEEDS = {
    "raw_transactions": schemas.RAW_TRANSACTION,
    "raw_accounts": schemas.RAW_ACCOUNT,
    "raw_customers": schemas.RAW_CUSTOMER,
    "stream_events": schemas.EVENT,
    "account_updates": schemas.ACCOUNT_UPDATE,
    "account_lines": schemas.LINE,
    "customer_lines": schemas.LINE,
    "transaction_lines": schemas.LINE,
    "dq_rules": schemas.RULE,
    "daily_transactions": schemas.DAILY_TRANSACTION,
    "daily_accounts": schemas.DAILY_ACCOUNT,
    "daily_customers": schemas.DAILY_CUSTOMER,
}

# Batch extract feeds, mapped to their natural key columns.
BATCH_FEED_IDS = {
    "raw_accounts": "account_id",
    "raw_customers": "customer_id",
    "raw_transactions": "transaction_id",
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema, which also treats timezone-naive timestamps as UTC."""
    return spark.read.schema(FEEDS[name]).parquet(f"{data_dir}/{name}.parquet")
