"""Bronze layer: all raw records as text, including malformed ones, with an ingestion timestamp."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.plans.shaping import (
    existing_columns,
    with_ingestion_timestamp,
    add_missing_columns,
)
from ledgerloom.plans.warehouse import Warehouse, replace_and_read
from ledgerloom.sources.feeds import read_feed
from ledgerloom.sources.lines import CORRUPT_RECORD, parse_csv, parse_json

SOURCES = ("accounts", "customers", "transactions")

# Step name under which a table records the last daily delivery it ingested.
DELIVERY = "delivery"

# Maps each source to its (raw line feed, parser, schema).
_LINE_FEEDS = {
    "accounts": ("account_lines", parse_csv, schemas.ACCOUNT_FIELDS),
    "customers": ("customer_lines", parse_csv, schemas.CUSTOMER_FILE_FIELDS),
    "transactions": ("transaction_lines", parse_json, schemas.TRANSACTION),
}


def read_line_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source's raw, unparsed lines."""
    feed, *_ = _LINE_FEEDS[source]
    return read_feed(spark, data_dir, feed)


def parse_line_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Parse a source's raw lines into records, keeping each line's file name and position."""
    feed, parse, schema = _LINE_FEEDS[source]
    return parse(read_feed(spark, data_dir, feed), schema)


def write_bronze(warehouse: Warehouse, source: str, df: DataFrame) -> DataFrame:
    """Overwrite a source's bronze table and log the loaded and corrupt row counts."""
    corrupt_sql = f"count({CORRUPT_RECORD})"
    return replace_and_read(
        warehouse.bronze(source), with_ingestion_metadata(df), corrupt=corrupt_sql
    )


def with_ingestion_metadata(df: DataFrame) -> DataFrame:
    """Add ingestion metadata columns. Records from an archived feed are all treated as valid."""
    if CORRUPT_RECORD not in df.columns:
        df = add_missing_columns(df, file_name="string", **{CORRUPT_RECORD: "string"})
    return with_ingestion_timestamp(df)


def get_valid_records(bronze_df: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return bronze_df.filter(f"{CORRUPT_RECORD} IS NULL").drop(CORRUPT_RECORD)


def get_malformed_records(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return the lines that failed to parse, with their source, file name and position."""
    malformed_dfs = (
        df.filter(f"{CORRUPT_RECORD} IS NOT NULL").selectExpr(
            f"'{source}' AS source",
            "file_name",
            f"coalesce({', '.join(existing_columns(df, 'sent_seq_no', 'seq_no'))}) AS seq_no",
            CORRUPT_RECORD,
        )
        for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, malformed_dfs)


def bronze_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the account CSV lines, keeping each malformed line alongside its parsed fields."""
    return _ingest_line_feed(spark, data_dir, out_dir, "accounts")


def bronze_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the customer CSV lines, including the branch notes that the gold layer ignores."""
    return _ingest_line_feed(spark, data_dir, out_dir, "customers")


def bronze_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the transaction JSON lines with their nested schema, keeping corrupt lines intact."""
    return _ingest_line_feed(spark, data_dir, out_dir, "transactions")


def _ingest_line_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, source: str
) -> DataFrame:
    parsed_df = parse_line_feed(spark, data_dir, source).drop("seq_no", "file_name")
    return write_bronze(Warehouse.under(spark, out_dir), source, parsed_df)
