"""Quarantine of records excluded from the fact table, with their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from ledgerloom.functions.compare import differing_fields
from ledgerloom.operators.dedup import (
    DUPLICATE_FLAG,
    repeat_rows,
    find_duplicated_records,
    build_duplicate_record_filter,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.screens import split_by_key_filters
from ledgerloom.plans import star
from ledgerloom.plans.bronze import SOURCES, get_malformed_records, parse_line_feed
from ledgerloom.plans.ledger import Ledger
from ledgerloom.plans.shaping import with_ingestion_timestamp
from ledgerloom.plans.warehouse import Warehouse, replace_and_read
from ledgerloom.sources.feeds import read_feed
from ledgerloom.storage.scratch import materialize


def explain_duplicates(raw_df: DataFrame, id_column: str) -> DataFrame:
    """Return each dropped duplicate in full, with the fields that differ from the retained row."""
    fields = [name for name in raw_df.columns if name != "seq_no"]
    candidates, _ = split_by_key_filters(
        raw_df, build_duplicate_record_filter(raw_df, id_column)
    )
    duplicates = materialize(find_duplicated_records(candidates, id_column))
    duplicates = duplicates.withColumn("_sent", struct(*fields))
    originals = duplicates.filter("seq_no = kept_seq_no").selectExpr(
        "kept_seq_no", "_sent AS _kept"
    )
    diff_df = lookup_join(
        duplicates.filter("surplus > 0"), originals, ["kept_seq_no"]
    ).withColumns(
        {
            "dq_flag": lit(DUPLICATE_FLAG),
            "differing_fields": differing_fields("_sent", "_kept", fields),
        }
    )
    return repeat_rows(diff_df.drop("_sent", "_kept"), "surplus")


def duplicate_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine duplicate transactions, distinguishing exact duplicates from modified resends."""
    df = explain_duplicates(
        read_feed(spark, data_dir, "raw_transactions"), "transaction_id"
    )
    table = Warehouse.under(spark, out_dir).quarantine("duplicate_transactions")
    return replace_and_read(table, df).select(
        "seq_no",
        "transaction_id",
        "account_id",
        "amount",
        "kept_seq_no",
        "dq_flag",
        "differing_fields",
    )


def orphan_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine transactions with no matching account or customer, recording which is missing."""
    orphans = star.select_orphans(
        with_ingestion_timestamp(Ledger(spark, data_dir).linked)
    )
    table = Warehouse.under(spark, out_dir).quarantine("orphan_transactions")
    return replace_and_read(table, orphans).select(
        "seq_no",
        "transaction_id",
        "account_id",
        "customer_ref",
        "transaction_date",
        "amount",
        "reason",
    )


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable lines with their source file and position, so they can be fixed."""
    parsed_feeds = {
        source: parse_line_feed(spark, data_dir, source) for source in SOURCES
    }
    table = Warehouse.under(spark, out_dir).quarantine("malformed_lines")
    return replace_and_read(table, get_malformed_records(parsed_feeds))
