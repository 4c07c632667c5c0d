"""Line counts per delivered file, for reconciliation with the sender."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.plans.bronze import SOURCES, read_line_feed, parse_line_feed
from ledgerloom.sources.lines import CORRUPT_RECORD


def reconcile_line_counts(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count the total, valid, malformed and skipped (header or blank) lines in each file."""
    line_counts = lines.groupBy("file_name").agg(expr("count(*) AS line_count"))
    record_counts = records.groupBy("file_name").agg(
        expr(f"count_if({CORRUPT_RECORD} IS NULL) AS sound_records"),
        expr(f"count({CORRUPT_RECORD}) AS malformed_records"),
        expr(
            f"min(seq_no) FILTER (WHERE {CORRUPT_RECORD} IS NOT NULL) AS first_malformed"
        ),
    )
    return (
        line_counts.join(record_counts, "file_name", "left")
        .fillna(0, ["sound_records", "malformed_records"])
        .withColumn(
            "skipped_lines", expr("line_count - sound_records - malformed_records")
        )
    )


def delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts for every delivered file to identify files that must be resent."""
    reports = (
        reconcile_line_counts(
            read_line_feed(spark, data_dir, source),
            parse_line_feed(spark, data_dir, source),
        ).selectExpr(f"'{source}' AS source", "*")
        for source in SOURCES
    )
    return reduce(DataFrame.unionByName, reports)
