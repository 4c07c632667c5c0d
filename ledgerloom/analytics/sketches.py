"""Approximate aggregations using sketches: fixed-size summaries built per task and then merged."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

from ledgerloom.plans.ledger import EXTRACT_END, EXTRACT_START, open_ledger
from ledgerloom.plans.shaping import cast_transactions
from ledgerloom.plans.warehouse import Warehouse, replace_and_read
from ledgerloom.sources.feeds import read_feed

# HyperLogLog with 2**14 registers has a standard error of 0.8% and uses 16 kB.
_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16384

# Tracking this many values bounds the error of each estimated count to 0.022% of the row count.
_MAX_TRACKED_VALUES = 10_000

# Merge sketches within partition buckets first, so no single task merges one from every partition.
_PARTITION_BUCKET_SQL = "spark_partition_id() % 256"


def build_daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active accounts per day. Duplicate rows have no effect."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("account_id"), _REGISTER_BITS)
    valid_transactions = transactions.dropna(subset=["account_id", "transaction_date"])
    return (
        valid_transactions.groupBy(
            expr("transaction_date AS day"), expr(_PARTITION_BUCKET_SQL)
        )
        .agg(sketch.alias("accounts"))
        .groupBy("day")
        .agg(expr("hll_union_agg(accounts) AS accounts"))
    )


def estimate_active_accounts(
    sketches: DataFrame, first: date, last: date, window_days: int
) -> DataFrame:
    """Estimate daily and trailing ``window_days`` active accounts for each day in a period."""
    date_range_sql = f"DATE '{first}' AND DATE '{last}'"
    calendar = sketches.sparkSession.sql(
        f"SELECT explode(sequence(DATE '{first}', DATE '{last}')) AS activity_date"
    )
    daily_estimate_sql = "if(day = activity_date, hll_sketch_estimate(accounts), 0)"
    return (
        sketches.filter(
            f"day BETWEEN date_sub(DATE '{first}', {window_days}) AND DATE '{last}'"
        )
        .withColumn(
            "activity_date",
            expr(f"explode(sequence(day, date_add(day, {window_days - 1})))"),
        )
        .filter(f"activity_date BETWEEN {date_range_sql}")
        .groupBy("activity_date")
        .agg(
            expr(f"max({daily_estimate_sql}) AS daily_accounts"),
            expr(
                f"hll_sketch_estimate(hll_union_agg(accounts)) AS accounts_{window_days}d"
            ),
        )
        .join(calendar, "activity_date", "right")
        .fillna(0)
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate p50/p95/p99 of amounts per channel and type.

    The sketch stores integer cents. Converting to doubles, as ``percentile_approx`` does, would lose
    precision on large amounts and return values that are not in the data.
    """
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percent / 100}D) * 0.01 AS DECIMAL(18, 2))"
        f" AS p{percent}"
        for percent in (50, 95, 99)
    )
    return (
        transactions.filter("amount IS NOT NULL")
        .groupBy("channel", "transaction_type", expr(_PARTITION_BUCKET_SQL))
        .agg(
            expr("count(*) AS amounts"),
            expr("min(amount) AS least"),
            expr("max(amount) AS greatest"),
            expr(
                f"kll_sketch_agg_bigint(bigint(amount * 100), {_QUANTILE_SKETCH_SIZE}) cents"
            ),
        )
        .groupBy("channel", "transaction_type")
        .agg(
            expr("sum(amounts) AS amount_count"),
            expr("min(least) AS min_amount"),
            expr("max(greatest) AS max_amount"),
            expr(f"kll_merge_agg_bigint(cents, {_QUANTILE_SKETCH_SIZE}) AS cents"),
        )
        .selectExpr("* EXCEPT (cents)", *quantile_exprs)
    )


def estimate_frequent_values(
    df: DataFrame, fields: Mapping[str, str], min_share: float
) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of a field's non-null values.

    ``fields`` maps field names to columns. At most ``1 / min_share`` values can meet the threshold.
    """
    top_k = int(1 / min_share) + 1
    stack_args_sql = ", ".join(f"'{name}', {column}" for name, column in fields.items())
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {top_k})) AS (field_value, estimated_rows)"
    return (
        df.selectExpr(f"stack({len(fields)}, {stack_args_sql}) AS (field_name, value)")
        .filter("value IS NOT NULL")
        .groupBy("field_name", expr(_PARTITION_BUCKET_SQL))
        .agg(
            expr("count(*) AS field_rows"),
            expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES}) AS sketch"),
        )
        .groupBy("field_name")
        .agg(
            expr("sum(field_rows) AS field_rows"),
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}) AS sketch"),
        )
        .selectExpr("field_name", top_k_sql, "field_rows")
        .filter(f"estimated_rows >= field_rows * {min_share}")
    )


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = EXTRACT_START,
    last: date = EXTRACT_END,
) -> DataFrame:
    """Write daily account sketches and use them to estimate daily and 30-day active accounts."""
    transactions = cast_transactions(read_feed(spark, data_dir, "raw_transactions"))
    table = Warehouse.under(spark, out_dir).report("daily_account_sketches")
    return estimate_active_accounts(
        replace_and_read(table, build_daily_account_sketches(transactions)),
        first,
        last,
        30,
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p95 and p99 amount for each channel and transaction type."""
    return estimate_amount_quantiles(open_ledger(spark, data_dir).transactions)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter accounts, devices and locations in a single pass over the raw feed."""
    fields = {
        "account_id": "account_id",
        "device_id": "metadata.device_id",
        "coordinates": "location.coordinates",
    }
    return estimate_frequent_values(
        read_feed(spark, data_dir, "raw_transactions"), fields, min_share
    )
