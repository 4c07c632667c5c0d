"""Surrogate key audits, feed reconciliation and sampling for manual review."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, shiftright, xxhash64

from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.money import total
from ledgerloom.plans.ledger import open_ledger
from ledgerloom.plans.shaping import cast_transactions
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.quality.rules import CLEAN
from ledgerloom.sources.feeds import BATCH_FEED_IDS, read_feed
from ledgerloom.storage.scratch import materialize

# Leading key bits used for bucketing. This and the rule file's flag count cap the broadcast size.
_BUCKET_BITS = 16


def audit_keys(keyed_df: DataFrame) -> DataFrame:
    """Return one row with ``key`` collisions, range and checksum across distinct ``id`` values."""
    # collect_set stays small: each key has a single id, except for rare hash collisions.
    ids_per_key = keyed_df.groupBy("key").agg(expr("size(collect_set(id)) AS ids"))
    return ids_per_key.selectExpr(
        "coalesce(sum(ids), 0) AS distinct_ids",
        "count(*) AS distinct_keys",
        "coalesce(sum(ids) FILTER (WHERE ids > 1), 0) AS colliding_ids",
        "min(key) AS min_key",
        "max(key) AS max_key",
        "bit_xor(if(ids % 2 = 1, key, 0)) AS key_checksum",
    )


def reconcile_feeds(batch_df: DataFrame, stream_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each transaction id in each feed, with a match ``status``.

    A single aggregation deduplicates and matches both feeds, so only one shuffle is needed.
    """
    values_sql = (
        "struct(account_id, transaction_type, amount, transaction_timestamp) AS values"
    )
    tagged_dfs = (
        df.filter("transaction_id IS NOT NULL").selectExpr(
            "transaction_id",
            f"{is_stream} AS live",
            f"struct(seq_no, transaction_date, {values_sql}) AS row",
        )
        for df, is_stream in ((batch_df, False), (stream_df, True))
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(xxhash64("transaction_id"), "transaction_id")
        .agg(
            expr("min(if(live, NULL, row)) AS b"), expr("min(if(live, row, NULL)) AS s")
        )
        .selectExpr(
            "transaction_id",
            "coalesce(b, s).transaction_date AS transaction_date",
            """CASE
                WHEN s IS NULL THEN 'BATCH_ONLY'
                WHEN b IS NULL THEN 'STREAM_ONLY'
                WHEN b.values = s.values THEN 'SAME'
                ELSE 'DIFFERENT'
            END AS status""",
            "b.values AS batch",
            "s.values AS stream",
        )
    )


def stratified_sample(flagged: DataFrame, one_in: int) -> DataFrame:
    """Sample one in ``one_in`` transactions per flag, taking those with the lowest surrogate keys.

    The key is a hash, so the sample is pseudorandom but deterministic. Keys are also distributed
    evenly across buckets, so bucket counts identify the few buckets that need to be sorted.
    """
    output_columns = (
        "transaction_id",
        "transaction_sk",
        "dq_flag",
        "account_id",
        "amount",
    )
    keyed_df = flagged.filter("transaction_id IS NOT NULL").withColumn(
        "transaction_sk", surrogate_key("transaction_id")
    )
    candidates = materialize(
        keyed_df.select(*output_columns).fillna(CLEAN, "dq_flag")
    ).withColumn("bucket", shiftright("transaction_sk", 63 - _BUCKET_BITS))
    sample_size = f"((stratum_rows + {one_in - 1}) DIV {one_in})"
    selected_buckets = (
        candidates.groupBy("dq_flag", "bucket")
        .count()
        .selectExpr(
            "dq_flag",
            "bucket",
            "sum(count) OVER (PARTITION BY dq_flag ORDER BY bucket) - count AS rows_before",
            "sum(count) OVER (PARTITION BY dq_flag) AS stratum_rows",
        )
        .filter(f"rows_before < {sample_size}")
    )
    bucket_window = (
        "PARTITION BY bucket, dq_flag ORDER BY transaction_sk, transaction_id"
    )
    return (
        candidates.join(broadcast(selected_buckets), ["dq_flag", "bucket"])
        .withColumn("place", expr(f"rows_before + row_number() OVER ({bucket_window})"))
        .filter(f"place <= {sample_size}")
        .selectExpr(
            *output_columns,
            "stratum_rows",
            f"stratum_rows / {sample_size} AS sample_weight",
        )
    )


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each entity for key collisions and compute a checksum to compare between loads."""
    audits = []
    for feed, id_column in BATCH_FEED_IDS.items():
        ids = read_feed(spark, data_dir, feed).selectExpr(f"{id_column} AS id").dropna()
        audit = audit_keys(ids.withColumn("key", surrogate_key("id")))
        audits.append(
            audit.selectExpr(f"'{id_column.removesuffix('_id')}' AS entity", "*")
        )
    return reduce(DataFrame.unionByName, audits)


def batch_stream_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return daily batch and stream totals by match status, and write mismatches to a report."""
    batch_df, stream_df = (
        cast_transactions(read_feed(spark, data_dir, feed))
        for feed in ("raw_transactions", "stream_events")
    )
    # Keep mismatches at row level and aggregate the rest, so one pass produces both outputs.
    mismatch_sql = (
        "if(status = 'DIFFERENT', struct(transaction_id, batch, stream), NULL) AS pair"
    )
    aggregated_df = materialize(
        reconcile_feeds(batch_df, stream_df)
        .groupBy("transaction_date", "status", expr(mismatch_sql))
        .agg(
            expr("count(*) AS transaction_count"),
            total("batch.amount").alias("batch_amount"),
            total("stream.amount").alias("stream_amount"),
        )
    )
    mismatches = aggregated_df.filter("pair IS NOT NULL").select("pair.*")
    Warehouse.under(spark, out_dir).report("feed_disagreements").replace(mismatches)
    sum_columns = ("transaction_count", "batch_amount", "stream_amount")
    return aggregated_df.groupBy("transaction_date", "status").agg(
        *(expr(f"sum({name}) AS {name}") for name in sum_columns)
    )


def audit_sample(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Draw a deterministic sample stratified by quality flag, with weights for extrapolation."""
    return stratified_sample(open_ledger(spark, data_dir).flagged, one_in)
