"""Detect duplicate records across micro-batches using Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, current_timestamp, explode, expr


def copy_key(ids: Sequence[str]) -> Column:
    """Build a deduplication key that records share exactly when they are duplicates on ``ids``."""
    prefix = "".join(name[0] for name in ids)
    key_parts_sql = ", ".join(f"string(length({name})), ':', {name}" for name in ids)
    return expr(
        f"'{prefix}' || coalesce(concat({key_parts_sql}), '#' || string(seq_no))"
    )


def explode_dedup_keys(id_sets: Sequence[Sequence[str]]) -> Column:
    """Explode each record into one ``copy_key`` row per set of ID columns."""
    return explode(array(*map(copy_key, id_sets))).alias("copy_key")


def detect_redelivered_keys(
    records_df: DataFrame, id_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return an update-mode stream of ``copy_key`` values already seen in an earlier micro-batch.

    State holds only a key and two timestamps per record, not the record itself, and never expires.
    ``dropDuplicates`` needs less state, but it keeps an arbitrary duplicate within a micro-batch
    and shuffles all duplicates to one task. Partial aggregation combines them before the shuffle.
    """
    # In a stream this is the micro-batch timestamp, which is restored from the checkpoint on retry.
    batch_timestamp = current_timestamp().alias("taken_at")
    return (
        records_df.select(explode_dedup_keys(id_sets), batch_timestamp)
        .groupBy("copy_key")
        .agg(expr("min(taken_at) < max(taken_at) AS resent"))
        .filter("resent")
        .select("copy_key")
    )
