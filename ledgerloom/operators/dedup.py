"""Deduplicate records and identify the duplicates.

Duplicates come from resends (same id, later ``seq_no``) and repeated reads (identical rows). The
*first copy* of an id is a single row with its lowest ``seq_no``. Records with a null id can't be
matched to a resend, so one is kept per ``seq_no``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ranking import top_n
from ledgerloom.operators.screens import KeyFilter, build_duplicate_key_filter
from ledgerloom.operators.skew import detect_hot_keys
from ledgerloom.session import get_parallelism

DUPLICATE_FLAG = "DUPLICATE_DEDUPED"

_REPEATS_PER_CHUNK = 100_000


def null_id_discriminator_sql(id_columns: Sequence[str]) -> str:
    """Return SQL that distinguishes null-id records by ``seq_no`` and is null for all others."""
    return f"CASE WHEN {' OR '.join(f'{name} IS NULL' for name in id_columns)} THEN seq_no END"


def first_copies(df: DataFrame, *id_columns: str) -> DataFrame:
    """Keep the first copy of each record, using a single shuffle with map-side reduction."""
    return top_n(df, [*id_columns, null_id_discriminator_sql(id_columns)], "seq_no", 1)


def build_duplicate_record_filter(df: DataFrame, *id_columns: str) -> KeyFilter:
    """Build a filter that matches all copies of every duplicated record."""
    return build_duplicate_key_filter(
        df, [*id_columns, null_id_discriminator_sql(id_columns)]
    )


def find_duplicated_records(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return the distinct rows of every duplicated record.

    ``kept_seq_no`` is the first copy's ``seq_no``, and ``surplus`` is the number of occurrences of
    this exact row that deduplication drops.
    """
    keyed = df.withColumn("_lone", expr(null_id_discriminator_sql(id_columns)))
    duplicate_keys = (
        keyed.groupBy(*id_columns, "_lone")
        .agg(expr("min(seq_no) AS kept_seq_no"), expr("count(*) AS _copies"))
        .filter("_copies > 1")
    )
    return (
        lookup_join(keyed, duplicate_keys, [*id_columns, "_lone"], null_safe=True)
        .groupBy(*df.columns, "kept_seq_no")
        .agg(expr("count(*) - int(seq_no = kept_seq_no) AS surplus"))
    )


def get_dropped_duplicates(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return every row :func:`first_copies` drops, with the ``kept_seq_no`` of its first copy."""
    return repeat_rows(find_duplicated_records(df, *id_columns), "surplus")


def mark_duplicates(df: DataFrame, *id_columns: str) -> DataFrame:
    """Add ``kept_seq_no``: null for first copies, the first copy's ``seq_no`` for duplicates.

    A window function labels both in a single shuffle, but sends all copies of a record to one
    task. Hot keys go through :func:`first_copies` and :func:`get_dropped_duplicates` instead.
    """
    dedup_key = [*id_columns, null_id_discriminator_sql(id_columns)]
    window_sql = "OVER (PARTITION BY xxhash64({0}), {0} ORDER BY seq_no".format(
        ", ".join(dedup_key)
    )
    kept_seq_no = expr(
        f"min(seq_no) {window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_hot = detect_hot_keys(df, dedup_key)
    if is_hot is None:
        return df.withColumn("kept_seq_no", kept_seq_no)
    return (
        df.filter(~is_hot)
        .withColumn("kept_seq_no", kept_seq_no)
        .unionByName(
            first_copies(df.filter(is_hot), *id_columns), allowMissingColumns=True
        )
        .unionByName(get_dropped_duplicates(df.filter(is_hot), *id_columns))
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, spreading large counts across tasks in chunks."""
    chunk_size = _REPEATS_PER_CHUNK
    return (
        df.filter(f"{count_column} > 0")
        .withColumn(
            "_start", expr(f"explode(sequence(0L, {count_column} - 1, {chunk_size}L))")
        )
        .repartition(get_parallelism(df.sparkSession))
        .withColumn(
            "_copy",
            expr(
                f"explode(sequence(1L, least({count_column} - _start, {chunk_size})))"
            ),
        )
        .drop(count_column, "_start", "_copy")
    )
