"""Spark helpers shared by the LLM operators: input columns, materialization and lookup tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, make_valid_utf8, struct, xxhash64

from ledgerloom.session import session_settings
from ledgerloom.storage.parquet import Metrics
from ledgerloom.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Session config key for the maximum measured size, in bytes, of a broadcast lookup table.
BROADCAST_SETTING = "spark.ledgerloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_BYTES_PER_HASHED_ROW = 48
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def document_key() -> Column:
    """Build the ``doc`` key, which sorts by ID and disambiguates duplicate or null IDs by text hash."""
    return struct(document_id(), xxhash64(sanitize_utf8()).alias("text_hash")).alias(
        "doc"
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the ``doc`` key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def store_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, Metrics]:
    """Materialize like :func:`store`, also returning the row count and the named SQL aggregates."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_with_metrics(rows, **metric_exprs)


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate results materialized in the block on exit.

    Yields a :func:`store` bound to the outer scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    with scratch_scope(spark):
        yield partial(outer_context.run, store)


def store_and_measure_lookup(rows: DataFrame) -> tuple[DataFrame, int, bool]:
    """Materialize a lookup table and return it, its row count and whether it can be broadcast."""
    size_expr = (
        f"sum(octet_length(cast(struct(*) AS string)) + {_BYTES_PER_HASHED_ROW})"
    )
    lookup_df, metrics = store_with_metrics(rows, bytes=f"coalesce({size_expr}, 0)")
    threshold = int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return lookup_df, metrics["rows"], metrics["bytes"] <= threshold


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and, if it is small enough, broadcast it to avoid a shuffle."""
    lookup_df, _, can_broadcast = store_and_measure_lookup(rows)
    return broadcast(lookup_df) if can_broadcast else lookup_df
