"""Materialize intermediate results on shared storage so they survive executor loss.

Each Spark application gets a new scratch folder under ``spark.checkpoint.dir``, which is deleted
when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import ConfigError
from ledgerloom.session import is_local
from ledgerloom.storage.filesystem import FileSystem
from ledgerloom.storage.parquet import Metrics, write_with_metrics

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions may fall back to the temp directory."""
    if checkpoint_dir := _checkpoint_folder(spark):
        return checkpoint_dir
    if not is_local(spark):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def is_in_checkpoint_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is in the checkpoint folder, which has the same URI on all nodes."""
    root = _checkpoint_folder(spark)
    if not root:
        return False
    root, path = (FileSystem(spark, p).qualified(p).rstrip("/") for p in (root, path))
    return f"{path}/".startswith(f"{root}/")


def _checkpoint_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


@cache
def _application_folder(spark: SparkSession, root: str) -> str:
    fs = FileSystem(spark, root)
    folder = fs.qualified(f"{root}/ledgerloom-{uuid4().hex}")
    fs.make_folder(folder)
    fs.remove_at_exit(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch space."""
    parent = _scope.get() or _application_folder(spark, shared_root(spark))
    return f"{parent}/{label}-{uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Required for long-running streams."""
    folder = new_scratch_path(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystem(spark, folder).remove(folder)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, Metrics]:
    """Like :func:`materialize`, but also return the row count and the named SQL aggregates."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    metrics = write_with_metrics(rows, folder, **metric_exprs)
    return spark.read.schema(rows.schema).parquet(folder), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, truncating its lineage.

    Unlike caching, Parquet also allows downstream column pruning and gives Spark accurate sizes.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
