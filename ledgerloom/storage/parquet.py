"""Helpers for writing Parquet with observed metrics and running writes concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Metrics = dict[str, Any]


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
    /,
    **metric_exprs: str,
) -> Metrics:
    """Write Parquet to a new folder and return the row count (``rows``) and named SQL aggregates.

    Metrics are observed during the write, so they need no second pass.
    """
    observation = Observation()
    aggregates = {"rows": "count(*)", **metric_exprs}
    metric_cols = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    writer = rows.observe(observation, *metric_cols).write.partitionBy(*partition_by)
    writer.parquet(folder, compression=codec)
    return observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
