"""SparkSession creation and configuration. The library also works with any existing session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Config key for the maximum number of numeric key pairs to broadcast instead of shuffle.
BROADCAST_KEYS_SETTING = "spark.ledgerloom.broadcastKeys"
MAX_BROADCAST_KEYS = 4_000_000

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column takes longer than building most small plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerloom",
    conf: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive query execution can't size.

    An idle cluster may have few cores allocated, so its shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_broadcast_key_limit(spark: SparkSession) -> int:
    """Return the maximum number of numeric key pairs to broadcast. Each uses up to 128 bytes.

    Defaults to one pair per KiB of the smallest heap, capped at ``MAX_BROADCAST_KEYS``.
    """
    roles = ("driver",) if is_local(spark) else ("driver", "executor")
    heap_sizes = (
        _parse_memory_kib(spark.conf.get(f"spark.{role}.memory", "1g"))
        for role in roles
    )
    return int(
        spark.conf.get(BROADCAST_KEYS_SETTING, None)
        or min(MAX_BROADCAST_KEYS, *heap_sizes)
    )


def _parse_memory_kib(memory: str) -> int:
    number, unit = re.match(r"\s*(\d+)([bkmgtp]?)", memory.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "m") // 1024


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
