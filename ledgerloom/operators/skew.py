"""Data skew detection: find hot keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

# Session config: the largest group, in rows, that a single task should process.
TASK_ROWS_SETTING = "spark.ledgerloom.rowsPerTask"
DEFAULT_TASK_ROWS = 200_000

# Caps the keys inlined in the query plan. Any omitted key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_HOT_KEY = 50


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are none.

    Scans the key columns once and shuffles a small sample. The result is an estimate, so use it
    only to choose between strategies that produce the same output.
    """
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    threshold = get_max_task_rows(df.sparkSession)
    fraction = min(_SAMPLES_PER_HOT_KEY / max(threshold, 1), 1.0)
    counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    hot_keys = counts.filter(f"count > {threshold * fraction}").orderBy(desc("count"))
    hot_hashes = [row.key for row in hot_keys.take(MAX_HOT_KEYS)]
    return key_hash.isin(hot_hashes) if hot_hashes else None
