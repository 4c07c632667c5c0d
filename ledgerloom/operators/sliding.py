"""Rolling sums over a trailing time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_SPANS_PER_BLOCK = 32


def trailing_sums(
    df: DataFrame, keys: Sequence[str], time_column: str, span: int
) -> DataFrame:
    """Replace each non-key, non-time column with its per-key rolling sum over ``[t - span, t]``.

    ``df`` must have one row per key and integer ``time_column`` value. Time is split into blocks,
    with the last span of each replicated into the next, so window partitions stay bounded even for
    hot keys. Each sum is the difference of two running totals, because a sliding frame would be
    recomputed for every row.
    """
    block_size = _SPANS_PER_BLOCK * (span + 1)
    offset = f"pmod({time_column}, {block_size})"
    block_start = f"{time_column} - {offset}"
    blocks = f"sequence({block_start}, {time_column} + {span}, {block_size}L)"
    running = f"PARTITION BY _block, {', '.join(keys)} ORDER BY {time_column}"
    expired = f"{running} RANGE BETWEEN UNBOUNDED PRECEDING AND {span + 1} PRECEDING"
    rolling_sums = {
        name: expr(
            f"sum({name}) OVER ({running}) - coalesce(sum({name}) OVER ({expired}), 0)"
        )
        for name in df.columns
        if name not in (*keys, time_column)
    }
    return (
        df.withColumn("_block", expr(f"explode({blocks})"))
        .withColumns(rolling_sums)
        .filter(f"_block = {block_start}")
        .drop("_block")
    )
