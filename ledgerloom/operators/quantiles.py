"""Exact quantiles for groups of any size.

Spark's exact percentile holds a whole group in one task's memory. This module builds a histogram
and computes its cumulative counts in slices, which reduces a quantile to a regular aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerloom.operators.ordered import scan_groups, sum_before, sum_of_group


def value_distribution(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct value, including null, with its ``frequency``.

    ``values_below`` counts the group's smaller values and ``group_values`` counts all of them.
    Both exclude nulls.
    """
    histogram = df.groupBy(*keys, column).agg(expr("count(*) AS frequency"))
    weight = f"if({column} IS NULL, 0, frequency)"
    return scan_groups(
        histogram,
        keys,
        [column],
        values_below=sum_before(weight),
        group_values=sum_of_group(weight),
    )


def percentile(column: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over :func:`value_distribution` output."""
    rank_reached = f"(values_below + frequency) * 100 >= group_values * {percent}"
    return expr(f"min({column}) FILTER (WHERE {rank_reached})")
