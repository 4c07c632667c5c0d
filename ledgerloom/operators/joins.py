"""Skew-tolerant equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup``, which has one row per key.

    No join hints are used: Spark broadcasts ``lookup`` if it is under the session's threshold and
    shuffles otherwise. Adaptive query execution (AQE) can then split skewed partitions, but only
    if both sides are freshly shuffled and no later step relies on their partitioning, which fails
    whenever an adjacent step groups by the same key. Adding the key's hash to the join condition
    gives the join its own partitioning, so it stays eligible for skew join optimization.

    The columns of ``df`` keep their order, followed by those added from ``lookup``.
    With ``null_safe``, null keys match each other; otherwise they match nothing.
    """
    keys_sql = ", ".join(join_keys)
    helper_columns = {"_key_hash": expr(f"xxhash64({keys_sql})")}
    if null_safe:
        helper_columns["_key"] = expr(f"struct({keys_sql})")
        lookup = lookup.withColumns(helper_columns).drop(*join_keys)
        on = list(helper_columns)
    else:
        lookup = lookup.withColumns(helper_columns)
        on = [*helper_columns, *join_keys]
    joined = df.withColumns(helper_columns).join(lookup, on, how)
    lookup_columns = [
        name for name in joined.columns if name not in (*df.columns, *helper_columns)
    ]
    return joined.selectExpr(*(f"`{name}`" for name in (*df.columns, *lookup_columns)))
