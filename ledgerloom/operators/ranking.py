"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.session import get_parallelism


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank: str | None = None
) -> DataFrame:
    """Return the top ``n`` rows per group by SQL ``order_by``, with an optional ``rank`` column.

    Spark plans this as a partial ``WindowGroupLimit``: every map task limits each group to ``n``
    rows, so hot groups are reduced before the shuffle. If ``n`` is too large for that optimization,
    the limit is first applied to salted subgroups. The leading hash lets sorts compare a single
    number instead of ids that share a common prefix.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_df = df.withColumn(
            "_salt", expr(f"pmod(xxhash64(*), {get_parallelism(spark)})")
        )
        df = _filter_by_rank(salted_df, [*keys, "_salt"], order_by, n, "_rank").drop(
            "_salt"
        )
    return _filter_by_rank(df, keys, order_by, n, rank or "_rank")


def _filter_by_rank(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank: str
) -> DataFrame:
    keys_sql = ", ".join(keys)
    rank_sql = f"row_number() OVER (PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {order_by})"
    return df.withColumn(rank, expr(rank_sql)).filter(f"{rank} <= {n}").drop("_rank")
