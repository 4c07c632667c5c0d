"""Skew-safe running totals and lag/lead lookups for groups of any size.

A regular window sends each group to one task, which fails once an account holds a third of the
ledger. :func:`scan_groups` range-partitions large groups into slices using sampled boundaries,
evaluates the window within each slice, and combines it with a *carry*: the same window evaluated
over one summary row per slice. The boundaries only affect load balancing; results are always exact.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, struct, xxhash64

from ledgerloom.operators.skew import get_max_task_rows
from ledgerloom.storage.scratch import materialize, materialize_with_metrics

# Hard limits on slice boundaries, which together cap the broadcast size.
MAX_BOUNDARIES = 50_000
MAX_BOUNDARY_BYTES = 1_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class Scan(NamedTuple):
    """SQL templates for a window computation that can be evaluated in slices."""

    value: str
    window: str
    summary: str
    combine: str


def sum_before(value: str) -> Scan:
    """Build a scan for the sum of the group's preceding rows, or 0 if there are none."""
    window = f"coalesce(sum({{value}}) OVER ({{over}} {_PRECEDING_FRAME}), 0)"
    return Scan(value, window, "sum({value})", "{local} + coalesce({carry}, 0)")


def sum_of_group(value: str) -> Scan:
    """Build a scan for the sum over the whole group."""
    window = f"sum({{value}}) OVER ({{over}} {_FULL_FRAME})"
    return Scan(value, window, "sum({value})", "coalesce({carry}, {local})")


def max_before(value: str) -> Scan:
    """Build a scan for the maximum value in the group's preceding rows."""
    window = f"max({{value}}) OVER ({{over}} {_PRECEDING_FRAME})"
    return Scan(value, window, "max({value})", "greatest({local}, {carry})")


def last_before(value: str) -> Scan:
    """Build a scan for the last non-null value in the group's preceding rows."""
    window = f"last({{value}}, true) OVER ({{over}} {_PRECEDING_FRAME})"
    summary = "max_by({value}, _position) FILTER (WHERE {value} IS NOT NULL)"
    return Scan(value, window, summary, "coalesce({local}, {carry})")


def next_value(value: str) -> Scan:
    """Build a scan for the next row's value. ``value`` may be null only on a group's first row."""
    window = "lead({value}) OVER ({over})"
    return Scan(
        value, window, "min_by({value}, _position)", "coalesce({local}, {carry})"
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and ordered by ``order_by``.

    The ordering is ascending with nulls first and must be unique within a group. Null is a valid
    key, and with no keys all rows form one group. The input is materialized to scratch storage for
    counting and sampling, so select only the required columns. Pass a known upper bound as
    ``max_rows`` to skip that write for small inputs.
    """
    max_task_rows = get_max_task_rows(df.sparkSession)
    if max_rows is None or max_rows > max_task_rows:
        df, metrics = materialize_with_metrics(df)
        max_rows = metrics["rows"]
    if max_rows > max_task_rows:
        # A zero that Spark can constant-fold would turn joins on this key into nested loop joins.
        group_key = struct(*keys) if keys else xxhash64(*order_by) % 1
        keyed_df = df.withColumns({"_group": group_key, "_position": struct(*order_by)})
        boundaries, max_per_group = _compute_slice_boundaries(keyed_df, max_rows)
        if max_per_group:
            return _scan_slices(
                keyed_df, boundaries, max_per_group, keys, order_by, scans
            ).select(*df.columns, *scans)
    return df.withColumns(_windows(keys, order_by, scans))


def _windows(
    keys: Sequence[str], order_by: Sequence[str], scans: dict[str, Scan]
) -> dict[str, Column]:
    keys_sql = ", ".join(keys)
    partition_clause = f"PARTITION BY xxhash64({keys_sql}), {keys_sql}" if keys else ""
    window_spec = f"{partition_clause} ORDER BY {', '.join(order_by)}"
    return {
        name: expr(scan.window.format(value=scan.value, over=window_spec))
        for name, scan in scans.items()
    }


def _compute_slice_boundaries(
    keyed_df: DataFrame, row_count: int
) -> tuple[DataFrame, int]:
    """Return sorted boundaries for groups larger than a slice, and the maximum count per group."""
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, MAX_BOUNDARIES // 2)
    stride = max(1, row_count // (num_slices * _SAMPLES_PER_SLICE))
    boundaries = (
        keyed_df.select("_group", "_position")
        .filter(f"pmod(xxhash64(_group, _position), {stride}) = 0")
        .filter(
            f"octet_length(string(struct(_group, _position))) <= {MAX_BOUNDARY_BYTES}"
        )
        .withColumn(
            "_nth", expr("row_number() OVER (PARTITION BY _group ORDER BY _position)")
        )
        .filter(f"_nth % {_SAMPLES_PER_SLICE} = 0")
        .limit(MAX_BOUNDARIES)
        .groupBy("_group")
        .agg(expr("sort_array(collect_list(_position)) AS _cuts"))
    )
    boundaries, metrics = materialize_with_metrics(
        boundaries, most="coalesce(max(size(_cuts)), 0)"
    )
    return boundaries, metrics["most"]


def _assign_slices(df: DataFrame, max_per_group: int) -> DataFrame:
    """Set ``_slice`` to the boundary count at or before each row, via an unrolled binary search."""
    df = df.withColumn("_slice", lit(0))
    for bit in reversed(range(max_per_group.bit_length())):
        probe = f"_slice + {1 << bit}"
        boundary_reached = f"try_element_at(_cuts, {probe}) <= _position"
        df = df.withColumn("_slice", expr(f"if({boundary_reached}, {probe}, _slice)"))
    return df.drop("_cuts")


def _scan_slices(
    keyed_df: DataFrame,
    boundaries: DataFrame,
    max_per_group: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    summaries = [
        expr(scan.summary.format(value=scan.value)).alias(name)
        for name, scan in scans.items()
    ]
    carry_scans = {
        f"_carry_{name}": scan._replace(value=name) for name, scan in scans.items()
    }
    carry_df = (
        _assign_slices(keyed_df.join(broadcast(boundaries), "_group"), max_per_group)
        .groupBy("_group", "_slice")
        .agg(*summaries)
        .withColumns(_windows(["_group"], ["_slice"], carry_scans))
        .drop(*scans)
    )
    combined_columns = {
        name: expr(scan.combine.format(local=name, carry=f"_carry_{name}"))
        for name, scan in scans.items()
    }
    return (
        _assign_slices(
            keyed_df.join(broadcast(boundaries), "_group", "left"), max_per_group
        )
        .withColumns(_windows([*keys, "_slice"], order_by, scans))
        .join(materialize(carry_df), ["_group", "_slice"], "left")
        .withColumns(combined_columns)
    )
