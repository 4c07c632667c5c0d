"""Upsert into a published table by key, reading and rewriting only the affected partitions."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.screens import (
    KeyFilter,
    build_key_filter,
    split_by_key_filters,
)
from ledgerloom.session import get_parallelism
from ledgerloom.storage.scratch import materialize, materialize_with_metrics
from ledgerloom.storage.table import Step, Table

# Session config for the bucket count of a new keyed table. Defaults to one per shuffle partition.
BUCKETS_SETTING = "spark.ledgerloom.keyBuckets"


class MergeResult(NamedTuple):
    """Result of :func:`merge_into`: the merged table, source keys (``offered``) and matched keys."""

    key: str
    merged: DataFrame
    offered: DataFrame
    matched: DataFrame
    offered_screen: KeyFilter

    def with_actions(self) -> DataFrame:
        """Return the merged table with a ``merge_action`` column: INSERTED, UPDATED or KEPT."""
        source_keys_df = self.offered.withColumn("matched", lit(False))
        flagged_keys_df = source_keys_df.unionByName(
            self.matched.withColumn("matched", lit(True))
        )
        action = expr("if(max(matched), 'UPDATED', 'INSERTED') AS merge_action")
        actions_df = flagged_keys_df.groupBy(self.key).agg(action)
        candidates_df, passthrough_df = split_by_key_filters(
            self.merged, self.offered_screen
        )
        result_df = lookup_join(candidates_df, actions_df, [self.key], "left")
        result_df = result_df.unionByName(passthrough_df, allowMissingColumns=True)
        return result_df.fillna("KEPT", "merge_action").select(
            *self.merged.columns, "merge_action"
        )


def merge_into(
    table: Table, source_df: DataFrame, key: str, step: Step | None = None
) -> MergeResult:
    """Upsert ``source_df`` by ``key`` in a single commit, replacing matched rows in full.

    ``source_df`` must contain each non-null key at most once and may add columns. Only partitions
    with matched rows are rewritten; a row may move to another partition. The merge is idempotent.
    Existing rows that the key filter rules out are not shuffled.
    """
    source_df = materialize(source_df)
    source_keys_df = source_df.select(key)
    key_filter = build_key_filter(source_keys_df, [key])
    candidate_keys_df, _ = split_by_key_filters(
        table.read().selectExpr(key, f"{table.label} AS part"), key_filter
    )
    matched_df, metrics = materialize_with_metrics(
        lookup_join(candidate_keys_df, source_keys_df, [key], "left_semi"),
        labels="collect_set(part)",
    )
    partitions = set(metrics["labels"])
    matched_df = matched_df.select(key)
    candidates_df, passthrough_df = split_by_key_filters(
        table.read_partitions(partitions), build_key_filter(matched_df, [key])
    )
    unchanged_df = lookup_join(candidates_df, matched_df, [key], "left_anti")
    upserted_df = unchanged_df.unionByName(source_df, allowMissingColumns=True)
    if table.partition_by:
        upserted_df = upserted_df.withColumn("_part", expr(table.partition_by))
        upserted_df = upserted_df.hint("rebalance", "_part").drop("_part")
    output_df = passthrough_df.unionByName(upserted_df, allowMissingColumns=True)
    table.replace_partitions(output_df, partitions, step, arranged=True)
    return MergeResult(key, table.read(), source_keys_df, matched_df, key_filter)


def get_key_bucket_count(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new keyed table."""
    return int(spark.conf.get(BUCKETS_SETTING, None) or get_parallelism(spark))


def open_bucketed_table(spark: SparkSession, path: str, key: str) -> Table:
    """Open a table hash-partitioned by ``key``, so rows with the same key are co-located."""
    return Table(spark, path, f"pmod(xxhash64({key}), {get_key_bucket_count(spark)})")


def combine_into_partitions(
    table: Table,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    step: Step | None = None,
    partitions: Collection[str] | None = None,
) -> None:
    """Overwrite the partitions ``df`` affects with ``combine`` applied to existing and new rows.

    ``combine`` also receives the other keys in those partitions and must return them unchanged.
    Pass the affected ``partitions``, or a superset, to avoid computing ``df`` twice.
    """
    if step and table.has_taken(step):
        return
    if table.exists():
        partitions = table.labels_of(df) if partitions is None else partitions
        df = table.read_partitions(partitions).unionByName(df, allowMissingColumns=True)
    table.replace_partitions(combine(df), partitions or (), step)
