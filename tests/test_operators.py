"""Test the generic operators against brute-force results and check their plans under data skew."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct

from ledgerloom.operators import ordered
from ledgerloom.operators.dedup import (
    first_copies,
    get_dropped_duplicates,
    mark_duplicates,
    repeat_rows,
)
from ledgerloom.operators.graph import connected_components, nearest_sources
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.quantiles import value_distribution, percentile
from ledgerloom.operators.ranking import top_n
from ledgerloom.operators.skew import TASK_ROWS_SETTING, detect_hot_keys
from ledgerloom.operators.sliding import trailing_sums
from tests.support import (
    create_df,
    sort_rows,
    get_physical_plan,
    rows_of,
    create_session_with_config,
)

KEYS = ["hot"] * 4 + [None, None, "", "a", "b", "c"]
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module", params=[10**6, 10], ids=["whole", "sliced"])
def session(request, spark):
    return create_session_with_config(spark, {TASK_ROWS_SETTING: request.param})


@pytest.fixture(scope="module")
def series():
    """Return (key, unique position, value) tuples in which one key has about 40% of the rows."""
    rng = Random(3)
    values = [None, *range(-5, 20)]
    return [(rng.choice(KEYS), position, rng.choice(values)) for position in range(900)]


def create_skewed_df(session, num_rows=60_000):
    return session.range(0, num_rows, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


def get_max_partition_rows(df):
    """Return the largest partition's row count, using all columns to prevent column pruning."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(struct("*"))
    )
    return max(row[1] for row in partition_stats_df.collect())


def test_deduplication_splits_first_occurrences_from_duplicates(session):
    rng = Random(1)
    rows = [(seq_no, rng.choice([*KEYS, f"k{seq_no}"])) for seq_no in range(200)]
    rows += rng.choices(rows, k=60) + [(500, None)] * 30
    groups = defaultdict(list)
    for seq_no, key in sorted(rows, key=lambda row: row[0]):
        groups[seq_no if key is None else key].append((seq_no, key))
    first_rows = [group[0] for group in groups.values()]
    duplicates = [(*row, group[0][0]) for group in groups.values() for row in group[1:]]

    df = create_df(session, rows, "seq_no long, id string")
    assert rows_of(first_copies(df, "id")) == sort_rows(first_rows)
    assert rows_of(get_dropped_duplicates(df, "id")) == sort_rows(duplicates)
    assert rows_of(mark_duplicates(df, "id")) == sort_rows(
        [(*row, None) for row in first_rows] + duplicates
    )


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    df = create_df(spark, [("a", 250_001), ("b", 0), ("c", 1)], "id string, times long")
    assert rows_of(repeat_rows(df, "times").groupBy("id").count()) == [
        ("a", 250_001),
        ("c", 1),
    ]


def test_detect_hot_keys_matches_only_frequent_keys(spark):
    df = create_skewed_df(create_session_with_config(spark, {TASK_ROWS_SETTING: 5000}))
    assert rows_of(
        df.filter(detect_hot_keys(df, ["key"])).select("key").distinct()
    ) == [(0,)]
    assert detect_hot_keys(df, ["id"]) is None


def test_mark_duplicates_distributes_hot_key_across_partitions(spark):
    df = create_skewed_df(
        create_session_with_config(
            spark, {TASK_ROWS_SETTING: 5000, **NO_COALESCE_CONFIG}
        )
    )
    assert (
        get_max_partition_rows(mark_duplicates(df.toDF("seq_no", "id"), "id")) < 12_000
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(top_n(create_skewed_df(spark), ["key"], "id DESC", 50))
    assert plan.count("Exchange") == 1
    assert "row_number(), 50, Partial" in plan.partition("Exchange")[2]
    large_top_n_df = top_n(
        spark.range(5000).selectExpr("id", "id < 4990 AS key"),
        ["key"],
        "id",
        1500,
        "rank",
    )
    assert rows_of(large_top_n_df, "id", "rank") == [
        *zip(range(1500), range(1, 1501)),
        *zip(range(4990, 5000), range(1, 11)),
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "ungrouped"])
def test_scan_groups_matches_brute_force(session, series, keys):
    expected = []
    for key, position, value in series:
        group = [row for row in series if not keys or row[0] == key]
        preceding = [v for _, p, v in group if p < position and v is not None]
        next_position = next((p for _, p, _ in group if p > position), None)
        total = sum(v or 0 for _, _, v in group)
        scans = (
            sum(preceding),
            total,
            max(preceding, default=None),
            [None, *preceding][-1],
            next_position,
        )
        expected.append((key, position, value, *scans))
    result_df = ordered.scan_groups(
        create_df(session, series, "key string, position long, value long"),
        keys,
        ["position"],
        before=ordered.sum_before("value"),
        whole=ordered.sum_of_group("value"),
        peak=ordered.max_before("value"),
        last=ordered.last_before("value"),
        following=ordered.next_value("position"),
    )
    assert rows_of(result_df) == sort_rows(expected)


def test_scan_groups_distributes_hot_key_across_partitions(spark):
    settings = {
        TASK_ROWS_SETTING: 1000,
        "spark.sql.shuffle.partitions": 16,
        **NO_COALESCE_CONFIG,
    }
    df = create_skewed_df(create_session_with_config(spark, settings))
    numbered_df = ordered.scan_groups(
        df, ["key"], ["id"], before=ordered.sum_before("1")
    )
    assert get_max_partition_rows(numbered_df) < 9000


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    df = create_skewed_df(create_session_with_config(spark, settings))
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(
        F.sum(col("id") * col("count")).alias("total")
    )
    result_df = totals_df.agg(F.max("total"))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(("null_safe", "found"), [(False, None), (True, "none")])
def test_lookup_join_matches_null_keys_only_when_null_safe(spark, null_safe, found):
    df = create_df(spark, [(None,), ("a",)], "key string")
    lookup_df = create_df(
        spark, [(None, "none"), ("a", "first")], "key string, name string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "left", null_safe)
    assert rows_of(joined_df) == [(None, found), ("a", "first")]


def test_trailing_sums_span_block_boundaries(spark, series):
    rows = [(key, position - 450, value or 0) for key, position, value in series]
    expected = [
        (key, tick, sum(v for k, t, v in rows if k == key and tick - 4 <= t <= tick))
        for key, tick, _ in rows
    ]
    sums_df = trailing_sums(
        create_df(spark, rows, "key string, tick long, v long"), ["key"], "tick", 4
    )
    assert rows_of(sums_df) == sort_rows(expected)


def test_percentiles_match_nearest_rank_values(session, series):
    expected = []
    for key in set(KEYS):
        values = sorted(v for k, _, v in series if k == key and v is not None)
        expected.append(
            (key, *(values[(len(values) * p - 1) // 100] for p in (25, 95, 100)))
        )
    df = create_df(session, series, "key string, position long, value long")
    percentile_exprs = (percentile("value", p).alias(f"p{p}") for p in (25, 95, 100))
    percentiles_df = (
        value_distribution(df, ["key"], "value").groupBy("key").agg(*percentile_exprs)
    )
    assert rows_of(percentiles_df) == sort_rows(expected)


@pytest.fixture(scope="module")
def edges():
    """Return edges for a long path, a star, two cycles and a random graph, with random node IDs."""
    rng = Random(5)
    pairs = {(n, n + 1) for n in range(300)} | {(400, n) for n in range(401, 500)}
    pairs |= {
        (start + n, start + (n + 1) % 16) for n in range(16) for start in (500, 520)
    }
    pairs |= {tuple(sorted(rng.sample(range(600, 680), 2))) for _ in range(70)}
    node_ids = rng.sample(range(1000), 700)
    return [(node_ids[a], node_ids[b]) for a, b in sorted(pairs)]


def compute_shortest_distances(edges, source):
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        unvisited = [
            neighbour for neighbour in neighbours[node] if neighbour not in distances
        ]
        distances |= dict.fromkeys(unvisited, distances[node] + 1)
        queue += unvisited
    return distances


def test_connected_components_match_bfs(spark, edges):
    labels = dict(
        rows_of(connected_components(create_df(spark, edges, "a int, b int")))
    )
    assert set(labels) == {node for edge in edges for node in edge}
    for component, size in Counter(labels.values()).items():
        assert [
            labels[node] for node in compute_shortest_distances(edges, component)
        ] == [component] * size


def test_nearest_sources_match_bfs_from_each_source(spark, edges):
    sources = {edges[index][0] for index in (0, 120, 405, -1, -9, -20)} | {5000}
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, distance in compute_shortest_distances(edges, source).items():
            candidates_by_node[node].append((distance, source))
    sources_df = create_df(spark, zip(sources), "node int")
    result_df = nearest_sources(create_df(spark, edges, "a int, b int"), sources_df)
    assert rows_of(result_df) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )
