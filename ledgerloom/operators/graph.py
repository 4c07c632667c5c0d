"""Connected components and multi-source shortest paths in an undirected graph.

``edges`` has the columns ``a`` and ``b``. Neighbors are only aggregated or joined, never collected
into a list, so high-degree nodes aren't a bottleneck. Each pass is materialized to scratch storage
to truncate lineage.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ledgerloom.operators.joins import lookup_join
from ledgerloom.storage.scratch import materialize, materialize_with_metrics

_STEPS_PER_PASS = 4

# If the search hasn't converged after this many passes, assume long chains and contract them.
_PASSES_BEFORE_CONTRACTION = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, an arbitrary member's id.

    Each pass merges every node into the lowest-hashed node within two hops (local contraction;
    Łącki, Mirrokni and Włodarczyk, 2018). The graph shrinks by a constant factor per pass, so even
    a long chain needs only a logarithmic number of progressively cheaper passes.
    """
    edges, metrics = materialize_with_metrics(edges.filter("a != b"))
    label_maps = []
    while metrics["rows"]:
        labels = materialize(_min_neighbor_labels(edges, seed=len(label_maps)))
        label_maps.append(labels)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        contracted = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            contracted.filter("a != b").distinct()
        )
    components = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for labels in reversed(label_maps):
        resolved = lookup_join(
            labels, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` in hops.

    Ties go to the smallest source. Each edge in ``edges`` and each ``node`` in ``sources`` must be
    unique. Only nodes whose path improved in one pass are expanded in the next.
    """
    arcs = _symmetrize_edges(edges).selectExpr("a AS node", "b AS far", "1L AS length")
    best_paths = frontier = sources.selectExpr(
        "node", "struct(0L AS distance, node AS source) AS route"
    )
    for pass_no in count(1):
        candidates = [best_paths.withColumn("is_new", lit(False))]
        for _ in range(_STEPS_PER_PASS):
            frontier = _relax_paths(frontier, arcs)
            candidates.append(frontier.withColumn("is_new", lit(True)))
        shortest = (
            reduce(DataFrame.unionByName, candidates)
            .groupBy("node")
            .agg(expr("min(struct(route, is_new)) AS winner"))
        )
        best_paths, metrics = materialize_with_metrics(
            shortest.select("node", "winner.*"), improved="count_if(is_new)"
        )
        if not metrics["improved"]:
            break
        if pass_no == _PASSES_BEFORE_CONTRACTION:
            # Reset the frontier to all reached nodes: none has been expanded along the new arcs.
            arcs = _contract_chains(edges, sources)
            frontier = best_paths.drop("is_new")
        else:
            frontier = best_paths.filter("is_new").drop("is_new")
    return best_paths.select("node", "route.*")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def _min_neighbor_labels(edges: DataFrame, seed: int) -> DataFrame:
    arcs = _symmetrize_edges(edges)
    priority_sql = f"struct(xxhash64({{0}}, {seed}) AS draw, {{0}} AS node)"
    one_hop_min = arcs.groupBy(col("a").alias("b")).agg(
        expr(
            f"min(least({priority_sql.format('a')}, {priority_sql.format('b')})) AS lowest"
        )
    )
    two_hop_groups = lookup_join(arcs, one_hop_min, ["b"]).groupBy(
        col("a").alias("node")
    )
    return two_hop_groups.agg(expr("min(lowest).node AS component"))


def _relax_paths(paths: DataFrame, arcs: DataFrame) -> DataFrame:
    """Extend ``paths`` by one arc and return the shortest resulting path for each node."""
    extended_path = (
        "struct(route.distance + length AS distance, route.source AS source)"
    )
    reached = lookup_join(arcs, paths.withColumnRenamed("node", "far"), ["far"])
    return reached.groupBy("node").agg(expr(f"min({extended_path}) AS route"))


def _contract_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Build shortcut arcs that bypass non-source nodes of degree two.

    A shortest path to a source can only pass straight through such a node, so distances are
    preserved. Each pass doubles the length of the unfinished arcs (pointer jumping). An arc that
    revisits its minimum node lies on a cycle with no source and is dropped.
    """
    arcs = _symmetrize_edges(edges)
    chain_nodes = (
        arcs.groupBy("b")
        .count()
        .filter("count = 2")
        .join(sources.toDF("b"), "b", "left_anti")
    )
    walks = lookup_join(arcs, chain_nodes, ["b"], "left").selectExpr(
        "a AS node",
        "b AS first_step",
        "a AS last_step",
        "b AS far",
        "b AS least_node",
        "1L AS length",
        "count IS NOT NULL AS unfinished",
    )
    while True:
        walks, metrics = materialize_with_metrics(
            walks, unfinished="count_if(unfinished)"
        )
        if not metrics["unfinished"]:
            return walks.select("node", "far", "length")
        successors = walks.selectExpr("node AS far", "struct(*) AS onward")
        extended_walks = (
            lookup_join(successors, walks.filter("unfinished"), ["far"])
            .filter(
                "onward.first_step != last_step AND onward.least_node != least_node"
            )
            .selectExpr(
                "node",
                "first_step",
                "onward.last_step",
                "onward.far",
                "least(least_node, onward.least_node) AS least_node",
                "length + onward.length AS length",
                "onward.unfinished",
            )
        )
        walks = walks.filter("NOT unfinished").unionByName(extended_walks)
