"""Cluster customers by their channel usage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from ledgerloom.plans.ledger import open_ledger
from ledgerloom.schemas import CHANNELS
from ledgerloom.storage.scratch import materialize

# One initial cluster per seed channel; customers start in the one they use most.
SEED_CHANNELS = ("POS", "APP", "ATM", "EFT")

Centroids = Mapping[int, Sequence[float]]


def compute_channel_mix(facts: DataFrame) -> DataFrame:
    """Compute each customer's ``transaction_count`` on known channels and each channel's share."""
    shares = (
        expr(f"count_if(channel = '{name}') / count(*) AS {name}") for name in CHANNELS
    )
    valid_facts = facts.filter(col("channel").isin(*CHANNELS))
    return valid_facts.groupBy("customer_id").agg(
        expr("count(*) AS transaction_count"), *shares
    )


def cluster_channel_mix(
    channel_mix: DataFrame, max_iterations: int = 20, tolerance: float = 0.002
) -> DataFrame:
    """Run k-means and add ``cluster_id`` and the ``squared_distance`` to the cluster's centroid.

    Spark ML's k-means doesn't accept initial centroids. Initializing by most-used seed channel
    makes the result reproducible and, since no iteration can increase the cost (total squared
    distance), no worse than the initial assignment. Iteration stops once the relative improvement
    in cost is at most ``tolerance``.
    """
    points = materialize(channel_mix)
    seed_columns = ", ".join(SEED_CHANNELS)
    assignment_sql = (
        f"int(array_position(array({seed_columns}), greatest({seed_columns}))) - 1"
    )
    clusters = _summarize_clusters(points, assignment_sql)
    for _ in range(max_iterations if clusters else 0):
        previous_cost = sum(cluster.cost for cluster in clusters)
        assignment_sql = (
            f"{_nearest_centroid_sql(_update_centroids(points, clusters))}.cluster_id"
        )
        clusters = _summarize_clusters(points, assignment_sql)
        if previous_cost - sum(cluster.cost for cluster in clusters) <= tolerance * abs(
            previous_cost
        ):
            break
    when_clauses = " ".join(
        f"WHEN {cluster.cluster_id} THEN {_squared_distance_sql(cluster.mean)}"
        for cluster in clusters
    )
    distance = expr(f"CASE cluster_id {when_clauses} END" if clusters else "0D")
    return points.withColumn("cluster_id", expr(assignment_sql)).withColumn(
        "squared_distance", distance
    )


def customer_habit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four clusters by channel mix, with squared distances to the centroids."""
    return cluster_channel_mix(
        compute_channel_mix(open_ledger(spark, data_dir).facts)
    ).drop(*CHANNELS)


def _summarize_clusters(points: DataFrame, assignment_sql: str) -> list[Row]:
    """Collect the centroid and within-cluster sum of squares of each non-empty cluster."""
    mean_sql = ", ".join(f"avg({name})" for name in CHANNELS)
    variance_sql = " + ".join(f"var_pop({name})" for name in CHANNELS)
    clusters = points.groupBy(expr(f"{assignment_sql} AS cluster_id"))
    return clusters.agg(
        expr(f"array({mean_sql}) AS mean"), expr(f"count(*) * ({variance_sql}) AS cost")
    ).collect()


def _update_centroids(points: DataFrame, clusters: list[Row]) -> Centroids:
    """Return the centroids, reseeding empty clusters at the point farthest from any centroid."""
    centroids = {cluster.cluster_id: cluster.mean for cluster in clusters}
    for empty_cluster_id in sorted(set(range(len(SEED_CHANNELS))) - set(centroids)):
        distance_sql = f"{_nearest_centroid_sql(centroids)}.distance"
        farthest_sql = (
            f"max(struct({distance_sql}, array({', '.join(CHANNELS)}) AS point)).point"
        )
        centroids[empty_cluster_id] = points.selectExpr(farthest_sql).first()[0]
    return centroids


def _squared_distance_sql(centroid: Sequence[float]) -> str:
    deltas = (
        f"({name} - {coord!r}D)" for name, coord in zip(CHANNELS, centroid, strict=True)
    )
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def _nearest_centroid_sql(centroids: Centroids) -> str:
    candidates = (
        f"struct({_squared_distance_sql(centroid)} AS distance, {cluster_id} AS cluster_id)"
        for cluster_id, centroid in centroids.items()
    )
    return f"array_min(array({', '.join(candidates)}))"
