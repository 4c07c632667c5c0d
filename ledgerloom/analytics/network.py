"""Graph analytics for customers who share devices.

Customers and devices form a bipartite graph. Linking customers directly would produce a quadratic
number of edges for heavily shared devices such as kiosks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.operators.graph import connected_components, nearest_sources
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.ledger import open_ledger
from ledgerloom.storage.scratch import materialize

_ITERATIONS_PER_WRITE = 3


def get_customer_device_pairs(facts: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``customer_id`` and ``device_id``."""
    return facts.filter("device_id != ''").select("customer_id", "device_id").distinct()


def find_customer_components(
    customer_devices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Label each customer with their connected component's lowest ID, size and device count."""
    customer_devices = materialize(customer_devices)
    # Linking a device's users to its lowest-ID user connects them all and counts the device once.
    anchors = customer_devices.groupBy("device_id").agg(
        expr("min(customer_id) AS anchor")
    )
    edges = lookup_join(customer_devices, anchors, ["device_id"]).selectExpr(
        "customer_id AS a", "anchor AS b"
    )
    components = connected_components(edges).toDF("customer_id", "component")
    device_counts = anchors.groupBy(expr("anchor AS customer_id")).count()
    members = materialize(
        customers.join(components, "customer_id", "left")
        .join(device_counts, "customer_id", "left")
        .selectExpr(
            "customer_id", "coalesce(component, customer_id) AS component", "count"
        )
    )
    component_stats = members.groupBy("component").agg(
        expr("min(customer_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("coalesce(sum(count), 0) AS group_devices"),
    )
    return lookup_join(members.drop("count"), component_stats, ["component"]).drop(
        "component"
    )


def compute_hop_distances(customer_devices: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the hop count and nearest source for each customer reachable from ``sources``."""
    customer_devices = materialize(customer_devices)
    # Prefix node IDs by type so customer and device IDs can't collide. Devices used only by the same
    # two customers collapse into one node, so a chain of such pairs is recognised as a simple path.
    pair_id_sql = "concat('p', string(length(min(customer_id))), ':', min(customer_id), max(customer_id))"
    shared_devices = (
        customer_devices.groupBy("device_id")
        .agg(expr("count(*) AS users"), expr(f"{pair_id_sql} AS pair"))
        .filter("users > 1")
        .selectExpr("device_id", "if(users = 2, pair, concat('d', device_id)) AS b")
    )
    shared_usage = lookup_join(customer_devices, shared_devices, ["device_id"])
    edges = materialize(
        shared_usage.selectExpr("concat('c', customer_id) AS a", "b").distinct()
    )
    shortest_paths = nearest_sources(
        edges, sources.selectExpr("concat('c', customer_id) AS node")
    )
    return shortest_paths.filter("startswith(node, 'c')").selectExpr(
        "substr(node, 2) AS customer_id",
        "int(distance DIV 2) AS hops",
        "substr(source, 2) AS nearest_source",
    )


def propagate_risk(
    customer_devices: DataFrame, customers: DataFrame, iterations: int
) -> DataFrame:
    """Iteratively average each scored customer's original score with their devices' mean risk.

    A device's risk is the mean current risk of its scored users. Customers who share no device keep
    their original score, so they are excluded from the iterations.
    """
    scored_customers = customers.filter("risk_score BETWEEN 1 AND 10").select(
        "customer_id", "risk_score"
    )
    edges = materialize(
        _with_user_counts(
            lookup_join(customer_devices, scored_customers, ["customer_id"])
        )
    )
    customer_stats = edges.groupBy("customer_id").agg(
        expr("count(*) AS device_count"), expr("max(users) > 1 AS shares")
    )
    sharing_customers = customer_stats.filter("shares").select("customer_id")
    active_edges = materialize(
        lookup_join(edges, sharing_customers, ["customer_id"]).drop("users")
    )

    customer_risk = scored_customers.selectExpr(
        "customer_id", "double(risk_score) AS value"
    )
    for iteration in range(1, iterations + 1):
        edge_risk = lookup_join(active_edges, customer_risk, ["customer_id"])
        device_risk = edge_risk.groupBy("device_id").agg(expr("avg(value) AS value"))
        customer_risk = (
            lookup_join(active_edges, device_risk, ["device_id"])
            .groupBy("customer_id")
            .agg(expr("(max(risk_score) + avg(value)) / 2 AS value"))
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            customer_risk = materialize(customer_risk)
    return (
        scored_customers.join(customer_stats, "customer_id", "left")
        .join(customer_risk, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "risk_score",
            "coalesce(device_count, 0) AS device_count",
            "coalesce(value, risk_score) AS network_risk",
        )
    )


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared devices, such as households or possible fraud rings."""
    ledger = open_ledger(spark, data_dir)
    return find_customer_components(
        get_customer_device_pairs(ledger.facts), ledger.customers
    )


def hops_to_failed_kyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops from each customer to the nearest customer who failed KYC."""
    ledger = open_ledger(spark, data_dir)
    return compute_hop_distances(
        get_customer_device_pairs(ledger.facts),
        ledger.customers.filter("kyc_status = 'FAILED'"),
    )


def device_risk_spread(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Propagate risk across shared devices, so high-risk neighbours raise a customer's score."""
    ledger = open_ledger(spark, data_dir)
    return propagate_risk(
        get_customer_device_pairs(ledger.facts), ledger.customers, iterations
    )


def _with_user_counts(customer_devices: DataFrame) -> DataFrame:
    customer_devices = materialize(customer_devices)
    user_counts = customer_devices.groupBy("device_id").agg(expr("count(*) AS users"))
    return lookup_join(customer_devices, user_counts, ["device_id"])
