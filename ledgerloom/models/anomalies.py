"""Rank live events by how anomalous they are relative to their account's history.

The model uses four features: amount magnitude, time of day, channel and city. The probability of a
feature value is its relative frequency in the account's facts, smoothed with a population prior so
that accounts with little history rely mostly on the prior. The score is total surprisal in bits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import scan_groups, sum_before
from ledgerloom.plans.ledger import open_ledger
from ledgerloom.storage.scratch import materialize_with_metrics

# SQL for each feature. Null counts as a distinct value, since it is normal only for some accounts.
_FEATURES = {
    "amount": "sign(amount), floor(log2(1 + abs(amount)))",
    "hour": "pmod(unix_seconds(transaction_timestamp), 86400) DIV (3 * 3600)",
    "channel": "channel",
    "place": "city",
}

# Weight of the population prior, as a pseudo-count of the account's own facts.
_POPULATION_WEIGHT = 5


def build_account_profiles(facts: DataFrame) -> DataFrame:
    """Count the occurrences of each feature value per account."""
    return (
        _explode_features(facts, "account_id")
        .groupBy("account_id", "trait", "value")
        .count()
    )


def score_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each event's ``anomaly_score`` and top contributing feature (``main_reason``)."""
    once_per_fact = "trait = 0"
    profiles, metrics = materialize_with_metrics(
        profiles, facts=f"sum(if({once_per_fact}, count, 0))"
    )
    by_account = profiles.filter(once_per_fact).groupBy("account_id")
    history_counts = by_account.agg(expr("sum(count) AS history_count"))
    population = profiles.groupBy("trait", "value").agg(
        expr("sum(count) AS population_count")
    )

    enriched = lookup_join(events, history_counts, ["account_id"], "left").fillna(
        0, "history_count"
    )
    columns = ("seq_no", "transaction_id", "account_id", "amount", "history_count")
    features = lookup_join(
        _explode_features(enriched, *columns),
        profiles,
        ["account_id", "trait", "value"],
        "left",
    )
    features = lookup_join(features, population, ["trait", "value"], "left")
    prior = f"(coalesce(population_count, 0) + 1) / {(metrics['facts'] or 0) + 1}"
    smoothed_count = f"coalesce(count, 0) + {_POPULATION_WEIGHT} * {prior}"
    surprisal = expr(
        f"log2((history_count + {_POPULATION_WEIGHT}) / ({smoothed_count}))"
    )
    return (
        features.withColumn("bits", surprisal)
        .groupBy(*columns)
        .agg(
            expr("round(sum(bits), 6) AS anomaly_score"),
            expr(
                f"array{tuple(_FEATURES)}[max(struct(bits, trait)).trait] AS main_reason"
            ),
        )
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live events against account history; ``anomaly_rank`` 1 is the most anomalous."""
    ledger = open_ledger(spark, data_dir)
    scored = score_events(ledger.events, build_account_profiles(ledger.facts))
    with_sort_key = scored.withColumn("ordinariness", -col("anomaly_score"))
    ranked = scan_groups(
        with_sort_key, [], ["ordinariness", "seq_no"], stranger=sum_before("1")
    )
    return ranked.selectExpr("stranger + 1 AS anomaly_rank", *scored.columns)


def _explode_features(transactions: DataFrame, *columns: str) -> DataFrame:
    hashes = ", ".join(f"xxhash64({feature_sql})" for feature_sql in _FEATURES.values())
    return transactions.selectExpr(
        *columns, f"posexplode(array({hashes})) AS (trait, value)"
    )
