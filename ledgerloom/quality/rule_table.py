"""Evaluation of rule sets stored in a table, before one is promoted to production."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    when,
)

from ledgerloom.functions.money import total
from ledgerloom.plans.ledger import Ledger
from ledgerloom.quality.rules import (
    CLEAN,
    Rule,
    normalize_allowed_values,
    first_match,
    resolve_references,
)
from ledgerloom.storage.scratch import materialize

log = logging.getLogger(__name__)

# Each rule compiles to an expression, so rules are batched to limit the query plan size.
RULES_PER_PASS = 500


class StoredRule(NamedTuple):
    """A valid rule loaded from the rule table."""

    rule_id: int
    rule_set: str
    rule: Rule


def load_valid_rules(table: DataFrame) -> list[StoredRule]:
    """Return the valid rules ordered by ``rule_id``, logging why any others were skipped."""
    valid_rules = []
    for row in sorted(table.toLocalIterator(), key=lambda row: row.rule_id):
        rule = Rule(
            row.rule_kind,
            row.field_name,
            row.dq_flag,
            normalize_allowed_values(row.allowed),
        )
        if error := rule.problem():
            log.warning(
                "rule %d of set %s is unusable: %s", row.rule_id, row.rule_set, error
            )
        else:
            valid_rules.append(StoredRule(row.rule_id, row.rule_set, rule))
    return valid_rules


def count_violations(
    table: DataFrame, transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count each rule's violations, and how often it is the first rule violated in its set.

    Transactions are pre-aggregated by their combination of violated rules, a low-cardinality key.
    """
    rules = load_valid_rules(table)

    def append_violations(df: DataFrame, batch: list[StoredRule]) -> DataFrame:
        violated_ids = array(
            *(when(entry.rule.broken(), entry.rule_id) for entry in batch)
        )
        return df.withColumn("broken", concat("broken", array_compact(violated_ids)))

    base_df = transactions.withColumn("broken", array().cast("array<bigint>"))
    combinations = (
        _apply_rules_in_passes(base_df, accounts, rules, append_violations)
        .groupBy("broken")
        .count()
    )
    rule_lookup = table.select("rule_id", "rule_set")
    hit_counts = (
        combinations.withColumn("rule_id", explode("broken"))
        .join(rule_lookup, "rule_id")
        .withColumn("first", expr("min(rule_id) OVER (PARTITION BY broken, rule_set)"))
        .groupBy("rule_id")
        .agg(
            expr("sum(count) AS hits"),
            expr("sum(if(rule_id = first, count, 0)) AS firsts"),
        )
    )
    return (
        rule_lookup.withColumn(
            "usable", col("rule_id").isin([entry.rule_id for entry in rules])
        )
        .join(hit_counts, "rule_id", "left")
        .selectExpr(
            "rule_id",
            "rule_set",
            "usable",
            "if(usable, coalesce(hits, 0), NULL) AS violations",
            "if(usable, coalesce(firsts, 0), NULL) AS first_hits",
        )
    )


def compare_rule_sets(
    table: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    current: str,
    proposed: str,
) -> DataFrame:
    """Return the transaction count and total amount for each pair of current and proposed flags."""
    rules = [
        entry
        for entry in load_valid_rules(table)
        if entry.rule_set in (current, proposed)
    ]
    columns = {"current_flag": current, "proposed_flag": proposed}

    def apply_flags(df: DataFrame, batch: list[StoredRule]) -> DataFrame:
        for column, rule_set in columns.items():
            rules_in_set = (entry.rule for entry in batch if entry.rule_set == rule_set)
            first_flag = first_match(
                (rule.broken(), rule.flag) for rule in rules_in_set
            )
            df = df.withColumn(column, coalesce(column, first_flag))
        return df

    base_df = transactions.withColumns(dict.fromkeys(columns, expr("string(NULL)")))
    flagged_df = _apply_rules_in_passes(base_df, accounts, rules, apply_flags).fillna(
        CLEAN, list(columns)
    )
    return flagged_df.groupBy(*columns).agg(
        expr("count(*) AS transaction_count"), total("amount").alias("total_amount")
    )


def dq_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per stored rule to identify untriggered, shadowed and invalid rules."""
    ledger = Ledger(spark, data_dir)
    return count_violations(
        ledger.feed("dq_rules"), ledger.transactions, ledger.accounts
    )


def dq_rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    current: str = "current",
    proposed: str = "proposed",
) -> DataFrame:
    """Preview how transaction flags would change under the proposed rule set."""
    ledger = Ledger(spark, data_dir)
    rules_df = ledger.feed("dq_rules")
    return compare_rule_sets(
        rules_df, ledger.transactions, ledger.accounts, current, proposed
    )


def _apply_rules_in_passes(
    transactions: DataFrame,
    accounts: DataFrame,
    rules: list[StoredRule],
    apply_batch: Callable[[DataFrame, list[StoredRule]], DataFrame],
) -> DataFrame:
    df = resolve_references(transactions, [entry.rule for entry in rules], accounts)
    for start in range(0, len(rules), RULES_PER_PASS):
        df = apply_batch(
            materialize(df) if start else df, rules[start : start + RULES_PER_PASS]
        )
    return df
