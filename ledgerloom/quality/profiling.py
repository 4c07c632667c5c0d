"""Profiling of raw source values, to help write quality rules and fix feeds."""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    translate,
    trim,
    when,
)

from ledgerloom.errors import ConfigError
from ledgerloom.functions.parsing import parse_date
from ledgerloom.plans.ledger import Ledger
from ledgerloom.quality.rules import Rule
from ledgerloom.schemas import text_paths
from ledgerloom.sources.feeds import BATCH_FEED_IDS, read_feed


def profile_text(df: DataFrame) -> DataFrame:
    """Return exact counts, the maximum length and the most frequent value of each string field.

    All statistics are derived from one value frequency table, so the input is scanned once.
    """
    paths = list(text_paths(df.schema))
    values = df.selectExpr(f"posexplode(array({', '.join(paths)})) AS (field, value)")
    frequencies = values.groupBy("field", "value").count()
    # Zero-count placeholder rows keep every field in the profile when the input is empty.
    zero_rows = df.sparkSession.range(0, len(paths), 1, 1).selectExpr(
        "int(id) AS field", "string(NULL) AS value", "0L AS count"
    )
    mode_sql = "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    return (
        frequencies.unionByName(zero_rows)
        .groupBy("field")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr(f"({mode_sql}).value AS top_value"),
            expr("max(if(value IS NULL, 0, count)) AS top_count"),
        )
        .withColumn("field", get(lit(paths), "field"))
        .withColumnRenamed("field", "field_name")
    )


def find_invalid_dates(
    df: DataFrame, id_column: str, fields: Sequence[str]
) -> DataFrame:
    """Return each record's non-null values in ``fields`` that are not valid dates."""
    stack_args = ", ".join(f"'{name}', {name}" for name in fields)
    iso_format_sql = r"raw_value RLIKE r'^\d{4}-\d\d-\d\d\z'"
    return (
        df.selectExpr(
            "seq_no",
            id_column,
            f"stack({len(fields)}, {stack_args}) AS (field_name, raw_value)",
        )
        .filter(isnotnull("raw_value") & isnull(parse_date("raw_value")))
        .selectExpr("seq_no", "field_name", f"{id_column} AS record_id", "raw_value")
        .distinct()
        .withColumn(
            "problem", expr(f"if({iso_format_sql}, 'IMPOSSIBLE_DATE', 'DATE_FORMAT')")
        )
    )


def find_domain_violations(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Summarise domain violations, suggesting a fix where trimming and uppercasing is enough."""
    domain_rules = {
        rule.field: rule for rule in reversed(rules) if rule.kind == "domain"
    }
    if not domain_rules:
        raise ConfigError("the rule file has no domain rules")
    violations = []
    for field, rule in domain_rules.items():
        normalized = translate(
            trim(rule.source_column), ascii_lowercase, ascii_uppercase
        )
        violation = struct(
            expr(f"'{field}' AS field_name"),
            expr(f"{rule.source_column} AS raw_value"),
            when(normalized.isin(*rule.allowed), normalized).alias("repaired_value"),
        )
        violations.append(when(rule.broken(), violation))
    return (
        transactions.select(
            explode(array(*violations)).alias("finding"), "transaction_date"
        )
        .filter("finding IS NOT NULL")
        .groupBy("finding.field_name", "finding.raw_value", "finding.repaired_value")
        .agg(
            expr("count(*) AS transaction_count"),
            expr("min(transaction_date) AS first_date"),
            expr("max(transaction_date) AS last_date"),
        )
        .selectExpr("* EXCEPT (repaired_value)", "repaired_value")
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string field of the three raw batch feeds, including duplicate rows."""
    feeds = {name: read_feed(spark, data_dir, name) for name in BATCH_FEED_IDS}
    return _union_by_source({name: profile_text(df) for name, df in feeds.items()})


def date_format_violations(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """List malformed or nonexistent dates in the date fields declared by the rule file."""
    ledger = Ledger(spark, data_dir, rules_path)
    violations_by_feed = {}
    for feed, id_column in BATCH_FEED_IDS.items():
        df = ledger.feed(feed)
        if fields := [name for name in ledger.rules.date_fields if name in df.columns]:
            violations_by_feed[feed] = find_invalid_dates(df, id_column, fields)
    if not violations_by_feed:
        raise ConfigError("the rule file declares no date field that a feed has")
    return _union_by_source(violations_by_feed)


def domain_variants(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """List the types, channels and currencies outside the allowed lists, and when they occurred."""
    ledger = Ledger(spark, data_dir, rules_path)
    return find_domain_violations(ledger.transactions, ledger.rules.rules)


def _union_by_source(results: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.selectExpr(f"'{feed}' AS source_table", "*") for feed, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
