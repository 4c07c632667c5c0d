"""Error and fraud signals, detected by comparing transactions within an account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions.geo import distance_km, parse_position
from ledgerloom.functions.money import total
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import last_before, scan_groups
from ledgerloom.operators.quantiles import value_distribution, percentile
from ledgerloom.operators.sliding import trailing_sums
from ledgerloom.plans.ledger import open_ledger
from ledgerloom.storage.scratch import materialize

_ID_COLUMNS = ("seq_no", "transaction_id", "account_id")
_TIME_ORDER_COLUMNS = ("transaction_timestamp", "seq_no")
_GAP_SECONDS_SQL = (
    "unix_seconds(transaction_timestamp) - unix_seconds(previous.transaction_timestamp)"
)


def find_duplicate_charges(transactions: DataFrame, within_seconds: int) -> DataFrame:
    """Find debits that closely follow one with the same account, amount, channel and category."""
    match_keys = ("account_id", "amount", "channel", "merchant_category")
    debits = _filter_debits(transactions, "amount", "transaction_timestamp").select(
        "transaction_id", "retry_flag", *match_keys, *_TIME_ORDER_COLUMNS
    )
    previous = last_before("struct(seq_no, transaction_timestamp)")
    return (
        scan_groups(debits, match_keys, _TIME_ORDER_COLUMNS, previous=previous)
        .selectExpr(
            *_ID_COLUMNS,
            "amount",
            "transaction_timestamp",
            "retry_flag",
            "previous.seq_no AS previous_seq_no",
            f"{_GAP_SECONDS_SQL} AS gap_seconds",
        )
        .filter(f"gap_seconds <= {within_seconds}")
    )


def find_bursts(
    transactions: DataFrame, within_seconds: int, min_debits: int
) -> DataFrame:
    """Find debits whose account has at least ``min_debits`` debits in the trailing time window."""
    debits = materialize(
        _filter_debits(transactions, "transaction_timestamp").selectExpr(
            *_ID_COLUMNS, "amount", "unix_seconds(transaction_timestamp) AS second"
        )
    )
    per_second_totals = debits.groupBy("account_id", "second").agg(
        expr("count(*) AS recent_count"), total("amount").alias("recent_amount")
    )
    rolling_totals = trailing_sums(
        per_second_totals, ["account_id"], "second", within_seconds
    )
    bursts = rolling_totals.filter(f"recent_count >= {min_debits}")
    return lookup_join(debits, bursts, ["account_id", "second"]).selectExpr(
        *_ID_COLUMNS,
        "timestamp_seconds(second) AS transaction_timestamp",
        "recent_count",
        "recent_amount",
    )


def find_impossible_travel(
    transactions: DataFrame, beyond_km: float, within_seconds: int
) -> DataFrame:
    """Find card transactions made far from, and shortly after, the account's previous one."""
    card_transactions = (
        transactions.filter("channel IN ('POS', 'ATM')")
        .select(
            *_ID_COLUMNS,
            "transaction_timestamp",
            parse_position("coordinates").alias("position"),
        )
        .filter("account_id IS NOT NULL AND transaction_timestamp IS NOT NULL")
        .filter("position IS NOT NULL")
    )
    previous = last_before("struct(seq_no, transaction_timestamp, position)")
    return (
        scan_groups(
            card_transactions, ["account_id"], _TIME_ORDER_COLUMNS, previous=previous
        )
        .withColumn("distance_km", distance_km("previous.position", "position"))
        .selectExpr(
            *_ID_COLUMNS,
            "previous.seq_no AS previous_seq_no",
            f"{_GAP_SECONDS_SQL} AS gap_seconds",
            "distance_km",
        )
        .filter(f"gap_seconds <= {within_seconds} AND distance_km > {beyond_km}")
    )


def find_outliers(transactions: DataFrame, min_debits: int, spreads: int) -> DataFrame:
    """Find debits more than ``spreads`` interquartile ranges above the account's upper quartile."""
    debits = materialize(
        _filter_debits(transactions, "amount").select(*_ID_COLUMNS, "amount")
    )
    quartiles = (
        value_distribution(debits, ["account_id"], "amount")
        .filter(f"group_values >= {min_debits}")
        .groupBy("account_id")
        .agg(
            expr("max(group_values) AS debit_count"),
            percentile("amount", 25).alias("lower_quartile"),
            percentile("amount", 75).alias("upper_quartile"),
        )
    )
    return (
        lookup_join(debits, quartiles, ["account_id"])
        .filter(
            f"amount > upper_quartile + {spreads} * (upper_quartile - lower_quartile)"
        )
        .select(*debits.columns, "debit_count", "lower_quartile", "upper_quartile")
    )


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find purchases charged twice under different IDs, which deduplication by ID misses."""
    return find_duplicate_charges(
        open_ledger(spark, data_dir).transactions, within_seconds
    )


def debit_velocity(
    spark: SparkSession, data_dir: str, within_seconds: int = 600, min_debits: int = 5
) -> DataFrame:
    """Find bursts of debits, which may indicate a stolen card."""
    return find_bursts(
        open_ledger(spark, data_dir).transactions, within_seconds, min_debits
    )


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    beyond_km: float = 500,
    within_seconds: int = 3600,
) -> DataFrame:
    """Find consecutive card transactions whose locations are too far apart for the elapsed time."""
    transactions = open_ledger(spark, data_dir).transactions
    return find_impossible_travel(transactions, beyond_km, within_seconds)


def amount_outliers(
    spark: SparkSession, data_dir: str, min_debits: int = 20, spreads: int = 3
) -> DataFrame:
    """Find unusually large debits using each account's exact quartiles."""
    return find_outliers(open_ledger(spark, data_dir).transactions, min_debits, spreads)


def _filter_debits(transactions: DataFrame, *required_columns: str) -> DataFrame:
    debits = transactions.filter("transaction_type = 'DEBIT'")
    return debits.dropna(subset=["account_id", *required_columns])
