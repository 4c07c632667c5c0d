"""Reconciliation of daily balances against the previous balance and intervening transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions.money import TOTAL_TYPE, signed_amount
from ledgerloom.functions.parsing import parse_money
from ledgerloom.operators.ranking import top_n
from ledgerloom.plans.ledger import Ledger


def get_new_transactions(extract_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return the delivery, account and signed amount of each transaction not already received."""
    movements = daily_df.withColumn("amount", parse_money("amount")).select(
        "transaction_id",
        "delivery_no",
        "seq_no",
        "account_id",
        signed_amount().alias("moved"),
    )
    existing_ids = extract_df.select("transaction_id").dropna()
    null_id_key = "if(transaction_id IS NULL, struct(delivery_no, seq_no), NULL)"
    combined = movements.unionByName(existing_ids, allowMissingColumns=True)
    deduped = top_n(
        combined, ["transaction_id", null_id_key], "delivery_no NULLS FIRST, seq_no", 1
    )
    return deduped.filter("delivery_no IS NOT NULL").select(
        "delivery_no", "account_id", "moved"
    )


def find_balance_breaks(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """Find account balances, per delivery, that don't equal the previous balance plus movements.

    ``accounts`` holds raw rows with a ``delivery_no``, null for the initial extract. Both inputs
    are first aggregated to one row per account and delivery, so busy accounts don't skew windows.
    """
    balances = accounts.select(
        "delivery_no",
        "account_id",
        "seq_no",
        parse_money("current_balance").alias("balance"),
    )
    window_sql = "OVER (PARTITION BY account_id ORDER BY delivery_no NULLS FIRST)"
    return (
        balances.unionByName(movements, allowMissingColumns=True)
        .filter("account_id IS NOT NULL")
        .groupBy("account_id", "delivery_no")
        .agg(
            expr("count(seq_no) > 0 AS listed"),
            expr("min_by(balance, seq_no) AS balance"),
            expr("count(moved) AS moves"),
            expr("coalesce(sum(moved), 0) AS moved"),
        )
        .withColumns(
            {name: expr(f"sum({name}) {window_sql}") for name in ("moves", "moved")}
        )
        .filter("listed")
        .selectExpr(
            "delivery_no",
            "account_id",
            f"lag(balance, 1, 0) {window_sql} AS previous_balance",
            f"moves - lag(moves, 1, 0) {window_sql} AS movement_count",
            f"CAST(moved - lag(moved, 1, 0) {window_sql} AS {TOTAL_TYPE}) AS movement_amount",
            "balance AS reported_balance",
        )
        .withColumn(
            "difference",
            expr(
                f"CAST(reported_balance - previous_balance - movement_amount AS {TOTAL_TYPE})"
            ),
        )
        .filter("delivery_no IS NOT NULL AND NOT difference <=> 0")
        .withColumn("status", expr("if(difference IS NULL, 'UNCHECKED', 'BREAK')"))
    )


def daily_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported balances that don't reconcile with the transactions since the last extract."""
    feed = Ledger(spark, data_dir).feed
    accounts = feed("daily_accounts").unionByName(
        feed("raw_accounts"), allowMissingColumns=True
    )
    movements = get_new_transactions(
        feed("raw_transactions"), feed("daily_transactions")
    )
    return find_balance_breaks(accounts, movements)
