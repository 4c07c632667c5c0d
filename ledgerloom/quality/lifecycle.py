"""Date consistency checks between the account extract and transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions.money import total
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.ledger import EXTRACT_DATE, open_ledger


def find_date_conflicts(
    transactions: DataFrame, accounts: DataFrame, cut_on: date
) -> DataFrame:
    """Summarise, per account, transactions outside its active period or on or after ``cut_on``."""
    daily_totals = transactions.groupBy("account_id", "transaction_date").agg(
        expr("count(*) AS transactions"), expr("sum(amount) AS amount")
    )
    conflict_sql = f"""CASE
        WHEN transaction_date >= DATE '{cut_on}' THEN 'AFTER_EXTRACT'
        WHEN transaction_date < open_date THEN 'BEFORE_OPENING'
        WHEN transaction_date > last_activity_date THEN 'AFTER_LAST_ACTIVITY'
    END"""
    return (
        lookup_join(daily_totals, accounts, ["account_id"])
        .withColumn("problem", expr(conflict_sql))
        .filter("problem IS NOT NULL")
        .groupBy("account_id", "problem")
        .agg(
            expr("sum(transactions) AS transaction_count"),
            total("amount").alias("total_amount"),
            expr("min(transaction_date) AS first_date"),
            expr("max(transaction_date) AS last_date"),
        )
    )


def account_date_conflicts(
    spark: SparkSession, data_dir: str, cut_on: date = EXTRACT_DATE
) -> DataFrame:
    """Find valid dates that are inconsistent across tables, which row-level rules can't detect."""
    ledger = open_ledger(spark, data_dir)
    return find_date_conflicts(ledger.transactions, ledger.accounts, cut_on)
