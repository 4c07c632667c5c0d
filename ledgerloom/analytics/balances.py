"""Historical balances, reconstructed from the current balance in the account extract.

The extract's balance includes every transaction in the batch feed, so any earlier balance equals
that balance minus the net amount of later transactions. A missing or invalid balance counts as 0.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerloom.functions.calendar import months_since, months_spanned
from ledgerloom.functions.money import TOTAL_TYPE, signed_amount, total, total_of_type
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import scan_groups, sum_before, sum_of_group
from ledgerloom.plans.ledger import EXTRACT_END, EXTRACT_START, open_ledger


def compute_running_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the running balance after each timestamped transaction of a known account."""
    timestamped = transactions.filter("transaction_timestamp IS NOT NULL").select(
        "account_id",
        "seq_no",
        "transaction_id",
        "transaction_timestamp",
        signed_amount().alias("signed_amount"),
    )
    statement_lines = scan_groups(
        lookup_join(timestamped, _final_balances(accounts), ["account_id"]),
        ["account_id"],
        ["transaction_timestamp", "seq_no"],
        lines_before=sum_before("1"),
        moved_before=sum_before("signed_amount"),
        moved_in_all=sum_of_group("signed_amount"),
    )
    subsequent_net_sql = "moved_in_all - moved_before - signed_amount"
    return statement_lines.selectExpr(
        "account_id",
        "lines_before + 1 AS line_no",
        "transaction_id",
        "transaction_timestamp",
        "signed_amount",
        f"CAST(final_balance - ({subsequent_net_sql}) AS {TOTAL_TYPE}) AS balance_after",
    )


def build_monthly_statements(
    transactions: DataFrame, accounts: DataFrame, first: date, last: date
) -> DataFrame:
    """Build one statement per account and month, for the months from ``first`` through ``last``.

    Transactions after the period are aggregated into one extra month, which is used to derive the
    closing balances and then dropped. This keeps each account's window partition a fixed size.
    """
    num_months = months_spanned(first, last)
    monthly_activity = (
        transactions.withColumn("month", months_since(first, "transaction_date"))
        .filter("month >= 0")
        .groupBy("account_id", expr(f"least(month, {num_months}) AS month"))
        .agg(
            expr("count(*) AS transaction_count"),
            total_of_type("CREDIT").alias("credits"),
            total_of_type("DEBIT").alias("debits"),
            total_of_type("FEE").alias("fees"),
        )
    )
    subsequent_net_sql = """coalesce(sum(credits - debits) OVER (
        PARTITION BY account_id ORDER BY month DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)"""
    return (
        _final_balances(accounts)
        .withColumn("month", expr(f"explode(sequence(0, {num_months}))"))
        .join(monthly_activity, ["account_id", "month"], "left")
        .fillna(0)
        .withColumn("closing_balance", expr(f"final_balance - {subsequent_net_sql}"))
        .filter(f"month < {num_months}")
        .selectExpr(
            "account_id",
            f"add_months(DATE '{first.replace(day=1)}', month) AS month_start",
            "transaction_count",
            "closing_balance - credits + debits AS opening_balance",
            "credits",
            "debits",
            "fees",
            "closing_balance",
        )
    )


def summarize_daily_balances(
    transactions: DataFrame, accounts: DataFrame, first: date, last: date
) -> DataFrame:
    """Compute each account's average and minimum end-of-day balance and days overdrawn in a period.

    Balances only change on days with transactions, so the period is split into intervals between
    those days, weighted by length. This avoids exploding it into one row per day.
    """
    num_days = (last - first).days + 1
    balance_changes = transactions.filter(f"transaction_date > DATE '{first}'").select(
        "account_id",
        expr(f"least(datediff(transaction_date, DATE '{first}'), {num_days}) AS day"),
        signed_amount().alias("moved"),
    )
    daily_changes = balance_changes.groupBy("account_id", "day").agg(
        total("moved").alias("moved")
    )
    period_start_rows = _final_balances(accounts).withColumn("day", lit(0))
    desc_window_sql = "PARTITION BY account_id ORDER BY day DESC"
    intervals = daily_changes.unionByName(
        period_start_rows, allowMissingColumns=True
    ).selectExpr(
        "account_id",
        "day",
        f"lag(day, 1, {num_days}) OVER ({desc_window_sql}) - day AS length",
        f"""max(final_balance) OVER (
            {desc_window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        ) - coalesce(sum(moved) OVER (
            {desc_window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS balance""",
    )
    return (
        intervals.filter("balance IS NOT NULL AND length > 0")
        .groupBy("account_id")
        .agg(
            expr(
                f"CAST(sum(balance * length) / {num_days} AS {TOTAL_TYPE}) AS average_balance"
            ),
            expr("min(balance) AS lowest_balance"),
            expr(
                f"date_add(DATE '{first}', min(struct(balance, day)).day) AS lowest_date"
            ),
            expr("int(sum(if(balance < 0, length, 0))) AS days_overdrawn"),
        )
    )


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each account's statement lines: the balance after every transaction."""
    ledger = open_ledger(spark, data_dir)
    return compute_running_balances(ledger.transactions, ledger.accounts)


def monthly_statements(
    spark: SparkSession,
    data_dir: str,
    first: date = EXTRACT_START,
    last: date = EXTRACT_END,
) -> DataFrame:
    """Build monthly statements with opening and closing balances, including inactive months."""
    ledger = open_ledger(spark, data_dir)
    return build_monthly_statements(ledger.transactions, ledger.accounts, first, last)


def average_daily_balances(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 1, 1),
    last: date = EXTRACT_END,
) -> DataFrame:
    """Compute the end-of-day balance metrics used for quarterly interest and overdraft charges."""
    ledger = open_ledger(spark, data_dir)
    return summarize_daily_balances(ledger.transactions, ledger.accounts, first, last)


def _final_balances(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr(
        "account_id", "coalesce(current_balance, 0) AS final_balance"
    )
