"""Account portfolio reports: holdings, activity and credit exposure."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerloom.functions.calendar import months_since, months_spanned
from ledgerloom.functions.money import total
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.ledger import (
    EXTRACT_DATE,
    EXTRACT_END,
    EXTRACT_START,
    open_ledger,
)


def aggregate_holdings(accounts: DataFrame) -> DataFrame:
    """Compute each customer's account count, active account count and total balance."""
    return accounts.groupBy("customer_id").agg(
        expr("count(*) AS account_count"),
        expr("count_if(account_status = 'ACTIVE') AS active_accounts"),
        total("current_balance").alias("total_balance"),
    )


def summarize_by_province_and_age(
    accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate customers, accounts, balances and mean risk score by province and age band."""
    return (
        customers.join(aggregate_holdings(accounts), "customer_id", "left")
        .groupBy("province", "age_band")
        .agg(
            expr("count(*) AS customer_count"),
            expr("coalesce(sum(account_count), 0) AS account_count"),
            expr("coalesce(sum(active_accounts), 0) AS active_accounts"),
            total("total_balance").alias("total_balance"),
            expr("avg(risk_score) AS mean_risk_score"),
        )
    )


def summarize_exposure_by_risk(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate credit limits and drawn amounts by the owner's risk score and KYC status."""
    credit_accounts = (
        accounts.filter("account_type = 'CREDIT'")
        .dropna(subset=["credit_limit", "current_balance"])
        .selectExpr(
            "customer_id", "credit_limit", "greatest(-current_balance, 0) AS drawn"
        )
    )
    owners = customers.select("customer_id", "risk_score", "kyc_status")
    return (
        lookup_join(credit_accounts, owners, ["customer_id"], "left")
        .groupBy("risk_score", "kyc_status")
        .agg(
            expr("count(*) AS account_count"),
            total("credit_limit").alias("total_limit"),
            total("drawn").alias("total_drawn"),
            expr("count_if(drawn > credit_limit) AS over_limit_accounts"),
        )
        .withColumn(
            "utilisation", expr("try_divide(double(total_drawn), double(total_limit))")
        )
    )


def find_dormant_accounts(
    transactions: DataFrame, accounts: DataFrame, as_of: date, quiet_days: int
) -> DataFrame:
    """Find active accounts with no debit or credit in the ``quiet_days`` days before ``as_of``.

    Accounts opened since the start of that window are excluded.
    """
    cutoff_sql = f"DATE '{as_of - timedelta(quiet_days)}'"
    last_movements = (
        transactions.filter("transaction_type IN ('DEBIT', 'CREDIT')")
        .filter(f"transaction_date < DATE '{as_of}'")
        .groupBy("account_id")
        .agg(expr("max(transaction_date) AS last_movement_date"))
    )
    return (
        accounts.filter(
            f"account_status = 'ACTIVE' AND (open_date IS NULL OR open_date < {cutoff_sql})"
        )
        .join(last_movements, "account_id", "left")
        .filter(f"last_movement_date IS NULL OR last_movement_date < {cutoff_sql}")
        .selectExpr(
            "account_id",
            "customer_id",
            "last_movement_date",
            f"datediff(DATE '{as_of}', last_movement_date) AS idle_days",
            "last_activity_date",
            "current_balance",
        )
    )


def compute_cohort_activity(
    transactions: DataFrame, accounts: DataFrame, first: date, last: date
) -> DataFrame:
    """Compute the monthly share of active accounts for each opening-month cohort in a period."""
    last_month_index = months_spanned(first, last) - 1
    account_months = (
        accounts.select("account_id", months_since(first, "open_date").alias("cohort"))
        .filter(f"cohort BETWEEN 0 AND {last_month_index}")
        .withColumn("month", expr(f"explode(sequence(cohort, {last_month_index}))"))
    )
    active_months = (
        transactions.select(
            "account_id", months_since(first, "transaction_date").alias("month")
        )
        .filter(f"month BETWEEN 0 AND {last_month_index}")
        .distinct()
        .withColumn("used", lit(True))
    )
    return (
        account_months.join(active_months, ["account_id", "month"], "left")
        .groupBy(
            expr(f"add_months(DATE '{first.replace(day=1)}', cohort) AS cohort_month"),
            expr("month - cohort AS months_since"),
        )
        .agg(expr("count(*) AS cohort_size"), expr("count(used) AS active_accounts"))
        .withColumn("active_share", expr("active_accounts / cohort_size"))
    )


def accounts_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, accounts and balances by province and age band."""
    ledger = open_ledger(spark, data_dir)
    return summarize_by_province_and_age(ledger.accounts, ledger.customers)


def credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credit limits, drawn amounts and over-limit accounts by customer risk level."""
    ledger = open_ledger(spark, data_dir)
    return summarize_exposure_by_risk(ledger.accounts, ledger.customers)


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE, quiet_days: int = 90
) -> DataFrame:
    """List accounts that are marked active but have no recent debits or credits."""
    ledger = open_ledger(spark, data_dir)
    return find_dormant_accounts(
        ledger.transactions, ledger.accounts, as_of, quiet_days
    )


def account_cohort_activity(
    spark: SparkSession,
    data_dir: str,
    first: date = EXTRACT_START,
    last: date = EXTRACT_END,
) -> DataFrame:
    """Measure retention for each monthly cohort of new accounts."""
    ledger = open_ledger(spark, data_dir)
    return compute_cohort_activity(ledger.transactions, ledger.accounts, first, last)
