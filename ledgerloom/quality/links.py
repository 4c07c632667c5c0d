"""Referential integrity checks between the account and customer dimensions, in both directions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions.money import total
from ledgerloom.plans import star
from ledgerloom.plans.ledger import open_ledger


def find_referential_gaps(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return orphan accounts with their transaction totals, and customers with no accounts."""
    account_totals = transactions.groupBy("account_id").agg(
        expr("count(*) AS lost_transactions"), total("amount").alias("lost_amount")
    )
    orphan_accounts = (
        star.build_account_lookup(accounts, customers)
        .filter("customer_known IS NULL")
        .join(account_totals, "account_id", "left")
        .selectExpr(
            "if(customer_ref IS NULL, 'NO_CUSTOMER_REF', 'UNKNOWN_CUSTOMER') AS problem",
            "account_id",
            "customer_ref AS customer_id",
            "lost_transactions",
            "lost_amount",
        )
    )
    account_holders = accounts.select("customer_id").distinct()
    unmatched_customers = customers.join(
        account_holders, "customer_id", "left_anti"
    ).selectExpr("'NO_ACCOUNTS' AS problem", "customer_id")
    return orphan_accounts.unionByName(
        unmatched_customers, allowMissingColumns=True
    ).fillna(0)


def dimension_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched accounts and customers, with the totals excluded from the fact table."""
    ledger = open_ledger(spark, data_dir)
    return find_referential_gaps(ledger.transactions, ledger.accounts, ledger.customers)
