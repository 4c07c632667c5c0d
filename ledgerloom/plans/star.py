"""Pure transformations for the star schema: dimensions, dimension lookups and facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerloom.functions.keys import surrogate_key
from ledgerloom.operators.dedup import first_copies
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.shaping import existing_columns
from ledgerloom.schemas import (
    DIM_ACCOUNT_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    EVOLVED_COLUMNS,
    SILVER_TRANSACTION_COLUMNS,
)
from ledgerloom.storage.table import REJECTED

_ORPHAN_REASON_SQL = """CASE
    WHEN account_id IS NULL THEN 'NO_ACCOUNT_ID'
    WHEN account_id_known IS NULL THEN 'UNKNOWN_ACCOUNT'
    WHEN customer_ref IS NULL THEN 'NO_CUSTOMER_REF'
    WHEN customer_known IS NULL THEN 'UNKNOWN_CUSTOMER'
END"""


def deduplicate_dimension(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the first occurrence of each remaining id."""
    return first_copies(rows.filter(f"{id_column} IS NOT NULL"), id_column)


def to_dim_accounts(accounts: DataFrame, *extra_columns: str) -> DataFrame:
    """Project typed accounts to the account dimension schema, followed by ``extra_columns``."""
    keyed_df = accounts.withColumn("account_sk", surrogate_key("account_id"))
    renamed_df = keyed_df.withColumnRenamed("customer_ref", "customer_id")
    return renamed_df.selectExpr(*DIM_ACCOUNT_COLUMNS, *extra_columns)


def to_dim_customers(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Project typed customers to the customer dimension schema, which excludes the birth date."""
    keyed_df = customers.withColumn("customer_sk", surrogate_key("customer_id"))
    return keyed_df.selectExpr(*DIM_CUSTOMER_COLUMNS, *extra_columns)


def build_account_lookup(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a lookup of each account's surrogate key and ``customer_ref``.

    ``customer_known`` and ``customer_sk`` are set only if the customer exists.

    Spark estimates a left join's size as the product of its inputs, and would then shuffle the
    transactions even for a tiny lookup. Semi and anti joins are estimated from the accounts alone.
    """
    account_keys = accounts.selectExpr(
        "account_id", "account_sk", "customer_id AS customer_ref"
    )
    customer_ids = customers.selectExpr("customer_id AS customer_ref")
    matched_df = lookup_join(
        account_keys, customer_ids, ["customer_ref"], "left_semi"
    ).withColumns(
        {"customer_known": lit(True), "customer_sk": surrogate_key("customer_ref")}
    )
    unmatched_df = lookup_join(
        account_keys, customer_ids, ["customer_ref"], "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def join_dimensions(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join transactions to the account and customer dimensions.

    Adds ``customer_ref``, the surrogate keys, and a ``reason`` naming the first failed lookup
    (null for valid facts). The dimensions are joined to each other first, so the transactions are
    joined only once.
    """
    return join_account_lookup(transactions, build_account_lookup(accounts, customers))


def join_account_lookup(
    transactions: DataFrame, account_lookup: DataFrame
) -> DataFrame:
    """Like :func:`join_dimensions`, but take a prebuilt :func:`build_account_lookup` result."""
    account_lookup = account_lookup.withColumn("account_id_known", lit(True))
    joined_df = lookup_join(transactions, account_lookup, ["account_id"], "left")
    return joined_df.withColumn("reason", expr(_ORPHAN_REASON_SQL)).drop(
        "customer_known"
    )


def fact_rows(linked: DataFrame) -> DataFrame:
    """Return transactions with a matching account and customer, in the fact table schema."""
    return _select_fact_columns(linked.filter("reason IS NULL"))


def select_orphans(linked: DataFrame) -> DataFrame:
    """Return orphan transactions with all silver columns, so they can be replayed later."""
    return linked.filter("reason IS NOT NULL").selectExpr(*_orphan_columns(linked))


def facts_and_orphans(linked: DataFrame) -> DataFrame:
    """Return facts and orphans together for a single write, with orphans marked as rejected."""
    orphan_struct = f"struct({', '.join(_orphan_columns(linked))})"
    return _select_fact_columns(
        linked, f"if(reason IS NULL, NULL, {orphan_struct}) AS {REJECTED}"
    )


def _orphan_columns(linked: DataFrame) -> tuple[str, ...]:
    evolved_columns = existing_columns(linked, *EVOLVED_COLUMNS)
    return (*SILVER_TRANSACTION_COLUMNS, *evolved_columns, "customer_ref", "reason")


def _select_fact_columns(linked: DataFrame, *extra_columns: str) -> DataFrame:
    new_columns = {"transaction_sk": surrogate_key("transaction_id")}
    if "merchant_subcategory" not in linked.columns:
        new_columns["merchant_subcategory"] = expr("CAST(NULL AS STRING)")
    return linked.withColumns(new_columns).selectExpr(
        *FACT_COLUMNS, *existing_columns(linked, "origin"), *extra_columns
    )
