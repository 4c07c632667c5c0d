"""Type casting and flattening of raw records, shared by the batch and streaming pipelines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from ledgerloom.functions.ages import AGE_BANDS, age_in_mean_years, assign_band
from ledgerloom.functions.parsing import (
    parse_event_time,
    parse_date,
    parse_integer,
    parse_money,
)

# The ledger uses a single currency, regardless of how a feed spells it.
BASE_CURRENCY = "ZAR"


def with_ingestion_timestamp(rows: DataFrame) -> DataFrame:
    """Add the current time as ``ingestion_timestamp``, unless an upstream layer already set it."""
    if "ingestion_timestamp" in rows.columns:
        return rows
    return rows.withColumn("ingestion_timestamp", current_timestamp())


def add_missing_columns(rows: DataFrame, **types: str) -> DataFrame:
    """Add missing columns as nulls of the given types, to support schema evolution."""
    missing = (name for name in types if name not in rows.columns)
    return rows.selectExpr(
        "*", *(f"CAST(NULL AS {types[name]}) AS {name}" for name in missing)
    )


def existing_columns(rows: DataFrame, *names: str) -> list[str]:
    """Return the given column names that exist in ``rows``."""
    return [name for name in names if name in rows.columns]


def rebalance_by_date(transactions: DataFrame) -> DataFrame:
    """Rebalance typed transactions by date to match table partitions. Spark splits skewed dates."""
    return transactions.hint("rebalance", "transaction_date")


def cast_accounts(raw_df: DataFrame) -> DataFrame:
    """Cast the money and date columns. Invalid values become null."""
    money_columns = {
        name: parse_money(name) for name in ("credit_limit", "current_balance")
    }
    date_columns = {
        name: parse_date(name) for name in ("open_date", "last_activity_date")
    }
    return raw_df.withColumns(money_columns | date_columns)


def cast_customers(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Cast the risk score and birth date, and add the ``age_band`` at ``as_of``."""
    df = raw_df.withColumns(
        {"risk_score": parse_integer("risk_score"), "dob": parse_date("dob")}
    )
    return df.withColumn(
        "age_band", assign_band(age_in_mean_years("dob", as_of), AGE_BANDS)
    )


def cast_transactions(raw_df: DataFrame) -> DataFrame:
    """Flatten the structs, cast the amount, date and event time, and standardise the currency.

    Original values are preserved as ``<name>_raw`` because the data quality rules validate the
    source values. Columns specific to the streaming feed pass through unchanged.
    """
    return (
        raw_df.selectExpr(
            "* EXCEPT (location, metadata)",
            "location.*",
            "metadata.*",
            "amount AS amount_raw",
            "transaction_date AS transaction_date_raw",
            "currency AS currency_raw",
        )
        .withColumns(
            {
                "amount": parse_money("amount_raw"),
                "transaction_date": parse_date("transaction_date_raw"),
                "currency": lit(BASE_CURRENCY),
            }
        )
        .withColumn(
            "transaction_timestamp",
            parse_event_time("transaction_date", "transaction_time"),
        )
    )
