"""Refresh the age bands in the customer dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.ages import AGE_BANDS, age_in_calendar_years, assign_band
from ledgerloom.plans import star
from ledgerloom.plans.ledger import Ledger
from ledgerloom.plans.shaping import cast_customers
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schemas import DIM_CUSTOMER_COLUMNS
from ledgerloom.storage.merge import merge_into
from ledgerloom.storage.table import Table


def refresh_age_bands(dimension: Table, customers: DataFrame, as_of: date) -> DataFrame:
    """Update the age bands that are outdated on ``as_of`` and return the changes.

    The dimension doesn't store birth dates, so they are read from the typed ``customers``.
    """
    ages = (
        star.deduplicate_dimension(customers, "customer_id")
        .filter("dob IS NOT NULL")
        .select("customer_id", age_in_calendar_years("dob", as_of).alias("age"))
        .withColumn("new_band", assign_band(col("age"), AGE_BANDS))
    )
    outdated = (
        dimension.read().join(ages, "customer_id").filter("NOT age_band <=> new_band")
    )
    changes = outdated.withColumn("age_band", col("new_band")).select(
        *DIM_CUSTOMER_COLUMNS
    )
    merge_into(dimension, changes, "customer_id")
    return outdated.selectExpr("customer_id", "age", "age_band AS old_band", "new_band")


def age_band_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = date(2027, 4, 1),
) -> DataFrame:
    """Recompute the stored age bands from each customer's calendar age on ``as_of``."""
    ledger = Ledger(spark, data_dir)
    dimension = Warehouse.under(spark, out_dir).gold("dim_customers")
    if not dimension.exists():
        dimension.replace(ledger.customers)
    return refresh_age_bands(
        dimension, cast_customers(ledger.feed("raw_customers"), as_of), as_of
    )
