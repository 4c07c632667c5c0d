"""Forecast daily transaction volume to size upcoming deliveries and detect incomplete ones."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.plans.ledger import EXTRACT_START, open_ledger
from ledgerloom.schemas import CHANNELS


def daily_counts(
    transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``actual_count`` per known channel and ``day`` in the date range, including zeros."""
    date_spine = transactions.sparkSession.sql(
        f"SELECT explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS day"
    ).selectExpr(f"explode(array{CHANNELS}) AS channel", "day", "0 AS weight")
    observed = (
        transactions.selectExpr("channel", "transaction_date AS day", "1 AS weight")
        .filter(f"channel IN {CHANNELS}")
        .filter(f"day BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
    )
    per_day = observed.unionByName(date_spine).groupBy("channel", "day")
    return per_day.agg(expr("sum(weight) AS actual_count"))


def forecast_counts(counts: DataFrame, learn_until: date) -> DataFrame:
    """Forecast the days after ``learn_until`` as a weekday baseline plus a day-of-month effect.

    Pay days and debit-order days cause spikes, so effects are measured against the weekday median,
    which is robust to them. Each effect is shrunk toward zero according to its sampling variance.
    The weekday baselines are then re-estimated with the effects removed. Window partition sizes
    are bounded by the number of days.
    """
    by_weekday = "OVER (PARTITION BY channel, weekday)"
    by_month_day = "OVER (PARTITION BY channel, month_day)"
    sampling_var = (
        f"try_divide(var_samp(excess) {by_month_day}, count(excess) {by_month_day})"
    )
    shrinkage_factor = "greatest(1 - try_divide(noise, mean_excess * mean_excess), 0D)"
    return (
        counts.repartition("channel")
        .selectExpr(
            "*",
            "weekday(day) AS weekday",
            "day(day) AS month_day",
            f"if(day <= DATE '{learn_until}', actual_count, NULL) AS known",
        )
        .selectExpr("*", f"known - median(known) {by_weekday} AS excess")
        .selectExpr(
            "*",
            f"avg(excess) {by_month_day} AS mean_excess",
            f"{sampling_var} AS noise",
        )
        .selectExpr("*", f"coalesce(mean_excess * {shrinkage_factor}, 0) AS effect")
        .selectExpr("*", f"avg(known - effect) {by_weekday} AS level")
        .filter("known IS NULL")
        .selectExpr(
            "channel",
            "day AS forecast_date",
            "actual_count",
            "round(greatest(level + effect, 0D), 4) AS forecast_count",
        )
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = EXTRACT_START,
    learn_until: date = date(2026, 3, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast daily transaction counts per channel, alongside actual counts where available."""
    transactions = open_ledger(spark, data_dir).transactions
    counts = daily_counts(transactions, learn_from, learn_until + timedelta(days))
    return forecast_counts(counts, learn_until)
