"""Customer holdings and activity, aggregated across accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from ledgerloom.analytics.portfolio import aggregate_holdings
from ledgerloom.functions.money import total, total_of_type
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ranking import top_n
from ledgerloom.plans.ledger import open_ledger
from ledgerloom.plans.warehouse import Warehouse, replace_and_read
from ledgerloom.storage.parquet import run_concurrently
from ledgerloom.storage.scratch import materialize


def aggregate_customer_activity(facts: DataFrame) -> DataFrame:
    """Compute each customer's totals, distinct day and device counts, and most used channel.

    Grouping sets count each customer's facts by day, device and channel in a single pass. Every
    fact belongs to exactly one channel group (including null), so those groups also give the totals.
    """
    dimensions = ("transaction_date", "device_id", "channel")
    dimension_totals = facts.groupingSets(
        [["customer_id", dimension] for dimension in dimensions],
        "customer_id",
        *dimensions,
    ).agg(
        expr("grouping(channel) = 0 AS by_channel"),
        expr("count(*) AS facts"),
        total_of_type("DEBIT").alias("debits"),
        total_of_type("CREDIT").alias("credits"),
    )
    top_channel_sql = (
        "min(struct(-facts AS rarity, channel)) FILTER (WHERE channel IS NOT NULL)"
    )
    return dimension_totals.groupBy("customer_id").agg(
        expr("sum(if(by_channel, facts, 0)) AS transaction_count"),
        total("if(by_channel, debits, NULL)").alias("debit_total"),
        total("if(by_channel, credits, NULL)").alias("credit_total"),
        expr("count(transaction_date) AS active_days"),
        expr("max(transaction_date) AS last_date"),
        expr("count(device_id) AS device_count"),
        expr(f"({top_channel_sql}).channel AS main_channel"),
    )


def build_profiles(
    facts: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one row per customer with holdings and activity, filling missing metrics with 0."""
    return (
        customers.select("customer_id", "segment", "kyc_status")
        .join(
            aggregate_holdings(accounts).drop("active_accounts"), "customer_id", "left"
        )
        .join(aggregate_customer_activity(facts), "customer_id", "left")
        .fillna(0)
    )


def get_top_categories(facts: DataFrame, n: int) -> DataFrame:
    """Return each customer's top ``n`` merchant categories by spend, with their share of the total.

    The customer's total row ranks ahead of the categories, so it passes the top-N filter with them
    and no window has to buffer all of a customer's categories.
    """
    spending = (
        facts.filter(
            "transaction_type = 'DEBIT' AND amount > 0 AND merchant_category IS NOT NULL"
        )
        .groupingSets(
            [["customer_id", "merchant_category"], ["customer_id"]],
            "customer_id",
            "merchant_category",
        )
        .agg(total("amount").alias("spend"), expr("count(*) AS transaction_count"))
    )
    order_sql = "spend DESC, merchant_category NULLS FIRST"
    return (
        top_n(spending, ["customer_id"], order_sql, n + 1, "place")
        .selectExpr(
            "customer_id",
            "place - 1 AS spend_rank",
            "merchant_category",
            "spend",
            "transaction_count",
            "double(spend) / double(max(spend) OVER (PARTITION BY customer_id)) AS spend_share",
        )
        .filter("spend_rank > 0")
    )


def find_frequent_category_pairs(
    facts: DataFrame, min_support_percent: int
) -> DataFrame:
    """Compute support, confidence and lift for frequent category pairs in customer-month baskets.

    A pair can't be more frequent than either of its categories (Apriori; Agrawal and Srikant, 1994),
    so infrequent categories are pruned first. This bounds basket size without affecting the result.
    Identical baskets are then grouped, so each distinct basket is exploded into pairs only once.
    """
    basket_items = materialize(
        facts.filter("transaction_type = 'DEBIT'")
        .selectExpr(
            "customer_id",
            "trunc(transaction_date, 'MM') AS month",
            "merchant_category AS category",
        )
        .dropna()
        .distinct()
    )
    num_baskets, category_counts = run_concurrently(
        facts.sparkSession,
        basket_items.select("customer_id", "month").distinct().count,
        lambda: materialize(
            basket_items.groupBy("category").agg(expr("count(*) AS holders"))
        ),
    )
    min_support_sql = f"* 100 >= {num_baskets * min_support_percent}"
    frequent_categories = category_counts.filter(f"holders {min_support_sql}")
    pairs = (
        lookup_join(basket_items, frequent_categories, ["category"], "left_semi")
        .groupBy("customer_id", "month")
        .agg(expr("sort_array(collect_list(category)) AS basket"))
        .groupBy("basket")
        .count()
        .withColumn("category", explode("basket"))
        .withColumn("other_category", expr("explode(array_remove(basket, category))"))
        .groupBy("category", "other_category")
        .agg(expr("sum(count) AS basket_count"))
        .filter(f"basket_count {min_support_sql}")
    )
    other_categories = frequent_categories.toDF("other_category", "other_holders")
    return (
        pairs.join(frequent_categories, "category")
        .join(other_categories, "other_category")
        .selectExpr(
            "category",
            "other_category",
            "basket_count",
            f"basket_count / {num_baskets} AS support",
            "basket_count / holders AS confidence",
            f"(basket_count / holders) / (other_holders / {num_baskets}) AS lift",
        )
    )


def customer_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the single customer view: accounts, balances, activity, devices and channel."""
    ledger = open_ledger(spark, data_dir)
    profiles = build_profiles(ledger.facts, ledger.accounts, ledger.customers)
    return replace_and_read(
        Warehouse.under(spark, out_dir).gold("customer_profiles"), profiles
    )


def top_spend_categories(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Report each customer's top merchant categories by spend."""
    return get_top_categories(open_ledger(spark, data_dir).facts, n)


def category_affinity(
    spark: SparkSession, data_dir: str, min_support_percent: int = 2
) -> DataFrame:
    """Find merchant categories that frequently co-occur in a customer's monthly spending."""
    return find_frequent_category_pairs(
        open_ledger(spark, data_dir).facts, min_support_percent
    )
