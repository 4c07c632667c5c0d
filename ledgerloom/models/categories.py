"""Impute missing merchant categories for debit transactions.

The model is a decision list (Yarowsky, 1994). For each *context* seen in training, a combination of
features such as account and amount, it stores the most frequent category and its confidence. A
debit is assigned the category of its highest-confidence context. The model is a table, so neither
the number of accounts nor the number of categories is limited by one machine's memory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.ledger import open_ledger
from ledgerloom.storage.scratch import materialize

_AMOUNT_BUCKET = "floor(3 * log1p(abs(amount)))"
_CONTEXTS = (
    "account_id, amount",
    f"account_id, channel, {_AMOUNT_BUCKET} DIV 3",
    f"channel, {_AMOUNT_BUCKET}, amount % 10 = 0, amount % 1 = 0, transaction_time < '06'",
    "channel",
)

# Smoothing term added to each context's count to lower the confidence of rare contexts.
_UNCERTAINTY_PENALTY = 1.5


def fit_decision_list(training: DataFrame) -> DataFrame:
    """Fit one rule per ``context``; its ``guess`` struct sorts by highest confidence first."""
    counts = _explode_contexts(training).groupBy("context", "merchant_category").count()
    per_context = counts.groupBy("context").agg(
        expr("min(struct(-count AS rarity, merchant_category)) AS commonest"),
        expr("sum(count) AS seen"),
    )
    neg_confidence = (
        f"commonest.rarity / (seen + {_UNCERTAINTY_PENALTY}D) AS unreliability"
    )
    return per_context.selectExpr(
        "context",
        f"struct({neg_confidence}, commonest.merchant_category AS category) AS guess",
    )


def predict_categories(training: DataFrame, debits: DataFrame) -> DataFrame:
    """Add ``predicted_category``, falling back to the majority class if no context matches."""
    counts = training.groupBy("merchant_category").count()
    majority_class = counts.selectExpr(
        "min(struct(-count, merchant_category)).merchant_category"
    )
    candidates = lookup_join(
        _explode_contexts(debits), fit_decision_list(training), ["context"], "left"
    )
    best = candidates.groupBy(*debits.columns).agg(
        expr("min(guess).category AS category")
    )
    prediction = coalesce("category", majority_class.scalar())
    return best.withColumn("predicted_category", prediction).drop("category")


def merchant_category_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 3, 1)
) -> DataFrame:
    """Train on labeled debits before ``train_before`` and predict categories for the rest."""
    split_sql = f"""CASE
        WHEN merchant_category IS NULL THEN 'MISSING'
        WHEN transaction_date < DATE '{train_before}' THEN 'TRAIN'
        ELSE 'TEST'
    END AS data_split"""
    output_columns = ("seq_no", "transaction_id", split_sql, "merchant_category")
    feature_columns = ("account_id", "amount", "channel", "transaction_time")
    transactions = open_ledger(spark, data_dir).transactions.filter(
        "transaction_type = 'DEBIT'"
    )
    debits = materialize(transactions.selectExpr(*output_columns, *feature_columns))
    training = debits.filter("data_split = 'TRAIN'")
    scoring = debits.filter("data_split != 'TRAIN'")
    return predict_categories(training, scoring).drop(*feature_columns)


def _explode_contexts(debits: DataFrame) -> DataFrame:
    hashes = ", ".join(
        f"xxhash64({i}, {context_sql})" for i, context_sql in enumerate(_CONTEXTS)
    )
    return debits.withColumn("context", expr(f"explode(array({hashes}))"))
