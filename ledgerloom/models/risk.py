"""Predict risk scores for unscored customers."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerloom.plans.ledger import open_ledger
from ledgerloom.storage.scratch import materialize_with_metrics

LOWEST_SCORE, HIGHEST_SCORE = 1, 10

_CATEGORICAL_FEATURES = ("income_band", "segment", "kyc_status")
_ACCOUNT_FEATURES = {
    "log_accounts": "log1p(count(*))",
    "credit_share": "count_if(account_type = 'CREDIT') / count(*)",
    "owing_share": "count_if(current_balance < 0) / count(*)",
    "suspended_share": "count_if(account_status = 'SUSPENDED') / count(*)",
}
_FACT_FEATURES = {
    "log_facts": "log1p(count(*))",
    "betting_share": "count_if(merchant_category = 'BETTING') / count(*)",
    "cash_share": "count_if(merchant_category = 'CASH') / count(*)",
    "fee_share": "count_if(transaction_type = 'FEE') / count(*)",
    "reversal_share": "count_if(transaction_type = 'REVERSAL') / count(*)",
    "retry_share": "count_if(retry_flag) / count(*)",
}
_NUMERIC_FEATURES = [*_ACCOUNT_FEATURES, *_FACT_FEATURES]


def build_risk_features(
    facts: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's features, data split and risk score (null if invalid).

    Gender, age and province are deliberately excluded so that predictions aren't based on them.
    The split is derived from the surrogate key, which keeps it stable across runs.
    """
    has_valid_score = f"risk_score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}"
    features = customers.selectExpr(
        "customer_id",
        f"if({has_valid_score}, if(customer_sk % 5 = 0, 'TEST', 'TRAIN'), 'UNSCORED') AS data_split",
        f"if({has_valid_score}, risk_score, NULL) AS risk_score",
        *_CATEGORICAL_FEATURES,
    )
    for df, feature_exprs in ((accounts, _ACCOUNT_FEATURES), (facts, _FACT_FEATURES)):
        aggregates = (expr(f"{sql} AS {name}") for name, sql in feature_exprs.items())
        per_customer = df.groupBy("customer_id").agg(*aggregates)
        features = features.join(per_customer, "customer_id", "left")
    return features.fillna(0, _NUMERIC_FEATURES)


def predict_scores(features: DataFrame) -> DataFrame:
    """Fit a ridge regression on the TRAIN split and add ``predicted_score`` for all customers.

    Categorical features are hashed, so values unseen in training need no special handling.
    """
    features, metrics = materialize_with_metrics(
        features, train="count_if(data_split = 'TRAIN')"
    )
    if not metrics["train"]:
        return features.withColumn(
            "predicted_score", lit((LOWEST_SCORE + HIGHEST_SCORE) / 2)
        )
    stages = [
        FeatureHasher(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCol="attributes",
            numFeatures=256,
        ),
        VectorAssembler(
            inputCols=["attributes", *_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(labelCol="risk_score", regParam=0.01, solver="normal"),
    ]
    model = Pipeline(stages=stages).fit(features.filter("data_split = 'TRAIN'"))
    clipped = f"round(least(greatest(prediction, {LOWEST_SCORE}), {HIGHEST_SCORE}), 4)"
    return model.transform(features).selectExpr(
        *features.columns, f"{clipped} AS predicted_score"
    )


def risk_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every customer's risk score, holding out a fifth of scored customers for testing."""
    ledger = open_ledger(spark, data_dir)
    scored = predict_scores(
        build_risk_features(ledger.facts, ledger.accounts, ledger.customers)
    )
    return scored.select("customer_id", "data_split", "risk_score", "predicted_score")
