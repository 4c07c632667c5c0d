"""Check that models beat naive baselines on held-out data, without data leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from ledgerloom.crosscheck import build_standalone_sql
from ledgerloom.models.anomalies import transaction_anomaly_scores
from ledgerloom.models.categories import merchant_category_model
from ledgerloom.models.forecast import daily_volume_forecast
from ledgerloom.models.habits import SEED_CHANNELS, customer_habit_clusters
from ledgerloom.models.risk import risk_score_model
from ledgerloom.schemas import CHANNELS
from tests.odd_feeds import generate_edge_case_feeds
from tests.support import (
    get_sample_data_dir,
    query_feeds,
    rows_of,
    transaction,
    write_feeds,
)


@pytest.fixture(scope="module")
def large_dir():
    return get_sample_data_dir("sf0.1")


def query_reference_df(data_dir, sql):
    columns, rows = query_feeds(data_dir, build_standalone_sql(sql))
    return pd.DataFrame(rows, columns=columns)


def write_modified_edge_case_feeds(data_dir, feed, predicate, **overrides):
    feeds = generate_edge_case_feeds()
    assert any(map(predicate, feeds[feed]))
    feeds[feed] = [row | overrides if predicate(row) else row for row in feeds[feed]]
    return write_feeds(data_dir, **feeds)


def in_late_march(row):
    return row["transaction_date"] == "2026-03-28"


@pytest.mark.parametrize("feeds", ["large_dir", "odd_dir"])
def test_habit_cluster_inertia_does_not_exceed_top_channel_baseline(
    request, spark, feeds
):
    data_dir = request.getfixturevalue(feeds)
    sql = f"SELECT customer_id, channel FROM owned_transactions WHERE channel IN {CHANNELS}"
    transactions = query_reference_df(data_dir, sql)
    features = pd.crosstab(
        transactions.customer_id, transactions.channel, normalize="index"
    )
    clusters = customer_habit_clusters(spark, data_dir).toPandas()
    clusters = clusters.set_index("customer_id").sort_index()

    def compute_squared_distances(labels):
        return ((features - features.groupby(labels).transform("mean")) ** 2).sum(
            axis=1
        )

    assert (
        clusters.transaction_count.to_dict()
        == transactions.customer_id.value_counts().to_dict()
    )
    assert set(clusters.cluster_id) == {0, 1, 2, 3}
    assert np.allclose(
        clusters.squared_distance,
        compute_squared_distances(clusters.cluster_id),
        atol=1e-9,
    )
    top_channels = features[list(SEED_CHANNELS)].idxmax(axis=1)
    assert (
        clusters.squared_distance.sum() <= compute_squared_distances(top_channels).sum()
    )


def test_risk_model_beats_mean_baseline(spark, large_dir):
    scores = risk_score_model(spark, large_dir).toPandas()
    train, test = (scores[scores.data_split == split] for split in ("TRAIN", "TEST"))
    error = np.linalg.norm(test.predicted_score - test.risk_score)
    assert len(test) >= 500
    assert error <= 0.9 * np.linalg.norm(train.risk_score.mean() - test.risk_score)


def test_risk_model_does_not_leak_test_labels(spark, odd_dir, tmp_path):
    columns = ("customer_id", "data_split", "predicted_score")
    scores = rows_of(risk_score_model(spark, odd_dir), *columns)
    test_ids = {customer_id for customer_id, split, _ in scores if split == "TEST"}
    modified_dir = write_modified_edge_case_feeds(
        tmp_path,
        "raw_customers",
        lambda row: row["customer_id"] in test_ids,
        risk_score="10",
    )
    assert all(1 <= score <= 10 for *_, score in scores)
    assert rows_of(risk_score_model(spark, modified_dir), *columns) == scores


@pytest.mark.parametrize(("score", "predicted"), [(None, 5.5), ("3", 3.0)])
def test_risk_model_handles_zero_or_one_labeled_row(spark, tmp_path, score, predicted):
    customers = [{"seq_no": 1, "customer_id": "C1", "risk_score": score}]
    scores_df = risk_score_model(spark, write_feeds(tmp_path, raw_customers=customers))
    assert rows_of(scores_df, "predicted_score") == [(predicted,)]


def test_category_model_beats_per_channel_mode_baseline(spark, large_dir):
    sql = """SELECT avg(coalesce(merchant_category = commonest, false)::INT) AS accuracy
        FROM first_transactions
        LEFT JOIN (
            SELECT channel, mode(merchant_category) AS commonest FROM first_transactions
            WHERE transaction_type = 'DEBIT' AND transaction_date < '2026-03-01' GROUP BY channel
        ) USING (channel)
        WHERE transaction_type = 'DEBIT' AND merchant_category IS NOT NULL
            AND (transaction_date < '2026-03-01') IS NOT TRUE"""
    test = (
        merchant_category_model(spark, large_dir)
        .where("data_split = 'TEST'")
        .toPandas()
    )
    accuracy = (test.predicted_category == test.merchant_category).mean()
    assert len(test) >= 1000
    assert accuracy >= query_reference_df(large_dir, sql).accuracy[0] + 0.1


def test_category_model_does_not_leak_test_labels(spark, odd_dir, tmp_path):
    columns = ("seq_no", "predicted_category")
    predictions = rows_of(merchant_category_model(spark, odd_dir), *columns)
    modified_dir = write_modified_edge_case_feeds(
        tmp_path, "raw_transactions", in_late_march, merchant_category="NEW"
    )
    assert None not in dict(predictions).values()
    assert (
        rows_of(merchant_category_model(spark, modified_dir), *columns) == predictions
    )


def test_forecast_beats_per_channel_mean_baseline(spark, large_dir):
    sql = """SELECT channel, count(*) / 154 AS level FROM first_transactions
        WHERE transaction_date BETWEEN '2025-10-01' AND '2026-03-03' GROUP BY channel"""
    forecast = (
        daily_volume_forecast(spark, large_dir)
        .toPandas()
        .merge(query_reference_df(large_dir, sql))
    )
    error = (forecast.forecast_count - forecast.actual_count).abs().sum()
    assert len(forecast) == 168
    assert error <= 0.85 * (forecast.level - forecast.actual_count).abs().sum()


def test_forecast_does_not_leak_future_data(spark, odd_dir, tmp_path):
    forecast = rows_of(daily_volume_forecast(spark, odd_dir).drop("actual_count"))
    modified_dir = write_modified_edge_case_feeds(
        tmp_path, "raw_transactions", in_late_march, channel="ATM"
    )
    assert forecast[0][:2] == ("APP", date(2026, 3, 4))
    assert (
        rows_of(daily_volume_forecast(spark, modified_dir).drop("actual_count"))
        == forecast
    )


def test_anomalies_rank_by_deviation_from_account_history(spark, tmp_path):
    large_amount = {"amount": "90000"}
    history = [transaction(n) for n in range(40)]
    history += [transaction(n, account_id="A2", **large_amount) for n in range(40, 80)]
    events = [
        transaction(1, transaction_time="02:00:00", channel="ATM", **large_amount),
        transaction(2, **large_amount),
        transaction(3, account_id="A2", **large_amount),
    ]
    data_dir = write_feeds(
        tmp_path,
        raw_transactions=history,
        stream_events=[event | {"landed_at": datetime(2026, 4, 1)} for event in events],
        raw_accounts=[
            {"seq_no": n, "account_id": f"A{n}", "customer_ref": "C1"} for n in (1, 2)
        ],
        raw_customers=[{"seq_no": 1, "customer_id": "C1"}],
    )
    scores_df = transaction_anomaly_scores(spark, data_dir)
    ranked = rows_of(scores_df, "anomaly_rank", "seq_no", "main_reason")
    assert [row[:2] for row in ranked] == [(1, 1), (2, 2), (3, 3)]
    assert ranked[1][2] == "amount"


def test_every_event_has_anomaly_score_and_rank(spark, odd_dir):
    scores = (
        transaction_anomaly_scores(spark, odd_dir)
        .toPandas()
        .sort_values("anomaly_rank")
    )
    assert sorted(scores.seq_no) == list(
        query_reference_df(odd_dir, "SELECT seq_no FROM first_events").seq_no
    )
    assert list(scores.anomaly_rank) == list(range(1, len(scores) + 1))
    assert scores.anomaly_score.is_monotonic_decreasing


@pytest.mark.parametrize(
    "model",
    [
        customer_habit_clusters,
        risk_score_model,
        merchant_category_model,
        transaction_anomaly_scores,
    ],
)
def test_model_returns_no_rows_for_empty_feeds(spark, empty_dir, model):
    assert rows_of(model(spark, empty_dir)) == []


def test_forecast_is_zero_for_empty_feeds(spark, empty_dir):
    assert (
        rows_of(daily_volume_forecast(spark, empty_dir), "forecast_count")
        == [(0.0,)] * 168
    )
