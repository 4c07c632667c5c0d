"""Check sketch estimates against exact results, within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgerloom.analytics import sketches
from ledgerloom.crosscheck import build_standalone_sql
from tests.support import get_sample_data_dir, query_feeds, rows_of


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def data_dir(request):
    return (
        get_sample_data_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def query_exact_rows(data_dir, sql):
    return query_feeds(data_dir, build_standalone_sql(sql))[1]


def test_active_accounts(spark, data_dir):
    accounts_by_day = defaultdict(set)
    sql = "SELECT transaction_date, account_id FROM typed_transactions WHERE account_id IS NOT NULL"
    for day, account_id in query_exact_rows(data_dir, sql):
        accounts_by_day[day].add(account_id)
    estimates = rows_of(sketches.approx_active_accounts(spark, data_dir))
    assert len(estimates) == 182
    for day, *approx_counts in estimates:
        accounts_30d = set().union(
            *(accounts_by_day[day - timedelta(lag)] for lag in range(30))
        )
        for estimate, exact in zip(
            approx_counts, (len(accounts_by_day[day]), len(accounts_30d)), strict=True
        ):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_amount_quantiles(spark, data_dir):
    sql = """SELECT channel, transaction_type, list(amount ORDER BY amount)
        FROM first_transactions WHERE amount IS NOT NULL GROUP BY ALL"""
    estimates = rows_of(sketches.approx_amount_quantiles(spark, data_dir))
    for row, (*group_key, amounts) in zip(
        estimates, query_exact_rows(data_dir, sql), strict=True
    ):
        assert row[:5] == (*group_key, len(amounts), amounts[0], amounts[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[5:], strict=True):
            rank = amounts.index(estimate)
            assert rank <= (quantile + 0.001) * len(amounts) + 1
            assert (
                rank + amounts.count(estimate) >= (quantile - 0.001) * len(amounts) - 1
            )


def test_frequent_values(spark, data_dir):
    estimates = rows_of(sketches.approx_frequent_values(spark, data_dir))
    for field in ("account_id", "device_id", "coordinates"):
        sql = f"SELECT {field}, count({field}) FROM typed_transactions GROUP BY ALL"
        counts = +Counter(dict(query_exact_rows(data_dir, sql)))
        total = counts.total()
        actual = {
            value: metrics for name, value, *metrics in estimates if name == field
        }
        assert {
            value for value, count in counts.items() if count >= 0.002 * total
        } <= set(actual)
        for value, (estimate, field_rows) in actual.items():
            assert field_rows == total
            assert counts[value] >= 0.001 * total
            assert abs(estimate - counts[value]) <= 0.0005 * total
