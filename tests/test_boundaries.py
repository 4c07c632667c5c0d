"""Boundary tests for report rules, using small inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerloom.jobs import JOBS
from tests.support import rows_of, transaction, write_feeds

START = datetime(2026, 1, 1, 8)


def make_debit_at(number, offset_seconds, **overrides):
    """Build a 10.00 debit on account A1, ``offset_seconds`` after ``START``."""
    day, time = str(START + timedelta(seconds=offset_seconds)).split()
    return transaction(number, transaction_date=day, transaction_time=time, **overrides)


def make_transaction_on(number, day, txn_type, amount):
    return transaction(
        number, transaction_date=day, transaction_type=txn_type, amount=amount
    )


def account(number, **fields):
    return {
        "seq_no": number,
        "account_id": f"A{number}",
        "customer_ref": f"C{number}",
        **fields,
    }


def customer(number, **fields):
    return {"seq_no": number, "customer_id": f"C{number}", **fields}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, columns, **feeds):
        return rows_of(
            JOBS[job](spark, write_feeds(tmp_path, **feeds)), *columns.split()
        )

    return run_report


def test_detects_double_charges_within_sixty_seconds(report):
    debits = [
        make_debit_at(1, 0),
        make_debit_at(2, 60),
        make_debit_at(3, 121),
        make_debit_at(4, 121, amount="1e1"),
        make_debit_at(5, 121, channel="ATM"),
    ]
    actual = report(
        "double_charges", "seq_no previous_seq_no gap_seconds", raw_transactions=debits
    )
    assert actual == [(2, 1, 60), (4, 3, 0)]


def test_debit_velocity_window_spans_600_seconds_and_includes_tied_timestamps(report):
    burst = [
        make_debit_at(number, seconds)
        for number, seconds in enumerate([0, 1, 2, 600, 600])
    ]
    outside_window = [
        make_debit_at(10 + n, seconds, account_id="A2")
        for n, seconds in enumerate([0, 1, 2, 3, 601])
    ]
    actual = report(
        "debit_velocity",
        "seq_no recent_count recent_amount",
        raw_transactions=burst + outside_window,
    )
    assert actual == [(3, 5, 50), (4, 5, 50)]


def test_outliers_require_twenty_debits_and_exceed_iqr_threshold(report):
    # Q1 and Q3 are the 5th and 15th amounts, so the threshold is Q3 + 3 * IQR = 15 + 3 * 10.
    amounts = [*map(str, range(1, 19)), "45", "45.01"]
    debits = [
        transaction(number, amount=amount) for number, amount in enumerate(amounts)
    ]
    below_min_count = [
        transaction(100 + n, account_id="A2", amount="1" if n else "999")
        for n in range(19)
    ]
    columns = "amount debit_count lower_quartile upper_quartile"
    assert report(
        "amount_outliers", columns, raw_transactions=debits + below_min_count
    ) == [(Decimal("45.01"), 20, 5, 15)]


def test_running_balances_break_ties_by_seq_no_and_round_half_cents_away_from_zero(
    report,
):
    transactions = [
        make_debit_at(2, 0, amount="0.005"),
        make_debit_at(1, 0, amount="1.005", transaction_type="CREDIT"),
        make_debit_at(0, 1, transaction_type="FEE"),
    ]
    actual = report(
        "running_balances",
        "line_no transaction_id balance_after",
        raw_transactions=transactions,
        raw_accounts=[account(1, current_balance="100")],
    )
    assert actual == [(1, "T1", Decimal("100.01")), (2, "T2", 100), (3, "T0", 100)]


def test_statements_derive_balances_backward_from_snapshot_across_month_boundaries(
    report,
):
    transactions = [
        make_transaction_on(1, "2025-09-30", "CREDIT", "1000"),
        make_transaction_on(2, "2025-10-31", "DEBIT", "30"),
        make_transaction_on(3, "2025-11-01", "FEE", "2"),
        make_transaction_on(4, "2026-04-01", "CREDIT", "5"),
    ]
    october, november, *inactive_months = report(
        "monthly_statements",
        "month_start transaction_count opening_balance fees closing_balance",
        raw_transactions=transactions,
        raw_accounts=[account(1, current_balance="100")],
    )
    assert october == (date(2025, 10, 1), 1, 125, 0, 95)
    assert november == (date(2025, 11, 1), 1, 95, 2, 95)
    assert [month[1:] for month in inactive_months] == [(0, 95, 0, 95)] * 4


def test_average_balance_rounds_half_cent_away_from_zero(report):
    # The balance is -0.01 for the 45 days through February 14 and zero for the other 45.
    actual = report(
        "average_daily_balances",
        "average_balance lowest_date days_overdrawn",
        raw_transactions=[make_transaction_on(1, "2026-02-15", "CREDIT", "0.01")],
        raw_accounts=[account(1, current_balance="0")],
    )
    assert actual == [(Decimal("-0.01"), date(2026, 1, 1), 45)]


@pytest.mark.parametrize("baskets", [50, 51])
def test_category_affinity_requires_two_percent_support(report, baskets):
    food = [
        transaction(n, transaction_date=f"{1970 + n}-01-15", merchant_category="FOOD")
        for n in range(baskets)
    ]
    fuel = transaction(99, transaction_date="1970-01-31", merchant_category="FUEL")
    actual = report(
        "category_affinity",
        "category basket_count support confidence lift",
        raw_transactions=[*food, fuel],
        raw_accounts=[account(1)],
        raw_customers=[customer(1)],
    )
    assert actual == (
        [("FOOD", 1, 0.02, 0.02, 1.0), ("FUEL", 1, 0.02, 1.0, 1.0)]
        if baskets == 50
        else []
    )


def test_account_history_keeps_last_tied_update_and_skips_noop_updates(report):
    nine_am = datetime(2026, 4, 1, 9)
    ten_am = datetime(2026, 4, 1, 10)
    updates = enumerate([(ten_am, "7.00"), (nine_am, "6"), (nine_am, "7")])
    actual = report(
        "account_history",
        "version_no credit_limit valid_from valid_to is_current",
        raw_accounts=[account(1, credit_limit="5")],
        account_updates=[
            account(1, seq_no=n, changed_at=time, credit_limit=limit)
            for n, (time, limit) in updates
        ],
    )
    assert actual == [(1, 5, None, nine_am, False), (2, 7, nine_am, None, True)]


def test_dq_first_hits_are_counted_per_rule_set(report):
    checks = [
        ("a", "required", "amount"),
        ("a", "decimal", "amount"),
        ("a", "required", "channel"),
    ]
    checks += [("b", "required", "channel"), ("b", "domain", "channel")]
    rules = [
        {
            "rule_id": n,
            "rule_set": name,
            "rule_kind": kind,
            "field_name": field,
            "dq_flag": "X",
        }
        for n, (name, kind, field) in enumerate(checks)
    ]
    invalid_rows = [
        transaction(n, channel=None, amount=text)
        for n, text in enumerate([None, "", "1"])
    ]
    actual = report(
        "dq_rule_hits",
        "rule_id violations first_hits",
        raw_transactions=invalid_rows,
        dq_rules=rules,
    )
    assert actual == [(0, 1, 1), (1, 1, 1), (2, 3, 1), (3, 3, 3), (4, None, None)]


def test_network_risk_averages_own_score_with_shared_device_mean(report):
    device_users = enumerate([1, 1, 2, 4])
    actual = report(
        "device_risk_spread",
        "customer_id device_count network_risk",
        raw_transactions=[
            transaction(n, account_id=f"A{user}", metadata={"device_id": "D"})
            for n, user in device_users
        ],
        raw_accounts=[account(number) for number in (1, 2, 4)],
        raw_customers=[
            customer(n, risk_score=s) for n, s in enumerate(["1", "9", "10", "11"], 1)
        ],
    )
    assert actual == [("C1", 1, 3.0), ("C2", 1, 7.0), ("C3", 0, 10.0)]


def test_reconciliation_spans_missing_snapshot_ignores_duplicates_and_flags_one_cent_break(
    report,
):
    balances = {1: "90", 3: "69.99", 4: "n/a", 5: "1"}
    actual = report(
        "daily_balance_reconciliation",
        "delivery_no previous_balance movement_count difference status",
        raw_accounts=[account(1, current_balance="100")],
        raw_transactions=[transaction(0)],
        daily_accounts=[
            account(1, delivery_no=n, current_balance=b) for n, b in balances.items()
        ],
        daily_transactions=[
            transaction(n, delivery_no=day) for day in (1, 2, 3) for n in range(day + 1)
        ],
    )
    assert actual == [
        (3, 90, 2, Decimal("-0.01"), "BREAK"),
        (4, Decimal("69.99"), 0, None, "UNCHECKED"),
        (5, None, 0, None, "UNCHECKED"),
    ]
