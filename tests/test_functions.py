"""Test column expressions against boundary values and malformed input."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions.ages import (
    AGE_BANDS,
    age_in_calendar_years,
    age_in_mean_years,
    assign_band,
)
from ledgerloom.functions.geo import distance_km, parse_position
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.parsing import (
    parse_event_time,
    parse_date,
    parse_integer,
    parse_money,
    parse_time,
)
from tests.support import create_df, rows_of, create_session_with_config


def evaluate_expression(spark, expression, values, value_type="string"):
    return dict(
        rows_of(
            create_df(spark, zip(values), f"v {value_type}").select("v", expression)
        )
    )


def assert_parses(spark, parser, valid, invalid):
    expected = valid | dict.fromkeys([None, "", " ", *invalid])
    assert evaluate_expression(spark, parser("v"), expected) == expected


def test_parse_money(spark):
    valid = {
        "5": "5.00",
        "+.5": "0.50",
        "5.": "5.00",
        " -7.25\t\n": "-7.25",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.5e3": "1500.00",
        "5E-3": "0.01",
        "0e999999999999": "0.00",
        "1e-999999999999": "0.00",
        "0" * 60 + "1." + "4" * 60: "1.44",
        "9999999999999999.994": "9999999999999999.99",
    }
    overflows = ["9999999999999999.995", "1e16", "1e999999999999"]
    invalid = [
        "n/a",
        "R 5",
        "12,50",
        "1 000",
        ".",
        "1e",
        "NaN",
        "5d",
        "٥",
        " 5",
        *overflows,
    ]
    assert_parses(
        spark,
        parse_money,
        {text: Decimal(amount) for text, amount in valid.items()},
        invalid,
    )


def test_parse_integer(spark):
    valid = {"7": 7, " +07\t": 7, "-2147483648": -(2**31)}
    assert_parses(
        spark, parse_integer, valid, ["7.5", "7.", "1e1", "2147483648", "٧", "+"]
    )


def test_parse_date(spark):
    valid = {
        text: date.fromisoformat(text)
        for text in ("0001-01-01", "2024-02-29", "9999-12-31")
    }
    malformed = [
        "2026-1-5",
        "2026/01/05",
        "2026-01-05 ",
        "2026-01-05\n",
        "2026-01-05T00",
        "2026",
    ]
    assert_parses(
        spark, parse_date, valid, [*malformed, "0000-01-01", "2026-02-29", "2026-13-01"]
    )


def test_parse_time(spark):
    invalid = [
        "24:00:00",
        "23:60:00",
        "23:59:60",
        "8:00:00",
        "08:00",
        "08:00:00.5",
        "08:00:00\n",
    ]
    assert_parses(spark, parse_time, {"00:00:00": 0, "23:59:59": 86399}, invalid)


def test_event_time_is_utc_regardless_of_session_time_zone(spark):
    session = create_session_with_config(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    dst_gap_df = create_df(
        session, [(date(2026, 3, 8), "02:30:00")], "day date, clock string"
    )
    assert rows_of(dst_gap_df, parse_event_time("day", "clock")) == [
        (datetime(2026, 3, 8, 2, 30),)
    ]


def test_surrogate_key_is_sha256_prefix_with_sign_bit_cleared(spark):
    ids = ["", "é", "😀", *(f"A{number}" for number in range(200))]
    prefixes = {
        text: int.from_bytes(hashlib.sha256(text.encode()).digest()[:8]) for text in ids
    }
    assert max(prefixes.values()) >= 2**63
    expected = {text: prefix % 2**63 for text, prefix in prefixes.items()} | {
        None: None
    }
    assert evaluate_expression(spark, surrogate_key("v"), expected) == expected


def test_age_bands(spark):
    expected = {
        None: None,
        -1: None,
        17: None,
        18: "18-25",
        26: "26-35",
        64: "56-65",
        65: "65+",
    }
    assert (
        evaluate_expression(spark, assign_band(col("v"), AGE_BANDS), expected, "int")
        == expected
    )


def test_age_in_mean_years_can_lag_calendar_age(spark):
    dob, today = date(2001, 1, 1), date(2019, 1, 1)
    assert evaluate_expression(spark, age_in_mean_years("v", today), [dob], "date") == {
        dob: 17
    }
    assert evaluate_expression(
        spark, age_in_calendar_years("v", today), [dob], "date"
    ) == {dob: 18}


@pytest.mark.parametrize(
    ("today", "age"), [(date(2026, 2, 28), 17), (date(2026, 3, 1), 18)]
)
def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark, today, age):
    dob = date(2008, 2, 29)
    assert evaluate_expression(
        spark, age_in_calendar_years("v", today), [dob], "date"
    ) == {dob: age}


def test_parse_position_validates_format_and_coordinate_range(spark):
    valid = ["0,0", "-90.000,180", "089.9,-179.99"]
    invalid = ["90.0000000000000000001,0", "0,181", "1, 2", "+1,2", "1.,2", "1,2,3", ""]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        evaluate_expression(spark, parse_position("v").isNotNull(), expected)
        == expected
    )


def test_antipodal_distance_is_half_earth_circumference(spark):
    pairs_df = create_df(
        spark, [("10,20", "10,20"), ("10,20", "-10,-160")], "a string, b string"
    )
    parsed_df = pairs_df.withColumns(
        {column: parse_position(column) for column in "ab"}
    )
    distances = sorted(km for (km,) in rows_of(parsed_df, distance_km("a", "b")))
    assert distances == pytest.approx([0, 20015.087])
