"""Small synthetic feeds dense with ties, duplicates, nulls, extreme values and malformed text.

All values, including the corrupt lines, are synthetic test data.
"""

import csv
import io
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from random import Random

from ledgerloom.schemas import ACCOUNT_FIELDS, CHANNELS, CUSTOMER_FILE_FIELDS

EDGE_CASE_TEXT = [
    *(
        None,
        "",
        " ",
        "null",
        "#1",
        "a,b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
    ),
    *("é", "é", "～", "😀", "\ttab", '""', '{"a": 1}', "long" * 2000),
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "n/a",
        "R 5",
        "12,50",
        "NaN",
        "1e",
        "٥",
        "1_0",
        "0x10",
        "10000000000000000",
    ),
    *("0", "-0.00", "-25", " 7.5\t", "+.5", "5.", "1.005", "-1.005", "1.5e3", "2E-2"),
    "9999999999999999.99",
]
EDGE_CASE_DATES = [
    *(None, "", "2026-02-30", "2026-1-5", "2026/01/05", " 2026-01-05", "2026-01-05\n"),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1969-12-31",
        "2024-02-29",
        "9999-12-30",
    ),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "24:00:00",
    "8:00:00",
    "08:00",
    "08:00:60",
    "00:10:00",
    "23:59:59",
]
EDGE_CASE_CSV_LINES = [
    "",
    " \t",
    "short,record",
    ",,,,,,,,,,,,",
    '"open',
    'mid"quote,x',
    "a\nb",
    "#x,y",
]
EDGE_CASE_JSON_LINES = [
    *("", "  ", "null", "42", '"text"', "[]", "[{}]", "{}", "not json", '{"amount": 1'),
    '{"transaction_id": "J1"} trailing',
    '{"transaction_id": "J2"}{"transaction_id": "J3"}',
    '{"transaction_id": "J2"},{"transaction_id": "J3"}',
    "{'transaction_id': 'J4'}",
    '{"amount": NaN}',
    '{"amount": 01}',
    '{"amount": 1.50, "currency" : 710, "channel": true, "Amount": 3, "extra": [1, {}]}',
    '{"amount": -1E+3, "location": {"coordinates": [-26.10, 28.0], "city": {"a": "}"}}}',
    '{"merchant_category": "\\"amount\\":5,", "channel": "caf\\u00e9", "account_id": "[1]"}',
    '{"transaction_id": "J5", "location": "Town"}',
    '{"transaction_id": "J6", "location": ""}',
    '{"transaction_id": "J7", "metadata": []}',
    '{"transaction_id": "J8", "metadata": {"retry_flag": "true"}}',
    '{"transaction_id": "J9", "location": {}, "metadata": null}',
    '{"transaction_id":"J10"}],"closed":true}',
    '{"transaction_id":"J11"}],"x":[1',
    '{"transaction_id":"J12"},{}]}',
    "{1: 2}",
    '{"\\u0061mount": 1234567890123456.78, "\\u0063hannel" : [ 1.0, "]\\\\" ] }',
    '{"amount": ' + "[" * 40 + " 1.50 " + "]" * 40 + "}",
    ' {"x": [[[[[[[[{"amount": 2}]]]]]]]], "amount": {"amount": 1.50}, "location": {} } ',
]

_TRANSACTION_TYPES = ["DEBIT"] * 5 + ["CREDIT", "CREDIT", "FEE", "REVERSAL"]
_COORDINATES = ["-26.2,28.0", "-33.9,18.4", "90,180", "90.1,0", "-26.2, 28.0", "1e1,2"]
_BIRTH_DATES = [
    "2008-04-01",
    "2009-04-01",
    "2001-04-02",
    "1962-04-01",
    "1972-02-29",
    "2030-01-01",
]
_MONTHS = ["2025-10", "2025-11", "2025-12", "2026-01", "2026-02", "2026-03"]
_BASE_TIMESTAMP = datetime(2026, 4, 1, 8)
_RULES = [
    ("current", "required", "account_id", None, "NULL_REQUIRED"),
    ("current", "decimal", "amount", None, "TYPE_MISMATCH"),
    ("current", "decimal", "amount", None, "SHADOWED"),
    ("current", "domain", "channel", ["POS", None, "it's"], "CLEAN"),
    ("current", "reference", "account_id", None, "ORPHANED_ACCOUNT"),
    ("proposed", "domain", "currency", [None], "EMPTY_LIST"),
    ("proposed", "time", "transaction_time", None, ""),
    ("proposed", "date", "transaction_date", None, "TYPE_MISMATCH"),
    ("proposed", "required", "location", None, "UNKNOWN_FIELD"),
    ("proposed", None, "amount", None, "UNKNOWN_KIND"),
    ("proposed", "required", "amount", None, None),
    ("other", "reference", "transaction_id", None, "NOT_AN_ACCOUNT"),
    ("other", "date", "amount", None, "NOT_A_DATE"),
]


class _RecordGenerator:
    """Generates random records with mostly typical values and occasional edge cases."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, typical: Sequence, edge_cases: Sequence = EDGE_CASE_TEXT) -> object:
        return self.random.choice(
            edge_cases if self.random.random() < 0.08 else typical
        )

    def some_id(self, prefix: str, count: int) -> object:
        """Return one of ``count`` IDs, skewed so that about a third are the first ID."""
        number = 0 if self.random.random() < 1 / 3 else self.random.randrange(count)
        return self.pick(
            [f"{prefix}{number}"], [None, None, "", f" {prefix}1", "😀", "a\nb"]
        )

    def feed(self, make_record: Callable[[], dict], count: int) -> list[dict]:
        """Return shuffled, numbered records with some duplicates and one heavily repeated row."""
        seq_nos = self.random.sample(range(-count, 3 * count), count - 1) + [2**62]
        rows = [{"seq_no": seq_no, **make_record()} for seq_no in seq_nos]
        rows += self.random.sample(rows, count // 10) + rows[:1] * (count // 10)
        return self.random.sample(rows, len(rows))

    def customer(self) -> dict:
        return {
            "customer_id": self.some_id("C", 24),
            "gender": self.pick("FM"),
            "province": self.pick(["North", "north", "South"]),
            "income_band": self.pick(["LOW", "HIGH"]),
            "segment": self.pick(["MASS", "PRIVATE", None]),
            "risk_score": self.pick(
                "123456789", [None, "7.5", " +3 ", "99", "-1", "2147483648"]
            ),
            "kyc_status": self.pick(["VERIFIED"] * 5 + ["FAILED"]),
            "dob": self.pick(_BIRTH_DATES, EDGE_CASE_DATES),
        }

    def account(self) -> dict:
        return {
            "account_id": self.some_id("A", 40),
            "customer_ref": self.some_id("C", 26),
            "account_type": self.pick(["CHEQUE", "CREDIT"]),
            "account_status": self.pick(["ACTIVE", "ACTIVE", "CLOSED"]),
            "open_date": self.pick(
                [f"{month}-01" for month in _MONTHS], EDGE_CASE_DATES
            ),
            "product_tier": self.pick(["BASIC"]),
            "digital_channel": self.pick(["APP", None]),
            "credit_limit": self.pick(["50", "50.00", None], EDGE_CASE_AMOUNTS),
            "current_balance": self.pick(
                ["0", "20.00", "-45.10", "-80"], EDGE_CASE_AMOUNTS
            ),
            "last_activity_date": self.pick(["2026-03-31"], EDGE_CASE_DATES),
        }

    def update(self) -> dict:
        changed_at = _BASE_TIMESTAMP + timedelta(
            minutes=self.random.randrange(0, 120, 5)
        )
        edge_case_times = [None, changed_at + timedelta(microseconds=1)]
        return {
            **self.account(),
            "changed_at": self.pick([changed_at], edge_case_times),
        }

    def transaction(self) -> dict:
        hour = self.random.choice([8, 9])
        minute = self.random.choice([0, 1, 10, 11, 21, 45])
        location = {
            "province": self.pick(["North"]),
            "city": self.pick(["Town"]),
            "coordinates": self.pick(_COORDINATES),
        }
        metadata = {
            "device_id": self.pick(
                [f"D{self.random.randrange(90)}", None, None, None], ["", "C1"]
            ),
            "session_id": self.pick(["S1", "S2", None]),
            "retry_flag": self.pick([False, True], [None]),
        }
        return {
            "transaction_id": self.some_id("T", 4000),
            "account_id": self.some_id("A", 44),
            "transaction_date": self.pick(
                [f"{month}-28" for month in _MONTHS], EDGE_CASE_DATES
            ),
            "transaction_time": self.pick(
                [f"{hour:02d}:{minute:02d}:00"], EDGE_CASE_TIMES
            ),
            "transaction_type": self.pick(
                _TRANSACTION_TYPES, [None, "", "debit", " FEE ", "TRANSFER"]
            ),
            "merchant_category": self.pick(["FOOD", "FUEL", "TRAVEL", "HEALTH"]),
            "amount": self.pick(["10", "10.00", "12.5", "30"], EDGE_CASE_AMOUNTS),
            "currency": self.pick(["ZAR"], [None, "zar", "R", "\tZAR"]),
            "channel": self.pick(["POS", "POS", *CHANNELS]),
            "location": self.pick([location], [None]),
            "metadata": self.pick([metadata], [None]),
        }

    def event(self) -> dict:
        landed_at = _BASE_TIMESTAMP + timedelta(minutes=self.random.choice([5, 6, 70]))
        return {
            **self.transaction(),
            "file_name": self.pick(
                ["f1", "f10", "f2", "F3"], ["", "_x", "a/b c=%", "～", "😀"]
            ),
            "landed_at": self.pick(
                [landed_at], [landed_at - timedelta(microseconds=1)]
            ),
            "transaction_date": self.pick(["2026-04-01"], EDGE_CASE_DATES),
            "merchant_subcategory": self.pick("abcdefg"),
        }

    def deliveries(
        self, make_record: Callable[[], dict], count: int, *delivery_nos: int
    ) -> list[dict]:
        return [
            row | {"delivery_no": n}
            for n in delivery_nos
            for row in self.feed(make_record, count)
        ]

    def booking(self) -> dict:
        return {**self.transaction(), "merchant_subcategory": self.pick("abcdefg")}

    def lines(self, texts: list[str]) -> list[dict]:
        return [
            {"seq_no": seq_no, "file_name": f"part{seq_no % 3}", "line_text": text}
            for seq_no, text in enumerate(self.random.sample(texts, len(texts)))
        ]

    def csv_lines(
        self, make_record: Callable[[], dict], columns: Sequence[str]
    ) -> list[dict]:
        records = [
            columns,
            columns,
            *(map(make_record().get, columns) for _ in range(150)),
        ]
        return self.lines([*map(_to_csv_line, records), *EDGE_CASE_CSV_LINES])

    def json_lines(self) -> list[dict]:
        return self.lines(
            [
                *(json.dumps(self.transaction()) for _ in range(300)),
                *EDGE_CASE_JSON_LINES,
            ]
        )


def generate_edge_case_feeds(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every feed, keyed by feed name."""
    generator = _RecordGenerator(seed)
    rule_fields = ("rule_set", "rule_kind", "field_name", "allowed", "dq_flag")
    return {
        "raw_customers": generator.feed(generator.customer, 90),
        "raw_accounts": generator.feed(generator.account, 150),
        "account_updates": generator.feed(generator.update, 150),
        "raw_transactions": generator.feed(generator.transaction, 1500),
        "stream_events": generator.feed(generator.event, 600),
        "account_lines": generator.csv_lines(generator.account, ACCOUNT_FIELDS),
        "customer_lines": generator.csv_lines(generator.customer, CUSTOMER_FILE_FIELDS),
        "transaction_lines": generator.json_lines(),
        "daily_transactions": generator.deliveries(generator.booking, 400, -1, 7),
        "daily_accounts": generator.deliveries(generator.account, 40, -1, 7),
        "daily_customers": generator.deliveries(generator.customer, 20, 7),
        "dq_rules": [
            {"rule_id": index - 2, **dict(zip(rule_fields, rule, strict=True))}
            for index, rule in enumerate(_RULES)
        ],
    }


def _to_csv_line(values: Sequence[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")
