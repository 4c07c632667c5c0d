"""Strict parsers for raw string columns. Invalid input returns null instead of raising.

Spark's casts are more lenient than the feed formats (``2026-1-5`` casts to a date), so each parser
validates the format before casting. Results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"^\s*+{_MANTISSA}\s*+\z"
_SCIENTIFIC_NUMBER = rf"^\s*+{_MANTISSA}[eE]([+-]?\d++)\s*+\z"
_ZERO_MANTISSA = r"^[\s+.0-]++[eE]"
_INTEGER = r"^\s*+[+-]?\d++\s*+\z"
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_TIME = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_money(column: str) -> Column:
    """Parse a signed number as ``decimal(18,2)``, allowing an exponent and surrounding whitespace.

    Rounds half away from zero. Exponents that are extreme relative to the string length
    short-circuit to zero or null (overflow), so the cast never computes a huge power of ten.
    """
    exponent = f"CAST(regexp_extract({column}, r'{_SCIENTIFIC_NUMBER}', 1) AS DOUBLE)"
    return expr(f"""try_cast(CASE
            WHEN {column} RLIKE r'{_PLAIN_NUMBER}' THEN {column}
            WHEN {column} RLIKE r'{_SCIENTIFIC_NUMBER}' THEN CASE
                WHEN {column} RLIKE r'{_ZERO_MANTISSA}' OR {exponent} < -length({column}) THEN '0'
                WHEN {exponent} < length({column}) + 18 THEN {column}
            END
        END AS DECIMAL(18, 2))""")


def parse_integer(column: str) -> Column:
    """Parse a signed 32-bit integer, allowing surrounding whitespace."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_INTEGER}' THEN try_cast({column} AS INT) END"
    )


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format, for years 0001 to 9999."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_DATE}' THEN try_cast({column} AS DATE) END"
    )


def parse_time(column: str) -> Column:
    """Parse a time in strict ``HH:mm:ss`` format into seconds since midnight."""
    return expr(f"""CASE WHEN {column} RLIKE r'{_TIME}' THEN
            int(substr({column}, 1, 2)) * 3600
            + int(substr({column}, 4, 2)) * 60
            + int(substr({column}, 7, 2))
        END""")


def parse_event_time(date_column: str, time_column: str) -> Column:
    """Combine a parsed date column and a raw time string column into a UTC timestamp."""
    midnight_epoch_seconds = expr(f"unix_date({date_column}) * 86400L")
    return timestamp_seconds(midnight_epoch_seconds + parse_time(time_column))
