"""Calendar month arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def months_since(start: date, column: str) -> Column:
    """Return the number of calendar months from the month of ``start`` to a date column."""
    return expr(
        f"(year({column}) - {start.year}) * 12 + month({column}) - {start.month}"
    )


def months_spanned(start: date, end: date) -> int:
    """Count the calendar months in a date range, including partial months."""
    if end < start:
        raise ValueError(f"the period ends on {end}, before it starts on {start}")
    return (end.year - start.year) * 12 + end.month - start.month + 1
