"""Arithmetic and aggregations on parsed monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

TOTAL_TYPE = "DECIMAL(38, 2)"


def signed_amount() -> Column:
    """Return the change in account balance caused by a transaction.

    Credits are positive and debits negative. Fees, reversals, unknown types and invalid amounts
    return 0.
    """
    return expr("""coalesce(
            CASE transaction_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END,
            CAST(0 AS DECIMAL(18, 2))
        )""")


def total(amount: str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})")


def total_of_type(transaction_type: str) -> Column:
    """Sum the amounts in a group whose type exactly matches ``transaction_type``."""
    return total(f"CASE WHEN transaction_type = '{transaction_type}' THEN amount END")
