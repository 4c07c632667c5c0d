"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_LOW_63_BITS = 2**63 - 1


def surrogate_key(column: str) -> Column:
    """Return the first 8 bytes of the ID's SHA-256 with the sign bit cleared; null for a null ID.

    The key depends only on the ID, so it is consistent across loads and tables without a lookup
    or a sequence.
    """
    signed_hash = f"bigint(conv(substr(sha2({column}, 256), 1, 16), 16, -10))"
    return expr(f"{signed_hash} & {_LOW_63_BITS}")
