"""Field-level comparison of two versions of a record."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    diff_exprs = ", ".join(
        f"if({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in fields
    )
    return expr(f"concat_ws(',', {diff_exprs})")
