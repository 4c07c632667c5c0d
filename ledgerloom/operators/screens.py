"""Bloom filters that exclude irrelevant rows from a shuffle.

Each filter is stored as a small table of 64-bit words. It can return false positives but never
false negatives, so it only selects candidates for an exact step and never determines a result.
Filter size is capped: too many keys only raise the false positive rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.skew import get_max_task_rows
from ledgerloom.storage.scratch import materialize_with_metrics

MAX_WORDS = 2**20

# Setting four bits per key gives a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BIT_OFFSETS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on the SQL expressions ``keys``, built lazily from their ``hashes``."""

    hashes: DataFrame
    keys: Sequence[str]

    @cached_property
    def words(self) -> tuple[DataFrame, int]:
        """The non-zero words as (``_word``, ``_bits``) rows, and the total word count."""
        hashes_df, metrics = materialize_with_metrics(self.hashes)
        size = min(metrics["rows"] // _KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, bitmask = _place("_hash", size)
        by_word = hashes_df.groupBy(expr(f"{word_index} AS _word"))
        return by_word.agg(expr(f"bit_or({bitmask}) AS _bits")), size


def build_key_filter(rows: DataFrame, keys: Sequence[str]) -> KeyFilter:
    """Build a Bloom filter of the keys in ``rows``. Null is a valid key."""
    return KeyFilter(_select_key_hashes(rows, keys), keys)


def build_duplicate_key_filter(rows: DataFrame, keys: Sequence[str]) -> KeyFilter:
    """Build a Bloom filter of the duplicate keys in ``rows``, shuffling only key hashes."""
    duplicates = (
        _select_key_hashes(rows, keys).groupBy("_hash").count().filter("count > 1")
    )
    return KeyFilter(duplicates.select("_hash"), keys)


def build_unmatched_key_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> KeyFilter:
    """Build a Bloom filter of the ``key`` values in ``rows`` with no match in ``lookup``."""
    return build_key_filter(
        lookup_join(rows.select(key).distinct(), lookup, [key], "left_anti"), [key]
    )


def split_by_key_filters(
    rows: DataFrame, *key_filters: KeyFilter
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those matching any filter and the rest. Each output rescans the input.

    If the input fits in one task, all rows count as matches and the filters are not built.
    """
    if rows.count() <= get_max_task_rows(rows.sparkSession):
        return rows, rows.filter("false")
    marked = rows.withColumn("_caught", lit(False))
    for key_filter in key_filters:
        words, size = key_filter.words
        word_index, bitmask = _place(_hash(key_filter.keys), size)
        marked = (
            marked.join(broadcast(words), expr(f"{word_index} = _word"), "left")
            .withColumn(
                "_caught", expr(f"_caught OR ({bitmask} & ~coalesce(_bits, 0L)) = 0")
            )
            .drop("_word", "_bits")
        )
    return marked.filter("_caught").drop("_caught"), marked.filter("NOT _caught").drop(
        "_caught"
    )


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _select_key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"{_hash(keys)} AS _hash")


def _place(hash_sql: str, size: int) -> tuple[str, str]:
    """Return SQL expressions for a hash's word index and its bitmask within that word."""
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    return f"pmod({hash_sql}, {size})", f"({' | '.join(bits)})"
