"""Blocked Bloom filter over a table's join keys, built and probed using only Spark built-ins.

The filter is stored as a table, with all bits for a key in one row (Putze, Sanders and Singler,
2007). It is broadcast to drop most unmatched rows before the shuffle.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from ledgerloom.llm.corpus import store_and_measure_lookup, store
from ledgerloom.operators.joins import lookup_join

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 19

# A block is eight 64-bit words, and a key sets one bit in each.
_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)

# With fewer bits per key, the false positive rate exceeds 50%.
_MIN_BITS_PER_KEY = 3


def flag_possible_matches(
    rows: DataFrame,
    listed: DataFrame,
    keys: Sequence[str],
    lookup_count: int,
    bits_per_key: int = BITS_PER_KEY,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add a ``suspected`` flag that is true for all keys in ``listed`` and for false positives.

    Key types must match on both sides. The filter is capped at ``max_blocks`` 64-byte blocks to
    bound the broadcast size. Exceeding that capacity only increases the false positive rate.
    """
    num_blocks = min(
        max(math.ceil(lookup_count * bits_per_key / _BLOCK_BITS), 1), max_blocks
    )
    hash_columns = {
        "_block": pmod(xxhash64(*keys), lit(num_blocks)),
        "_draw": xxhash64(lit(1), *keys),
    }
    masks = {
        word: expr(f"shiftleft(1L, int(shiftrightunsigned(_draw, {6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }
    bloom_df = store(
        listed.withColumns(hash_columns)
        .groupBy("_block")
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    all_bits_set = reduce(
        and_, (mask.bitwiseAND(col(word)) != 0 for word, mask in masks.items())
    )
    return (
        rows.withColumns(hash_columns)
        .join(broadcast(bloom_df), "_block", "left")
        .select(*rows.columns, coalesce(all_bits_set, lit(False)).alias("suspected"))
    )


def selective_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``rows`` to a lookup table with unique keys, optimized for a low match rate.

    Broadcast ``lookup_df`` if its measured size allows. Otherwise, broadcast a Bloom filter of its
    keys and shuffle only the possible matches. If even the largest filter would be saturated,
    shuffle all rows.
    """
    lookup_df, lookup_count, can_broadcast = store_and_measure_lookup(lookup_df)
    if can_broadcast:
        return lookup_join(rows, broadcast(lookup_df), keys)
    if lookup_count * _MIN_BITS_PER_KEY <= MAX_BLOCKS * _BLOCK_BITS:
        rows = (
            flag_possible_matches(rows, lookup_df, keys, lookup_count)
            .filter("suspected")
            .drop("suspected")
        )
    return lookup_join(rows, lookup_df, keys)
