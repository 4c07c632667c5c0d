"""Log-frequency Bloom filter for approximating key counts without storing the keys.

Each count is quantized to a level equal to its bit length. A key is inserted once per level up to
its own, and a lookup probes successive levels until the first miss (Talbot and Osborne, 2007).
Levels are never underestimated, and the probability of an overestimate decays geometrically.

The filter is sharded. Counts are pre-aggregated in each task and shuffled once in packed blocks.
The task that does a shard's final aggregation builds its bit array, sized to that shard's contents.
It can also return the levels for each block's keys, which avoids shuffling them again for lookup.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    from_byte_planes,
    mix64,
    run_start_mask,
    to_binary_array,
    to_byte_planes,
)
from ledgerloom.llm.batches import map_batches, map_groups
from ledgerloom.llm.corpus import store_with_metrics

Counts = tuple[np.ndarray, np.ndarray]

MAX_LEVEL = 63

# Estimated count per level: the geometric mean of its bounds, 2 ** (level - 1) and 2 ** level - 1.
LEVEL_COUNTS = np.array(
    [math.sqrt(2**level // 2 * (2**level - 1)) for level in range(64)]
)

# These give a false positive rate of about 1% per probe.
_BITS_PER_INSERTION = 12
_BITS_PER_PATTERN = 5

# Each (key, level) pair sets one bit pattern in a single word, so a probe needs one memory read.
_RANDOM_VALUES = mix64(GOLDEN_RATIO_64 * np.arange(1, 2**14 + 1, dtype=np.uint64))
_PATTERNS = np.bitwise_or.reduce(
    [1 << (_RANDOM_VALUES >> 6 * n & 63) for n in range(_BITS_PER_PATTERN)]
)
_MULTIPLIERS = _RANDOM_VALUES[: MAX_LEVEL + 1] | 1

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))

_MIN_SHARDS = 64
_KEYS_PER_SHARD = 1 << 20
_BUFFERED_KEYS = 1 << 20
_KEYS_PER_READ = 1 << 16

_BLOCK_SCHEMA = "shard int, bundle long, keys binary, counts binary"
_SHARD_SCHEMA = (
    "shard int, bits binary, mass long, keys binary, counts binary, "
    "answers array<struct<bundle: long, levels: binary>>"
)


class CountFilter(NamedTuple):
    """A materialized filter whose ``table`` holds the ``bits`` of each non-empty ``shard``."""

    table: DataFrame
    shards: int
    size_bytes: int
    mass: int

    def gather(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Collect the filter to the driver as one bit array, with each shard's offset and size.

        Check ``size_bytes`` first to make sure it fits in memory.
        """
        words = np.zeros(self.size_bytes // 8 + 1, np.uint64)
        starts = np.zeros(self.shards, np.int64)
        sizes = np.ones(self.shards, np.int64)
        offset = 1
        for shard, bits in self.table.select("shard", "bits").toLocalIterator(True):
            starts[shard], sizes[shard] = offset, len(bits) // 8
            words[offset : offset + sizes[shard]] = np.frombuffer(bits, np.uint64)
            offset += sizes[shard]
        return words, starts, sizes


def build_count_filter(
    df: DataFrame,
    extract: Callable[[Iterator[pa.RecordBatch]], Iterable[Counts]],
    max_keys: int,
    pass_on: Callable[[np.ndarray, np.ndarray], Counts] | None = None,
    return_levels: bool = False,
) -> CountFilter:
    """Sum the counts yielded by ``extract`` by key and build a filter from the totals.

    ``max_keys`` is an upper bound on the number of extracted keys, used to bound the shard size.
    If given, ``pass_on`` transforms each shard's exact counts. Its output is stored alongside the
    shard's bits and can be read with :func:`unpack_counts`.

    With ``return_levels``, each row must have a ``bundle`` ID and ``extract`` must yield once per
    row. A shard's ``answers`` then hold the ``levels`` of each bundle's distinct keys, in
    :func:`argsort_by_shard` order. Keys with a count of 0 are looked up but not inserted; a shard
    with only such keys has null ``bits``.
    """
    shards = max(math.ceil(max_keys / _KEYS_PER_SHARD), _MIN_SHARDS)
    blocks_df = map_batches(
        df,
        partial(
            _partition_counts_per_bundle if return_levels else _partition_counts,
            extract,
            shards,
        ),
        _BLOCK_SCHEMA,
    )
    filter_df, metrics = store_with_metrics(
        map_groups(blocks_df, ["shard"], partial(_build_shard, pass_on), _SHARD_SCHEMA),
        bytes="coalesce(sum(octet_length(bits)), 0)",
        mass="coalesce(sum(mass), 0)",
    )
    return CountFilter(filter_df, shards, metrics["bytes"], metrics["mass"])


def unpack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Counts]:
    """Decode the packed ``keys`` and ``counts`` of each row, skipping rows with no keys."""
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"], strict=True):
            keys = unpack_keys(keys.as_py())
            counts = counts.as_py()
            if len(keys):
                yield keys, np.frombuffer(
                    counts, f"u{len(counts) // len(keys)}"
                ).astype(np.int64)


def pack_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Return the ID, packed keys and key count of each non-empty shard.

    ``keys`` must be in :func:`argsort_by_shard` order.
    """
    shard_ids = get_shard_ids(keys, shards)
    offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(keys))
    packed = [
        _pack_keys(keys[start:stop]) for start, stop in pairwise(offsets.tolist())
    ]
    return shard_ids[offsets[:-1]], packed, np.diff(offsets)


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode a block of delta-encoded keys."""
    return from_byte_planes(packed, np.uint64).cumsum() * _GOLDEN_RATIO_64_INVERSE


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> Counts:
    """Return the sorted distinct keys and the total count for each."""
    # Most counts are 1, and sorting the keys alone is much faster than sorting them with counts.
    unique_keys, sums = np.unique(keys, return_counts=True)
    non_unit_idx = np.flatnonzero(counts != 1)
    non_unit_idx = non_unit_idx[np.argsort(keys[non_unit_idx])]
    np.add.at(
        sums, np.searchsorted(unique_keys, keys[non_unit_idx]), counts[non_unit_idx] - 1
    )
    return unique_keys, sums


def counts_to_levels(counts: np.ndarray) -> np.ndarray:
    """Return the level (bit length) of each count."""
    return np.frexp(counts)[1]


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard ID of each key."""
    return ((keys * GOLDEN_RATIO_64 >> 32) * np.uint64(shards) >> 32).view(np.int64)


def argsort_by_shard(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort keys by shard ID for any shard count, with equal keys adjacent."""
    return np.argsort(keys * GOLDEN_RATIO_64)


def distinct_by_shard(keys: np.ndarray) -> np.ndarray:
    """Deduplicate keys and return them in :func:`argsort_by_shard` order."""
    hashes = np.sort(keys * GOLDEN_RATIO_64)
    return hashes[run_start_mask(hashes)] * _GOLDEN_RATIO_64_INVERSE


def read_levels(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up the level of each key in a collected filter, returning 0 if it is not found."""
    shard_ids = get_shard_ids(keys, len(starts))
    keys, starts, sizes = mix64(keys), starts[shard_ids], sizes[shard_ids]
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        word_idx, mask = _locate_bits(keys, level, sizes)
        word_idx += starts
        hits = np.flatnonzero(words.take(word_idx) & mask == mask)
        if not len(hits):
            break
        active_idx, keys, starts, sizes = (
            arr[hits] for arr in (active_idx, keys, starts, sizes)
        )
        levels[active_idx] = level
    return levels


def lookup_block_levels(words: np.ndarray, blocks: list[np.ndarray]) -> pa.Array:
    """Look up each block of keys in one shard's bit array, returning one level byte per key."""
    keys = np.concatenate([np.empty(0, np.uint64), *blocks])
    lookup_levels = partial(read_levels, words, np.array([0]), np.array([len(words)]))
    chunks = np.array_split(keys, len(keys) // _KEYS_PER_READ + 1)
    levels = np.concatenate([lookup_levels(chunk) for chunk in chunks])
    return to_binary_array(levels, np.array([len(block) for block in blocks], np.int64))


def _locate_bits(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each ``mix64``-hashed key at the given level."""
    # Add a per-level salt; otherwise key 0 would map to the same bits at every level.
    hashes = keys * _MULTIPLIERS[level]
    hashes += _RANDOM_VALUES[-level]
    pattern_idx = (hashes >> 19).view(np.int64)
    pattern_idx &= len(_PATTERNS) - 1
    hashes >>= 33
    word_idx = hashes.view(np.int64)
    word_idx *= sizes
    word_idx >>= 31
    return word_idx, _PATTERNS.take(pattern_idx)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest unsigned dtype that fits them all."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode keys in :func:`argsort_by_shard` order. The zero high bytes compress well."""
    deltas = keys * GOLDEN_RATIO_64
    deltas[1:] = deltas[1:] - deltas[:-1]
    return to_byte_planes(deltas)


def _sum_in_shard_order(keys: np.ndarray, counts: np.ndarray) -> Counts:
    hashes, counts = sum_by_key(keys * GOLDEN_RATIO_64, counts)
    return hashes * _GOLDEN_RATIO_64_INVERSE, counts


def _build_blocks(
    chunks: list[Counts], shards: int, bundle_id: int | None = None
) -> dict:
    keys, counts = _sum_in_shard_order(*map(np.concatenate, zip(*chunks, strict=True)))
    shard_ids, packed, sizes = pack_by_shard(keys, shards)
    return {
        "shard": shard_ids,
        "bundle": [bundle_id] * len(shard_ids),
        "keys": packed,
        "counts": to_binary_array(_downcast_counts(counts), sizes),
    }


def _partition_counts(
    extract: Callable[[Iterator[pa.RecordBatch]], Iterable[Counts]],
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    buffer, num_keys = [], 0
    for chunk in extract(batches):
        buffer.append(chunk)
        num_keys += len(chunk[0])
        if num_keys >= _BUFFERED_KEYS:
            yield _build_blocks(buffer, shards)
            buffer, num_keys = [], 0
    if num_keys:
        yield _build_blocks(buffer, shards)


def _partition_counts_per_bundle(
    extract: Callable[[Iterator[pa.RecordBatch]], Iterable[Counts]],
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for batch in batches:
        for bundle_id, chunk in zip(
            batch["bundle"].to_pylist(), extract(iter([batch])), strict=True
        ):
            yield _build_blocks([chunk], shards, bundle_id)


def _build_shard(
    pass_on: Callable[[np.ndarray, np.ndarray], Counts] | None, blocks: pa.Table
) -> dict:
    chunks = list(unpack_counts(blocks.to_batches()))
    keys, counts = sum_by_key(*map(np.concatenate, zip(*chunks, strict=True)))
    keys = keys[counts > 0]
    counts = counts[counts > 0]
    levels = counts_to_levels(counts)
    words = np.zeros(int(levels.sum()) * _BITS_PER_INSERTION // 64 + 1, np.uint64)
    active_hashes, active_levels = mix64(keys), levels
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(words, *_locate_bits(active_hashes, level, len(words)))
        remaining_idx = np.flatnonzero(active_levels > level)
        active_hashes = active_hashes[remaining_idx]
        active_levels = active_levels[remaining_idx]
    bundle_levels = []
    if not blocks["bundle"].null_count:
        block_levels = lookup_block_levels(
            words, [block_keys for block_keys, _ in chunks]
        )
        bundle_levels = list(
            zip(blocks["bundle"].to_pylist(), block_levels.to_pylist(), strict=True)
        )
    keys, counts = (
        _sum_in_shard_order(*pass_on(keys, counts))
        if pass_on
        else (keys[:0], counts[:0])
    )
    return {
        "shard": [blocks["shard"][0].as_py()],
        "bits": [words.tobytes() if len(levels) else None],
        "mass": [round(LEVEL_COUNTS[levels].sum())],
        "keys": [_pack_keys(keys)],
        "counts": [_downcast_counts(counts).tobytes()],
        "answers": [bundle_levels],
    }
