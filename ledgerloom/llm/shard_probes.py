"""Probe a count filter that is too large to broadcast by shuffling keys to its shards.

Probes are batched by bundle. Each bundle sends its distinct keys in a deterministic order, so no
positions need to be shuffled and each result is a single byte. Even a hot key reaches its shard
only once per bundle, which avoids skew across shards.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from ledgerloom.llm.arrays import run_start_mask
from ledgerloom.llm.batches import map_batches
from ledgerloom.llm.corpus import store
from ledgerloom.llm.count_filter import (
    CountFilter,
    lookup_block_levels,
    distinct_by_shard,
    pack_by_shard,
    argsort_by_shard,
    unpack_keys,
)

_PROBE_SCHEMA = "shard int, bundle long, keys binary"
_PROBE_RESULT_SCHEMA = "shard int, bundle long, levels binary"
_PROBES_PER_TASK = 1 << 24


def ask_shards(
    counts: CountFilter,
    bundles: DataFrame,
    keys_of: Callable[[pa.StructScalar], np.ndarray],
    max_keys: int,
) -> DataFrame:
    """Probe the filter and return materialized ``levels`` per ``shard`` and ``bundle``.

    ``keys_of`` returns the keys for one row of ``bundles``, and ``max_keys`` is an upper bound on
    the total key count. If there are too many keys per shard, each shard is replicated across
    several tasks.
    """
    num_replicas = max(math.ceil(max_keys / counts.shards / _PROBES_PER_TASK), 1)
    replica_ids = explode(sequence(lit(0), lit(num_replicas - 1))).alias("copy")
    shards_and_probes = (
        map_batches(
            bundles, partial(_build_probes, keys_of, counts.shards), _PROBE_SCHEMA
        )
        .withColumn("copy", pmod(xxhash64("bundle"), lit(num_replicas)))
        .unionByName(
            counts.table.select("shard", "bits", replica_ids), allowMissingColumns=True
        )
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", col("bits").isNull())
    )
    return store(map_batches(shards_and_probes, _evaluate_probes, _PROBE_RESULT_SCHEMA))


def expand_probe_results(keys: np.ndarray, answers: bytes) -> np.ndarray:
    """Return each key's level, given a bundle's probe results concatenated in shard order."""
    order = argsort_by_shard(keys)
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.frombuffer(answers, np.uint8)[
        np.cumsum(run_start_mask(keys[order])) - 1
    ]
    return levels


def _build_probes(
    keys_of: Callable[[pa.StructScalar], np.ndarray],
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_struct_array():
            shard_ids, packed_keys, _ = pack_by_shard(
                distinct_by_shard(keys_of(row)), shards
            )
            bundle_ids = np.full(len(shard_ids), row["bundle"].as_py())
            yield {"shard": shard_ids, "bundle": bundle_ids, "keys": packed_keys}


def _evaluate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Look up each probe's keys in its shard.

    A shard's ``bits`` row must immediately precede its probes. Empty shards have no such row.
    """
    current_shard = {}
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(shards)).tolist(), len(batch)]
        ):
            if bits := batch["bits"][start].as_py():
                current_shard = {shards[start]: np.frombuffer(bits, np.uint64)}
            words = current_shard.get(shards[start], np.zeros(1, np.uint64))
            probes = batch[start:stop].select(["shard", "bundle", "keys"]).drop_null()
            levels = lookup_block_levels(
                words, [unpack_keys(keys) for keys in probes["keys"].to_pylist()]
            )
            yield {
                "shard": probes["shard"],
                "bundle": probes["bundle"],
                "levels": levels,
            }
