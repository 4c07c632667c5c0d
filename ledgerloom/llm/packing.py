"""Bin-pack document pieces into training sequences with an island-model genetic algorithm.

Pieces are distributed in length order across shards of a few thousand, so all shards get the same
length distribution. Each shard evolves on several islands, which are separate Spark groups. Between
epochs, a shuffle migrates each island's best packing to the shard's next island. Sequences that the
best packings leave underfilled are then resharded, so leftovers from different shards can combine.

The search uses only item ids and lengths; token ids are joined to their placements at the end.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ledgerloom.llm.arrays import counts_to_offsets, run_start_mask
from ledgerloom.llm.batches import map_groups
from ledgerloom.llm.corpus import prepare_lookup_table, store_with_metrics
from ledgerloom.llm.genetic import IslandOptimizer
from ledgerloom.llm.tokens import ID_TYPE
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import scan_groups, sum_before

_PACKING_SCHEMA = "shard long, island int, items binary, sizes binary, packing binary"
_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, fill long"

# Sequences below this fill ratio are repacked in the next sharding round.
_TIGHT_FILL_RATIO = 0.995
_SHARDING_ROUNDS = 2


@dataclass(frozen=True)
class GeneticSearchSettings:
    """Genetic search parameters. Cost is linear in the number of pieces for any settings."""

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    births_per_epoch: int = 20
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    breeding: GeneticSearchSettings | None = None,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0, and has an arbitrary
    numeric id. Duplicate rows are placed separately. Existing columns with these two names are
    overwritten and all others are preserved. Raises ``ValueError`` if a length is null, below 1 or
    above the capacity.
    """
    indexed_pieces, metrics = store_with_metrics(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("item")
        ),
        fitting=f"count_if(row.length BETWEEN 1 AND {capacity})",
        loose=f"count_if(row.length < {capacity})",
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(f"every length must be between 1 and {capacity}")
    placements = indexed_pieces.selectExpr(
        "item",
        "bigint(row.length) AS length",
        "item AS sequence_id",
        "0L AS offset",
        "bigint(row.length) AS fill",
    )
    is_underfilled = f"fill < {capacity}"
    for _ in range(_SHARDING_ROUNDS):
        repacked = _optimize_placements(
            placements.filter(is_underfilled),
            metrics["loose"],
            capacity,
            breeding or GeneticSearchSettings(),
        )
        placements = placements.filter(f"NOT {is_underfilled}").unionByName(repacked)
        is_underfilled = f"fill < {_TIGHT_FILL_RATIO * capacity}"
        placements, metrics = store_with_metrics(
            placements, loose=f"count_if({is_underfilled})"
        )
    placements = prepare_lookup_table(
        placements.select("item", "sequence_id", "offset")
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col(name))
    return lookup_join(indexed_pieces, placements, ["item"]).select(
        inline(array(output_row))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences and list the pieces' ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
        .withColumn("length", expr(f"octet_length(ids) DIV {ID_TYPE.itemsize}"))
    )


def _optimize_placements(
    placements: DataFrame, n_pieces: int, capacity: int, breeding: GeneticSearchSettings
) -> DataFrame:
    """Repack pieces per shard. Sequences are never split across shards, so no shard gets worse."""
    n_shards = max(math.ceil(n_pieces / breeding.shard_pieces), 1)
    sequence_rank = sum_before("int(offset + length = fill)")
    ranked = scan_groups(
        placements, [], ["fill", "sequence_id", "offset"], n_pieces, rank=sequence_rank
    )
    # Assign shards in snake order so that no shard always gets the longer sequences.
    packings = ranked.selectExpr(
        f"least(pmod(rank, {2 * n_shards}), pmod(-1 - rank, {2 * n_shards})) AS shard",
        f"explode(sequence(0, {breeding.islands - 1})) AS island",
        "item",
        "length",
        "sequence_id",
    )
    for epoch in range(breeding.epochs):
        epoch_fn = partial(_run_epoch, capacity, breeding, epoch)
        packings = map_groups(packings, ["shard", "island"], epoch_fn, _PACKING_SCHEMA)
    return map_groups(
        packings,
        ["shard"],
        partial(_build_best_placements, capacity),
        _PLACEMENT_SCHEMA,
    )


def _decode_arrays(group: pa.Table, column: str) -> list[np.ndarray]:
    """Decode a binary column into arrays, sorted so the result is independent of shuffle order."""
    return [
        np.frombuffer(value, np.int64)
        for value in sorted(group[column].drop_null().to_pylist())
    ]


def _run_epoch(
    capacity: int, breeding: GeneticSearchSettings, epoch: int, group: pa.Table
) -> list[tuple]:
    shard = group["shard"][0].as_py()
    island_id = group["island"][0].as_py()
    rng = np.random.default_rng([breeding.seed, shard, island_id, epoch])
    if epoch == 0:
        group = group.sort_by("item")
        items = group["item"].to_numpy()
        optimizer = IslandOptimizer(group["length"].to_numpy(), capacity, rng)
        initial_packing = np.unique(
            group["sequence_id"].to_numpy(), return_inverse=True
        )[1]
        population = [initial_packing, *optimizer.found(breeding.population)]
    else:
        items = _decode_arrays(group, "items")[0]
        optimizer = IslandOptimizer(_decode_arrays(group, "sizes")[0], capacity, rng)
        population = _decode_arrays(group, "packing")
    elite, *others = optimizer.evolve(
        population, breeding.population, breeding.births_per_epoch
    )
    rows = [
        (shard, island_id, items.tobytes(), optimizer.sizes.tobytes(), elite.tobytes())
    ]
    if epoch + 1 < breeding.epochs:
        rows += [
            (shard, island_id, None, None, packing.tobytes()) for packing in others
        ]
        rows.append(
            (shard, (island_id + 1) % breeding.islands, None, None, elite.tobytes())
        )
    return rows


def _build_best_placements(capacity: int, elites: pa.Table) -> dict[str, np.ndarray]:
    optimizer = IslandOptimizer(
        _decode_arrays(elites, "sizes")[0], capacity, np.random.default_rng(0)
    )
    best_packing = min(_decode_arrays(elites, "packing"), key=optimizer.cost)
    order = np.lexsort((-optimizer.sizes, best_packing))
    items = _decode_arrays(elites, "items")[0][order]
    sizes = optimizer.sizes[order]
    bins = best_packing[order]
    fills = optimizer.fills(best_packing)
    return {
        "item": items,
        "length": sizes,
        "sequence_id": items[run_start_mask(bins)][bins],
        "offset": counts_to_offsets(sizes)[:-1] - counts_to_offsets(fills)[bins],
        "fill": fills[bins],
    }
