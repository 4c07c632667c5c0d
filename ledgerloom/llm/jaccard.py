"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

With one row per document and one column per shingle, the matrix times its transpose gives the size
of every intersection. Size bounds allow nearly all of that product to be skipped:

1. Rows with too many unique shingles can't reach the threshold with any other row and are pruned.
2. Identical rows are deduplicated.
3. Prefix filtering: with shingles sorted rarest first, two similar rows share a shingle in their
   prefixes (Xiao, Wang, Lin and Yu, 2008). Rows are grouped into small blocks of likely matches,
   and two blocks are multiplied only if they share a prefix shingle. Common passages sort last,
   which keeps them out of the prefixes.
4. Each product is reduced inside its task to one edge per matched row, so pairs are never written.
   Blocks whose rows are already known to be connected aren't multiplied, so the cost of a large
   near-duplicate cluster is linear in its size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from ledgerloom.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    run_start_mask,
    segment_sums,
    to_list_array,
)
from ledgerloom.llm.batches import map_batches, make_text_udf
from ledgerloom.llm.corpus import (
    document_id,
    document_key,
    with_document_key,
    prepare_lookup_table,
    store,
    sanitize_utf8,
)
from ledgerloom.llm.overlaps import MatrixBlock, find_component_roots, count_overlaps
from ledgerloom.llm.words import find_words, shingle_hashes
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup_join

# When sizing blocks, a row counts as one extra row for every this many columns.
_COLUMNS_PER_SLOT = 512

_EDGE_SCHEMA = "node long, root long, links long"


def find_jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    count_links: bool = False,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` for each row.

    Each document is represented as a set of shingles, after lowercasing A to Z and splitting on
    ASCII whitespace; a text shorter than ``shingle_words`` is a single shingle. Two documents are
    linked if their Jaccard similarity is at least ``min_percent``. ``component_id`` is the smallest
    id in the connected component, and ``is_first`` marks the document with that id. Shingles are
    compared by 64-bit hashes.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. Products of
    connected blocks can't be skipped then, so the cost of a cluster of distinct near-duplicates is
    quadratic in its size.

    Null, empty and blank texts have no shingles and no links. Repeated rows are treated like any
    other duplicate. Rows with a null id are also linked, but sort last. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and min_percent from 1 to 100"
        )
    rows = store(_build_incidence_rows(documents, shingle_words, min_percent))
    sort_key = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct_sets = prepare_lookup_table(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("row_id").alias("node"),
            count("*").alias("copies"),
            F.min(sort_key).alias("rank"),
        )
    )
    matrix = lookup_join(
        rows.selectExpr("row_id AS node", "size", "shingles"),
        distinct_sets.select("node", "copies"),
        ["node"],
    )
    matrix = store(_sort_shingles_by_rarity(matrix, min_percent))
    if count_links:
        edges = _compare_all_block_pairs(matrix, min_percent, block_rows)
        labels = _find_components(edges)
    else:
        labels = _label_components(matrix, min_percent, block_rows)

    labeled_sets = lookup_join(distinct_sets, labels, ["node"], "left").withColumn(
        "label", coalesce("label", "node")
    )
    first_docs = labeled_sets.groupBy("label").agg(F.min("rank")["doc"].alias("first"))
    labeled_sets = lookup_join(
        labeled_sets, prepare_lookup_table(first_docs), ["label"]
    )
    extra_columns = {}
    if count_links:
        link_counts = prepare_lookup_table(
            edges.groupBy("node").agg(F.sum("links").alias("links"))
        )
        labeled_sets = lookup_join(labeled_sets, link_counts, ["node"], "left")
        extra_columns["n_links"] = expr("coalesce(links, 0) + coalesce(copies - 1, 0)")
    groups = prepare_lookup_table(labeled_sets.drop("node", "label", "rank"))
    return lookup_join(
        rows.select("doc", "size", "digest"), groups, ["digest"], "left"
    ).select(
        "doc",
        "doc.doc_id",
        col("size").alias("n_shingles"),
        expr("coalesce(first, doc).doc_id AS component_id"),
        expr("coalesce(first, doc) = doc AS is_first"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def deduplicate_by_jaccard(documents: DataFrame, **settings: int) -> DataFrame:
    """Keep the first row of each group from :func:`find_jaccard_groups`, with all its columns.

    Each text without words forms its own group. Rows with the same id and text are reduced to one.
    """
    duplicate_docs = prepare_lookup_table(
        find_jaccard_groups(documents, **settings)
        .groupBy("doc")
        .agg(F.max("is_first").alias("is_first"), count("*").alias("rows"))
        .filter("NOT is_first OR rows > 1")
        .select("doc", "is_first")
    )
    rows = with_document_key(documents)
    deduplicated = lookup_join(rows, duplicate_docs, ["doc"], "left_anti")
    repeated_first_docs = duplicate_docs.filter("is_first")
    if not repeated_first_docs.isEmpty():
        rows_by_doc = lookup_join(
            rows, repeated_first_docs, ["doc"], "left_semi"
        ).groupBy("doc")
        deduplicated = deduplicated.unionByName(
            rows_by_doc.agg(min_by("row", expr("string(row)")).alias("row"))
        )
    return deduplicated.select("row.*")


def _build_shingle_sets(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text in ascending order, and their offsets."""
    words = find_words(texts)
    shingles, counts = shingle_hashes(words.hashes(), words.counts, shingle_words)
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_offsets(segment_sums(is_first, offsets))


def _build_incidence_rows(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's ``size``, plus its digest and shingles unless it provably has no match.

    A row can match only if at most ``100 - percent`` percent of its shingles are unique to it. To
    show that a typical row exceeds this limit, it is enough to count the unique shingles in a fixed
    hash range covering about 1.5 times that fraction.
    """
    max_sampled_hash = np.uint64((2**64 - 1) * min(3 * (100 - percent) + 2, 200) // 200)

    def sample_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = _build_shingle_sets(shingle_words, texts)
        in_sample = shingles <= max_sampled_hash
        return to_list_array(
            shingles[in_sample].view(np.int64), segment_sums(in_sample, offsets)
        )

    def build_rows(texts: pa.Array, unique_counts: pa.Array) -> dict:
        shingles, offsets = _build_shingle_sets(shingle_words, texts)
        sizes = np.diff(offsets)
        is_candidate = (sizes > 0) & (
            100 * (sizes - unique_counts.fill_null(0).to_numpy()) >= percent * sizes
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop]) if needs_digest else None
            for needs_digest, (start, stop) in zip(
                is_candidate, pairwise(offsets.tolist()), strict=True
            )
        ]
        candidate_shingles = shingles[np.repeat(is_candidate, sizes)].view(np.int64)
        return {
            "size": sizes,
            "digest": digests,
            "shingles": to_list_array(candidate_shingles, sizes * is_candidate),
        }

    sampled_shingles = make_text_udf(sample_shingles, "array<long>")(sanitize_utf8())
    unique_shingles = (
        documents.select(document_id(), sampled_shingles.alias("shingles"))
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
        .filter("rows = 1")
        .select("doc_id", lit(True).alias("is_column"))
    )
    # Shingles can't be attributed to one of several rows sharing an id, so those rows aren't pruned.
    unique_counts_by_id = (
        unique_shingles.unionByName(
            documents.select(document_id(), lit(False).alias("is_column"))
        )
        .groupBy("doc_id")
        .agg(
            count_if("is_column").alias("own"),
            count_if(~col("is_column")).alias("rows"),
        )
        .filter("rows = 1")
        .drop("rows")
    )
    texts = documents.select(document_key(), document_id(), sanitize_utf8())
    build_rows_udf = make_text_udf(
        build_rows, "size long, digest binary, shingles array<long>"
    )
    return (
        lookup_join(
            texts, prepare_lookup_table(unique_counts_by_id), ["doc_id"], "left"
        )
        .select("doc", build_rows_udf("text", "own").alias("row"))
        .select("doc", "row.*", monotonically_increasing_id().alias("row_id"))
    )


def _sort_shingles_by_rarity(matrix: DataFrame, percent: int) -> DataFrame:
    """Keep each row's shared ``shingles``, sorted rarest first, and compute its prefix lengths.

    If two rows match, the smaller row's index prefix (length ``indexed``) shares a shingle with the
    other's probe prefix (length ``leading``). Shingles unique to a row would sort first, so they
    shorten both prefixes. ``home`` is the blocking key: the minimum shingle in the probe prefix,
    which near-duplicates usually share.
    """
    entries = matrix.select("node", explode("shingles").alias("shingle"))
    shared_shingles = (
        entries.groupBy("shingle").agg(count("*").alias("rows")).filter("rows > 1")
    )
    sorted_shingles = (
        lookup_join(entries, shared_shingles, ["shingle"])
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(rows, shingle))).shingle AS shingles")
        )
    )

    def build_prefix_length_sql(numerator: int, denominator: int) -> str:
        min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        return f"int(size(shingles) - {min_overlap} + 1)"

    return (
        sorted_shingles.join(matrix.select("node", "size", "copies"), "node")
        .withColumn("leading", expr(build_prefix_length_sql(percent, 100)))
        .withColumn(
            "indexed", expr(build_prefix_length_sql(2 * percent, 100 + percent))
        )
        .filter(col("leading") > 0)
        .withColumn("home", array_min(F.slice("shingles", 1, col("leading"))))
        .withColumn("label", col("node"))
    )


def _label_components(matrix: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Assign a common ``label`` to the linked nodes of each connected component.

    The first pass multiplies each block with itself and with one anchor block per prefix shingle,
    which finds nearly all connections. Rows whose prefix shingles still span several labels are
    then regrouped, with each large component in its own blocks, and a second pass computes every
    product that could merge components.
    """
    blocks = _group_into_blocks(matrix, block_rows)
    prefixes = _find_cross_block_prefixes(blocks)
    labels = _find_components(
        _multiply(blocks, _build_block_pairs(prefixes, "anchor"), percent)
    )

    prefixes = _apply_labels(prefixes, labels, "label")
    label_conflicts = prefixes.groupBy("shingle").agg(
        expr("min(label) < max(label) AS disputed")
    )
    label_conflicts = lookup_join(
        prefixes, prepare_lookup_table(label_conflicts.filter("disputed")), ["shingle"]
    )
    unresolved_nodes = prepare_lookup_table(
        label_conflicts.select("node", "label").distinct()
    )
    if unresolved_nodes.isEmpty():
        return labels
    large_components = prepare_lookup_table(
        unresolved_nodes.groupBy("label").count().filter(col("count") > block_rows)
    )
    rows = lookup_join(matrix.drop("label"), unresolved_nodes, ["node"])
    rows = lookup_join(rows, large_components, ["label"], "left")
    rows = store(
        rows.withColumn("home", expr("if(count IS NULL, home, xxhash64(home, label))"))
    )
    new_edges = _compare_all_block_pairs(rows, percent, block_rows)
    merged_labels = _find_components(
        _apply_labels(_apply_labels(new_edges, labels, "node"), labels, "root")
    )
    newly_linked = lookup_join(merged_labels, labels, ["node"], "left_anti")
    return prepare_lookup_table(
        _apply_labels(labels, merged_labels, "label").unionByName(newly_linked)
    )


def _compare_all_block_pairs(
    matrix: DataFrame, percent: int, block_rows: int
) -> DataFrame:
    """Return edges from all blocks that share a prefix shingle, unless its rows all have one label.

    Blocks with a shingle's most common label are paired only with its remaining blocks.
    """
    blocks = _group_into_blocks(matrix, block_rows)
    shingle_blocks = store(
        _find_cross_block_prefixes(blocks)
        .groupBy("shingle", "block")
        .agg(
            expr("if(min(label) = max(label), min(label), NULL) AS label"),
            F.max("indexed").alias("indexed"),
        )
    )
    most_common_labels = (
        shingle_blocks.filter("label IS NOT NULL")
        .groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(expr("max(struct(count, label)).label AS label"))
    )
    remaining_blocks = lookup_join(
        shingle_blocks,
        prepare_lookup_table(most_common_labels),
        ["shingle", "label"],
        "left_anti",
    )
    candidate_pairs = shingle_blocks.join(
        remaining_blocks.selectExpr("shingle", "struct(*) AS stray"), "shingle"
    ).filter("(indexed OR stray.indexed) AND NOT coalesce(label = stray.label, false)")
    return _multiply(
        blocks, _build_block_pairs(candidate_pairs, "stray.block"), percent
    )


def _group_into_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Group rows into blocks by ``home``, salting groups that are too large for one block."""
    slots_sql = f"sum(1 + size(shingles) DIV {_COLUMNS_PER_SLOT})"
    block_counts = rows.groupBy("home").agg(
        expr(f"ceil({slots_sql} / {block_rows}) AS parts")
    )
    row_struct = struct(
        "node", "label", "size", "copies", "leading", "indexed", "shingles"
    )
    return store(
        lookup_join(
            rows,
            prepare_lookup_table(block_counts.filter("parts > 1")),
            ["home"],
            "left",
        )
        .groupBy("home", expr("pmod(xxhash64(node), parts)"))
        .agg(F.min("node").alias("block"), collect_list(row_struct).alias("rows"))
        .select("block", "rows")
    )


def _find_cross_block_prefixes(blocks: DataFrame) -> DataFrame:
    """Return each row's prefix shingles that span several blocks, with an ``anchor`` block."""
    id_columns = ("block", "node", "label")
    prefixes = (
        blocks.select("block", inline("rows"))
        .select(
            *id_columns, "indexed", posexplode(F.slice("shingles", 1, col("leading")))
        )
        .selectExpr(*id_columns, "col AS shingle", "pos < indexed AS indexed")
    )
    anchors = (
        prefixes.groupBy("shingle")
        .agg(
            expr("min(block) FILTER (WHERE indexed) AS anchor"),
            expr("min(block) < max(block) AS crosses"),
        )
        .filter("crosses AND anchor IS NOT NULL")
    )
    return store(
        lookup_join(
            prefixes, prepare_lookup_table(anchors.drop("crosses")), ["shingle"]
        )
    )


def _find_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges.selectExpr("node AS a", "root AS b"))
    return prepare_lookup_table(components.toDF("node", "label"))


def _apply_labels(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one."""
    joined = lookup_join(rows, labels.toDF(column, "new"), [column], "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def _build_block_pairs(rows: DataFrame, other_column: str) -> DataFrame:
    pairs = rows.selectExpr(
        f"least(block, {other_column}) AS one",
        f"greatest(block, {other_column}) AS other",
    )
    return pairs.filter("one < other").distinct()


def _multiply(blocks: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Multiply every block with itself and each of the block ``pairs``, and return the edges."""
    tiles = pairs
    # Anchor blocks appear in many pairs, which skews the join. Joining them last makes the rows
    # large enough for Spark to split the skewed partitions.
    for side in ("other", "one"):
        tiles = lookup_join(tiles, blocks.toDF(side, f"{side}_rows"), [side])
    tiles = tiles.repartition("one", "other").select("one_rows", "other_rows")
    tiles = tiles.unionByName(
        blocks.selectExpr("rows AS one_rows"), allowMissingColumns=True
    )
    return store(
        map_batches(tiles, partial(_compute_edge_batches, percent), _EDGE_SCHEMA)
    )


def _compute_edge_batches(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        tiles = zip(batch["one_rows"], batch["other_rows"], strict=True)
        edges = np.hstack(
            [
                _compute_tile_edges(percent, left.values, right.values)
                for left, right in tiles
            ]
        )
        yield dict(zip(("node", "root", "links"), edges, strict=True))


def _compute_tile_edges(
    percent: int, left: pa.StructArray, right: pa.StructArray | None
) -> np.ndarray:
    """Return the node, local component root and link count of each linked row in this tile."""
    sides = [left] if right is None else [left, right]
    blocks = []
    for side in sides:
        shingles, counts = from_list_array(side.field("shingles"))
        blocks.append(MatrixBlock(shingles.to_numpy(), counts))
    nodes, sizes, copies = (
        np.concatenate([side.field(name).to_numpy() for side in sides])
        for name in ("node", "size", "copies")
    )
    right_offset = len(nodes) - blocks[-1].height
    overlaps = count_overlaps(blocks[0], blocks[-1])
    is_linked = (100 + percent) * overlaps >= percent * (
        sizes[: len(left), None] + sizes[right_offset:]
    )
    src, dst = np.nonzero(np.triu(is_linked, 1) if right is None else is_linked)
    dst += right_offset
    link_counts = np.bincount(src, copies[dst], len(nodes))
    link_counts += np.bincount(dst, copies[src], len(nodes))
    roots = nodes[find_component_roots(len(nodes), src, dst)]
    return np.stack([nodes, roots, link_counts.astype(np.int64)])[:, link_counts > 0]
