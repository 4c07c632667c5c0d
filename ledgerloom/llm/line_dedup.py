"""Remove lines that duplicate an earlier line in the corpus, exactly or within a few edits.

This is a segment-partition join (Li, Deng, Wang and Feng, 2011). Each line is indexed under
``max_edits + 1`` disjoint segments, so ``max_edits`` edits must leave at least one intact. Other
lines probe the index with their substrings at the few positions that segment could have shifted to.

Two optimizations limit the number of probes. Segment sizes are rounded, so lines of similar length
share a layout. Half of the segments are positioned from the end of the line, so a difference in
length doesn't shift them. Only hashes are shuffled until two distinct lines are known to share a
segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from ledgerloom.llm.arrays import from_list_array, concat_ranges
from ledgerloom.llm.batches import map_batches, iter_text_slices
from ledgerloom.llm.bloom import selective_join
from ledgerloom.llm.corpus import (
    document_key,
    with_document_key,
    prepare_lookup_table,
    store,
    store_with_metrics,
    sanitize_utf8,
)
from ledgerloom.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    compute_parity_sketches,
    is_within_edit_distance,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ranking import top_n

# When sizing blocks, a line counts as one extra line for every this many characters.
_CHARS_PER_SLOT = 2048

# Replicating a line to this many blocks costs about as much as probing with finer segments.
_VISITED_BLOCKS = 12
_FINE_SEGMENTS = 32

_SKETCHED_BYTES = 1 << 18
_LINE_KEY_COLUMNS = ["doc", "line_no"]


def find_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 3,
    min_fuzzy_chars: int = 32,
    block_lines: int = 1024,
) -> DataFrame:
    """Return ``doc``, zero-based ``line_no`` and ``exact`` for each duplicate of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Two lines are
    duplicates if they are equal, regardless of length, or if both have at least ``min_fuzzy_chars``
    characters and are within ``max_edits`` edits. Blank lines are formatting and are ignored.

    Lines that share a segment are compared in blocks of about ``block_lines``, which bounds task
    size and doesn't affect the result.
    """
    if not 0 <= max_edits < min_fuzzy_chars:
        raise ValueError("max_edits must be at least 0 and less than min_fuzzy_chars")
    lines = (
        documents.select(document_key(), sanitize_utf8())
        .select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("chars", F.length("line"))
        .filter(col("line").rlike(r"\S"))
    )
    hashed_lines = store(
        lines.select(
            "doc",
            "line_no",
            "chars",
            expr(
                "struct(xxhash64(line) AS high, xxhash64(chars, line) AS low) AS digest"
            ),
            when(col("chars") >= min_fuzzy_chars, _segment_keys(max_edits)).alias(
                "keys"
            ),
        )
    )
    exact_duplicates = prepare_lookup_table(_find_exact_duplicates(hashed_lines))
    candidates = _find_candidate_lines(
        hashed_lines, exact_duplicates, max_edits, block_lines
    )
    candidate_lines = selective_join(lines.drop("chars"), candidates, _LINE_KEY_COLUMNS)
    near_matches = _find_near_duplicates(candidate_lines, max_edits, block_lines)
    exact_matches = exact_duplicates.select(
        "doc", explode("copies").alias("line_no"), lit(True).alias("exact")
    )
    return exact_matches.unionByName(near_matches.withColumn("exact", lit(False)))


def remove_duplicate_lines(documents: DataFrame, **settings: int) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from ``text``, keeping every row.

    Adds or overwrites ``n_lines``, ``n_exact_removed`` and ``n_near_removed``; other columns are
    preserved. A null text stays null and has no lines, and a text with all its lines removed is
    empty. Null ids sort first, and different texts with the same id are ordered by hash. Rows with
    the same id and text are treated as one document and get the same result.
    """
    removals = (
        find_duplicate_lines(documents, **settings)
        .groupBy("doc")
        .agg(collect_list("line_no").alias("removed"), count_if("exact").alias("exact"))
    )
    rows = lookup_join(
        with_document_key(documents), prepare_lookup_table(removals), ["doc"], "left"
    ).select(
        "row",
        expr("coalesce(removed, array()) AS removed"),
        expr("coalesce(exact, 0) AS exact"),
        split(sanitize_utf8("row.text"), "\n").alias("lines"),
    )
    remaining_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    cleaned_row = (
        col("row")
        .withField(
            "text",
            when(col("lines").isNotNull(), array_join(expr(remaining_lines_sql), "\n")),
        )
        .withField("n_lines", expr("bigint(coalesce(array_size(lines), 0))"))
        .withField("n_exact_removed", col("exact"))
        .withField("n_near_removed", F.size("removed") - col("exact"))
    )
    return rows.select(inline(array(cleaned_row)))


def _segment_keys(max_edits: int) -> Column:
    """Return a line's hashed probe keys; the first ``max_edits + 1`` are also its index keys.

    If two lines are within ``max_edits``, some segment ``i`` is intact with at most ``i`` edits
    before it and ``max_edits - i`` after it, which bounds its shift relative to either end.
    """

    def build_segment_size_sql(length_sql: str) -> str:
        exact_size = f"greatest(int(({length_sql}) DIV {max_edits + 1}), 1)"
        dropped_bits = f"greatest(length(bin({exact_size})) - 3, 0)"
        return f"shiftleft(shiftright({exact_size}, {dropped_bits}), {dropped_bits})"

    probes = []
    for segment in range(max_edits + 1):
        segments_after = max_edits - segment
        start = (
            f"{segment} * size"
            if segment <= segments_after
            else f"chars - {segments_after + 1} * size"
        )
        max_shift = min(segment, segments_after)
        for shift in range(-max_shift, max_shift + 1):
            key = f"xxhash64(size, {segment}, substring(line, {start} + {shift + 1}, size))"
            probes.append((shift != 0, segment, key))
    keys = ", ".join(key for *_, key in sorted(probes))
    # The size changes at most once per max_edits + 1 lengths, so these three cover every match.
    sizes = ", ".join(
        build_segment_size_sql(f"chars + {delta}")
        for delta in (0, -max_edits, max_edits)
    )
    return expr(
        f"flatten(transform(array_distinct(array({sizes})), size -> array({keys})))"
    )


def _find_exact_duplicates(hashed_lines: DataFrame) -> DataFrame:
    """Return the line numbers of exact duplicates of earlier lines, per document that has any."""
    occurrences = hashed_lines.select("digest", struct("doc", "line_no").alias("place"))
    first_occurrences = (
        occurrences.groupBy("digest")
        .agg(F.min("place").alias("first"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    return (
        lookup_join(occurrences, first_occurrences, ["digest"])
        .filter("place != first")
        .groupBy(col("place.doc").alias("doc"))
        .agg(collect_set("place.line_no").alias("copies"))
    )


def _find_candidate_lines(
    hashed_lines: DataFrame,
    exact_duplicates: DataFrame,
    max_edits: int,
    block_lines: int,
) -> DataFrame:
    """Return lines that share an index key, with their ``buckets``, excluding exact duplicates."""

    def drop_exact_duplicates(lines: DataFrame) -> DataFrame:
        joined = lookup_join(lines, exact_duplicates, ["doc"], "left")
        return joined.filter("copies IS NULL OR NOT array_contains(copies, line_no)")

    def explode_keys(lines: DataFrame) -> DataFrame:
        exploded = lines.select(
            "doc", "line_no", "chars", posexplode("keys").alias("nth", "key")
        )
        return exploded.withColumn("indexed", col("nth") <= max_edits)

    shared_keys = (
        explode_keys(drop_exact_duplicates(hashed_lines))
        .groupBy("key")
        .agg(
            count("*").alias("lines"),
            expr(f"sum(chars DIV {_CHARS_PER_SLOT}) AS extra_slots"),
            F.max("indexed").alias("indexed"),
        )
        .filter("lines > 1 AND indexed")
        .selectExpr("key", f"ceil((lines + extra_slots) / {block_lines}) AS blocks")
    )
    return (
        drop_exact_duplicates(
            selective_join(explode_keys(hashed_lines), shared_keys, ["key"])
        )
        .groupBy("doc", "line_no")
        .agg(collect_set(struct("key", "indexed", "blocks")).alias("buckets"))
    )


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Return the candidates within ``max_edits`` of an earlier line in one of their buckets.

    One match is enough, so each line is first compared within its own block of a bucket. That
    resolves nearly all of a near-duplicate cluster, and only unmatched lines probe the other
    blocks. Lines in buckets with too many blocks are rebucketed first.
    """
    candidates, metrics = store_with_metrics(
        candidates.dropDuplicates(_LINE_KEY_COLUMNS),
        blocks="coalesce(max(array_max(buckets.blocks)), 0)",
    )
    members = candidates.select(*_LINE_KEY_COLUMNS, "line", inline("buckets"))
    first_pass_columns = {
        "block": expr("pmod(xxhash64(doc, line_no), blocks)"),
        "probing": lit(True),
    }
    matched_lines = _search_blocks(
        members.withColumns(first_pass_columns), ["block"], max_edits
    )
    if metrics["blocks"] <= 1:
        return matched_lines

    matched_lines = prepare_lookup_table(
        matched_lines.withColumn("probing", lit(False))
    )
    multi_block_members = lookup_join(
        members.filter("blocks > 1"), matched_lines, _LINE_KEY_COLUMNS, "left"
    ).fillna(True)
    if metrics["blocks"] > _VISITED_BLOCKS:
        is_oversized = col("blocks") > _VISITED_BLOCKS
        rebucketed = _rebucket_by_rare_segments(
            multi_block_members.filter(is_oversized), max_edits
        )
        multi_block_members = store(
            rebucketed.unionByName(
                multi_block_members.filter(~is_oversized).drop("blocks")
            )
        )
    return matched_lines.select(_LINE_KEY_COLUMNS).union(
        _probe_all_blocks(multi_block_members, max_edits, block_lines)
    )


def _rebucket_by_rare_segments(members: DataFrame, max_edits: int) -> DataFrame:
    """Rebucket lines that share a common passage by the segments in which they differ.

    Any ``max_edits + 1`` disjoint segments can index a line, so each line is split into much finer
    segments and indexed under the rarest. This takes many more probes, but only for these lines.
    """
    num_segments = max_edits + 1

    def explode_fine_keys(max_shift: int) -> Column:
        lengths = (f"length(line) + {delta}" for delta in (-max_shift, max_shift))
        rounded_lengths = (
            f"{length} - pmod({length} - {num_segments}, {2 * num_segments})"
            for length in lengths
        )
        size = f"int(least(greatest(span DIV {_FINE_SEGMENTS}, 4), span DIV {num_segments}))"
        key = f"xxhash64(span, start, substring(line, start + shift, {size}))"
        shifted_keys = f"transform(sequence({-max_shift}, {max_shift}), shift -> {key})"
        span_keys = f"flatten(transform(sequence(1, span - {size} + 1, {size}), start -> {shifted_keys}))"
        spans = f"filter(array_distinct(array({', '.join(rounded_lengths)})), span -> span > 0)"
        return expr(f"explode(flatten(transform({spans}, span -> {span_keys}))) AS key")

    lines = store(
        members.groupBy(*_LINE_KEY_COLUMNS, "line")
        .agg(F.max("indexed").alias("indexed"), F.max("probing").alias("probing"))
        .withColumn("id", monotonically_increasing_id())
    )
    index_keys = lines.filter("indexed").select("id", explode_fine_keys(0))
    keys_with_counts = lookup_join(
        index_keys, index_keys.groupBy("key").count(), ["key"]
    )
    rarest_keys = store(
        top_n(keys_with_counts, ["id"], "count, key", num_segments).drop("count")
    )
    probes = lines.filter("probing").select("id", explode_fine_keys(max_edits))
    probes = selective_join(probes, rarest_keys.select("key").distinct(), ["key"])
    entries = store(
        rarest_keys.selectExpr("*", "true AS indexed").union(
            probes.selectExpr("*", "false")
        )
    )
    shared_keys = (
        entries.groupBy("key").agg(expr("min(id) < max(id) AS shared")).filter("shared")
    )
    entries = lookup_join(entries, shared_keys, ["key"], "left_semi")
    return entries.join(lines.select("id", *_LINE_KEY_COLUMNS, "line"), "id").select(
        *_LINE_KEY_COLUMNS, "line", "key", "indexed", expr("NOT indexed AS probing")
    )


def _probe_all_blocks(
    members: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Compare every group of probe lines (``party``) with every index block in the same bucket."""
    block_count_template = f"ceil(sum(1 + length(line) DIV {_CHARS_PER_SLOT}) FILTER (WHERE {{}}) / {block_lines})"
    block_counts = members.groupBy("key").agg(
        expr(block_count_template.format("indexed")).alias("blocks"),
        expr(block_count_template.format("probing")).alias("parties"),
    )
    members = lookup_join(
        members.drop("blocks"), prepare_lookup_table(block_counts.dropna()), ["key"]
    )
    index_side = members.filter("indexed").withColumns(
        {
            "block": expr("pmod(xxhash64(doc, line_no), blocks)"),
            "party": expr("explode(sequence(0, parties - 1))"),
            "probing": lit(False),
        }
    )
    probe_side = members.filter("probing").withColumns(
        {
            "block": expr("explode(sequence(0, blocks - 1))"),
            "party": expr("pmod(xxhash64(doc, line_no), parties)"),
            "indexed": lit(False),
        }
    )
    return _search_blocks(
        index_side.unionByName(probe_side), ["block", "party"], max_edits
    )


def _search_blocks(members: DataFrame, block: list[str], max_edits: int) -> DataFrame:
    line_struct = struct("doc", "line_no", "indexed", "probing", "line")
    blocks = members.groupBy("key", *block).agg(
        sort_array(collect_list(line_struct)).alias("lines")
    )
    schema = "doc struct<doc_id: long, text_hash: long>, line_no int"
    return map_batches(
        blocks.select("lines"), partial(_verify_candidates, max_edits), schema
    ).distinct()


def _verify_candidates(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Scan each block backward from each probe line until a match within ``max_edits`` is found."""
    for batch in batches:
        members, counts = from_list_array(batch["lines"])
        texts = members.field("line")
        lines = texts.to_pylist()
        lengths = np.array([len(line) for line in lines])
        sketches = np.concatenate(
            [
                compute_parity_sketches(lines[text_slice])
                for text_slice in iter_text_slices(texts, _SKETCHED_BYTES)
            ]
        )
        is_indexed = members.field("indexed").to_numpy(False)
        position_in_block = concat_ranges(0, counts)
        is_duplicate = np.zeros(len(lines), bool)
        probe_indices = np.flatnonzero(members.field("probing").to_numpy(False))
        for lag in range(1, counts.max(initial=0)):
            probe_indices = probe_indices[
                (position_in_block[probe_indices] >= lag) & ~is_duplicate[probe_indices]
            ]
            candidates = probe_indices[is_indexed[probe_indices - lag]]
            candidates = candidates[
                np.abs(lengths[candidates] - lengths[candidates - lag]) <= max_edits
            ]
            hamming_distances = np.bitwise_count(
                sketches[candidates] ^ sketches[candidates - lag]
            ).sum(axis=1)
            for i in candidates[
                hamming_distances <= SKETCH_BITS_PER_EDIT * max_edits
            ].tolist():
                line, earlier_line = lines[i], lines[i - lag]
                # Skip self-matches: a line that probes its own segment appears in the block twice.
                is_duplicate[i] = line != earlier_line and is_within_edit_distance(
                    line, earlier_line, max_edits
                )
        yield {
            name: members.field(name).filter(is_duplicate) for name in _LINE_KEY_COLUMNS
        }
