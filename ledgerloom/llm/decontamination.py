"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards and builds a word-level suffix array per shard. Searching
every shard for every suffix of every benchmark item yields the longest exact matches and all their
positions. The corpus is never shuffled, and words are compared exactly, not by hash.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, collect_set, flatten, sort_array

from ledgerloom.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from ledgerloom.llm.batches import map_batches, slice_batches
from ledgerloom.llm.corpus import (
    document_key,
    with_document_key,
    prepare_lookup_table,
    store,
    store_with_metrics,
    sanitize_utf8,
)
from ledgerloom.llm.suffix_array import build_suffix_array, search_suffixes
from ledgerloom.llm.words import ALPHANUMERIC, Words, find_words
from ledgerloom.operators.joins import lookup_join

_MATCH_TYPE = "struct<start: long, length: long, item_id: string, item_start: long>"
_FINDINGS_SCHEMA = (
    "doc struct<doc_id: long, text_hash: long>, n_words long,"
    f" matches array<{_MATCH_TYPE}>, item_ids array<string>"
)

_COVERED_WORDS_SQL = """aggregate(
    matches,
    struct(0L AS words, 0L AS reach),
    (seen, m) -> struct(
        seen.words + greatest(m.start + m.length - greatest(m.start, seen.reach), 0) AS words,
        greatest(seen.reach, m.start + m.length) AS reach
    ),
    seen -> seen.words
)"""


class _EncodedItems(NamedTuple):
    """Benchmark items encoded as one sequence of token IDs, with a 0 after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    benchmark_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with only A-Z lowercased. A
    match is ``window`` or more consecutive words of an item, or the whole item if it is shorter.

    - ``doc``, ``doc_id``, ``n_words`` and ``n_hit`` (the number of words covered by any match).
    - ``matches``: the longest matches, as ``start``, ``length``, ``item_id`` and ``item_start``,
      measured in words with zero-based offsets. Ties go to the item ID that sorts first.
    - ``item_ids``: the IDs of all matching items, as sorted strings.

    Null or empty text has no words in either input. Items with a null ID count towards ``n_hit``
    but are omitted from ``item_ids``. Both inputs are deduplicated by ID and text, and other
    columns are ignored.

    The benchmark is sent to the tasks in chunks of about ``benchmark_bytes``, one pass per chunk.
    """
    items, metrics = store_with_metrics(
        benchmark.select(col("item_id").cast("string"), sanitize_utf8()).distinct(),
        bytes="coalesce(sum(octet_length(concat_ws(' ', item_id, text))), 0)",
    )
    num_chunks = max(math.ceil(metrics["bytes"] / benchmark_bytes), 1)
    texts = documents.select(document_key(), sanitize_utf8())

    def search_chunk(chunk_id: int) -> DataFrame:
        chunk = items.filter(
            f"pmod(xxhash64(item_id, text), {num_chunks}) = {chunk_id}"
        ).toArrow()
        search_fn = partial(_search_shards, _encode_items(chunk, window), shard_bytes)
        return store(map_batches(texts, search_fn, _FINDINGS_SCHEMA))

    def merge_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)

    return (
        reduce(DataFrame.unionByName, map(search_chunk, range(num_chunks)))
        .groupBy("doc", "n_words")
        .agg(merge_arrays("matches"), merge_arrays("item_ids"))
        .selectExpr(
            "doc",
            "doc.doc_id",
            "n_words",
            f"{_COVERED_WORDS_SQL} AS n_hit",
            "matches",
            "item_ids",
        )
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, with all their columns.

    Rows with null or empty text are kept, and duplicate rows are kept or dropped together. An empty
    benchmark removes nothing.
    """
    contaminated = (
        find_contamination(documents, benchmark, **options)
        .filter("n_hit > 0")
        .select("doc")
    )
    clean = lookup_join(
        with_document_key(documents),
        prepare_lookup_table(contaminated),
        ["doc"],
        "left_anti",
    )
    return clean.select("row.*")


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode texts as one token ID sequence, using 0 for end of text and unknown words."""
    offsets = counts_to_offsets(words.counts + 1)
    tokens = np.zeros(offsets[-1], np.int32)
    vocab_indices = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
    tokens[concat_ranges(offsets[:-1], words.counts)] = vocab_indices + 1
    return tokens


def _encode_items(items: pa.Table, window: int) -> _EncodedItems:
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    words = find_words(items["text"].combine_chunks(), ALPHANUMERIC)
    vocabulary = words.strings().unique()
    tokens = _encode_words(words, vocabulary)
    offsets = counts_to_offsets(words.counts + 1)
    ids = items["item_id"].combine_chunks()
    return _EncodedItems(
        ids, vocabulary, tokens, offsets, np.minimum(words.counts, window)
    )


def _search_shards(
    items: _EncodedItems, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    pos_to_item = counts_to_parent_indices(np.diff(items.starts))
    for shard in slice_batches(batches, shard_bytes):
        # Tokenize in smaller batches: tokenization needs far more memory than the token IDs do.
        tokenized = (
            find_words(batch["text"], ALPHANUMERIC) for batch in slice_batches([shard])
        )
        encoded = [
            (_encode_words(words, items.vocabulary), words.counts)
            for words in tokenized
        ]
        tokens, counts = map(np.concatenate, zip(*encoded, strict=True))
        offsets = counts_to_offsets(counts + 1)
        pos_to_doc = counts_to_parent_indices(counts + 1)
        lengths, item_positions, hits = _find_longest_matches(
            tokens, pos_to_doc, items, pos_to_item
        )

        # Drop nested matches: a match that ends no later than an earlier one is contained in it.
        positions = np.flatnonzero(lengths)
        max_ends = np.maximum.accumulate(positions + lengths[positions])
        positions = positions[np.diff(max_ends, prepend=0) > 0]
        doc_indices = pos_to_doc[positions]
        item_indices = pos_to_item[item_positions[positions]]
        matches = {
            "start": positions - offsets[doc_indices],
            "length": lengths[positions],
            "item_id": items.ids.take(item_indices),
            "item_start": item_positions[positions] - items.starts[item_indices],
        }
        hits = hits.filter(items.ids.take(hits["item"]).is_valid()).sort_by("text")
        yield {
            "doc": shard["doc"],
            "n_words": counts,
            "matches": to_list_array(
                pa.record_batch(matches).to_struct_array(),
                np.bincount(doc_indices, minlength=len(shard)),
            ),
            "item_ids": to_list_array(
                items.ids.take(hits["item"].to_numpy()),
                np.bincount(hits["text"].to_numpy(), minlength=len(shard)),
            ),
        }


def _find_longest_matches(
    tokens: np.ndarray,
    pos_to_doc: np.ndarray,
    items: _EncodedItems,
    pos_to_item: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Find the longest benchmark match at each token position.

    Return the match lengths, their positions in the benchmark, and all matching document-item pairs.
    """
    suffixes = build_suffix_array(tokens, np.diff(items.starts).max(initial=0))
    lengths, item_positions = np.zeros((2, len(tokens)), np.int64)
    hits = [_distinct(text=lengths[:0], item=lengths[:0])]
    for result in search_suffixes(tokens, suffixes, items.tokens):
        window = items.windows[pos_to_item[result.patterns]]
        patterns, low, high = (field[window <= result.length] for field in result[1:])
        # Items that share a passage map to the same suffix range, so scan each range only once.
        passages, first_indices = np.unique(low, return_index=True)
        occurrences = high[first_indices] - passages
        positions = suffixes[concat_ranges(passages, occurrences)]
        lengths[positions] = result.length
        item_positions[positions] = np.repeat(patterns[first_indices], occurrences)
        if (is_new_match := window == result.length).any():
            passage_docs = _distinct(
                passage=np.repeat(passages, occurrences), text=pos_to_doc[positions]
            )
            passage_items = _distinct(
                passage=result.low[is_new_match],
                item=pos_to_item[result.patterns[is_new_match]],
            )
            pairs = passage_docs.join(
                passage_items, "passage", join_type="inner", use_threads=False
            )
            hits.append(_distinct(text=pairs["text"], item=pairs["item"]))
    return lengths, item_positions, pa.concat_tables(hits)


def _distinct(**columns: np.ndarray | pa.ChunkedArray) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
