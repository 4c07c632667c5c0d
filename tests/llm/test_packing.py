"""Test tokenization against the reference tokenizer, and packing with exact round trips and bounds."""

import json
import math
import os
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.genetic import IslandOptimizer
from ledgerloom.llm.packing import (
    GeneticSearchSettings,
    assemble_sequences,
    pack_pieces,
)
from ledgerloom.llm.queries import packed_documents, packing_manifest
from ledgerloom.llm.tokens import (
    DEFAULT_TOKENIZER,
    CachingEncoder,
    is_plain_byte_level,
    tokenize_into_pieces,
)
from tests.llm.support import (
    corpus,
    edge_case_rows,
    with_conflicting_columns,
    without_broadcasts,
)
from tests.support import (
    read_feed_rows,
    get_sample_data_dir,
    create_df,
    sort_rows,
    rows_of,
)

SPACES = [" ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", "\u2003"]
FRAGMENTS = [*SPACES, "the", "'s", "'", "é", "12", "!", ".", ",", "東", "<|endoftext|>"]


@cache
def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def tokenizer_and_encoder(text):
    return Tokenizer.from_str(text), CachingEncoder(text, is_plain_byte_level(text))


def reference_pieces(rows, max_tokens=2048):
    tokenizer, _ = tokenizer_and_encoder(definition())
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for i, stop in enumerate(reversed(range(len(ids), 0, -max_tokens))):
            start = max(stop - max_tokens, 0)
            pieces.append(
                (doc_id, i, start, stop - start, zlib.crc32(ids[start:stop].tobytes()))
            )
    return sort_rows(pieces)


def count_sequences(packed, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def assert_encodes_like_the_tokenizer(tokenizer_json, texts):
    tokenizer, encoder = tokenizer_and_encoder(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    assert_encodes_like_the_tokenizer(definition(), texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert is_plain_byte_level(definition())
    prefix_space_config = json.loads(definition())
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    for tokenizer_json in (
        definition("word_bpe_49k.json"),
        json.dumps(prefix_space_config),
    ):
        assert_encodes_like_the_tokenizer(
            tokenizer_json, ["Some Words  here", "", "and\nmore"]
        )


def test_genetic_search_outperforms_best_fit_decreasing():
    rng = np.random.default_rng(0)
    # Sixty triples that each fill a bin exactly, a case where greedy packing is known to be suboptimal.
    first = rng.integers(380, 490, 60)
    second = rng.integers(251, 260, 60)
    optimizer = IslandOptimizer(
        np.concatenate([first, second, 1000 - first - second]), 1000, rng
    )
    population = optimizer.found(4)
    best = optimizer.evolve(population, 4, births=400)[0]
    assert optimizer.fills(best).max() <= 1000 and optimizer.fills(best).sum() == 60_000
    assert (
        60
        <= optimizer.cost(best)[0]
        < min(optimizer.cost(packing)[0] for packing in population)
    )


def test_sharded_packing_is_within_one_percent_of_single_greedy_pass(spark):
    lengths = np.random.default_rng(1).integers(1, 129, 3000)
    pieces = create_df(
        without_broadcasts(spark),
        [(int(n), "x") for n in lengths],
        "length int, offset string",
    )
    packed = pack_pieces(pieces, 128, GeneticSearchSettings(shard_pieces=400))
    optimizer = IslandOptimizer(lengths, 128, np.random.default_rng(0))
    assert sorted(n for (n,) in rows_of(packed, "length")) == sorted(lengths)
    assert (
        count_sequences(packed, 128) <= 1.01 * optimizer.cost(optimizer.found(1)[0])[0]
    )
    with pytest.raises(ValueError, match="between 1 and 100"):
        pack_pieces(pieces, 100)


def test_sample_document_packing_is_near_optimal(spark):
    packed = packed_documents(spark, get_sample_data_dir("sf0.01"))
    expected = reference_pieces(
        tuple(row.values())
        for row in read_feed_rows(get_sample_data_dir("sf0.01"), "documents")
    )
    assert (
        rows_of(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        count_sequences(packed, 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_sequences_decode_to_original_documents(spark):
    texts = [" a" * 7, " a" * 8, " b" * 15, "Short one.", ""]
    pieces = tokenize_into_pieces(corpus(spark, enumerate(texts)), max_tokens=8)
    packed = pack_pieces(pieces, 8)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    ids = defaultdict(list)
    lengths = defaultdict(list)
    for row in packed.orderBy("piece").collect():
        ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
        lengths[row.doc_id].append(row.length)
    tokenizer, _ = tokenizer_and_encoder(definition())
    assert [tokenizer.decode(ids[doc_id][:-1]) for doc_id in range(5)] == texts
    assert [lengths[doc_id] for doc_id in range(5)] == [[8], [1, 8], [8, 8], [4], [1]]


def test_handles_edge_case_rows_and_empty_input(spark):
    packed = packing_manifest(with_conflicting_columns(corpus(spark, edge_case_rows())))
    assert rows_of(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == reference_pieces(edge_case_rows())
    assert count_sequences(packed, 2048)
    assert packing_manifest(corpus(spark, [])).isEmpty()
