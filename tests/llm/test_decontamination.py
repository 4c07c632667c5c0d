"""Test suffix arrays against a naive sort and contamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.decontamination import find_contamination, remove_contaminated
from ledgerloom.llm.queries import benchmark_contamination
from ledgerloom.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    corpus,
    lower,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    read_feed_rows,
    get_sample_data_dir,
    create_df,
    sort_rows,
    rows_of,
)

ITEM_SCHEMA = "item_id long, text string"


def normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_contamination(rows, benchmark_items):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    result = []
    for doc_id, text in {row[:2] for row in rows}:
        words = normalized_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return sort_rows(result)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted_up_to_their_first_zero(tokens):
    tokens = [*tokens, 0]
    suffix_array = build_suffix_array(np.array(tokens), len(tokens)).tolist()
    suffixes = [tokens[start : tokens.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(tokens))) and suffixes == sorted(
        suffixes
    )


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "benchmark_bytes": 400}])
def test_matches_reference_on_repetitive_text_and_edge_cases(spark, limits):
    rng = random.Random(4)

    def generate_text(min_words, max_words):
        return " ".join(
            rng.choices(["a", "B,", "b", "(a)"], k=rng.randint(min_words, max_words))
        )

    benchmark_items = [(i, generate_text(8, 25)) for i in range(15)]
    benchmark_items += [
        (20, None),
        (21, "?!"),
        (22, "One"),
        (None, "two lines"),
        benchmark_items[0],
        (1, "678"),
    ]
    rows = [*((i, generate_text(0, 80)) for i in range(80)), *edge_case_rows()]
    contamination_df = find_contamination(
        with_conflicting_columns(corpus(spark, rows)),
        with_conflicting_columns(create_df(spark, benchmark_items, ITEM_SCHEMA)),
        **limits,
    )
    assert rows_of(
        contamination_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_contamination(rows, benchmark_items)


def test_finds_longest_matches_and_removes_contaminated_documents(spark):
    item_words = [f"w{i}" for i in range(40)]
    rows = [
        (1, " ".join(["so", *item_words[5:30], "and", *item_words[:10]])),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18])),
        (4, None),
        *[(5, random_text(random.Random(1), 50))] * 2,
        (None, " ".join(item_words).upper()),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows))
    benchmark_df = create_df(spark, [(7, " ".join(item_words))], ITEM_SCHEMA)
    matches = (
        find_contamination(docs_df, benchmark_df).filter("doc_id = 1").first().matches
    )
    assert [tuple(match) for match in matches] == [(1, 25, "7", 5), (27, 10, "7", 0)]
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df, "doc_id") == [(2,), (3,), (4,), (5,), (5,)]
    assert remove_contaminated(
        docs_df, create_df(spark, [], ITEM_SCHEMA)
    ).count() == len(rows)
    assert remove_contaminated(corpus(spark, []), benchmark_df).isEmpty()


def test_matches_reference_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows, benchmark_items = (
        [tuple(r.values()) for r in read_feed_rows(data_dir, name)]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination(
            rows, benchmark_items
        )
    ]
    assert any(row[-1] for row in expected)
    assert [
        row[:6] for row in rows_of(benchmark_contamination(spark, data_dir))
    ] == expected
