"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm import jaccard
from ledgerloom.llm.jaccard import find_jaccard_groups, deduplicate_by_jaccard
from ledgerloom.llm.overlaps import MatrixBlock, count_overlaps
from ledgerloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    corpus,
    lower,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    without_broadcasts,
    split_words,
)
from tests.support import read_feed_rows, get_sample_data_dir, sort_rows, rows_of


def reference_groups(rows, shingle_size=5, threshold_percent=75):
    """Return each row's ID, shingle count, component ID and link count."""
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_words(lower(text))
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    links = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            links[i], links[j] = links[i] + 1, links[j] + 1
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sort_rows(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            links,
            strict=True,
        )
    )


def make_near_duplicates(seed):
    """Generate near-duplicate clusters and chains, many near the threshold and most sharing a passage."""
    rng, texts = random.Random(seed), []
    passage = random_text(rng, 40)
    for n_words, n_variants, chained in (
        (90, 60, False),
        (60, 30, True),
        (12, 20, False),
        (300, 10, True),
    ):
        original = random_text(rng, n_words).split()
        for _ in range(n_variants):
            words = list(original)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = [random_text(rng, 1)]
            original = words if chained else original
            texts.append(
                " ".join(words + [passage] * (n_words != 90 or rng.random() < 0.2))
            )
    texts += [
        f"{passage} {random_text(rng, n_extra_words)}" for n_extra_words in range(25)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 9000)) < rng.random(9000) ** 4 for n_rows in (70, 50)
    )
    blocks = (
        MatrixBlock(np.nonzero(matrix)[1], matrix.sum(axis=1))
        for matrix in (left, right)
    )
    assert np.array_equal(
        count_overlaps(*blocks), left.astype(int) @ right.T.astype(int)
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_small_blocks_preserve_connected_components(spark, width, percent):
    rows = make_near_duplicates(width)
    result = find_jaccard_groups(corpus(spark, rows), width, percent, block_rows=4)
    expected = [row[:3] for row in reference_groups(rows, width, percent)]
    assert rows_of(result, "doc_id", "n_shingles", "component_id") == expected


def test_link_counts_are_exact_at_threshold_and_for_edge_cases(spark):
    boundary_words = [f"e{i}" for i in range(104)]
    rows = [
        *make_near_duplicates(1),
        *edge_case_rows(),
        (500, "One"),
        (None, "ONE"),
        (501, "one one"),
    ]
    rows += [
        (600, " ".join(boundary_words)),
        (601, " ".join(boundary_words[:79])),
        (602, " ".join(boundary_words[26:])),
    ]
    documents = with_conflicting_columns(corpus(without_broadcasts(spark), rows))
    result = find_jaccard_groups(documents, count_links=True, block_rows=16)
    expected = reference_groups(rows)
    assert {(600, 100, 600, 1), (601, 75, 600, 1), (602, 74, 602, 0)} <= set(expected)
    assert (
        rows_of(result, "doc_id", "n_shingles", "component_id", "n_links") == expected
    )


def test_large_cluster_needs_few_block_products_despite_near_misses(spark, monkeypatch):
    product_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(blocks, pairs, *args, **kwargs):
        product_counts.append(pairs.count())
        return original_multiply(blocks, pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    text = random_text(random.Random(1), 100)
    rows = [(i, f"{text} copy{i}") for i in range(800)]
    rows += [
        (i, f"{text} miss{i} {random_text(random.Random(i), 31)}")
        for i in range(800, 824)
    ]
    components = (
        find_jaccard_groups(corpus(spark, rows), block_rows=8)
        .select("component_id")
        .distinct()
    )
    assert rows_of(components) == [(0,), *zip(range(800, 824))]
    # The 100 blocks are compared with one anchor and the three near-miss blocks, not pairwise.
    assert sum(product_counts) < 450


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [*edge_case_rows(), (1, "a b c"), (2, "A  b c"), (None, "a b c"), (3, None)]
    documents = with_conflicting_columns(corpus(spark, rows))
    deduplicated = deduplicate_by_jaccard(documents)
    assert deduplicated.columns == documents.columns
    assert rows_of(deduplicated, "doc_id", "text") == sort_rows(
        {row[:2] for row in edge_case_rows()} | {(1, "a b c"), (3, None)}
    )
    assert deduplicate_by_jaccard(corpus(spark, [])).isEmpty()


def test_sample_document_groups_match_reference(spark):
    rows = [
        tuple(row.values())
        for row in read_feed_rows(get_sample_data_dir("sf0.001"), "documents")
    ]
    assert rows_of(near_duplicate_groups(spark, get_sample_data_dir("sf0.001"))) == [
        row[:3] for row in reference_groups(rows)
    ]
