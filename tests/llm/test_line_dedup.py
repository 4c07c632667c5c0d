"""Test line deduplication against a brute-force comparison with all earlier lines."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import line_dedup
from ledgerloom.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    compute_parity_sketches,
    is_within_edit_distance,
)
from ledgerloom.llm.line_dedup import remove_duplicate_lines
from tests.llm.support import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    without_broadcasts,
)
from tests.support import sort_rows, rows_of

RESULT_COLUMNS = ("doc_id", "text", "n_exact_removed", "n_near_removed")


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(line), rng.randrange(len(line)), rng.randrange(len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "q", "é", "\U0001f600"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def reference_dedup(rows, max_edits):
    seen_lines, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        n_exact_removed = 0
        n_near_removed = 0
        for line in text.split("\n"):
            if line.strip() and line in seen_lines:
                n_exact_removed += 1
            elif len(line) >= 32 and any(
                len(seen) >= 32 and is_within_edit_distance(line, seen, max_edits)
                for seen in seen_lines
            ):
                n_near_removed += 1
            else:
                retained_lines.append(line)
            seen_lines.add(line)
        result.append(
            (doc_id, "\n".join(retained_lines), n_exact_removed, n_near_removed)
        )
    return result


def as_documents(rng, lines):
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_check_and_sketch_agree_with_full_edit_distance(left, right, max_edits):
    distance = edit_distance(left, right)
    assert is_within_edit_distance(left, right, max_edits) == (distance <= max_edits)
    sketches = compute_parity_sketches([left, right])
    assert (
        np.bitwise_count(sketches[0] ^ sketches[1]).sum()
        <= SKETCH_BITS_PER_EDIT * distance
    )


def test_banded_check_matches_reference_on_long_lines():
    rng = random.Random(1)
    for _ in range(150):
        line = random_text(rng, 20, "a b ab")
        edited = apply_random_edits(rng, line, rng.randint(0, 7))
        assert is_within_edit_distance(line, edited, 3) == (
            edit_distance(line, edited) <= 3
        )


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_finds_all_near_duplicates_across_line_lengths(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        random_text(rng, 200)[:length]
        for length in [*range(17, 100, 2), *range(124, 132), 255, 256]
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 4))
        for line in originals
        for _ in range(12)
    ]
    rows = as_documents(rng, lines)
    result = remove_duplicate_lines(corpus(spark, rows), max_edits=max_edits)
    assert rows_of(result, *RESULT_COLUMNS) == reference_dedup(rows, max_edits)


@pytest.mark.parametrize("block_lines", [40, 4])
def test_skewed_buckets_are_split_without_losing_matches(spark, block_lines):
    rng = random.Random(5)
    template = "All rights reserved by the publisher of this very page, number {} {}"
    lines = [template.format(number, "here") for number in range(150)]
    suffixes = [random_text(rng, 9)[:12] for _ in range(100)]
    lines += [
        template.format(7, suffix)
        for suffix in [*suffixes, *(apply_random_edits(rng, s, 3) for s in suffixes)]
    ]
    rows = as_documents(rng, lines)
    result = remove_duplicate_lines(
        corpus(without_broadcasts(spark), rows), block_lines=block_lines
    )
    assert rows_of(result, *RESULT_COLUMNS) == reference_dedup(rows, 3)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_search_blocks = line_dedup._search_blocks

    def search_blocks_spy(members, *args):
        candidate_counts.append(members.count())
        return original_search_blocks(members, *args)

    monkeypatch.setattr(line_dedup, "_search_blocks", search_blocks_spy)
    rng = random.Random(6)
    passage = random_text(rng, 25)
    lines = [f"{rng.randbytes(30).hex()} {passage}" for _ in range(300)]
    rows = as_documents(
        rng, lines + [apply_random_edits(rng, line, 3) for line in lines[:150]]
    )
    result = remove_duplicate_lines(corpus(spark, rows), block_lines=4)
    assert rows_of(result, *RESULT_COLUMNS) == reference_dedup(rows, 3)
    assert sum(candidate_counts) < 20 * len(lines)


def test_short_lines_are_removed_only_on_exact_match(spark):
    rows = [(1, "Home\n\nx\nPage 1"), (2, "Home\n\nPage 2\nx"), (3, "x")]
    assert rows_of(remove_duplicate_lines(corpus(spark, rows)), *RESULT_COLUMNS) == [
        (*rows[0], 0, 0),
        (2, "\nPage 2", 2, 0),
        (3, "", 1, 0),
    ]


def test_edge_case_rows_preserve_text_and_columns(spark):
    line = "a line that is long enough to count as a repeat"
    blank = " " * 40
    rows = [
        *edge_case_rows(),
        (1, f"{line}\n{blank}\n{line}\n{blank}\nok\nok"),
        *[(2, f"{line}!")] * 2,
    ]
    documents = with_conflicting_columns(corpus(spark, rows))
    result = remove_duplicate_lines(documents)
    changed_rows = [(1, f"{line}\n{blank}\n{blank}\nok", 2, 0), *[(2, "", 0, 1)] * 2]
    assert rows_of(result, *RESULT_COLUMNS) == sort_rows(
        [*((*row[:2], 0, 0) for row in edge_case_rows()), *changed_rows]
    )
    assert result.columns == [*documents.columns, "n_exact_removed", "n_near_removed"]
    subset = result.filter("doc_id IN (1, 9000, 9001)")
    assert rows_of(subset, "n_lines", "line") == [
        (0, "extra"),
        (1, "extra"),
        (6, "extra"),
    ]
    assert remove_duplicate_lines(corpus(spark, [])).isEmpty()
