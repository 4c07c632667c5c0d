"""Bounded edit distance checks for lines of text."""

from collections.abc import Sequence

import numpy as np

from ledgerloom.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_parent_indices

_SKETCH_BITS = 256

# A single edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4


def is_within_edit_distance(source: str, target: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Only the central ``2 * max_edits + 1`` diagonals of the distance matrix are needed. This band is
    stored as bit vectors of deltas that shift down one row per column (Hyyrö, 2003).
    """
    if len(source) < len(target):
        source, target = target, source
    distance = len(source) - len(target)
    if distance > max_edits:
        return False
    prefix_len = _common_prefix_length(source, target)
    source = source[prefix_len:][::-1]
    target = target[prefix_len:][::-1]
    prefix_len = _common_prefix_length(source, target)
    source = source[prefix_len:]
    target = target[prefix_len:]

    new_row_bit = 1 << 2 * max_edits
    final_diag_bit = 1 << max_edits + distance
    band_mask = 2 * new_row_bit - 1
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(target)):
        if column + max_edits < len(source):
            next_char = source[column + max_edits]
            last_column, row_mask = char_masks.get(next_char, (column, 0))
            char_masks[next_char] = (
                column,
                row_mask >> column - last_column | new_row_bit,
            )
        if column < 0:
            continue
        last_column, row_mask = char_masks.get(target[column], (column, 0))
        eq_mask = row_mask >> column - last_column
        diag_zero = (
            ((eq_mask & vert_pos) + vert_pos ^ vert_pos) | eq_mask | vert_neg
        ) & band_mask
        if not diag_zero & final_diag_bit:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def compute_parity_sketches(lines: Sequence[str]) -> np.ndarray:
    """Return a bit vector per line, in which each hashed character bigram toggles one bit.

    Sketches of lines within ``k`` edits differ in at most ``SKETCH_BITS_PER_EDIT * k`` bits.
    """
    text = "\n".join(["", *lines, ""])
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    bit_indices = (
        mix64(code_points[:-1] * GOLDEN_RATIO_64 + code_points[1:]) % _SKETCH_BITS
    ).view(np.int64)
    bigram_counts = np.array([len(line) + 1 for line in lines], np.int64)
    flat_indices = counts_to_parent_indices(bigram_counts) * _SKETCH_BITS + bit_indices
    flip_counts = np.bincount(flat_indices, minlength=len(lines) * _SKETCH_BITS)
    return (
        np.packbits(flip_counts & 1)
        .view(np.uint64)
        .reshape(len(lines), _SKETCH_BITS // 64)
    )


def _common_prefix_length(longer: str, shorter: str) -> int:
    low, high = 0, len(shorter)
    while low < high:
        middle = (low + high + 1) // 2
        if longer.startswith(shorter[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low
