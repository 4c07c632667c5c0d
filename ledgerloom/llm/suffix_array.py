"""A suffix array over token ids, with vectorized search for many patterns at once.

Token id 0 is a sentinel that matches nothing, including itself. Every sequence must end with it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import run_start_mask


class Matches(NamedTuple):
    """Patterns whose first ``length`` tokens match, with their ranges in the suffix array."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` tokens.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass (Larsson
    and Sadakane, 2007).
    """
    positions = np.arange(len(tokens), dtype=np.int32)
    suffixes = np.sort(tokens.astype(np.int64) << 32 | positions).astype(np.int32)
    keys = tokens[suffixes]
    is_group_start = run_start_mask(keys) | (keys == 0)
    rank = np.empty(len(tokens), np.int32)
    prefix_length = 1
    while prefix_length < depth and len(positions):
        rank[suffixes[positions]] = np.maximum.accumulate(positions * is_group_start)
        positions = positions[~(is_group_start & np.roll(is_group_start, -1))]
        tied = suffixes[positions]
        keys = rank[tied].astype(np.int64) << 32 | rank[tied + prefix_length]
        order = np.argsort(keys)
        suffixes[positions] = tied[order]
        is_group_start = run_start_mask(keys[order])
        prefix_length *= 2
    return suffixes


def search_suffixes(
    tokens: np.ndarray, suffixes: np.ndarray, query: np.ndarray
) -> Iterator[Matches]:
    """Binary search for every suffix of ``query``, extending matches by one token per step.

    A pattern is identified by its start offset in ``query``. The last result that contains a
    pattern is its longest match.
    """
    patterns = np.flatnonzero(query)
    first_tokens = tokens[suffixes]
    low = np.searchsorted(first_tokens, query[patterns], "left")
    high = np.searchsorted(first_tokens, query[patterns], "right")
    length = 1
    while (found := low < high).any():
        patterns, low, high = patterns[found], low[found], high[found]
        yield Matches(length, patterns, low, high)
        targets = query[patterns + length]
        patterns, low, high, targets = (
            arr[targets > 0] for arr in (patterns, low, high, targets)
        )
        low = _lower_bound(tokens[length:], suffixes, low, high, targets)
        high = _lower_bound(tokens[length:], suffixes, low, high, targets + 1)
        length += 1


def _lower_bound(
    tokens: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below = tokens[suffixes[middle]] < targets[active]
        low[active[below]] = middle[below] + 1
        high[active[~below]] = middle[~below]
        active = active[low[active] < high[active]]
    return low
