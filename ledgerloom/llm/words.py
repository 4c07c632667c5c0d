"""Vectorized word splitting and hashing over the raw bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)

# Lookup tables marking the bytes that belong to a word, including all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_PADDING = b"\n" * 8


class Words(NamedTuple):
    """The words in a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    text_offsets: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the bytes of each word."""
        if not len(self.edges):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(self.edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        starts = self.edges[0::2]
        sizes = self.edges[1::2] - starts
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail = (
            chunks[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        tail = mix64(mix64(tail) + byte_offsets.view(np.uint64))
        hashes[long_words] += segment_sums(
            tail, counts_to_offsets(tail_counts), np.uint64
        )
        return mix64(hashes + sizes.view(np.uint64))


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``terminator``, and their byte offsets.

    Nulls are treated as empty texts.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(encoded).to_numpy() + len(terminator)
    return terminator.join([*encoded.to_pylist(), b""]), counts_to_offsets(sizes)


def byte_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask over ``data`` using a 256-entry lookup table."""
    return np.frombuffer(data.translate(table), bool)


def find_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = True
) -> Words:
    """Split texts into maximal runs of ``word_bytes``, lowercasing ASCII first by default."""
    data, text_offsets = concat_text_bytes(texts, b"\n")
    data = (data.lower() if lower else data) + _PADDING
    edges = np.flatnonzero(np.diff(byte_mask(data, word_bytes), prepend=False))
    return Words(data, text_offsets, edges, np.searchsorted(edges, text_offsets) // 2)


def shingle_hashes(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the hash of every ``width``-word shingle and the shingle count per text.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    padded_offsets = counts_to_offsets(counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    return (
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        shingle_counts,
    )
