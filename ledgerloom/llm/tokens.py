"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.errors import ConfigError
from ledgerloom.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from ledgerloom.llm.batches import map_batches, slice_batches
from ledgerloom.llm.corpus import document_id, sanitize_utf8
from ledgerloom.llm.words import byte_mask, concat_text_bytes
from ledgerloom.storage.filesystem import read_text_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 2 << 20
_MAX_CACHED_IDS = 3_000_000
_WORDS_PER_CALL = 400

# Words matching this pattern encode to the same ids when joined with newlines.
_PLAIN_WORD_PATTERN = r"^ ?[^\x00-\x20\x85\p{Z}%s]+$"

# Plain words of Latin, Greek or Cyrillic letters can skip regex splitting, which is half the cost.
_ALPHA_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+$"

_LETTER_TABLE = bytes(bytes([byte]).isalpha() for byte in range(256))
_PUNCTUATION_TABLE = bytes(byte in b".," for byte in range(256))

# Matches tokens that could merge a newline with an alphabetic word. In the byte-level alphabet,
# Ċ represents a newline, and no alphabetic word starts with Â.
_CROSS_NEWLINE_PATTERN = re.compile("[^Ċ]Ċ|Ċ[^ĊÂ]")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenize_into_pieces(
    documents: DataFrame,
    max_tokens: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids`` for each piece.

    Each document is encoded as its token ids followed by ``end_id``, stored in ``ids`` as
    little-endian uint32 values. Only documents longer than ``max_tokens`` are split, and only the
    first piece can be short. A null or empty text yields just the end id. Every row is treated as
    a document, even if its id is null or duplicated. Other columns are ignored.

    ``tokenizer_file`` is a ``tokenizers`` file, by default one in the ``$TOKENIZER_DIR`` directory.
    """
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigError("give tokenizer_file, or set TOKENIZER_DIR")
        tokenizer_file = f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    tokenizer_json = read_text_file(tokenizer_file, "tokenizer")
    new_encoder = partial(
        CachingEncoder, tokenizer_json, is_plain_byte_level(tokenizer_json)
    )
    tokenize = partial(_tokenize_batches, new_encoder, max_tokens, end_id)
    return map_batches(
        documents.select(document_id(), sanitize_utf8()), tokenize, _PIECE_SCHEMA
    )


class CachingEncoder:
    """A tokenizer that caches ids per distinct word, with the same output as encoding full texts.

    Plain byte-level BPE never merges a letter with a following period or comma, nor a visible
    character with following whitespace or a preceding newline, so texts can be split at those
    boundaries. Any other kind of tokenizer falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, by_words: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._by_words = by_words
        added_prefixes = {
            token.content[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        unsafe_bytes = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(char.encode()[0] for char in added_prefixes),
        }
        self._visible = bytes(
            byte > 32 and byte not in unsafe_bytes for byte in range(256)
        )
        self._plain = _PLAIN_WORD_PATTERN % "".join(
            rf"\x{{{ord(char):x}}}" for char in added_prefixes
        )
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, ID_TYPE)
        self._sizes = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_words:
            return self._one_by_one(texts)
        data, text_offsets = concat_text_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        counts = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(counts_to_offsets(self._sizes)[cache_indices], counts)
        ]
        return ids, segment_sums(counts, np.searchsorted(word_offsets, text_offsets))

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        byte_values = np.frombuffer(data, np.uint8)
        visible = byte_mask(data, self._visible)
        after_ascii = visible[:-1] & (byte_values[:-1] < 128)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & visible[1:]
        is_boundary[1:-1] |= (
            byte_mask(data, _LETTER_TABLE)[:-1]
            & byte_mask(data, _PUNCTUATION_TABLE)[1:]
        )
        is_boundary[2:-1] |= (
            after_ascii[:-1] & (byte_values[1:-1] == ord("\n")) & visible[2:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._ids) > _MAX_CACHED_IDS:
            # Evict the newer half, since the earliest words tend to be the most frequent.
            self._words = self._words[: len(self._words) // 2]
            self._sizes = self._sizes[: len(self._words)]
            self._ids = self._ids[: self._sizes.sum()]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), self._plain).to_numpy(
            False
        )
        is_alpha = is_plain & pc.match_substring_regex(
            words.take(misses), _ALPHA_WORD_PATTERN
        ).to_numpy(False)
        encoded = [
            _encode_word_batch(tokenizer, words.take(chunk))
            for tokenizer, mask in (
                (self._unsplit, is_alpha),
                (self._tokenizer, is_plain & ~is_alpha),
            )
            for chunk in np.array_split(misses[mask], mask.sum() // _WORDS_PER_CALL + 1)
        ]
        ids, sizes = zip(
            *encoded, self._one_by_one(words.take(misses[~is_plain])), strict=True
        )
        misses = np.concatenate(
            [misses[is_alpha], misses[is_plain & ~is_alpha], misses[~is_plain]]
        )
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = np.concatenate([self._ids, *ids])
        self._sizes = np.concatenate([self._sizes, *sizes])
        return cache_indices

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            _encode_text(self._tokenizer, text or "") for text in texts.to_pylist()
        ]
        return np.fromiter(chain(*encoded), ID_TYPE), np.fromiter(
            map(len, encoded), np.int64
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_word_batch(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode newline-joined plain words in one call, then split the ids on the newline token."""
    ids = np.array(
        _encode_text(tokenizer, "\n".join(["", *words.to_numpy(False), ""])), ID_TYPE
    )
    is_newline = ids == ids[0]
    return ids[~is_newline], np.diff(np.flatnonzero(is_newline)) - 1


def is_plain_byte_level(tokenizer_json: str) -> bool:
    """Return whether :class:`CachingEncoder` can safely encode word by word with this tokenizer."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and "merges" in model
        and not model.get("ignore_merges")
        and not any(map(_CROSS_NEWLINE_PATTERN.search, model["vocab"]))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _tokenize_batches(
    new_encoder: Callable[[], CachingEncoder],
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    encoder = None
    for batch in slice_batches(batches, _SLICE_BYTES):
        encoder = encoder or new_encoder()
        ids, counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        piece_counts = counts // max_tokens + 1
        doc_indices = counts_to_parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        stops = counts[doc_indices] % max_tokens + 1 + piece_indices * max_tokens
        lengths = np.minimum(stops, max_tokens)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": stops - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
        }
