"""Pack texts into bundles of hashed tokens, with a few megabytes of text per row.

A bundle is the unit of batching for probes to a sharded count filter. Bundles are materialized so
that they are unchanged when the probe results are joined back.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from ledgerloom.llm.arrays import (
    factorize,
    from_byte_planes,
    counts_to_offsets,
    concat_ranges,
    to_list_array,
    to_byte_planes,
)
from ledgerloom.llm.batches import map_batches, slice_batches
from ledgerloom.llm.words import find_words

_END_TOKEN = np.uint64(0)

_BUNDLE_BYTES = 4 << 20
_BUNDLE_SCHEMA = (
    "doc_ids array<long>, counted array<boolean>, places array<long>, size long, "
    "vocabulary binary, tokens binary"
)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with an end token on both sides of each text, and the padded lengths."""
    words = find_words(texts)
    lengths = words.counts + 2
    offsets = counts_to_offsets(lengths)
    tokens = np.full(offsets[-1], _END_TOKEN)
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    return tokens, lengths


def bundle_texts(texts: DataFrame) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``counted`` into bundles with unique ids.

    The caller should materialize the result to keep the bundles and their ids stable.
    """
    bundles = map_batches(texts, _build_bundles, _BUNDLE_SCHEMA)
    return bundles.withColumn("bundle", monotonically_increasing_id())


def decode_token_bundle(bundle: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return the bundle's vocabulary and the vocabulary index of the token at each position."""
    vocabulary = np.frombuffer(bundle["vocabulary"].as_py(), np.uint64)
    planes = pa.decompress(
        bundle["tokens"].as_buffer(), 4 * bundle["size"].as_py(), "zstd"
    )
    return vocabulary, from_byte_planes(planes, np.int32)


def _build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches, _BUNDLE_BYTES):
        tokens, lengths = hash_tokens(batch["text"])
        vocabulary, codes = factorize(tokens)
        yield {
            "doc_ids": to_list_array(batch["doc_id"], np.array([len(batch)])),
            "counted": to_list_array(batch["counted"], np.array([len(batch)])),
            "places": [lengths],
            "size": [len(tokens)],
            "vocabulary": [vocabulary.tobytes()],
            "tokens": [
                pa.compress(
                    to_byte_planes(codes.astype(np.int32)), "zstd", asbytes=True
                )
            ],
        }
