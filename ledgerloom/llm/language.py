"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary: plain text in that language, which the
compressor can back-reference. A text is assigned the language whose dictionary compresses it best
(Benedetto, Caglioti and Loreto, 2002). Training is one aggregation; prediction needs no shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, min_by, pmod, xxhash64

from ledgerloom.llm.arrays import counts_to_offsets, segment_sums
from ledgerloom.llm.batches import make_text_udf
from ledgerloom.llm.corpus import sanitize_utf8
from ledgerloom.llm.words import ALPHABETIC, byte_mask, concat_text_bytes

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress each block independently, or a long text would match itself instead of the dictionary.
_BLOCK_BYTES = 2048

# Without compressible padding, zstandard leaves a very short text uncompressed with any dictionary.
_PADDING = bytes(48)

_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"
_NON_ALPHA_TO_SPACE = bytes(
    byte if ALPHABETIC[byte] else ord(" ") for byte in range(256)
)


def train_dictionaries(
    documents: DataFrame,
    sample_rows: int = 128,
    excerpt_chars: int = 1024,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered by descending frequency.

    The sample is bounded: per language, one excerpt from each of at most ``sample_rows`` texts.
    Texts and excerpts are sampled by text hash, so duplicates and row order don't affect the
    sample. Rows without a ``lang`` or any letters are ignored. More than ``max_languages`` labels
    suggests the wrong column and raises ``ValueError``, which bounds the data sent to executors.
    """
    labeled_docs = documents.select(col("lang").cast("string"), sanitize_utf8()).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    start_sql = (
        f"1 + pmod(xxhash64(draw), greatest(length(text) - {excerpt_chars}, 0) + 1)"
    )
    excerpts = (
        labeled_docs.withColumn("draw", xxhash64("text"))
        .withColumn(
            "excerpt", expr(f"substring(text, int({start_sql}), {excerpt_chars})")
        )
        .select("lang", "draw", "excerpt", pmod("draw", lit(sample_rows)).alias("slot"))
        .groupBy("lang", "slot")
        .agg(min_by("excerpt", "draw").alias("excerpt"), count("*").alias("texts"))
        .orderBy("slot", "lang")
        .take(max_languages * sample_rows + 1)
    )
    text_counts = Counter()
    samples = defaultdict(list)
    for row in excerpts:
        text_counts[row.lang] += row.texts
        samples[row.lang].append(row.excerpt)
    if len(text_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if meant"
        )
    languages = sorted(text_counts, key=lambda lang: (-text_counts[lang], lang))
    return {
        lang: b"".join(_normalize_texts(pa.array(samples[lang]))) for lang in languages
    }


def identify_language(
    text: Column, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> Column:
    """Predict the language of the full text, without truncation, and return a struct column.

    - ``lang_pred``: the language that compresses best; ties go to the first in ``dictionaries``.
    - ``score``: its normalized weight, from 0 to 1, where each extra compressed byte halves a
      language's weight.
    - ``margin``: the fraction of bytes saved relative to the runner-up, or to an empty dictionary
      if there is only one language.
    - ``rejected``: the margin is below ``min_margin``, as for mixed, unknown or very short text.

    If the text is null or has no letters, or there are no dictionaries, the prediction is ``und``
    with a score and margin of 0, and is rejected.
    """
    return make_text_udf(
        partial(_predict_languages, dict(dictionaries), min_margin), _PREDICTION_SCHEMA
    )(text)


def filter_identified_documents(
    documents: DataFrame, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Train on the documents' own labels and keep those whose language is confidently identified.

    Each row is classified independently and keeps all its columns; a null ``lang`` doesn't exclude
    it. If no text is labeled, there is nothing to train on and all rows are kept.
    """
    dictionaries = train_dictionaries(documents)
    if not dictionaries:
        return documents
    return documents.filter(
        ~identify_language(sanitize_utf8(), dictionaries, min_margin)["rejected"]
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, drop ASCII digits and punctuation, and put one space after each word."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts), b" ")
    is_letter = byte_mask(data, ALPHABETIC)
    keep_mask = is_letter | np.roll(is_letter, 1)
    normalized = np.frombuffer(data.translate(_NON_ALPHA_TO_SPACE), np.uint8)[
        keep_mask
    ].tobytes()
    normalized_offsets = counts_to_offsets(segment_sums(keep_mask, offsets)).tolist()
    return [normalized[start:stop] for start, stop in pairwise(normalized_offsets)]


def _compressed_sizes(blocks: list[bytes], dictionary_content: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        b" " * 8 + dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.array([len(compressor.compress(block)) for block in blocks], np.int64)


def _predict_languages(
    dictionaries: dict[str, bytes], min_margin: float, texts: pa.Array
) -> dict | list:
    if not dictionaries:
        return [(UNDETERMINED, 0.0, 0.0, True)] * len(texts)
    blocks, block_offsets = [], [0]
    for text in _normalize_texts(texts):
        starts = range(0, len(text), _BLOCK_BYTES)
        blocks += [
            b" " + text[start : start + _BLOCK_BYTES] + _PADDING for start in starts
        ]
        block_offsets.append(len(blocks))
    contents = [*dictionaries.values(), b""][: max(len(dictionaries), 2)]
    sizes = np.column_stack(
        [
            segment_sums(_compressed_sizes(blocks, content), np.array(block_offsets))
            for content in contents
        ]
    )
    language_sizes = sizes[:, : len(dictionaries)]
    best = language_sizes.min(axis=1)
    runner_up = np.partition(sizes, 1, axis=1)[:, 1]
    has_letters = (
        pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(False)
    )
    margin = has_letters * (runner_up - best) / np.maximum(runner_up, 1)
    predictions = np.array(list(dictionaries), object)[language_sizes.argmin(axis=1)]
    return {
        "lang_pred": np.where(has_letters, predictions, UNDETERMINED),
        "score": has_letters / np.exp2(best[:, None] - language_sizes).sum(axis=1),
        "margin": margin,
        "rejected": ~has_letters | (margin < min_margin),
    }
