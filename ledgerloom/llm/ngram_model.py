"""An n-gram language model that stores its counts in log-frequency Bloom filters.

A text is tokenized into ASCII-lowercased words plus an end token, which also serves as the history
of the first word. Unigrams use additive smoothing. Higher orders are interpolated with lower ones
by absolute discounting (Ney, Essen and Kneser, 1994): at scoring time, a ``discount`` below one is
subtracted from each count and redistributed to the lower order. Every n-gram is therefore stored,
and one that was seen once is more likely than it would be if unseen.

A model of order ``n`` has ``2n - 1`` filters: one for unigrams and, for each higher order, one for
n-gram counts and one for the number of distinct successors of each history.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, inline, lit

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)
from ledgerloom.llm.batches import map_batches
from ledgerloom.llm.corpus import document_id, interim_steps, store, sanitize_utf8
from ledgerloom.llm.count_filter import (
    LEVEL_COUNTS,
    MAX_LEVEL,
    CountFilter,
    Counts,
    build_count_filter,
    unpack_counts,
)
from ledgerloom.llm.token_bundles import bundle_texts, decode_token_bundle
from ledgerloom.session import session_settings

PSEUDOCOUNT = 0.1

# N-gram keys are prefixed with these bits of the history hash, which avoids shuffling histories.
_HISTORY_MASK = np.uint64(0xFFFFFFFFFF000000)

# With Snappy, these large rows use much more executor memory and more disk space.
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


class SmoothingParams(NamedTuple):
    """Parameters a task needs to convert filter levels (quantized counts) to probabilities."""

    order: int
    discount: float
    token_mass: float


class TrainingCorpus(NamedTuple):
    """A model's input documents, their token bundles and precomputed lookups per n-gram filter."""

    documents: DataFrame
    bundles: DataFrame
    answers: dict[int, DataFrame]


class NgramModel(NamedTuple):
    """Trained count filters and a ``vocabulary`` with the exact ``count`` per hashed ``token``."""

    smoothing: SmoothingParams
    filters: list[CountFilter]
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    corpus: TrainingCorpus | None = None


def train_ngram_model(
    documents: DataFrame,
    order: int = 3,
    discount: float = 0.75,
    learn_from: Column | None = None,
) -> NgramModel:
    """Train a model on each full ``text``, treating nulls as empty and counting duplicate rows.

    The filters hold every n-gram and grow with the corpus. The exact counts used to build them are
    several times larger, so orders are processed highest first, freeing the counts after each.

    To score a corpus with its own model, pass the whole corpus and select the training rows with
    the ``learn_from`` predicate. The shards then look up every row's n-grams while building the
    filters, so scoring the same DataFrame doesn't shuffle them again.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError("order must be at least 1, and discount above 0 and below 1")
    spark = documents.sparkSession
    precompute = learn_from is not None
    texts = documents.select(
        document_id() if precompute else lit(None).cast("long").alias("doc_id"),
        sanitize_utf8(),
        (learn_from.eqNullSafe(True) if precompute else lit(True)).alias("counted"),
    )
    token_bound = expr("sum(coalesce(octet_length(text), 0) DIV 2 + 2)")
    max_tokens = texts.filter("counted").agg(token_bound).first()[0] or 0
    with session_settings(spark, _ZSTD_COMPRESSION_CONF), interim_steps(
        spark
    ) as persist:
        bundles = (persist if precompute else store)(bundle_texts(texts))
        with interim_steps(spark):
            unigrams = build_count_filter(
                bundles, partial(_count_ngrams, 1), max_tokens, lambda *counts: counts
            )
            exact_counts = unigrams.table.select("keys", "counts")
            vocabulary = persist(
                map_batches(exact_counts, _emit_token_counts, "token long, count long")
            )
            unigrams = _keep_only_bits(unigrams, persist)
        n_tokens, vocab_size = vocabulary.agg(
            expr("coalesce(sum(count), 0)"), count("*")
        ).first()
        higher_orders, lookups = [], {}
        for size in range(order, 1, -1):
            with interim_steps(spark):
                count_fn = partial(_count_ngrams, size)
                grams = build_count_filter(
                    bundles, count_fn, n_tokens, _count_successors, precompute
                )
                exact_counts = grams.table.select("keys", "counts")
                histories = build_count_filter(
                    exact_counts, unpack_counts, grams.size_bytes
                )
                higher_orders = [
                    _keep_only_bits(grams, persist),
                    _keep_only_bits(histories, persist),
                    *higher_orders,
                ]
                if precompute:
                    lookups[2 * size - 3] = persist(
                        grams.table.select("shard", inline("answers"))
                    )
    smoothing = SmoothingParams(
        order, discount, unigrams.mass + PSEUDOCOUNT * (vocab_size + 1)
    )
    corpus = TrainingCorpus(documents, bundles, lookups) if precompute else None
    return NgramModel(
        smoothing, [unigrams, *higher_orders], vocabulary, n_tokens, vocab_size, corpus
    )


def compute_filter_keys(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Return each filter's lookup key per position. Keys too near a text's start are invalid."""
    keys, grams = [tokens], tokens
    for _ in range(1, order):
        history = mix64(np.roll(grams, 1) + GOLDEN_RATIO_64)
        grams = history & _HISTORY_MASK | mix64(history + tokens) & ~_HISTORY_MASK
        keys += [grams, history & _HISTORY_MASK]
    return keys


def compute_log_probabilities(
    smoothing: SmoothingParams,
    lengths: np.ndarray,
    lookup: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each text's log10 probability. ``lookup`` gives a filter's levels at given positions.

    An n-gram cannot be more frequent than its prefix or suffix. Capping its level accordingly skips
    most probes and corrects most false positives.
    """

    def get_capped_levels(filter_index: int, max_levels: np.ndarray) -> np.ndarray:
        probe_indices = np.flatnonzero(max_levels)
        levels = np.zeros(len(max_levels), np.uint8)
        levels[probe_indices] = np.minimum(
            lookup(filter_index, probe_indices), max_levels[probe_indices]
        )
        return levels

    positions = concat_ranges(0, lengths)
    gram_levels = get_capped_levels(0, np.full(len(positions), MAX_LEVEL, np.uint8))
    probability = (LEVEL_COUNTS[gram_levels] + PSEUDOCOUNT) / smoothing.token_mass
    for size in range(2, smoothing.order + 1):
        history_levels = np.roll(gram_levels, 1) * (positions >= size - 1)
        successor_levels = get_capped_levels(2 * size - 2, history_levels)
        # A history with no successors is a false positive.
        history_levels[successor_levels == 0] = 0
        gram_levels = get_capped_levels(
            2 * size - 3, np.minimum(history_levels, gram_levels)
        )
        backoff_mass = smoothing.discount * LEVEL_COUNTS[successor_levels]
        mass = (
            np.maximum(LEVEL_COUNTS[gram_levels] - smoothing.discount, 0)
            + backoff_mass * probability
        )
        np.divide(
            mass,
            LEVEL_COUNTS[history_levels],
            out=probability,
            where=history_levels > 0,
        )
    log_probs = np.log10(np.minimum(probability, 1)) * (positions > 0)
    return segment_sums(log_probs, counts_to_offsets(lengths), np.float64)


def _count_ngrams(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    """Yield n-gram keys and counts per bundle. Invalid n-grams and held-out texts count as zero."""
    for batch in batches:
        for bundle in batch.to_struct_array():
            vocabulary, token_indices = decode_token_bundle(bundle)
            lengths = bundle["places"].values.to_numpy()
            count_mask = np.repeat(
                bundle["counted"].values.to_numpy(zero_copy_only=False), lengths
            )
            count_mask &= concat_ranges(0, lengths) >= max(size - 1, 1)
            if size == 1:
                yield vocabulary, np.bincount(
                    token_indices[count_mask], minlength=len(vocabulary)
                )
            else:
                yield compute_filter_keys(vocabulary[token_indices], size)[
                    2 * size - 3
                ], count_mask.astype(np.int64)


def _count_successors(grams: np.ndarray, counts: np.ndarray) -> Counts:
    return np.unique(grams & _HISTORY_MASK, return_counts=True)


def _emit_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for tokens, counts in unpack_counts(batches):
        yield {"token": tokens.view(np.int64), "count": counts}


def _keep_only_bits(
    counts: CountFilter, persist: Callable[[DataFrame], DataFrame]
) -> CountFilter:
    return counts._replace(table=persist(counts.table.select("shard", "bits").dropna()))
