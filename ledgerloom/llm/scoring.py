"""Score documents with an n-gram model and an exact unigram baseline."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ledgerloom.llm.arrays import (
    factorize,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from ledgerloom.llm.batches import map_batches, slice_batches
from ledgerloom.llm.corpus import document_id, interim_steps, store, sanitize_utf8
from ledgerloom.llm.count_filter import CountFilter, read_levels
from ledgerloom.llm.ngram_model import (
    PSEUDOCOUNT,
    NgramModel,
    SmoothingParams,
    compute_filter_keys,
    compute_log_probabilities,
)
from ledgerloom.llm.shard_probes import ask_shards, expand_probe_results
from ledgerloom.llm.token_bundles import bundle_texts, decode_token_bundle, hash_tokens
from ledgerloom.operators.joins import lookup_join

_SCAN_SCHEMA = "doc_id long, score double, n_tokens long, n_known long, log_counts double, rare array<long>"

# Maps each unigram filter's index to the lag of the token its keys are derived from. These keys
# repeat often enough that it pays to deduplicate them before probing.
_UNIGRAM_FILTERS = {0: 0, 2: 1}

# Each wave rereads the texts and reshuffles the filters, so large inputs use larger waves.
_MAX_WAVES = 4
_TEXT_BYTES_PER_WAVE = 64 << 20
_BUNDLES_PER_WAVE = 128


class _Scorer(NamedTuple):
    """Model state sent to every task: the most frequent tokens' counts and some or all filters."""

    smoothing: SmoothingParams
    common: Broadcast
    filters: dict[int, Broadcast]


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    broadcast_bytes: int = 256 << 20,
    broadcast_tokens: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is the unigram
    log10 probability from exact counts with additive smoothing, and ``n_known`` counts the tokens
    seen in training. A null or empty text has only its end token, and a model trained on no text
    scores 0. Duplicate rows and null ids each get a result. Other columns are ignored.

    Neither broadcast limit affects the results. All filters are broadcast if their total size fits
    in ``broadcast_bytes``. Otherwise only the unigram filters that fit are broadcast; the rest
    stay sharded and probes are shuffled to them. Counts for up to ``broadcast_tokens`` of the most
    frequent tokens are broadcast, and the remaining counts are looked up with a join.

    Scoring the training corpus reuses its stored n-gram probe results. Regardless of size, only
    unigram filters are broadcast in that case, and each remaining filter is probed just once.
    """
    sc = documents.sparkSession.sparkContext
    training_corpus = (
        model.corpus if model.corpus and model.corpus.documents is documents else None
    )
    min_count = _min_broadcast_count(model.vocabulary, broadcast_tokens)
    common = (
        model.vocabulary.filter(col("count") >= min_count).toArrow().sort_by("token")
    )
    scorer = _Scorer(
        model.smoothing,
        sc.broadcast((common["token"].to_numpy(), common["count"].to_numpy())),
        {
            number: sc.broadcast(model.filters[number].gather())
            for number in _select_broadcast_filters(model.filters, broadcast_bytes)
            if not training_corpus or number in _UNIGRAM_FILTERS
        },
    )
    if len(scorer.filters) == len(model.filters):
        texts = documents.select(document_id(), sanitize_utf8())
        scored = store(
            _with_row_id(
                map_batches(texts, partial(_score_texts, scorer), _SCAN_SCHEMA)
            )
        )
    elif training_corpus:
        scored = reduce(DataFrame.union, _score_training_corpus(model, scorer))
    else:
        scored = reduce(DataFrame.union, _score_in_waves(documents, model, scorer))
    for broadcast in (scorer.common, *scorer.filters.values()):
        broadcast.destroy()

    rare_stats = (
        lookup_join(
            scored.select("row_id", explode("rare").alias("token")),
            model.vocabulary.filter(col("count") < min_count),
            ["token"],
        )
        .groupBy("row_id")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") / PSEUDOCOUNT + 1)).alias("rare_log_counts"),
        )
    )
    oov_log_prob = np.log10(
        PSEUDOCOUNT / (model.tokens + PSEUDOCOUNT * (model.distinct_tokens + 1))
    )
    log_counts = expr("log_counts + coalesce(rare_log_counts, 0)")
    return scored.join(rare_stats, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + coalesce(rare_known, 0) AS n_known"),
        (log_counts + col("n_tokens") * float(oov_log_prob)).alias("base_score"),
        "score",
    )


def _min_broadcast_count(vocabulary: DataFrame, max_tokens: int) -> int:
    """Return the smallest power-of-two count that at most ``max_tokens`` tokens reach."""
    histogram = (
        vocabulary.groupBy(length(F.bin("count")).alias("digits")).count().collect()
    )
    for bit_length, num_tokens in sorted(histogram, reverse=True):
        max_tokens -= num_tokens
        if max_tokens < 0:
            return 1 << bit_length
    return 1


def _select_broadcast_filters(
    filters: Sequence[CountFilter], budget_bytes: int
) -> Iterator[int]:
    """Yield the indices of the filters to broadcast, at most ``budget_bytes`` in total.

    If probes must be shuffled anyway, an n-gram filter is not worth the memory on every worker.
    """
    sizes = sorted(
        (count_filter.size_bytes, number) for number, count_filter in enumerate(filters)
    )
    if sum(size for size, _ in sizes) > budget_bytes:
        sizes = [(size, number) for size, number in sizes if number in _UNIGRAM_FILTERS]
    for size, number in sizes:
        budget_bytes -= size
        if budget_bytes >= 0:
            yield number


def _with_row_id(scored: DataFrame, wave: int = 0) -> DataFrame:
    return scored.withColumn(
        "row_id", monotonically_increasing_id() * _MAX_WAVES + wave
    )


def _score_training_corpus(model: NgramModel, scorer: _Scorer) -> Iterator[DataFrame]:
    """Yield materialized scores in waves, since shuffling bundles doubles their disk usage."""
    _, bundles, cached_results = model.corpus
    answers = _probe_sharded_filters(bundles, model, scorer, cached_results)
    num_waves = min(bundles.count() // _BUNDLES_PER_WAVE + 1, _MAX_WAVES)
    for wave in range(num_waves):
        in_wave = f"pmod(xxhash64(bundle), {num_waves}) = {wave}"
        yield store(
            _with_row_id(
                _scan(bundles.filter(in_wave), answers.filter(in_wave), scorer), wave
            )
        )


def _score_in_waves(
    documents: DataFrame, model: NgramModel, scorer: _Scorer
) -> Iterator[DataFrame]:
    """Yield materialized scores, keeping only one wave's tokens and probes on disk at a time."""
    texts = documents.select(document_id(), col("text").cast("string").alias("text"))
    total_bytes = texts.agg(expr("coalesce(sum(octet_length(text)), 0)")).first()[0]
    num_waves = min(total_bytes // _TEXT_BYTES_PER_WAVE + 1, _MAX_WAVES)
    for wave in range(num_waves):
        wave_texts = texts.filter(f"pmod(xxhash64(text), {num_waves}) = {wave}").select(
            "doc_id", sanitize_utf8()
        )
        with interim_steps(texts.sparkSession) as store_result:
            bundles = store(bundle_texts(wave_texts.withColumn("counted", lit(False))))
            answers = _probe_sharded_filters(bundles, model, scorer, {})
            scored = store_result(_with_row_id(_scan(bundles, answers, scorer), wave))
        yield scored


def _probe_sharded_filters(
    bundles: DataFrame,
    model: NgramModel,
    scorer: _Scorer,
    cached_results: Mapping[int, DataFrame],
) -> DataFrame:
    """Probe the non-broadcast filters for materialized bundles, tagging results with ``number``.

    Filters not in ``cached_results`` are probed sequentially, so only one filter's probes are on
    disk at a time.
    """
    total_tokens = bundles.agg(expr("coalesce(sum(size), 0)")).first()[0]

    def probe_filter(number: int) -> DataFrame:
        keys_of = partial(_bundle_keys, number)
        answers = cached_results.get(number) or ask_shards(
            model.filters[number], bundles, keys_of, total_tokens
        )
        return answers.withColumn("number", lit(number))

    sharded = [
        number for number in range(len(model.filters)) if number not in scorer.filters
    ]
    return reduce(DataFrame.unionByName, map(probe_filter, sharded))


def _scan(bundles: DataFrame, answers: DataFrame, scorer: _Scorer) -> DataFrame:
    sorted_results = sort_array(collect_list(struct("number", "shard", "levels")))
    results_by_bundle = answers.groupBy("bundle").agg(sorted_results.alias("answers"))
    joined = bundles.join(results_by_bundle.hint("merge"), "bundle")
    return map_batches(joined, partial(_score_bundles, scorer), _SCAN_SCHEMA)


def _bundle_keys(number: int, bundle: pa.StructScalar) -> np.ndarray:
    return compute_filter_keys(
        np.take(*decode_token_bundle(bundle)), order=(number + 3) // 2
    )[number]


def _score_bundles(
    scorer: _Scorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        for bundle in batch.to_struct_array():
            numbers, _, levels = bundle["answers"].values.flatten()
            answers = {
                number: b"".join(
                    levels.filter(numbers.to_numpy() == number).to_pylist()
                )
                for number in numbers.unique().to_pylist()
            }
            places = bundle["places"].values.to_numpy()
            scores = _score_tokens(
                scorer, *decode_token_bundle(bundle), places, answers
            )
            yield {"doc_id": bundle["doc_ids"].values, **scores}


def _score_texts(scorer: _Scorer, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches):
        tokens, places = hash_tokens(batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            **_score_tokens(scorer, *factorize(tokens), places, {}),
        }


def _score_tokens(
    scorer: _Scorer,
    vocabulary: np.ndarray,
    codes: np.ndarray,
    places: np.ndarray,
    answers: Mapping[int, bytes],
) -> dict:
    codes = codes.astype(np.intp)
    keys = compute_filter_keys(vocabulary[codes], scorer.smoothing.order)

    def lookup_levels(number: int, positions: np.ndarray) -> np.ndarray:
        if number not in scorer.filters:
            return expand_probe_results(keys[number], answers[number])[positions]
        if number not in _UNIGRAM_FILTERS:
            return read_levels(*scorer.filters[number].value, keys[number][positions])
        lagged_codes = np.roll(codes, _UNIGRAM_FILTERS[number])
        distinct_keys = np.empty_like(vocabulary)
        distinct_keys[lagged_codes] = keys[number]
        return read_levels(*scorer.filters[number].value, distinct_keys)[
            lagged_codes[positions]
        ]

    scores = compute_log_probabilities(scorer.smoothing, places, lookup_levels)
    return {
        "score": scores,
        **_count_common_tokens(scorer.common, vocabulary, codes, places),
    }


def _count_common_tokens(
    common: Broadcast, vocabulary: np.ndarray, codes: np.ndarray, places: np.ndarray
) -> dict:
    """Compute per-text unigram statistics from the broadcast counts.

    ``log_counts`` is relative to a text made up entirely of out-of-vocabulary tokens.
    """
    common_tokens, counts = common.value
    codes = codes[concat_ranges(0, places) > 0]
    offsets = counts_to_offsets(places - 1)
    distinct, ranks = np.unique(vocabulary.view(np.int64), return_inverse=True)
    codes = ranks[codes]
    positions = np.searchsorted(common_tokens, distinct)
    found = positions < len(common_tokens)
    found[found] = common_tokens[positions[found]] == distinct[found]
    log_counts = np.zeros(len(distinct))
    log_counts[found] = np.log10(counts[positions[found]] / PSEUDOCOUNT + 1)
    n_known = segment_sums(found[codes], offsets)
    return {
        "n_tokens": places - 1,
        "n_known": n_known,
        "log_counts": segment_sums(log_counts[codes], offsets, np.float64),
        "rare": to_list_array(distinct[codes[~found[codes]]], places - 1 - n_known),
    }
