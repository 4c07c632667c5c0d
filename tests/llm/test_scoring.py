"""Test the count filter and language model against exact counts computed in plain Python."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from ledgerloom.llm import scoring, shard_probes
from ledgerloom.llm.count_filter import (
    LEVEL_COUNTS,
    CountFilter,
    build_count_filter,
    distinct_by_shard,
    counts_to_levels,
    pack_by_shard,
    read_levels,
    unpack_keys,
)
from ledgerloom.llm.ngram_model import train_ngram_model
from ledgerloom.llm.queries import language_model_scores
from ledgerloom.llm.scoring import score_documents
from ledgerloom.storage import scratch
from tests.llm.support import (
    corpus,
    lower,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    read_feed_rows,
    get_sample_data_dir,
    create_df,
    sort_rows,
    rows_of,
)


def tokenize(text):
    return [*split_words(lower(text)), None]


def reference_baseline(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return sort_rows(
        (
            doc_id,
            len(tokens := tokenize(text)),
            sum(token in counts for token in tokens),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, text, *_ in rows
    )


def reference_bigram_scores(texts, training_texts):
    """Score texts from in-memory counts, using the model's smoothing and count quantisation."""

    def quantise(count):
        return LEVEL_COUNTS[max(count, 0).bit_length()]

    def get_bigrams(text):
        return list(zip([None, *tokenize(text)], tokenize(text), strict=False))

    unigram_counts = Counter(
        token for text in training_texts for token in tokenize(text)
    )
    bigram_counts = Counter(
        bigram for text in training_texts for bigram in get_bigrams(text)
    )
    successor_counts = Counter(context for context, _ in bigram_counts)
    smoothed_total = sum(map(quantise, unigram_counts.values())) + 0.1 * (
        len(unigram_counts) + 1
    )

    def probability(context, token):
        context_count = quantise(unigram_counts[context])
        backoff_mass = 0.75 * quantise(successor_counts[context])
        unigram_prob = (quantise(unigram_counts[token]) + 0.1) / smoothed_total
        discounted_count = max(quantise(bigram_counts[context, token]) - 0.75, 0)
        return (
            (discounted_count + backoff_mass * unigram_prob) / context_count
            if context_count
            else unigram_prob
        )

    return [
        sum(math.log10(probability(*bigram)) for bigram in get_bigrams(text))
        for text in texts
    ]


def sort_by_baseline(rows):
    """Sort rows deterministically, breaking ties by baseline score."""
    return sort_rows(sorted(rows, key=lambda row: row[3]))


def random_markov_text(rng, n_words):
    """Generate synthetic text in which each word has only three possible successors."""
    word_ids = [rng.randrange(300)]
    while len(word_ids) < n_words:
        word_ids.append((word_ids[-1] * 7 + rng.randrange(3)) % 300)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_count_filter_never_underestimates_and_rarely_overestimates(spark):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**63, 40_000)
    counts = np.minimum(rng.zipf(1.6, 20_000), 2**40)
    partial_counts = [
        (int(key), int(count)) for key, count in zip(keys, counts, strict=False)
    ] * 2

    def extract_counts(batches):
        for batch in batches:
            yield batch["key"].to_numpy().view(np.uint64), batch["count"].to_numpy()

    count_filter = build_count_filter(
        create_df(spark, partial_counts, "key long, count long"),
        extract_counts,
        len(partial_counts),
    )
    level_errors = read_levels(*count_filter.gather(), keys.view(np.uint64)) - np.pad(
        counts_to_levels(2 * counts), (0, 20_000)
    )
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.02
        and (level_errors > 1).mean() < 0.001
    )


def test_scores_match_reference_and_rank_fluent_above_shuffled_text(spark):
    rng = random.Random(2)
    training_texts = [random_markov_text(rng, 150) for _ in range(200)]
    fluent_text = random_markov_text(rng, 400)
    texts = [
        fluent_text,
        " ".join(rng.sample(fluent_text.split(), 400)),
        "never seen " * 200,
    ]
    model = train_ngram_model(corpus(spark, enumerate(training_texts)), order=2)
    scored = score_documents(corpus(spark, enumerate(texts)), model)
    scores = [score for _, score in rows_of(scored, "doc_id", "score")]
    assert scores == pytest.approx(
        reference_bigram_scores(texts, training_texts), rel=0.02
    )
    assert scores[2] < scores[1] < 3 * scores[0] < 0


@pytest.mark.parametrize(
    ("order", "texts"), [(2, ["a b", "c d", "a d"]), (3, ["a x b", "c x d", "a x d"])]
)
def test_singleton_ngram_scores_higher_than_unseen_ngram(spark, order, texts):
    model = train_ngram_model(corpus(spark, enumerate(texts[:2])), order=order)
    scored = score_documents(corpus(spark, enumerate(texts)), model)
    seen_score, _, unseen_score = (
        score for _, score in rows_of(scored, "doc_id", "score")
    )
    assert seen_score > unseen_score + 0.1


def test_edge_case_scores_match_with_and_without_broadcast(spark):
    rng = random.Random(3)
    rows = [*((i, random_markov_text(rng, 60)) for i in range(60)), *edge_case_rows()]
    documents = with_conflicting_columns(corpus(spark, rows))
    model = train_ngram_model(with_conflicting_columns(corpus(spark, rows[20:])))
    broadcast_rows = rows_of(score_documents(documents, model))
    shuffle_rows = rows_of(
        score_documents(documents, model, broadcast_bytes=0, broadcast_tokens=50)
    )
    assert_same_rows(sort_by_baseline(shuffle_rows), sort_by_baseline(broadcast_rows))
    expected = reference_baseline(rows, [row[1] for row in rows[20:]])
    assert_same_rows(
        sort_by_baseline(row[:4] for row in broadcast_rows), sort_by_baseline(expected)
    )


def test_replicated_and_empty_shards_match_broadcast_scores(spark, monkeypatch):
    monkeypatch.setattr(shard_probes, "_PROBES_PER_TASK", 8)
    rng = random.Random(4)
    rows = [(i, random_markov_text(rng, 12)) for i in range(120)]
    model = train_ngram_model(corpus(spark, rows[:3] * 3))
    assert all(
        count_filter.table.count() < count_filter.shards
        for count_filter in model.filters
    )
    documents = corpus(spark, rows).repartition(5)
    half_model_bytes = (
        sum(count_filter.size_bytes for count_filter in model.filters) // 2
    )
    partial_broadcast_scores = score_documents(
        documents, model, broadcast_bytes=half_model_bytes
    )
    assert rows_of(partial_broadcast_scores) == rows_of(
        score_documents(documents, model)
    )
    assert score_documents(
        corpus(spark, []), model, broadcast_bytes=half_model_bytes
    ).isEmpty()


def test_intermediate_files_are_deleted_and_waves_preserve_scores(
    spark, tmp_path, monkeypatch
):
    def count_datasets_with_column(column):
        files = tmp_path.rglob("part-*.parquet")
        return len(
            {file.parent for file in files if column in pq.read_schema(file).names}
        )

    monkeypatch.setattr(scratch, "shared_root", lambda _: tmp_path.as_uri())
    rng = random.Random(5)
    rows = [*((i, random_markov_text(rng, 30)) for i in range(40)), *edge_case_rows()]
    documents = corpus(spark, rows)
    model = train_ngram_model(documents, order=2)
    assert count_datasets_with_column("keys") == 0

    wave_stats = []

    def ask_shards_spy(count_filter, bundles, *args):
        wave_stats.append(
            (
                count_datasets_with_column("tokens"),
                bundles.selectExpr("explode(places)").count(),
            )
        )
        return shard_probes.ask_shards(count_filter, bundles, *args)

    monkeypatch.setattr(scoring, "ask_shards", ask_shards_spy)
    monkeypatch.setattr(scoring, "_TEXT_BYTES_PER_WAVE", 100)
    broadcast_budget = (
        sum(count_filter.size_bytes for count_filter in model.filters) - 1
    )
    wave_scores = rows_of(
        score_documents(documents, model, broadcast_budget, broadcast_tokens=50)
    )
    assert [n_datasets for n_datasets, _ in wave_stats] == [
        1
    ] * 4 and count_datasets_with_column("tokens") == 0
    assert sum(n_texts for _, n_texts in wave_stats) == len(rows)
    assert_same_rows(
        sort_by_baseline(wave_scores),
        sort_by_baseline(rows_of(score_documents(documents, model))),
    )


@pytest.mark.parametrize("condition", ["doc_id % 3 != 0", "doc_id = 1", "false"])
def test_scoring_training_corpus_does_not_reshuffle_ngrams(
    spark, monkeypatch, condition
):
    rng = random.Random(6)
    rows = [*((i, random_markov_text(rng, 30)) for i in range(40)), *edge_case_rows()]
    documents = with_conflicting_columns(corpus(spark, rows)).repartition(3)
    expected = rows_of(
        score_documents(documents, train_ngram_model(documents.filter(condition)))
    )
    model = train_ngram_model(documents, learn_from=expr(condition))
    queried_filters = []

    def ask_shards_spy(count_filter, *args):
        queried_filters.append(count_filter)
        return shard_probes.ask_shards(count_filter, *args)

    monkeypatch.setattr(scoring, "ask_shards", ask_shards_spy)
    monkeypatch.setattr(scoring, "_BUNDLES_PER_WAVE", 1)
    assert_same_rows(
        sort_by_baseline(rows_of(score_documents(documents, model))),
        sort_by_baseline(expected),
    )
    assert len(queried_filters) == 1 and queried_filters[0] is model.filters[4]
    subset_scores = rows_of(score_documents(documents.filter("doc_id = 30"), model))
    assert_same_rows(subset_scores, [row for row in expected if row[0] == 30])


def test_packed_keys_round_trip_and_compress():
    keys = distinct_by_shard(
        np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)
    )
    _, packed, sizes = pack_by_shard(keys, 64)
    blocks = [unpack_keys(block) for block in packed]
    assert np.array_equal(np.concatenate(blocks), keys) and list(
        map(len, blocks)
    ) == list(sizes)
    assert sum(len(zlib.compress(block)) for block in packed) < 0.85 * keys.nbytes


@pytest.mark.parametrize(
    ("room", "sent"), [(320, [0, 1, 2, 3, 4]), (319, [0, 2]), (15, [2])]
)
def test_ngram_filters_are_broadcast_only_when_full_model_fits(room, sent):
    filters = [CountFilter(None, 1, size, 0) for size in (12, 90, 8, 130, 80)]
    assert sorted(scoring._select_broadcast_filters(filters, room)) == sent


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_ngram_model(corpus(spark, []))
    assert rows_of(score_documents(corpus(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(corpus(spark, []), model).isEmpty()


def test_model_outperforms_baseline_on_held_out_sample_documents(spark):
    rows = [
        tuple(row.values())
        for row in read_feed_rows(get_sample_data_dir("sf0.01"), "documents")
    ]
    training_texts = {
        doc_id: text for doc_id, text, *_ in rows if zlib.crc32(b"%d" % doc_id) % 10
    }
    result = language_model_scores(spark, get_sample_data_dir("sf0.01"))
    expected = reference_baseline(rows, training_texts.values())
    assert_same_rows(
        rows_of(result, "doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    held_out = result.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {row[0] for row in rows} - set(
        training_texts
    )
    assert held_out[0].train_tokens == sum(
        len(tokenize(text)) for text in training_texts.values()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
