"""Test text statistics and robust estimates against in-memory reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.quality import evaluate_quality
from ledgerloom.llm.queries import document_quality
from ledgerloom.llm.robust import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_estimates,
)
from tests.llm.support import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    read_feed_rows,
    get_sample_data_dir,
    create_df,
    sort_rows,
    rows_of,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def reference_estimate(points, support_fraction=0.75):
    """Fit a consistency-corrected, reweighted minimum covariance determinant estimate using random restarts."""
    rng = np.random.default_rng(0)
    n_features = points.shape[1]

    def squared_mahalanobis(subset, scale=1.0):
        centered = points - subset.mean(axis=0)
        return (
            centered @ np.linalg.inv(scale * np.cov(subset.T, bias=True)) * centered
        ).sum(axis=1)

    def consistency_factor(fraction):
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_features), n_features + 2
        )

    candidates = []
    for _ in range(20):
        subset = points[rng.choice(len(points), n_features + 2, replace=False)]
        for _ in range(25):
            subset = points[
                np.argsort(squared_mahalanobis(subset))[
                    : round(support_fraction * len(points))
                ]
            ]
        candidates.append(subset)
    best = min(candidates, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    inliers = points[
        squared_mahalanobis(best, consistency_factor(support_fraction))
        < chi_square_quantile(0.975, n_features)
    ]
    return inliers.mean(axis=0), consistency_factor(0.975) * np.cov(
        inliers.T, bias=True
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-4)
    assert chi_square_quantile(0.975, 8) == pytest.approx(17.5345, abs=1e-4)


def test_robust_estimates_match_reference_with_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 3.0, 0.0], [3.0, 4.0, 1.0], [0.0, 1.0, 2.0]])
    cohorts = {}
    for name, size, center in (
        ("large", 9000, 0.0),
        ("small", 600, 50.0),
        ("tiny", 5, 0.0),
    ):
        cohorts[name] = rng.multivariate_normal([center] * 3, covariance, size)
        cohorts[name][: size // 5] += [9.0, -9.0, 0.0]
    rows = [
        (name, i, list(point))
        for name in cohorts
        for i, point in enumerate(cohorts[name])
    ]
    vectors = create_df(spark, rows, "cohort string, row_id long, vector array<double>")

    estimates = fit_robust_estimates(vectors, 3, min_rows=50, ridge=1e-4).collect()
    assert {row.cohort for row in estimates} == {"large", "small"}
    for row in estimates:
        center, scatter = reference_estimate(cohorts[row.cohort])
        whitening = np.reshape(row.whitening, (3, 3))
        assert row.center == pytest.approx(center, abs=0.05)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            scatter, abs=0.15
        )


def test_sample_statistics_are_exact_and_filter_agrees_with_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result = document_quality(spark, data_dir).cache()
    documents = read_feed_rows(data_dir, "documents")
    assert rows_of(result, *BASE_COLUMNS) == sort_rows(
        (doc["doc_id"], *reference_statistics(doc["text"])) for doc in documents
    )
    kept_by_id = dict(rows_of(result, "doc_id", "kept"))
    confusion_matrix = Counter(
        (row["quality"], kept_by_id[row["doc_id"]])
        for row in read_feed_rows(data_dir, "labels")
    )
    assert confusion_matrix[1, True] >= 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.8 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(3)

    def make_table_text():
        return random_text(rng, 100).replace(" ", " | ")

    rows = [(i, random_text(rng, 200), "en", "news") for i in range(80)]
    rows += [(i, make_table_text(), "en", "tables") for i in range(80, 160)]
    rows += [
        (200, make_table_text(), "en", "news"),
        (201, random_text(rng, 200), "en", "tables"),
    ]
    assert rows_of(
        evaluate_quality(corpus(spark, rows)).filter("NOT kept"), "doc_id"
    ) == [(200,), (201,)]


def test_handles_edge_case_rows_and_base_rule_boundaries(spark):
    distinct_words = [f"w{i}" for i in range(70)]
    rows = [
        *edge_case_rows(),
        (1, " ".join(distinct_words[:19])),
        (2, " ".join(distinct_words[:20])),
        (3, " ".join(distinct_words[:51] + distinct_words[:9])),
        (4, " ".join(distinct_words[:50] + distinct_words[:9])),
        (5, "a b\n\n \na b\na b \nA b\n \na b"),
        (6, "a " * 9),
    ]
    result = evaluate_quality(with_conflicting_columns(corpus(spark, rows)))
    expected = [(row[0], *reference_statistics(row[1])) for row in rows]
    assert [row[-1] for row in expected[-6:-2]] == [True, False, False, True]
    assert rows_of(result, *BASE_COLUMNS, "kept", "distance") == sort_rows(
        (*row, not row[-1], None) for row in expected
    )
    assert evaluate_quality(corpus(spark, [])).isEmpty()
