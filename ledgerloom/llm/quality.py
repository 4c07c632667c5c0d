"""Quality filtering: flag documents whose statistics are outliers for their language and source."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    to_json,
)

from ledgerloom.llm.arrays import (
    mix64,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from ledgerloom.llm.batches import make_text_udf
from ledgerloom.llm.corpus import document_id, store, sanitize_utf8
from ledgerloom.llm.robust import fit_robust_estimates, mahalanobis_distance
from ledgerloom.llm.words import NOT_SPACE, Words, byte_mask, find_words, shingle_hashes
from ledgerloom.operators.joins import lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_punctuation",
)

# Byte lookup tables. Characters are counted by their UTF-8 lead byte, which is never 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(NOT_SPACE[byte] and byte >> 6 != 2 for byte in range(256)),
    "n_symbols": bytes(chr(byte) in "#*$%&|<>" for byte in range(256)),
    "n_capitals": bytes(chr(byte) in string.ascii_uppercase for byte in range(256)),
    "n_punctuation": bytes(chr(byte) in string.punctuation for byte in range(256)),
}

# Log sizes and square-root ratios are roughly normal. Each feature is scaled by its smallest
# meaningful difference, which acts as its minimum spread even when all documents have equal values.
_FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "ln(n_distinct_words / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.03,
    "sqrt(n_punctuation / word_chars)": 0.03,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

# A document is compared with the first of these cohorts that is large enough.
_COHORT_KEYS = (("lang", "source"), ("lang",), ())


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for the full text; all are 0 for null or empty input.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier one. ``n_repeat_words`` counts words covered by any eight-word shingle
    that occurs more than once in the text.
    """
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )(text)


def evaluate_quality(
    documents: DataFrame,
    max_distance: float = 8.0,
    min_cohort: int = 50,
    support: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each row.

    Null, empty, short or overly repetitive texts fail the base checks. The rest are kept unless
    their Mahalanobis distance from the minimum covariance determinant estimate for their language
    and source exceeds ``max_distance``. Cohorts with fewer than ``min_cohort`` passing texts fall
    back to language alone, then to the whole corpus. If that is also too small, the distance is
    null and the text is kept.

    A null language or source is treated as a regular grouping value. Duplicate rows are each
    counted and each produce a result. Other columns are ignored.
    """
    doc_stats = store(
        documents.select(
            document_id(),
            col("lang").cast("string"),
            col("source").cast("string"),
            text_statistics(sanitize_utf8()).alias("statistics"),
        )
        .select("doc_id", "lang", "source", "statistics.*")
        .withColumn("row_id", monotonically_increasing_id())
    ).withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )
    cohorts = [
        to_json(array(*columns).cast("array<string>")) for columns in _COHORT_KEYS
    ]
    features = doc_stats.filter("NOT base_failed").select(
        "row_id",
        array(*(F.expr(expr) / scale for expr, scale in _FEATURES.items())).alias(
            "vector"
        ),
        posexplode(array(*cohorts)).alias("breadth", "cohort"),
    )
    estimates = fit_robust_estimates(features, len(_FEATURES), min_cohort, support)
    distances = (
        lookup_join(features, estimates, ["cohort"])
        .groupBy("row_id")
        .agg(min_by(mahalanobis_distance(len(_FEATURES)), "breadth").alias("distance"))
    )
    is_kept = ~col("base_failed") & coalesce(col("distance") <= max_distance, lit(True))
    return doc_stats.join(distances, "row_id", "left").select(
        "doc_id",
        *STATISTICS[:5],
        "base_failed",
        is_kept.alias("kept"),
        F.round("distance", 6).alias("distance"),
        *STATISTICS[5:],
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = find_words(texts, lower=False)
    text_indices = counts_to_parent_indices(words.counts)
    # Salt by text index so that equal hashes anywhere in the batch are repeats within one text.
    hashes = mix64(words.hashes() + text_indices.view(np.uint64))
    order = np.argsort(hashes)
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words, hashes),
        "n_distinct_words": np.bincount(
            text_indices[order[run_start_mask(hashes[order])]], minlength=len(texts)
        ),
        **{
            name: segment_sums(byte_mask(words.data, table), words.text_offsets)
            for name, table in _COUNTED_BYTES.items()
        },
    }


def _count_lines(words: Words) -> np.ndarray:
    counts = np.zeros((2, len(words.counts)), np.int64)
    offsets = words.text_offsets.tolist()
    for text_index in range(len(words.counts)):
        lines = words.data[offsets[text_index] : offsets[text_index + 1]].split(b"\n")
        nonblank_lines = [line for line in lines if line and not line.isspace()]
        counts[:, text_index] = len(nonblank_lines), len(set(nonblank_lines))
    return counts


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    shingles, shingle_counts = shingle_hashes(hashes, words.counts, REPEAT_WINDOW)
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    repeat_starts = concat_ranges(words.offsets[:-1], shingle_counts)[
        order[~(is_first & np.roll(is_first, -1))]
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return segment_sums(is_repeated, words.offsets)
