"""Minimum covariance determinant (MCD) estimation for any number of cohorts of any size.

The estimate is the mean and covariance of a cohort's most concentrated subset. It is initialized at
the medians and refined by concentration steps (Rousseeuw and Van Driessen, 1999): select the rows
nearest to the current estimate, then refit on them.

Every step uses every row, but no task holds an entire cohort. Rows are split into small blocks,
each block sums its moments into narrow distance bins (rings), and Spark aggregates the rings by
cohort. The inner rings give the nearest rows, with the boundary ring weighted to reach the exact
row count.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    flatten,
    percentile,
    sqrt,
)

from ledgerloom.llm.batches import map_batches, map_groups
from ledgerloom.llm.corpus import prepare_lookup_table, store, store_with_metrics
from ledgerloom.operators.joins import lookup_join

_BLOCK_ROWS = 4096
_RINGS = 128
_RINGS_PER_DOUBLING = 10

# The final step refits on all rows within this quantile, the lower edge of the reweighting ring.
_REWEIGHTING_QUANTILE = 0.975
_REWEIGHTING_RING = 96

# Stop iterating once the mean log determinant decreases by less than this.
_TOLERANCE = 0.01

_ESTIMATE_SCHEMA = "cohort string, center array<double>, whitening array<double>, log_determinant double"


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(1000)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(share: float, dof: int) -> float:
    """Find the chi-square quantile for cumulative probability ``share`` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def fit_robust_estimates(
    features: DataFrame,
    dimensions: int,
    min_rows: int,
    support: float = 0.75,
    ridge: float = 1.0,
    max_steps: int = 12,
) -> DataFrame:
    """Fit ``center``, ``whitening`` and ``log_determinant`` for cohorts of at least ``min_rows``.

    ``features`` must have a non-null ``cohort``, a ``vector``, and a ``row_id`` that is unique
    within the cohort. ``support`` is the fraction of rows that must be inliers. ``ridge`` is added
    to every variance so that a mostly constant feature doesn't give other rows infinite distances.
    """
    estimates = prepare_lookup_table(
        _compute_initial_estimates(features, dimensions, min_rows, ridge)
    )
    blocks = store(
        lookup_join(features, estimates.select("cohort", "size"), ["cohort"])
        .groupBy("cohort", expr(f"pmod(xxhash64(row_id), ceil(size / {_BLOCK_ROWS}))"))
        .agg(flatten(collect_list("vector")).alias("vectors"))
        .select("cohort", "vectors")
    )
    cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)

    def refit(current: DataFrame, share: float | None) -> DataFrame:
        joined = lookup_join(
            blocks, current.select("cohort", "center", "whitening"), ["cohort"]
        )
        moments = map_batches(
            joined,
            partial(_compute_ring_moments, cutoff),
            "cohort string, rings array<double>",
        )
        ring_totals = vector_to_array(
            Summarizer.sum(array_to_vector(col("rings")))
        ).alias("rings")
        inflation = _consistency_factor(share or _REWEIGHTING_QUANTILE, dimensions)
        estimate_fn = partial(_estimate_cohort, dimensions, share, inflation, ridge)
        return map_groups(
            moments.groupBy("cohort").agg(ring_totals),
            ["cohort"],
            estimate_fn,
            _ESTIMATE_SCHEMA,
        )

    prev_log_det = math.inf
    for _ in range(max_steps):
        estimates, metrics = store_with_metrics(
            refit(estimates, support), volume="avg(log_determinant)"
        )
        if not metrics["rows"] or prev_log_det - metrics["volume"] < _TOLERANCE:
            break
        prev_log_det = metrics["volume"]
    return prepare_lookup_table(refit(estimates, None))


def mahalanobis_distance(dimensions: int) -> Column:
    """Compute the Mahalanobis distance of ``vector`` using its row's ``center`` and ``whitening``."""
    term = f"whitening[i * {dimensions} + j] * (vector[j] - center[j])"
    whitened = f"aggregate(sequence(0, i), 0D, (dot, j) -> dot + {term})"
    axes = f"sequence(0, {dimensions - 1})"
    return sqrt(
        expr(f"aggregate({axes}, 0D, (total, i) -> total + pow({whitened}, 2))")
    )


def _consistency_factor(share: float, dimensions: int) -> float:
    """Return the covariance correction for a normal sample truncated to its central ``share``."""
    return share / chi_square_cdf(
        chi_square_quantile(share, dimensions), dimensions + 2
    )


def _compute_initial_estimates(
    features: DataFrame, dimensions: int, min_rows: int, ridge: float
) -> DataFrame:
    # Quantize values so the exact percentile keeps one counter per grid point instead of per row.
    grid_step = math.sqrt(ridge) / 4
    quartiles = [
        percentile(
            F.round(col("vector")[axis] / grid_step) * grid_step, [0.25, 0.5, 0.75]
        )
        for axis in range(dimensions)
    ]
    scale = f"pow(pow((q[2] - q[0]) / 1.349, 2) + {ridge}, -0.5)"
    whitening_row = f"transform(quartiles, (_, j) -> int(i = j) * {scale})"
    return (
        features.groupBy("cohort")
        .agg(count("*").alias("size"), array(*quartiles).alias("quartiles"))
        .filter(col("size") >= min_rows)
        .selectExpr(
            "cohort",
            "size",
            "transform(quartiles, q -> q[1]) AS center",
            f"flatten(transform(quartiles, (q, i) -> {whitening_row})) AS whitening",
        )
    )


def _compute_ring_moments(
    border: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the count, sums and sums of products of each block's vectors, binned by ring."""
    for batch in batches:
        for block in batch.to_struct_array():
            center = block["center"].values.to_numpy()
            vectors = block["vectors"].values.to_numpy().reshape(-1, len(center))
            whitening = block["whitening"].values.to_numpy().reshape(-1, len(center))
            sq_distances = np.square((vectors - center) @ whitening.T).sum(axis=1)
            ring_offsets = np.floor(
                _RINGS_PER_DOUBLING * np.log2(np.maximum(sq_distances / border, 1e-12))
            )
            ring_indices = np.clip(
                ring_offsets + _REWEIGHTING_RING, 0, _RINGS - 1
            ).astype(np.int64)
            augmented = np.column_stack([np.ones(len(vectors)), vectors])
            pairs = zip(*np.triu_indices(len(center) + 1), strict=True)
            sums = [
                np.bincount(ring_indices, augmented[:, i] * augmented[:, j], _RINGS)
                for i, j in pairs
            ]
            yield {
                "cohort": [block["cohort"].as_py()],
                "rings": [np.column_stack(sums).ravel()],
            }


def _estimate_cohort(
    dimensions: int,
    share: float | None,
    inflation: float,
    ridge: float,
    cohort: pa.Table,
) -> list[tuple]:
    """Fit on the nearest ``share`` of rows or, if None, on those within the reweighting cutoff."""
    rings = cohort["rings"][0].values.to_numpy().reshape(_RINGS, -1)
    counts = rings[:, 0]
    n_inliers = max(counts[:_REWEIGHTING_RING].sum(), counts.sum() / 2)
    support_size = share * counts.sum() if share else n_inliers
    weights = np.clip(
        (support_size - np.cumsum(counts) + counts) / np.maximum(counts, 1), 0, 1
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.triu_indices(dimensions + 1)] = weights @ rings / support_size
    moments += np.triu(moments, 1).T
    center = moments[0, 1:]
    covariance = inflation * (
        moments[1:, 1:] - np.outer(center, center)
    ) + ridge * np.eye(dimensions)
    cholesky = np.linalg.cholesky(covariance)
    log_determinant = 2 * np.log(cholesky.diagonal()).sum()
    return [
        (
            cohort["cohort"][0].as_py(),
            center,
            np.linalg.inv(cholesky).ravel(),
            log_determinant,
        )
    ]
