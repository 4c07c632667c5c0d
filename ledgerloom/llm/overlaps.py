"""Block multiplication of an incidence matrix, and connected components of the resulting graph."""

import numpy as np

from ledgerloom.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

# Dense multiplication is cheaper for columns that affect more than this fraction of output cells.
_DENSE_SHARE = 1 / 256
_DENSE_COLUMNS = 2048


class MatrixBlock:
    """A binary matrix block stored by column, built from ``counts`` distinct ``columns`` per row."""

    def __init__(self, columns: np.ndarray, counts: np.ndarray):
        self.height = len(counts)
        self.rows = counts_to_parent_indices(counts)[np.argsort(columns)]
        self.columns, self.filled = np.unique(columns, return_counts=True)
        self.starts = counts_to_offsets(self.filled)

    def rows_in(self, col_indices: np.ndarray) -> np.ndarray:
        """Return the row indices of the selected columns' nonzero entries, column by column."""
        return self.rows[
            concat_ranges(self.starts[col_indices], self.filled[col_indices])
        ]

    def dense(self, col_indices: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense matrix."""
        matrix = np.zeros((self.height, len(col_indices)), np.float32)
        matrix[
            self.rows_in(col_indices),
            counts_to_parent_indices(self.filled[col_indices]),
        ] = 1
        return matrix


def count_overlaps(left: MatrixBlock, right: MatrixBlock) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``."""
    _, left_cols, right_cols = np.intersect1d(
        left.columns, right.columns, True, return_indices=True
    )
    n_cells = left.height * right.height
    is_dense = (
        left.filled[left_cols] * right.filled[right_cols] > _DENSE_SHARE * n_cells
    )

    matching_cols = np.repeat(right_cols[~is_dense], left.filled[left_cols[~is_dense]])
    cell_indices = np.repeat(
        left.rows_in(left_cols[~is_dense]) * right.height, right.filled[matching_cols]
    )
    cell_indices += right.rows_in(matching_cols)
    counts = np.bincount(cell_indices, minlength=n_cells).reshape(
        left.height, right.height
    )

    left_cols = left_cols[is_dense]
    right_cols = right_cols[is_dense]
    for start in range(0, len(left_cols), _DENSE_COLUMNS):
        chunk = slice(start, start + _DENSE_COLUMNS)
        counts += (
            left.dense(left_cols[chunk]) @ right.dense(right_cols[chunk]).T
        ).astype(np.int64)
    return counts


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
