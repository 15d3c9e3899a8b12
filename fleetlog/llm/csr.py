"""Compressed sparse row (CSR) integer matrices, multiplied with Gustavson's algorithm."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetlog.llm import arrays


class Csr(NamedTuple):
    """CSR matrix. Row ``i`` starts at ``offsets[i]`` and its entries are sorted by column."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> "Csr":
        """Build an incidence matrix mapping consecutive runs, such as tokens, to their positions."""
        offsets = arrays.lengths_to_offsets(lengths)
        width = int(offsets[-1])
        return cls(offsets, np.arange(width), np.ones(width, np.int32), width)

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.offsets))

    def transposed(self) -> "Csr":
        """Return the transpose."""
        order = _stable_sort_index(self.columns)
        offsets = arrays.lengths_to_offsets(
            np.bincount(self.columns, minlength=self.width)
        )
        return Csr(offsets, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Compute the matrix product, with each row a weighted sum of rows of ``other``.

        Terms for all rows are gathered at once, and a sort by row and column replaces the
        dense accumulator (Gustavson, "Two fast algorithms for sparse matrices", 1978).
        """
        term_counts = np.diff(other.offsets)[self.columns]
        gather_idx = arrays.concatenated_ranges(
            other.offsets[self.columns], term_counts
        )
        rows = np.repeat(self.rows(), term_counts)
        columns = other.columns[gather_idx]
        terms = np.repeat(self.values, term_counts) * other.values[gather_idx]
        flat_idx = rows * other.width + columns
        order = _stable_sort_index(flat_idx)
        group_starts = np.flatnonzero(arrays.run_start_mask(flat_idx[order]))
        offsets = arrays.lengths_to_offsets(
            np.bincount(rows[group_starts], minlength=self.height)
        )
        sums = np.add.reduceat(terms[order], group_starts, dtype=terms.dtype)
        return Csr(offsets, columns[order][group_starts], sums, other.width)

    def terms_before(self, other: "Csr") -> np.ndarray:
        """Return the cumulative number of product terms before each row, followed by the total."""
        return arrays.lengths_to_offsets(np.diff(other.offsets)[self.columns])[
            self.offsets
        ]

    def product_blocks(
        self, other: "Csr", max_terms: int
    ) -> Iterator[tuple[int, "Csr"]]:
        """Yield the product as ``(start_row, block)``. Only one-row blocks can exceed ``max_terms``."""
        term_offsets, start = self.terms_before(other), 0
        while start < self.height:
            end = max(
                start + 1,
                np.searchsorted(term_offsets, term_offsets[start] + max_terms, "right")
                - 1,
            )
            offsets = self.offsets[start : end + 1]
            entries = slice(offsets[0], offsets[-1])
            block = Csr(
                offsets - offsets[0],
                self.columns[entries],
                self.values[entries],
                self.width,
            )
            yield start, block @ other
            start = end


def _stable_sort_index(values: np.ndarray) -> np.ndarray | slice:
    """Return a stable sort index, avoiding a copy for sorted input such as text incidence matrices."""
    return (
        slice(None)
        if (values[1:] >= values[:-1]).all()
        else np.argsort(values, kind="stable")
    )
