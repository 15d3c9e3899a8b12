"""Branch-and-bound top-k search over vectors in columnar layout.

A search scans dimensions in descending order of query magnitude. After every few dimensions, the
minimum and maximum values of the remaining ones bound each candidate's final inner product, and
candidates that can no longer reach the top k are pruned (de Vries, Mamoulis, Nes and Kersten,
"Efficient k-NN search on vertically decomposed data", 2002).
"""

from collections.abc import Sequence

import numpy as np

_DIMENSIONS_PER_STEP = 8

# Inclusive (min, max) score bounds.
ScoreRange = tuple[float, float]
UNBOUNDED_SCORE_RANGE = (-np.inf, np.inf)


class VerticalScan:
    """Columnar store of integer vectors. ``values_read`` counts the components read by searches."""

    def __init__(self, vectors: np.ndarray, query_magnitude: int) -> None:
        self._least = vectors.min(axis=0)
        self._greatest = vectors.max(axis=0)
        bound = sum(np.maximum(-self._least, self._greatest).tolist()) * max(
            query_magnitude, 1
        )
        # Floats multiply fastest, and are exact as long as every sum fits in the mantissa.
        self._exact = (
            np.float32 if bound < 1 << 22 else np.float64 if bound < 1 << 51 else object
        )
        self._columns = np.ascontiguousarray(vectors.T).astype(self._exact, copy=False)
        self.values_read = 0

    def best_in_windows(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        score_ranges: Sequence[ScoreRange],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and scores of the top ``k`` inner products in each score range.

        ``eligible`` is a boolean mask of the rows to search. Ties go to the lower row index.
        """
        order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        weights = query[order].astype(self._exact)
        bounds = weights * np.stack([self._least, self._greatest])[:, order].astype(
            self._exact
        )
        min_remaining, max_remaining = (
            _suffix_sums(bound) for bound in np.sort(bounds, axis=0)
        )

        thresholds = [low for low, _ in score_ranges]
        rows, active = np.arange(len(eligible)), eligible
        scores = np.zeros(len(rows), self._exact)
        for start in range(0, len(order), _DIMENSIONS_PER_STEP):
            # Full column scans are faster than random access until few candidates remain.
            if np.count_nonzero(active) * 4 < len(rows):
                rows, scores, active = rows[active], scores[active], active[active]
            step = slice(start, min(start + _DIMENSIONS_PER_STEP, len(order)))
            scores += weights[step] @ self._values(order[step], rows)
            remaining_bounds = min_remaining[step.stop], max_remaining[step.stop]
            active = _survivors(
                scores, active, *remaining_bounds, score_ranges, thresholds, k
            )

        ranking = np.flatnonzero(active)[np.argsort(-scores[active], kind="stable")]
        rows, scores = rows[ranking], scores[ranking].astype(np.int64)
        top_k = (
            np.flatnonzero((low <= scores) & (scores <= high))[:k]
            for low, high in score_ranges
        )
        return [(rows[indices], scores[indices]) for indices in top_k]

    def _values(self, dimensions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.values_read += len(dimensions) * len(rows)
        is_full_scan = len(rows) == self._columns.shape[1]
        return (
            self._columns[dimensions]
            if is_full_scan
            else self._columns[np.ix_(dimensions, rows)]
        )


def _suffix_sums(values: np.ndarray) -> list[int]:
    """Return the suffix sums of ``values``, followed by a zero."""
    return [*map(int, np.cumsum(values[::-1])[::-1].tolist()), 0]


def _survivors(
    scores: np.ndarray,
    active: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    score_ranges: Sequence[ScoreRange],
    thresholds: list[float],
    k: int,
) -> np.ndarray:
    """Return a mask of candidates that can still score between a range's threshold and maximum.

    ``scores`` are partial inner products. Once ``k`` candidates are guaranteed to fall in a range,
    its entry in ``thresholds`` is raised in place to their k-th highest lower bound.
    """
    feasible = np.zeros(len(scores), bool)
    for i, (_, high) in enumerate(score_ranges):
        if high - thresholds[i] >= max_remaining - min_remaining:
            guaranteed = (
                active
                & (scores >= thresholds[i] - min_remaining)
                & (scores <= high - max_remaining)
            )
            if np.count_nonzero(guaranteed) >= k:
                thresholds[i] = (
                    int(np.partition(scores[guaranteed], -k)[-k]) + min_remaining
                )
        feasible |= (scores >= thresholds[i] - max_remaining) & (
            scores <= high - min_remaining
        )
    return active & feasible
