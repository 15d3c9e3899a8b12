"""Exact nearest-neighbour search using a block matrix join on int8-quantised vectors.

A single job pairs every query block with every candidate block, and each task processes its pair in
tiles. Within a tile, an int8 matrix product approximates every distance with a known error bound.
Only pairs that the bounds can't prune are recomputed in double precision and pushed to their
query's heap, so the result matches a brute-force search.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm import arrays, tasks
from fleetlog.llm.grid import VectorBlock, search_in_blocks

_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
_RECOMPUTE_BATCH_VALUES = 1 << 19


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    values_per_block: int = 1 << 22,
) -> DataFrame:
    """Return the ``k`` nearest candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs must have ``(vec_id, embedding)``. ``score`` is the Euclidean distance, with ties
    broken by the smaller id. Candidates with the query's own id or a different dimension are
    skipped. Rows are dropped if their id is null, or their vector is null, all zeros or contains a
    null or non-finite value. Candidates are not deduplicated, and queries with the same id share
    one result list.

    Each block on either side holds about ``values_per_block`` values, including the query heaps.
    The block size doesn't affect the result.

    Returns no rows if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    valid_queries_df = _filter_valid_vectors(queries).distinct()
    valid_candidates_df = _filter_valid_vectors(candidates)
    matches_df = search_in_blocks(
        valid_queries_df,
        valid_candidates_df,
        partial(_search_block, k),
        schema,
        values_per_block,
        k,
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    # Spark sorts NaN above infinity.
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    has_no_nulls = ~F.exists("embedding", lambda value: value.isNull())
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & ((min_value != 0) | (max_value != 0))
        & has_no_nulls
    )
    return df.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


class Quantised(NamedTuple):
    """Centred vectors approximated as ``scale * codes``, with a per-vector ``error`` bound."""

    codes: np.ndarray
    scale: np.ndarray
    squared_norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, centred: np.ndarray) -> "Quantised":
        """Quantise each vector to int8, scaling its largest absolute value to 127."""
        scale = np.abs(centred).max(axis=1) / 127
        codes = np.rint(centred / np.where(scale > 0, scale, 1)[:, None]).astype(
            np.int8
        )
        dequantised = codes * scale[:, None]
        squared_norm = np.square(dequantised).sum(axis=1)
        # The second term covers floating-point rounding error in ``distance_bounds``.
        error = np.linalg.norm(centred - dequantised, axis=1) + 1e-6 * np.sqrt(
            squared_norm
        )
        return cls(codes, scale, squared_norm, error)

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pairwise distance, by the triangle inequality."""
        # BLAS has no integer matmul, but floats represent these integers and their sums exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared = dot_products * np.outer(-2 * self.scale, other.scale)
        squared += self.squared_norm[:, None] + other.squared_norm
        distance = np.sqrt(np.maximum(squared, 0))
        error = self.error[:, None] + other.error
        return distance - error, distance + error


def _search_block(
    k: int, queries: VectorBlock, candidates: VectorBlock
) -> Iterator[tasks.Columns]:
    """Yield the ``k`` nearest neighbours in a candidate block for each query in a query block."""
    ids = queries.column("vec_id")
    vectors = queries.matrix.astype(np.float64)
    # Distances are translation-invariant, and centring on the queries reduces quantisation error.
    centre = np.median(vectors, axis=0)
    tiles = [
        _TopKHeaps(ids[batch], vectors[batch], centre, k)
        for batch in _batch_slices(len(ids), _TILE_QUERIES)
    ]
    candidate_ids = candidates.column("vec_id")
    for batch in _batch_slices(len(candidate_ids), _TILE_CANDIDATES):
        candidate_vectors = candidates.matrix[batch].astype(np.float64)
        quantised = Quantised.of(candidate_vectors - centre)
        for heaps in tiles:
            heaps.offer(candidate_ids[batch], candidate_vectors, quantised)
    for entries in filter(None, map(_TopKHeaps.entries, tiles)):
        query_ids, vec_ids, scores = zip(*entries, strict=True)
        yield {"query_id": query_ids, "vec_id": vec_ids, "score": scores}


def _batch_slices(total: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, total, batch_size)]


class _TopKHeaps:
    """One max-heap per query in a tile, holding the ``k`` nearest candidates seen so far."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray, k: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._quantised = Quantised.of(vectors - centre)
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in ids]

    def offer(self, ids: np.ndarray, vectors: np.ndarray, quantised: Quantised) -> None:
        """Update the heaps with a tile of candidates."""
        query_idx, candidate_idx = self._survivors(ids, quantised)
        scores = np.empty(len(query_idx))
        for batch in _batch_slices(
            len(query_idx), _RECOMPUTE_BATCH_VALUES // vectors.shape[1] + 1
        ):
            squared_diffs = np.square(
                self._vectors[query_idx[batch]] - vectors[candidate_idx[batch]]
            )
            scores[batch] = np.sqrt(squared_diffs.cumsum(axis=1)[:, -1])
        order = np.lexsort([ids[candidate_idx], scores, query_idx])
        top_k = order[arrays.enumerate_runs(np.bincount(query_idx))[1] < self._k]
        matches = (
            query_idx[top_k].tolist(),
            scores[top_k].tolist(),
            ids[candidate_idx[top_k]].tolist(),
        )
        for row, score, vec_id in zip(*matches, strict=True):
            push = (
                heapq.heappush if len(self._heaps[row]) < self._k else heapq.heappushpop
            )
            push(self._heaps[row], (-score, -vec_id))

    def entries(self) -> list[tuple[int, int, float]]:
        """Return the query id, candidate id and distance of every heap entry."""
        pairs = zip(self._ids.tolist(), self._heaps, strict=True)
        return [
            (query_id, -vec_id, -score)
            for query_id, heap in pairs
            for score, vec_id in heap
        ]

    def _survivors(
        self, ids: np.ndarray, quantised: Quantised
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of pairs that could still be in the top ``k``."""
        lower, upper = self._quantised.distance_bounds(quantised)
        is_self_match = self._ids[:, None] == ids
        upper[is_self_match] = np.inf
        cutoff = np.array(
            [-heap[0][0] if len(heap) == self._k else np.inf for heap in self._heaps]
        )
        if len(ids) >= self._k and np.isinf(cutoff).any():
            cutoff = np.fmin(
                cutoff, np.partition(upper, self._k - 1, axis=1)[:, self._k - 1]
            )
        return np.nonzero(~((lower > cutoff[:, None]) | is_self_match))
