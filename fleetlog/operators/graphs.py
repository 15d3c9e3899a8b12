"""Iterative graph algorithms that use salted joins to avoid skew on high-degree nodes.

Each iteration is written to scratch space and deleted once it is no longer needed. This keeps query
plans short, limits recomputation after executor loss to one iteration, and gives Spark accurate
size statistics for both sides of a join.
"""

import math
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.operators.salting import join_salted, join_salted_lookup, collect_salts
from fleetlog.sources import scratch

# Path compression processes about this many edges at a time to bound task memory.
_EDGES_PER_CHUNK = 1_000_000
_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with its connected ``component``.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of the nodes in expectation, so even a long chain takes O(log n)
    iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Each
    task first contracts its local edges, like a map-side combine, which completes the search once
    the remaining edges fit in one task. Nodes with only self-loops are excluded.
    """
    mappings: list[DataFrame] = []
    with scratch.Workspace() as workspace:
        stored = remaining = workspace.save(edges)
        while (max_edges := stored.count()) > _EDGES_PER_TASK:
            stale, stored = stored, workspace.save(
                _compress_paths(remaining, max_edges, len(mappings))
            )
            workspace.release(stale)
            mappings.append(workspace.save(_find_min_neighbours(stored, len(mappings))))
            remaining = _contract_edges(stored, mappings[-1])
        labels = _compress_paths(remaining, max_edges, len(mappings)).toDF(
            "node", "component"
        )
        # Compose the mappings in reverse so that the joins start with the smallest tables.
        for mapping in reversed(mappings):
            lookup = labels.toDF("component", "label")
            labels = join_salted_lookup(
                mapping.drop("salts"), lookup, ["component"], "node", "left"
            ).select("node", F.coalesce("label", "component").alias("component"))
        return scratch.materialize(labels)


def earliest_arrivals(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the earliest time ``ts`` at which each ``node`` can be reached.

    ``start_nodes`` holds ``(node, ts)``. An edge ``(origin, node, ts)`` reaches its node at ``ts``
    if its origin was reached by then. Each iteration traverses only the edges enabled by the
    previous one, so no edge is traversed twice. The search ends when no arrival time improves.
    """
    edges = edges.select("origin", "node", "ts")
    edge_key = F.struct("origin", "node", "ts")
    with scratch.Workspace() as workspace:
        origin_salts = workspace.save(
            edges.groupBy("origin").agg(collect_salts(edge_key))
        )
        unreached = F.lit(None).cast(edges.schema["ts"].dataType).alias("before")
        arrivals = workspace.save(
            _min_arrival_times(start_nodes.select("node", "ts", unreached))
        )
        for iteration in count(1):
            frontier = arrivals.where(~F.col("ts").eqNullSafe(F.col("before")))
            if frontier.isEmpty():
                return scratch.materialize(arrivals.drop("before"))
            # Pruning rewrites the edges and only pays off in long searches; back off exponentially.
            if iteration >= 4 and iteration.bit_count() == 1:
                stale, edges = edges, workspace.save(
                    _filter_improving_edges(edges, arrivals, edge_key)
                )
                workspace.release(stale)
            active_origins = frontier.toDF("origin", "since", "until").join(
                origin_salts, "origin"
            )
            candidates = join_salted(edges, active_origins, ["origin"], edge_key).where(
                "ts >= since AND (until IS NULL OR ts < until)"
            )
            times = arrivals.select(
                "node", "ts", F.col("ts").alias("before")
            ).unionByName(candidates.select("node", "ts", unreached))
            stale, arrivals = arrivals, workspace.save(_min_arrival_times(times))
            workspace.release(stale)


def _min_arrival_times(times: DataFrame) -> DataFrame:
    return times.groupBy("node").agg(
        F.min("ts").alias("ts"), F.min("before").alias("before")
    )


def _filter_improving_edges(
    edges: DataFrame, arrivals: DataFrame, edge_key: Column
) -> DataFrame:
    """Keep edges whose target node is unreached or has a later known arrival time."""
    reached = arrivals.select("node", F.col("ts").alias("reached"))
    joined = join_salted_lookup(edges, reached, ["node"], edge_key, "left")
    return joined.where("reached IS NULL OR ts < reached").select(edges.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.where(F.col("a") != F.col("b")).select(endpoints).distinct()


def _hash_node(endpoint: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
    ).alias(endpoint)


def _compress_paths(edges: DataFrame, max_edges: int, seed: int) -> DataFrame:
    """Link each node directly to the lowest-hash node reachable within its chunk of a partition."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in "ab" for batch in chunk]
            )
            nodes = pc.unique(endpoints.sort().field("id"))
            a, b = np.split(pc.index_in(endpoints.field("id"), nodes).to_numpy(), 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"a": nodes, "b": nodes.take(root)})

    # Larger partitions let each task contract more edges locally.
    coalesced = _normalize_edges(edges).coalesce(
        max(1, math.ceil(max_edges / _EDGES_PER_TASK))
    )
    return coalesced.select(_hash_node("a", seed), _hash_node("b", seed)).mapInArrow(
        compress_partition, coalesced.schema
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Group batches into chunks of at least ``_EDGES_PER_CHUNK`` rows; the last may be smaller."""
    for first_batch in batches:
        chunk, row_count = [], 0
        for batch in chain([first_batch], batches):
            chunk.append(batch)
            row_count += len(batch)
            if row_count >= _EDGES_PER_CHUNK:
                break
        yield chunk


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``component`` after one iteration, with the salts of its neighbours."""
    min_endpoint = F.least(_hash_node("a", seed), _hash_node("b", seed)).alias("least")
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    return (
        edges.select(both_directions, min_endpoint)
        .groupBy("node")
        .agg(F.min("least")["id"].alias("component"), collect_salts("other"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their components."""
    for endpoint, other in ("ab", "ba"):
        edges = join_salted(
            edges, mapping.toDF(endpoint, f"new_{endpoint}", "salts"), [endpoint], other
        )
    return edges.select("new_a", "new_b").toDF("a", "b")
