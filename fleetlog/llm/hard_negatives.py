"""Mine (anchor, positive, hard negative) triplets for training embedding models.

A hard negative scores close to the positive, but not so close that it may be a false negative.
Scores are inner products of integer-quantised vectors, so they are exact and independent of
summation order. Two vertical scans run over the grid of anchor blocks and candidate shards: the
first finds positives, and the second finds negatives in score ranges derived from those positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import tasks
from fleetlog.llm.bond import UNBOUNDED_SCORE_RANGE, VerticalScan
from fleetlog.llm.grid import VectorBlock, search_in_blocks
from fleetlog.operators.ranking import Ranking
from fleetlog.operators.salting import join_salted_lookup
from fleetlog.sources import scratch

_POSITIVES_SCHEMA = "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id BIGINT, negative_score BIGINT"
# Limiting the squared norm ensures that inner products fit in a 64-bit integer.
_MAX_SQUARED_NORM = 9e18


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: float = 256,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return rows ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has columns ``(vec_id, embedding, label)``, and ``is_anchor`` selects the anchors.
    Each component x is quantised to ``floor(scale * x)``. An anchor's positives are the top-scoring
    other rows with the same label. For each positive, the negatives are the top-scoring rows with a
    different label that score within ``percent_range`` (inclusive) of the positive's score, so a
    positive that scores below zero has none. ``rank`` starts at 1, and ties go to the smaller id.

    Rows are skipped if the id, label or vector is null, a component is null or non-finite, or the
    scaled norm exceeds 3e9, which could overflow a 64-bit score. Only vectors of equal dimension
    are compared. Rows are deduplicated by id, keeping the smallest by label and vector. Empty input
    returns no rows, and extra columns are ignored. ``block_values`` limits how many numeric values
    a task holds per side and does not affect the result.
    """
    if min(num_positives, num_negatives) < 1:
        raise ValueError("positives and negatives must be at least 1")
    with scratch.Workspace() as workspace:
        quantised = workspace.save(_quantised(vectors, is_anchor, scale))
        anchors = quantised.where("is_anchor").drop("is_anchor")
        candidates = quantised.drop("is_anchor")

        search_fn = partial(_search_positives, num_positives)
        positives = search_in_blocks(
            anchors,
            candidates,
            search_fn,
            _POSITIVES_SCHEMA,
            block_values,
            num_positives,
        )
        top_positives = (
            Ranking(("positive_score",), ("positive_id",))
            .top(positives, num_positives, ["anchor_id"])
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(
                F.collect_list(F.struct("positive_id", "positive_score")).alias(
                    "positives"
                )
            )
        )
        paired_anchors = workspace.save(
            anchors.join(tasks.never_broadcast(top_positives), "vec_id")
        )
        return _mine_triplets(
            paired_anchors,
            candidates,
            num_positives,
            num_negatives,
            percent_range,
            block_values,
        )


def mine_negatives_for_pairs(
    vectors: DataFrame,
    pairs: DataFrame,
    num_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: float = 256,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Like ``mine_hard_negatives``, for known ``pairs`` of ``anchor_id`` and ``positive_id``.

    Pairs are deduplicated. A pair is skipped unless it references two distinct, valid rows with the
    same label and dimension. Each pair is searched independently, so even an anchor or positive
    that appears in a third of the pairs causes no task skew.
    """
    if num_negatives < 1:
        raise ValueError("negatives must be at least 1")
    pair_ids = pairs.select(
        *(F.col(name).cast("long") for name in ("anchor_id", "positive_id"))
    )
    unique_pairs = (
        pair_ids.toDF("vec_id", "positive_id").where("vec_id != positive_id").distinct()
    )
    products = F.zip_with("embedding", "partner", lambda x, y: x * y)
    score = F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)
    positives_col = F.array(
        F.struct("positive_id", score.alias("positive_score"))
    ).alias("positives")
    with scratch.Workspace() as workspace:
        quantised = workspace.save(
            _quantised(vectors, F.lit(False), scale).drop("is_anchor")
        )
        anchors = workspace.save(
            join_salted_lookup(
                workspace.save(unique_pairs), quantised, ["vec_id"], "positive_id"
            )
        )
        positive_lookup = quantised.toDF("positive_id", "partner_label", "partner")
        joined = join_salted_lookup(anchors, positive_lookup, ["positive_id"], "vec_id")
        valid_pairs = joined.where(
            "label = partner_label AND size(embedding) = size(partner)"
        )
        paired_anchors = workspace.save(
            valid_pairs.select(*quantised.columns, positives_col)
        )
        return _mine_triplets(
            paired_anchors, quantised, 1, num_negatives, percent_range, block_values
        )


def _mine_triplets(
    paired_anchors: DataFrame,
    candidates: DataFrame,
    num_positives: int,
    num_negatives: int,
    percent_range: tuple[int, int],
    block_values: int,
) -> DataFrame:
    """Find and rank negatives for anchors that each have at most ``num_positives`` positives."""
    search_fn = partial(_search_negatives, num_negatives, percent_range)
    results_per_query = num_positives * num_negatives
    negatives = search_in_blocks(
        paired_anchors,
        candidates,
        search_fn,
        _NEGATIVES_SCHEMA,
        block_values,
        results_per_query,
    )
    pair_keys = ["anchor_id", "positive_id"]
    ranked = Ranking(("negative_score",), ("negative_id",)).numbered(
        negatives, num_negatives, pair_keys
    )
    rank = F.col("position").alias("rank")
    return scratch.materialize(
        ranked.select(
            *pair_keys, rank, "negative_id", "positive_score", "negative_score"
        )
    )


def _quantised(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * float(scale))
    # The sum is null or non-finite if any component is, and Spark sorts NaN above all numbers.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    row = F.struct(
        "label", F.transform(scaled, lambda x: F.floor(x)).alias("embedding")
    )
    return (
        vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
        .where(squared_norm <= _MAX_SQUARED_NORM)
        .select(
            F.col("vec_id").cast("long"), row.alias("row"), is_anchor.alias("is_anchor")
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"), F.bool_or("is_anchor").alias("is_anchor"))
        .select("vec_id", "row.*", "is_anchor")
    )


def _build_shard_scan(
    anchors: VectorBlock, shard: VectorBlock
) -> tuple[np.ndarray, np.ndarray, VerticalScan]:
    """Return a shard's ids, labels and vertical scan, sorted by id to break ties."""
    order = np.argsort(shard.column("vec_id"))
    scan = VerticalScan(shard.matrix[order], int(np.abs(anchors.matrix).max(initial=0)))
    return shard.column("vec_id")[order], shard.column("label")[order], scan


def _search_positives(
    k: int, anchors: VectorBlock, shard: VectorBlock
) -> Iterator[tasks.Columns]:
    ids, labels, scan = _build_shard_scan(anchors, shard)
    results = []
    for anchor, vector in zip(anchors.rows.to_pylist(), anchors.matrix, strict=True):
        is_eligible = (labels == anchor["label"]) & (ids != anchor["vec_id"])
        [(indices, scores)] = scan.best_in_windows(
            vector, is_eligible, [UNBOUNDED_SCORE_RANGE], k
        )
        results.append((anchor["vec_id"], ids[indices], scores))
    yield _stack_columns(results, _POSITIVES_SCHEMA)


def _search_negatives(
    k: int, percent_range: tuple[int, int], anchors: VectorBlock, shard: VectorBlock
) -> Iterator[tasks.Columns]:
    ids, labels, scan = _build_shard_scan(anchors, shard)
    min_pct, max_pct = percent_range
    results = []
    for anchor, vector in zip(anchors.rows.to_pylist(), anchors.matrix, strict=True):
        positives = [tuple(positive.values()) for positive in anchor["positives"]]
        score_ranges = [
            (-(-min_pct * score // 100), max_pct * score // 100)
            for _, score in positives
        ]
        top_matches = scan.best_in_windows(
            vector, labels != anchor["label"], score_ranges, k
        )
        for positive, (indices, scores) in zip(positives, top_matches, strict=True):
            results.append((anchor["vec_id"], *positive, ids[indices], scores))
    yield _stack_columns(results, _NEGATIVES_SCHEMA)


def _stack_columns(results: list[tuple], schema: str) -> tasks.Columns:
    """Stack tuples of scalars and equal-length arrays into one column per ``schema`` field."""
    columns = np.concatenate(
        [np.stack(np.broadcast_arrays(*result)) for result in results], axis=1
    )
    return dict(
        zip((field.split()[0] for field in schema.split(",")), columns, strict=True)
    )
