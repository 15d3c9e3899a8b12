"""Tests for the vertical scan and hard negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlog.llm.bond import UNBOUNDED_SCORE_RANGE, VerticalScan
from fleetlog.llm.hard_negatives import mine_hard_negatives, mine_negatives_for_pairs
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset


def make_vectors_df(spark, rows, label_type: str = "INT"):
    schema = f"vec_id BIGINT, embedding ARRAY<DOUBLE>, label {label_type}"
    return spark.createDataFrame(rows, schema).coalesce(2)


def brute_force_triplets(
    rows, anchor_ids, max_positives: int, max_negatives: int
) -> list[tuple]:
    quantized = {
        vec_id: (np.floor(256 * np.array(vector)).astype(int), label)
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor in anchor_ids:
        anchor_vector, label = quantized[anchor]
        scores = {
            vec_id: int(anchor_vector @ vector)
            for vec_id, (vector, _) in quantized.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        negative_ids = [vec_id for vec_id in ranked if quantized[vec_id][1] != label]
        for positive in [vec_id for vec_id in ranked if quantized[vec_id][1] == label][
            :max_positives
        ]:
            pos_score = scores[positive]
            hard_negatives = [
                vec_id
                for vec_id in negative_ids
                if 30 * pos_score <= 100 * scores[vec_id] <= 90 * pos_score
            ]
            for rank, vec_id in enumerate(hard_negatives[:max_negatives], 1):
                triplets.append(
                    (anchor, positive, rank, vec_id, pos_score, scores[vec_id])
                )
    return triplets


@pytest.mark.parametrize(
    ("length", "magnitude"), [(0, 1), (5, 2), (30, 100), (30, 10**5), (20, 2**28)]
)
def test_scan_returns_exact_top_k_per_score_window(length, magnitude):
    rng = np.random.default_rng(length)
    matrix = rng.integers(-magnitude, magnitude + 1, (400, length))
    scan = VerticalScan(matrix, magnitude)
    for query in matrix[:20]:
        scores, eligible = (matrix @ query).tolist(), rng.random(400) < rng.random()
        bounds = rng.choice(scores, (3, 2)).tolist()
        for windows in ([UNBOUNDED_SCORE_RANGE], [*bounds, (scores[7], scores[7])]):
            results = scan.best_in_windows(query, eligible, windows, 6)
            for (low, high), (rows, actual_scores) in zip(
                windows, results, strict=True
            ):
                candidates = [
                    i for i in np.flatnonzero(eligible) if low <= scores[i] <= high
                ]
                assert rows.tolist() == sorted(candidates, key=lambda i: -scores[i])[:6]
                assert actual_scores.tolist() == [scores[i] for i in rows]


def test_scan_prunes_reads_when_few_dimensions_dominate():
    rng = np.random.default_rng(0)
    std_devs = rng.permutation(200 * 0.8 ** np.arange(64) + 2)
    matrix = (rng.normal(size=(5000, 64)) * std_devs).astype(int)
    scan = VerticalScan(matrix, int(np.abs(matrix).max()))
    scan.best_in_windows(matrix[0], np.ones(5000, bool), [(20_000, 60_000)], 10)
    assert scan.values_read < matrix.size / 3


@pytest.mark.parametrize("block_values", [5000, 1 << 21])
def test_ties_and_skewed_vectors_and_labels_match_brute_force(spark, block_values):
    rng = np.random.default_rng(1)
    embeddings = np.concatenate(
        [rng.integers(-3, 4, (1000, 12)) / 100, np.full((500, 12), 0.01)]
    )
    ids = rng.permutation(1500)
    labels = rng.choice([0, 0, 1, 2, 3], 1500)
    rows = list(zip(ids.tolist(), embeddings.tolist(), labels.tolist(), strict=True))
    is_anchor = F.col("vec_id") % 50 == 0
    triplets_df = mine_hard_negatives(
        make_vectors_df(spark, rows), is_anchor, 3, 4, block_values=block_values
    )
    assert (
        to_multiset(triplets_df)
        == to_multiset(brute_force_triplets(rows, range(0, 1500, 50), 3, 4))
        != to_multiset([])
    )


def test_invalid_rows_are_ignored_and_score_windows_are_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [5.0],
        [5.0, None],
        [5.0, math.nan],
        [5.0, -math.inf],
        [5.0, 1e30],
    ]
    rows = [(vec_id, vector, "b") for vec_id, vector in enumerate(invalid_vectors, 20)]
    rows += [
        (None, [5.0, 0.0], "b"),
        (30, [5.0, 0.0], None),
        *[(1, [1.5, 0.0], "a")] * 2,
    ]
    rows += [(2, [10.0, 0.0], "a"), (3, [0.9, 7.0], "a"), (4, [-10.0, 0.0], "a")]
    rows += [
        (10 + i, [x, 1.0], "b")
        for i, x in enumerate([2.9, 3.0, 9.9, 10.0, 0.0, -5.0, 9.0])
    ]
    rows += [(12, [1.0, 1.0], "c")]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows, "STRING"), "rank", "row", "is_anchor", "block"
    )
    triplets_df = mine_hard_negatives(
        vectors_df, F.expr("vec_id = 1 OR vec_id >= 20"), scale=1
    )
    assert sorted(triplets_df.collect()) == [
        (1, 2, 1, 12, 10, 9),
        (1, 2, 2, 16, 10, 9),
        (1, 2, 3, 11, 10, 3),
        (1, 3, 1, 14, 0, 0),
    ]


def test_skewed_and_invalid_pairs_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, (rng.integers(-3, 4, 12) / 100).tolist(), vec_id % 3)
        for vec_id in range(300)
    ]
    valid_pairs = [
        *((0, vec_id) for vec_id in range(3, 300, 3)),
        *((vec_id, 1) for vec_id in range(4, 100, 3)),
    ]
    edge_case_pairs = [
        (0, 3),
        (0, 0),
        (0, 1),
        (0, None),
        (None, 3),
        (0, 999),
        (0, 300),
        (301, 0),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (300, [1.0], 0), (301, None, 0)])
    pairs_df = spark.createDataFrame(
        [*valid_pairs, *edge_case_pairs], "anchor_id INT, positive_id INT"
    ).coalesce(2)
    triplets_df = mine_negatives_for_pairs(
        vectors_df,
        with_conflicting_columns(pairs_df, "vec_id", "label"),
        4,
        block_values=3000,
    )
    all_triplets = brute_force_triplets(
        rows, {anchor for anchor, _ in valid_pairs}, len(rows), 4
    )
    assert (
        to_multiset(triplets_df)
        == to_multiset(
            triplet for triplet in all_triplets if triplet[:2] in valid_pairs
        )
        != to_multiset([])
    )
    assert mine_negatives_for_pairs(vectors_df, pairs_df.limit(0)).collect() == []


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(make_vectors_df(spark, []), F.lit(True)).collect() == []
