"""Tests comparing the block matrix nearest-neighbour join with brute-force search."""

import math

import numpy as np

from fleetlog.llm import queries
from fleetlog.llm.neighbours import Quantised, nearest_neighbours
from tests.llm import brute_force
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import to_multiset


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    ).coalesce(2)


def test_true_distances_lie_within_tight_bounds():
    rng = np.random.default_rng(0)
    for dim in (3, 64, 1500):
        a, b = rng.normal(size=(2, 40, dim)) * 10.0 ** rng.integers(-3, 4, (2, 40, 1))
        lower, upper = Quantised.of(a).distance_bounds(
            Quantised.of(np.concatenate([a, b]))
        )
        distance = np.linalg.norm(a[:, None] - np.concatenate([a, b]), axis=2)
        assert (lower <= distance).all() and (distance <= upper).all()
        assert np.median((upper - lower) / upper) < 0.04


def test_many_blocks_with_ties_and_skew_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-3, 4, (4000, 4)), np.ones((2000, 4))])
    vectors[::7] += rng.normal(size=vectors[::7].shape) * 1e-4
    rows = list(zip(rng.permutation(6000).tolist(), vectors.tolist(), strict=True))
    query_rows = [row for row in rows[::150] if row[1] == np.rint(row[1]).tolist()]
    expected = to_multiset(brute_force.find_nearest_neighbours(query_rows, rows, 5))
    for block_values in (100, 1 << 20):
        neighbours_df = nearest_neighbours(
            make_vectors_df(spark, query_rows),
            make_vectors_df(spark, rows),
            5,
            block_values,
        )
        assert to_multiset(neighbours_df) == expected


def test_skips_invalid_vectors_and_ranks_duplicate_rows_separately(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
    ]
    rows += [(2, [1.0, 1.0]), rows[-2]] * 2 + [
        (3, [1.0, 9.0]),
        (3, [4.0, 4.0]),
        (4, [1e30, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "rank", "score", "row"
    )
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id NOT IN (2, 3, 4)"), vectors_df, k=4
    )
    assert to_multiset(neighbours_df) == to_multiset(
        [(1, 1, 2, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 5.0), (1, 4, 3, 9.0)]
    )


def test_handles_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )


def test_query_has_full_recall(spark, large_sample):
    rows = read_table_rows(large_sample, "embeddings", "vec_id", "embedding")
    expected = brute_force.find_nearest_neighbours(
        [row for row in rows if row[0] % 100 == 0], rows, 10
    )
    assert expected and to_multiset(
        queries.neighbour_search(spark, large_sample)
    ) == to_multiset(expected)
