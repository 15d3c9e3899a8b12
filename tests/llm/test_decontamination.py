"""Tests for the FM-index and the benchmark contamination search built on it."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlog.llm import queries
from fleetlog.llm.decontamination import find_benchmark_contamination
from fleetlog.llm.fm_index import FMIndex
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, physical_plan

SYMBOLS = st.sampled_from([1, 2, 3, 9, 2**21 + 1, 2**30])


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(1)


def assert_matches_brute_force(spark, docs, items, window, **options):
    input_dfs = documents(spark, docs), benchmark(spark, items)
    result_df = find_benchmark_contamination(*input_dfs, window, **options)
    expected = brute_force.find_benchmark_hits(docs, items, window)
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_multiset(expected)
    return expected


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FMIndex(np.array(text, int), sampling=4)
    [(start, end)] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start, end))) == expected


def test_merges_overlapping_and_adjacent_hits_into_one_span(spark):
    docs_df = documents(
        spark, [(1, "Ünï: ONE, two-three four! five six. Rest one two"), (2, "three")]
    )
    benchmark_df = benchmark(
        spark, [(10, "one two three four"), (9, "Five (six)"), (8, "..."), (7, None)]
    )
    contaminated, clean = (
        find_benchmark_contamination(docs_df, benchmark_df, window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert (contaminated.n_words, contaminated.n_hit, contaminated.item_ids) == (
        10,
        6,
        ["10", "9"],
    )
    assert (contaminated.spans, contaminated.clean_text) == (
        [(7, 36, 1, 7)],
        "Ünï: . Rest one two",
    )
    assert (clean.n_hit, clean.spans, clean.clean_text) == (0, [], "three")


def test_edge_case_and_duplicate_rows_match_brute_force(spark):
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randrange(40), 4) for _ in range(60)
    ]
    docs = [*enumerate(texts), (20, texts[20]), (None, texts[21])]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "w1 w1 w1"),
        (50, "w0 w1 w2 w3 w0 w1"),
        (50, "w2 w2 w3"),
    ]
    items += [(51, "w0 w1 w2 w3"), (51, "w0 w1 w2 w3")]
    assert any(
        row[2] for row in assert_matches_brute_force(spark, docs, items, window=4)
    )


def test_multi_block_benchmark_matches_brute_force(spark):
    rng = Random(2)
    docs = [(doc_id, generate_text(rng, 60, 3)) for doc_id in range(20)]
    items = [(item_id, generate_text(rng, 6, 3)) for item_id in range(4)]
    assert_matches_brute_force(spark, docs, items, window=4, max_block_bytes=40)


def test_finds_matches_across_index_boundary_in_long_text(spark):
    words = ["a"] * 1_100_000
    for start in (0, (1 << 20) - 2, len(words) - 4):
        words[start : start + 4] = "wxyz"
    docs_df = documents(spark, [(1, " ".join(words))])
    benchmark_df = benchmark(spark, [(1, "w x y z")])
    result_df = find_benchmark_contamination(docs_df, benchmark_df).select(
        "n_words", "n_hit"
    )
    assert result_df.collect() == [(1_100_000, 12)]


def test_handles_empty_inputs_and_conflicting_columns(spark):
    assert_matches_brute_force(spark, [], [(1, "a")], window=2)
    assert_matches_brute_force(spark, [(1, "a b")], [], window=2)
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a b c")]), "spans", "n_hit", "earlier"
    )
    [row] = find_benchmark_contamination(
        docs_df, with_conflicting_columns(benchmark(spark, [(1, "b")]))
    ).collect()
    assert (row.n_hit, row.result, row.earlier) == (1, "mine", "mine")


def test_query_matches_brute_force_without_shuffle(spark, sample):
    docs = read_table_rows(sample, "documents", "doc_id", "text")
    items = read_table_rows(sample, "benchmark", "item_id", "text")
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), digest(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in brute_force.find_benchmark_hits(
            docs, items, 10
        )
    ]
    result_df = queries.decontamination(spark, sample)
    assert any(row[-1] for row in expected) and to_multiset(result_df) == to_multiset(
        expected
    )
    assert "Exchange" not in physical_plan(result_df)
