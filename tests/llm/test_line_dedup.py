"""Tests for the duplicate-detection Bloom filters and cross-document line deduplication."""

from random import Random

import numpy as np
import pytest

from fleetlog.llm import queries, tasks
from fleetlog.llm.bloom import Layout, DuplicateBloomFilters, build_sparse_filters
from fleetlog.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 1 << 12], ids=["roomy", "under a bit per key"]
)
def test_merged_filters_flag_all_duplicates_with_few_false_positives(filter_bytes):
    hashes = np.random.default_rng(0).integers(0, 2**63, 50_000, np.uint64)
    layout = Layout.sized_for(len(hashes), filter_bytes)
    left = np.concatenate([hashes[:30_000], hashes[:100], hashes[[0] * 10**5]])
    right = np.concatenate([hashes[30_000:], hashes[100:200]])
    filters = DuplicateBloomFilters(layout.words * layout.layers)
    for partition in (left, right):
        filters.merge(*build_sparse_filters(*layout.locate(partition)))
    folded = layout.fold(filters.twice)
    assert folded.nbytes <= filter_bytes
    is_candidate = layout.holds(folded, hashes)
    assert is_candidate[:200].all() and is_candidate[200:].mean() < 0.002


def test_line_keys_trim_whitespace_ignore_ascii_case_and_count_code_points(spark):
    docs = [
        (1, "ÄbcD\nabc\n Äbcd\r"),
        (2, "\tÄBCD\nabc\näbcd"),
        (3, "Äbcd\nÄbcd\nabc\näbcd\n"),
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, docs), min_chars=4, min_documents=3, keep="last"
    )
    assert sorted(deduped_df.select(*RESULT_COLUMNS).collect()) == [
        (1, 3, 2, "abc"),
        (2, 3, 1, "abc\näbcd"),
        (3, 5, 0, docs[2][1]),
    ]


@pytest.mark.parametrize(
    ("keep", "min_chars", "filter_bytes"), [("first", 0, 1 << 20), ("last", 7, 8)]
)
def test_edge_cases_match_brute_force_even_with_saturated_filter(
    spark, keep, min_chars, filter_bytes
):
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [
        "\n".join(f"line {rng.randrange(90)}" for _ in range(rng.randrange(9)))
        for _ in range(70)
    ]
    texts.append("\n".join(f"line {i % 200}" for i in range(100_000)) + "y" * 2_000_000)
    docs = [
        *enumerate(texts),
        (30, texts[30]),
        (30, texts[30]),
        (99, "line 12\nline 13"),
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, docs), min_chars, 4, keep, filter_bytes
    )
    expected = brute_force.deduplicate_lines(
        docs, min_chars, 4, min if keep == "first" else max
    )
    assert to_multiset(deduped_df.select(*RESULT_COLUMNS)) == to_multiset(expected)


def test_folded_multi_segment_filter_has_no_false_negatives(spark):
    rng = Random(2)
    texts = (
        "\n".join(f"l{rng.randrange(10**7)}" for _ in range(500)) for _ in range(120)
    )
    docs = list(enumerate(texts))
    expected = brute_force.deduplicate_lines(docs, 1, 2, min)
    assert sum(row[2] for row in expected) > 100
    deduped_df = remove_repeated_lines(
        documents(spark, docs), 1, 2, max_filter_bytes=40_000
    )
    assert to_multiset(deduped_df.select(*RESULT_COLUMNS)) == to_multiset(expected)


def test_handles_null_and_duplicate_ids(spark):
    docs = [(None, "same\nnameless"), (None, "nameless"), (1, "same"), (1, "a\nsame")]
    docs += [(2, "same\nb"), (2, "c\nsame")]
    deduped_df = remove_repeated_lines(
        documents(spark, docs), min_chars=2, min_documents=2
    )
    assert to_multiset(deduped_df.select("doc_id", "kept_text")) == to_multiset(
        [
            (None, "nameless"),
            (None, "nameless"),
            (1, "same"),
            (1, "a\nsame"),
            (2, "b"),
            (2, "c"),
        ]
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert (
        remove_repeated_lines(documents(spark, [])).select(*RESULT_COLUMNS).collect()
        == []
    )
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "ab"), (2, "ab")]), "lines", "n_lines", "version"
    )
    deduped_df = remove_repeated_lines(docs_df, 1, 2).select(
        *RESULT_COLUMNS, "lines", "version", "found"
    )
    assert sorted(deduped_df.collect())[1] == (2, 1, 1, "", "mine", "mine", "mine")


def test_query_matches_brute_force(spark, sample):
    expected = brute_force.deduplicate_lines(
        read_table_rows(sample, "documents", "doc_id", "text"), 40, 5
    )
    assert any(row[2] for row in expected)
    assert to_multiset(queries.line_dedup(spark, sample)) == to_multiset(
        (*r[:3], digest(r[3])) for r in expected
    )


def test_shuffles_only_affected_documents(spark, monkeypatch):
    join_inputs, original_attach = [], tasks.attach
    monkeypatch.setattr(
        tasks,
        "attach",
        lambda df, *args: join_inputs.append(df) or original_attach(df, *args),
    )
    docs = [(n, f"own line {n}" + "\na shared footer" * (n < 20)) for n in range(2000)]
    deduped_df = remove_repeated_lines(documents(spark, docs), min_chars=5, keep="last")
    assert to_multiset(deduped_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force.deduplicate_lines(docs, 5, 5)
    )
    assert 19 <= join_inputs[0].count() < 100
