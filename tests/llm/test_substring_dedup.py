"""Tests for blockwise suffix sorting and the substring deduplication built on it."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlog.llm import queries, tasks
from fleetlog.llm.substring_dedup import remove_repeated_substrings
from fleetlog.llm.suffixes import DIFFERENCE_COVER, COVER_PERIOD, BlockwiseSorter
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

RESULT_COLUMNS = ("doc_id", "n_bytes", "spans", "kept")
BYTE_RUNS = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"\xffb"]), st.integers(1, 170)
)


def assert_matches_brute_force(spark, docs, length, **options):
    deduped_df = remove_repeated_substrings(documents(spark, docs), length, **options)
    assert to_multiset(deduped_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force.deduplicate_substrings(docs, length)
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, max_examples=60)
@given(st.lists(BYTE_RUNS, max_size=6))
def test_buckets_respect_max_size_and_concatenate_to_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs)
    sorter = BlockwiseSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.buckets(np.arange(len(text)), max_size=100))
    assert all(len(bucket) <= 100 for bucket in buckets)
    suffix_array = [position for bucket in buckets for position in bucket]
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


def test_removes_all_occurrences_and_may_split_multibyte_characters(spark):
    docs = [
        (1, "xxabcé"),
        (2, "abcèyy"),
        (3, "zzzzz"),
        (4, "qqqq"),
        (5, "klmn-klmnopqr+opqr"),
    ]
    deduped_df = remove_repeated_substrings(documents(spark, docs), length=4)
    assert sorted(deduped_df.select(*RESULT_COLUMNS).collect()) == [
        (1, 7, [(2, 6)], b"xx\xa9"),
        (2, 7, [(0, 4)], b"\xa8yy"),
        (3, 5, [(0, 5)], b""),
        (4, 4, [], b"qqqq"),
        (5, 18, [(0, 4), (5, 13), (14, 18)], b"-+"),
    ]


@pytest.mark.parametrize("length", [1, 13, 150])
def test_edge_cases_long_texts_and_duplicate_rows_match_brute_force(spark, length):
    rng = Random(length)
    shared_passages = [generate_text(rng, rng.randrange(1, 70)) for _ in range(12)]
    mixed_texts = [
        " ".join(rng.sample(shared_passages, 2)) + generate_text(rng, 30)
        for _ in range(9)
    ]
    long_text = (
        generate_text(rng, 11_300)
        + shared_passages[0] * 3
        + generate_text(rng, 12_000)
        + "ha" * 70_000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        long_text,
        "b" * length,
        "c" * (length + 1),
        generate_text(rng, 80),
    ]
    docs = [
        *enumerate(texts),
        (8, texts[8]),
        (9, generate_text(rng, 50)),
        (None, generate_text(rng, 50)),
    ]
    assert_matches_brute_force(spark, docs, length)


def test_skewed_anchors_are_sorted_across_multiple_shards(spark):
    rng = Random(4)
    passage = generate_text(rng, 30)
    docs = [
        (
            doc_id,
            generate_text(rng, 12, 20)
            + passage[doc_id % 90 :]
            + generate_text(rng, 12, 20),
        )
        for doc_id in range(300)
    ]
    separator_docs = [
        (300 + n, f"{generate_text(rng, 9, 3)}{'-' * 60}{generate_text(rng, 9, 3)}")
        for n in range(40)
    ]
    assert_matches_brute_force(
        spark, [*docs, *separator_docs, docs[0]], 100, shard_bytes=400
    )


def test_intermediate_size_is_bounded_for_passage_repeated_in_many_contexts(
    spark, monkeypatch
):
    rng = Random(5)
    byte_counters = []
    original_map_slices = tasks.map_slices
    passage = generate_text(rng, 75)
    docs = [
        (n, f"{generate_text(rng, 8)} {passage} {generate_text(rng, 8)}")
        for n in range(50_000)
    ]

    def map_slices_with_metrics(df, compute, *args):
        byte_counter = spark.sparkContext.accumulator(0)
        byte_counters.append(byte_counter)

        def compute_and_count_bytes(slices):
            for columns in compute(slices):
                byte_counter.add(pa.table(dict(columns)).nbytes)
                yield columns

        return original_map_slices(df, compute_and_count_bytes, *args)

    monkeypatch.setattr(tasks, "map_slices", map_slices_with_metrics)
    deduped_df = remove_repeated_substrings(documents(spark, docs, partitions=8))
    is_passage_removed = (
        f"size(spans) = 1 AND length(kept) BETWEEN 50 AND n_bytes - {len(passage)}"
    )
    assert deduped_df.where(is_passage_removed).count() == len(docs)
    assert max(byte_counter.value for byte_counter in byte_counters) < 3 * sum(
        len(text) for _, text in docs
    )


def test_repeated_passages_of_short_words_are_flagged_but_not_removed(spark):
    rng = Random(6)
    shared_passages = [generate_text(rng, word_count) for word_count in (51, 50)]
    docs = [
        (n, f"{n}{generate_text(rng, 9)}{n} {shared_passages[n // 2]} {n}")
        for n in range(4)
    ]
    flagged_df = remove_repeated_substrings(
        documents(spark, [*docs, (4, None)]), passage_words=50
    )
    results = sorted(flagged_df.select("doc_id", "spans", "passages").collect())
    assert results == [(n, [], [(9, 60)] * (n < 2)) for n in range(5)]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert_matches_brute_force(spark, [], 400)
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "abab")]), "unique", "spans", "data", "origin"
    )
    [row] = remove_repeated_substrings(docs_df, 2).collect()
    assert (row.spans, row.unique, row.data, row.origin) == (
        [(0, 4)],
        "mine",
        "mine",
        "mine",
    )


def test_query_matches_brute_force(spark, sample):
    docs = read_table_rows(sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            digest(retained_bytes),
            bool(spans),
        )
        for doc_id, size, spans, retained_bytes in brute_force.deduplicate_substrings(
            docs, 400
        )
    ]
    assert any(row[2] for row in expected)
    rows = queries.substring_dedup(spark, sample).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)

    words_by_id = {doc_id: text.encode().lower().split() for doc_id, text in docs}
    ngrams = [
        (n, hash(tuple(w[k : k + 51])))
        for n, w in words_by_id.items()
        for k in range(len(w) - 50)
    ]
    ngram_counts = Counter(ngram_hash for _, ngram_hash in ngrams)
    expected_ids = {
        doc_id for doc_id, ngram_hash in ngrams if ngram_counts[ngram_hash] > 1
    }
    flagged_ids = {row.doc_id for row in rows if row.has_repeated_passage}
    assert expected_ids <= flagged_ids and len(flagged_ids) < 1.02 * len(expected_ids)
