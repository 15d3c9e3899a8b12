"""Tests for parity sketches and the Jaccard similarity join built on them."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetlog.llm import queries
from fleetlog.llm.jaccard_join import drop_near_duplicates, jaccard_components
from fleetlog.llm.parity_sketch import SizeBands, ShingleSets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def make_number_text(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def test_hamming_distance_never_exceeds_symmetric_difference():
    rng = Random(1)
    original = generate_text(rng, 200)
    texts = [apply_random_edits(rng, original, n_edits) for n_edits in range(30)]
    sketches = ShingleSets.of_texts(pa.array(texts), 3).folded(4)
    for a, b in combinations(range(len(texts)), 2):
        difference = brute_force.shingle_set(texts[a], 3) ^ brute_force.shingle_set(
            texts[b], 3
        )
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(difference)


@pytest.mark.parametrize(("part", "whole"), [(9, 10), (4, 5), (1, 2)])
def test_sets_at_threshold_have_fewer_mismatched_blocks_than_join_keys(part, whole):
    bands = SizeBands(part / whole)
    for size in range(1, 300):
        texts = pa.array(
            [make_number_text(0, size), make_number_text(0, size * whole // part)]
        )
        sets = ShingleSets.of_texts(texts, 1)
        index_blocks, probe_blocks = (
            bands.blocks(sets, is_probe) for is_probe in (False, True)
        )
        small_set_keys, n_join_keys = (
            set(index_blocks.key[index_blocks.owner == 0]),
            bands.needed(sets.sizes(), False)[0],
        )
        assert any(
            len(small_set_keys - set(blocks.key[blocks.owner == 1]))
            < min(n_join_keys, bands.needed(sets.sizes(), is_probe)[1])
            for is_probe, blocks in enumerate([index_blocks, probe_blocks])
        )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = [
        make_number_text(0, 81),
        make_number_text(0, 90),
        make_number_text(0, 100),
        make_number_text(0, 112),
        "A  b",
        "a\tB\n",
    ]
    components_df = jaccard_components(
        documents(spark, enumerate([*texts, "", ""])), 1, 0.9
    )
    assert [row[1:] for row in sorted(components_df.collect())] == [
        *[(81, 0), (90, 0), (100, 0), (112, 3)],
        *[(2, 4), (2, 4), (0, 6), (0, 7)],
    ]


def test_edge_case_rows_and_multi_tile_groups_match_brute_force(spark):
    rng = Random(2)
    texts = EDGE_CASE_TEXTS * 2 + ["a b", "a b c", "b a", "a a a a", "a a a"]
    for n_words, n_copies, max_edits in [
        (6, 20, 2),
        (25, 30, 3),
        (70, 150, 7),
        (30_000, 3, 900),
    ]:
        text = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, text, rng.randint(max_edits // 2, max_edits))
            for _ in range(n_copies)
        ]
    texts += [
        make_number_text(start, start + 60) for start in range(0, 200, 5)
    ] + texts[-5:-3]
    docs = list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))
    components_df = jaccard_components(
        documents(spark, docs), 3, 0.8, chunk_weight=20_000
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force.find_jaccard_components(docs, 3, 0.8)
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "z"),
        (1, "a"),
        (1, "z"),
        (2, "z"),
        (2, "z"),
        (3, "a"),
        (3, "a"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "component_id", "node", "shingles"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[0] != 2
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    docs = read_table_rows(sample, "documents", "doc_id", "text")
    expected = brute_force.find_jaccard_components(docs, 3, 0.9)
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert to_multiset(queries.jaccard_join(spark, sample)) == to_multiset(expected)
