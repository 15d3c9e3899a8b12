"""Tests for sparse matrix products, and for token alignment against a byte-by-byte reference."""

import os
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetlog.llm import arrays, queries, recipes
from fleetlog.llm.alignment import TokenAlignment
from fleetlog.llm.csr import Csr
from fleetlog.llm.token_values import transfer_values
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a ",
    "  lead  trail  ",
    "a ▁ b",
    "<|endoftext|> <s> <0x41>",
    "ab" * 900,
]
TEXTS += ["語言學家 unbelievably 12345"] * 2 + [generate_text(Random(0), 30_000)]


@cache
def libraries() -> tuple[tokenizers.Tokenizer, SentencePieceProcessor]:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_tokenizer = tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/byte_bpe_50k.json"
    )
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def pieces():
    return recipes.load_piece_tokenizer()


@pytest.fixture(scope="module")
def aligned(spark, pieces) -> TokenAlignment:
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(TEXTS)), "a", "row_id", "groups"
    )
    return TokenAlignment(docs_df, recipes.load_byte_tokenizer(), pieces)


class ReferenceAlignment:
    """Expected tokens, overlap links and groups for one text, using the two tokenizer libraries."""

    def __init__(self, text: str | None) -> None:
        byte_tokenizer, sp_model = libraries()
        encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        self.a = encoding.ids
        self.b = sp_model.encode(text or "")
        b_token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if sp_model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(
                self.b, map(sp_model.id_to_piece, self.b), strict=True
            )
        ]
        tokenizations = encoding.tokens, b_token_bytes
        if not text or b"".join(b_token_bytes) != f" {text}".encode():
            self.a, self.b, tokenizations = [], [], ([], [])
        byte_to_token_maps = [
            [i for i, token in enumerate(tokens) for _ in token]
            for tokens in tokenizations
        ]
        self.overlaps = Counter(zip(*byte_to_token_maps, strict=True))
        boundaries = sorted(
            set.intersection(
                *(set(accumulate(map(len, tokens))) for tokens in tokenizations)
            )
        )
        self.groups = [
            [sorted(set(mapping[start:end])) for mapping in byte_to_token_maps]
            for start, end in pairwise([0, *boundaries])
        ]

    def pairs(self) -> list[tuple[int, int]]:
        return [(self.a[i], self.b[j]) for i, j in self.overlaps]

    def spelled(self) -> str:
        return ";".join(
            ",".join(str(self.a[i]) for i in left)
            + "|"
            + ",".join(str(self.b[j]) for j in right)
            for left, right in self.groups
        )


def compute_agreement_scores(
    references: list[ReferenceAlignment],
) -> list[tuple[int, int]]:
    counts = Counter(pair for ref in references for pair in ref.pairs())
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in map(ReferenceAlignment.pairs, references)
    ]


def to_csr(dense: np.ndarray) -> Csr:
    rows, columns = np.nonzero(dense)
    offsets = np.searchsorted(rows, np.arange(len(dense) + 1))
    return Csr(offsets, columns, dense[rows, columns], dense.shape[1])


def densely(matrix: Csr) -> np.ndarray:
    dense = np.zeros((matrix.height, matrix.width), int)
    dense[matrix.rows(), matrix.columns] = matrix.values
    return dense


@pytest.mark.parametrize("share", [0, 0.1, 0.6])
def test_full_and_blockwise_sparse_products_match_dense(share):
    rng = np.random.default_rng(0)
    a, b = (
        rng.integers(1, 9, (n, 17)) * (rng.random((n, 17)) < share) for n in (30, 23)
    )
    left, right = to_csr(a), to_csr(b).transposed()
    assert np.array_equal(densely(left @ right), a @ b.T)
    blocks = [block for _, block in left.product_blocks(right, max_terms=40)]
    assert np.array_equal(np.concatenate(list(map(densely, blocks))), a @ b.T)
    assert all(len(block.columns) <= 40 or block.height == 1 for block in blocks)


@settings(deadline=None, max_examples=100)
@given(st.lists(st.text(" \nab.▁é語", max_size=12) | st.text(), max_size=10))
def test_per_word_encoding_matches_full_text_sentencepiece_encoding(pieces, texts):
    encoded = pieces.encode(pa.array(texts, pa.string()))
    assert arrays.list_array(*encoded).to_pylist() == list(
        map(libraries()[1].encode, texts)
    )


def test_links_and_groups_match_reference_alignment(aligned):
    references = list(enumerate(map(ReferenceAlignment, TEXTS)))
    assert to_multiset(
        aligned.overlap_links().where(f"doc_id < {len(TEXTS) - 1}").drop("row_id")
    ) == to_multiset(
        (doc_id, i, j, ref.a[i], ref.b[j], overlap_bytes)
        for doc_id, ref in references[:-1]
        for (i, j), overlap_bytes in ref.overlaps.items()
    )
    group_links = [
        [link for group in ref.groups for link in product(*group)]
        for _, ref in references
    ]
    assert to_multiset(
        aligned.group_links().where(f"doc_id < {len(TEXTS) - 1}").drop("row_id")
    ) == to_multiset(
        (doc_id, i, j, ref.a[i], ref.b[j])
        for doc_id, ref in references[:-1]
        for i, j in group_links[doc_id]
    )
    assert to_multiset(aligned.groups().drop("row_id")) == to_multiset(
        (
            doc_id,
            *map(len, (ref.a, ref.b, ref.groups, ref.overlaps, group_links[doc_id])),
            ref.spelled(),
        )
        for doc_id, ref in references
    )


@pytest.mark.parametrize("max_broadcast", [0, 40, 1_000_000])
def test_agreement_is_independent_of_broadcast_limit(aligned, max_broadcast):
    expected = [
        (doc_id, *scores)
        for doc_id, scores in enumerate(
            compute_agreement_scores(list(map(ReferenceAlignment, TEXTS)))
        )
    ]
    assert to_multiset(aligned.agreement(max_broadcast).drop("row_id")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("how", ["share", "mean"])
def test_transferred_values_are_weighted_by_byte_overlap(aligned, pieces, how):
    bpe = recipes.load_byte_tokenizer()
    scored_df = aligned.tokens().withColumn(
        "a_values", F.transform("a_ids", lambda token_id: -token_id / 7)
    )
    rows = transfer_values(
        with_conflicting_columns(scored_df, "b_values"), bpe, pieces, how
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(TEXTS)))
    for row in rows:
        ref = ReferenceAlignment(TEXTS[row.doc_id])
        assert (row.a_ids, row.b_ids, row.result) == (ref.a, ref.b, "mine")
        expected = np.zeros(len(ref.b))
        for (i, j), overlap_bytes in ref.overlaps.items():
            length = (
                bpe.lengths[ref.a[i]] if how == "share" else pieces.lengths[ref.b[j]]
            )
            expected[j] += -ref.a[i] / 7 * overlap_bytes / length
        np.testing.assert_allclose(row.b_values, expected)
        assert how == "mean" or sum(row.b_values) == pytest.approx(sum(row.a_values))


def test_transfer_values_returns_null_for_misaligned_rows(spark, pieces):
    (a,), (b,), mismatched_ids = (
        ReferenceAlignment("the").a,
        ReferenceAlignment("the").b,
        ReferenceAlignment("and").b,
    )
    invalid_rows = [
        (None, [b], [1.0]),
        ([a], None, [1.0]),
        ([a], [b], None),
        ([a], [b], [1.0, 2.0]),
    ]
    invalid_rows += [
        ([a], mismatched_ids, [1.0]),
        ([None], [b], [1.0]),
        ([a], [10**6], [1.0]),
        (None, [], []),
    ]
    valid_rows = [([], [], []), ([a, a], [b, b], [None, 3.0])]
    schema = "a_ids ARRAY<INT>, b_ids ARRAY<INT>, a_values ARRAY<FLOAT>"
    df = spark.createDataFrame([*invalid_rows, *valid_rows], schema).coalesce(2)
    bpe = recipes.load_byte_tokenizer()
    actual = [row.b_values for row in transfer_values(df, bpe, pieces).collect()]
    np.testing.assert_equal(actual, [*[None] * len(invalid_rows), [], [np.nan, 3.0]])
    assert transfer_values(df.limit(0), bpe, pieces).collect() == []


def test_counts_duplicate_rows_marks_ties_as_best_and_handles_empty_input(
    spark, pieces
):
    bpe = recipes.load_byte_tokenizer()
    alignment = TokenAlignment(
        documents(spark, [(None, "é"), (None, "é"), (1, "😀")]), bpe, pieces
    )
    references = [
        ReferenceAlignment("é"),
        ReferenceAlignment("é"),
        ReferenceAlignment("😀"),
    ]
    counts = Counter(pair for ref in references for pair in ref.pairs())
    assert to_multiset(alignment.pair_counts().drop("is_best")) == to_multiset(
        (*pair, n) for pair, n in counts.items()
    )
    assert to_multiset(
        alignment.agreement().select("n_best", "count_sum")
    ) == to_multiset(compute_agreement_scores(references))
    assert (
        alignment.pair_counts()
        .where(f"is_best AND b_id = {references[2].b[-1]}")
        .count()
        > 1
    )

    empty_alignment = TokenAlignment(documents(spark, []), bpe, pieces)
    assert (
        empty_alignment.groups().collect()
        == empty_alignment.agreement().collect()
        == []
    )


def test_query_matches_reference_alignment(spark, sample):
    doc_ids, texts = zip(
        *read_table_rows(sample, "documents", "doc_id", "text"), strict=True
    )
    references = list(map(ReferenceAlignment, texts))
    assert to_multiset(
        queries.token_alignment(spark, sample).drop("n_group_links")
    ) == to_multiset(
        (
            doc_id,
            *map(len, (ref.a, ref.b, ref.groups, ref.overlaps)),
            *scores,
            digest(ref.spelled()),
        )
        for doc_id, ref, scores in zip(
            doc_ids, references, compute_agreement_scores(references), strict=True
        )
    )
