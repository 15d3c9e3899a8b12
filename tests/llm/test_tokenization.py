"""Tests for speculative BPE against the tokenizers library and a naive pairwise merge."""

import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlog.llm import arrays, queries, recipes, tokens
from fleetlog.llm.bpe import ByteBPE
from fleetlog.llm.tokenization import decode_tokens, encode_texts, encode_with_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, physical_plan

EOS_TOKEN = "<|endoftext|>"
# Fragments that exercise the pre-tokenization rules, including recently added Unicode letters.
TEXT_FRAGMENTS = [*" \n\t\x85\xa0\x1f'sdlLre7²\u0663.-é語😀\u0301\u1c89\U000323b0"]
TEXT_FRAGMENTS += ["'ll", "'ve", "  ", EOS_TOKEN, EOS_TOKEN[:5]]


@pytest.fixture(scope="module")
def bpe() -> ByteBPE:
    return recipes.load_byte_tokenizer()


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def as_lists(encoded: tokens.Tokens) -> list[list[int]]:
    return arrays.list_array(*encoded).to_pylist()


def encode_with_reference(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def naive_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
    ]:
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=9).map("".join) | st.text(),
        max_size=20,
    )
)
def test_encode_matches_reference(bpe, library, texts):
    encoded = bpe.encode(pa.array(texts, pa.string()), match_special=True)
    assert as_lists(encoded) == encode_with_reference(library, texts)
    assert bpe.decode(encoded).cast(pa.string()).to_pylist() == texts


@pytest.mark.parametrize("seed", range(12))
def test_random_merge_rules_match_naive_bpe(seed):
    """Cover unreachable tokens, tokens with multiple merge paths, and shuffled ranks (odd seeds)."""
    rng = Random(seed)
    token_bytes = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(token_bytes), rng.choice(token_bytes)
        if pair not in merges and len(b"".join(pair)) < 6:
            merges.append(pair)
            token_bytes.append(b"".join(pair))
    if seed % 2:
        rng.shuffle(merges)
    unique_tokens = dict.fromkeys(
        [*(bytes([byte]) for byte in range(256)), *token_bytes]
    )
    vocabulary = {token: token_id for token_id, token in enumerate(unique_tokens)}
    words = [
        bytes(rng.choices(b"aabc", k=size)) for size in [*range(12)] * 40 + [256, 300]
    ]
    expected = [
        [vocabulary[part] for part in naive_bpe_merge(word, merges)] for word in words
    ]
    assert (
        as_lists(ByteBPE(vocabulary, merges).encode_words(pa.array(words))) == expected
    )


def test_failing_words_flags_exactly_the_incorrect_proposals(bpe, library, sample):
    text = " ".join(
        text for (text,) in read_table_rows(sample, "documents", "text")[:50]
    )
    words = sorted({f" {word}" for word in text.split() if word.isalpha()})
    data, offsets = arrays.flatten(pa.array(words))
    proposed_ids = bpe.propose(data, offsets)
    proposals = [
        part[part >= 0].tolist() for part in np.split(proposed_ids, offsets[1:-1])
    ]
    mismatches = [
        i
        for i, ids in enumerate(encode_with_reference(library, words))
        if ids != proposals[i]
    ]
    assert 0 < len(mismatches) < len(words)
    assert bpe.failing_words(proposed_ids, offsets).tolist() == mismatches


def test_full_word_cache_does_not_affect_encoding(bpe, library, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 0)
    texts = [generate_text(Random(seed), 200, 10**6) for seed in range(3)]
    for _ in range(2):
        assert as_lists(bpe.encode(pa.array(texts))) == encode_with_reference(
            library, texts
        )


def test_round_trip_preserves_edge_case_long_and_duplicate_rows(spark, bpe, library):
    rng = Random(0)
    long_words = [
        "a" * 20_000,
        "".join(rng.choices("abcdeé語", k=20_000)),
        " " * 3000 + "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"a {EOS_TOKEN}{EOS_TOKEN} b",
        *long_words,
        generate_text(rng, 100_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    decoded_df = decode_tokens(encode_texts(docs_df, bpe), bpe)
    expected_texts = [text or "" for text in texts]
    assert to_multiset(
        decoded_df.select("token_ids", "decoded", "result")
    ) == to_multiset(
        (ids, text, "mine")
        for ids, text in zip(
            encode_with_reference(library, expected_texts), expected_texts, strict=True
        )
    )
    assert "Exchange" not in physical_plan(decoded_df)
    assert decode_tokens(encode_texts(documents(spark, []), bpe), bpe).collect() == []


def test_spans_match_reference_offsets(spark, bpe, library):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in range(200)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "token_starts"
    )
    spans = F.arrays_zip("token_starts", "token_ends")
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert to_multiset(
        encode_with_spans(docs_df, bpe).select("doc_id", "token_ids", spans)
    ) == to_multiset(
        (doc_id, encoding.ids, encoding.offsets)
        for doc_id, encoding in enumerate(expected)
    )


def test_special_token_matching_can_be_disabled_and_invalid_utf8_is_replaced(
    spark, bpe
):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(
        F.lit(EOS_TOKEN.encode() + b"\xff").cast("string").alias("text")
    )
    decoded_df = decode_tokens(encode_texts(docs_df, bpe, match_special=False), bpe)
    ids, decoded = decoded_df.select("token_ids", "decoded").first()
    assert 50256 not in ids and decoded == f"{EOS_TOKEN}\ufffd"


def test_decode_matches_reference_for_arbitrary_ids(spark, bpe, library):
    rng = Random(1)
    id_lists = [
        rng.choices([*range(90, 256), 50256, 60_000], k=12) for _ in range(2000)
    ]
    df = spark.createDataFrame(
        zip([*id_lists, None, [None, -1, 64]]), "token_ids ARRAY<INT>"
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert [
        row.decoded for row in decode_tokens(df.coalesce(1), bpe).collect()
    ] == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBPE.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_bpe_round_trip_query_matches_reference(spark, sample, library):
    doc_ids, texts = zip(
        *read_table_rows(sample, "documents", "doc_id", "text"), strict=True
    )
    assert to_multiset(queries.bpe_round_trip(spark, sample)) == to_multiset(
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, False)),
        )
        for doc_id, ids in zip(
            doc_ids, encode_with_reference(library, texts), strict=True
        )
    )
