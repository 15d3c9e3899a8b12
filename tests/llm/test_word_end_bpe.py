"""BPE with word ends, against the tokenizers library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlog.llm import arrays
from fleetlog.llm.tokenization import decode_tokens, encode_texts, encode_with_spans
from fleetlog.llm.word_end_bpe import WordEndBPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

EOS_TOKEN = "<|endoftext|>"
# Fragments that exercise normalization and pre-tokenization, plus the end-of-word suffix.
TEXT_FRAGMENTS = [*" \n\t\x85\xa0\x1f'sSdlre77²٣.-éÿİΣ語😀́ᲉÅ"]
TEXT_FRAGMENTS += [
    "'ll",
    "'VE",
    "  ",
    "</w>",
    "the",
    "ing",
    EOS_TOKEN,
    EOS_TOKEN.upper(),
    "<|startoftext|>",
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def bpe(path) -> WordEndBPE:
    return WordEndBPE.from_file(path)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = tokenizers.Tokenizer.from_file(str(path))

    def encode(texts: list[str], match_special: bool = True) -> list[list[int]]:
        tokenizer.encode_special_tokens = not match_special
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]

    return encode


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()),
    st.booleans(),
)
def test_encode_matches_reference(bpe, library_ids, texts, match_special):
    encoded = bpe.encode(pa.array(texts, pa.string()), match_special)
    assert arrays.list_array(*encoded).to_pylist() == library_ids(texts, match_special)


def test_corpus_and_edge_case_rows_match_reference(spark, sample, bpe, library_ids):
    texts = [text for (text,) in read_table_rows(sample, "documents", "text")]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("ab" * 128 + "c" * suffix_len for suffix_len in range(3)),
        "x" * 255,
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)), "token_ids")
    expected = library_ids([text or "" for text in texts])
    assert to_multiset(
        encode_texts(docs_df, bpe).select("doc_id", "token_ids")
    ) == to_multiset(enumerate(expected))
    assert encode_texts(documents(spark, []), bpe).collect() == []


def test_decode_returns_normalized_words(spark, bpe):
    docs_df = documents(spark, [(1, f"It's\t42  CAFÉS!{EOS_TOKEN}")])
    decoded = decode_tokens(encode_texts(docs_df, bpe), bpe).first().decoded
    assert decoded == f"it 's 4 2 cafés ! {EOS_TOKEN}"
    with pytest.raises(ValueError, match="keeps the bytes"):
        encode_with_spans(docs_df, bpe)


def test_rejects_unsupported_tokenizer_type(path):
    with pytest.raises(ValueError, match="with word ends"):
        WordEndBPE.from_file(path.with_name("byte_bpe_50k.json"))
