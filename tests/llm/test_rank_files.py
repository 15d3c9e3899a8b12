"""Tests comparing tokenizers loaded from rank files with tiktoken."""

import os
from base64 import b64decode, b64encode
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlog.llm import arrays
from fleetlog.llm.bpe import ByteBPE
from fleetlog.llm.rank_files import read_ranks
from tests.llm.support import read_table_rows

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TEXT_FRAGMENTS = [
    *" \n\t'sae7.-é語言한국어дляאب😀",
    "ing",
    "the",
    "  ",
    *SPECIAL_TOKENS,
]


@cache
def both(name: str) -> tuple[ByteBPE, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        name,
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=SPECIAL_TOKENS,
    )
    return read_ranks(path, SPECIAL_TOKENS), reference


def assert_encoding_matches_reference(name: str, texts: list[str]) -> None:
    tokenizer, reference = both(name)
    encoded = arrays.list_array(
        *tokenizer.encode(pa.array(texts, pa.string()), match_special=True)
    )
    assert encoded.to_pylist() == [
        reference.encode(text, allowed_special="all") for text in texts
    ]


@pytest.mark.parametrize("name", RANK_FILES)
def test_encoding_matches_tiktoken_for_documents_and_full_vocabulary(name, sample):
    tokens = [
        token.decode(errors="ignore") for token in both(name)[1].token_byte_values()
    ]
    texts = [text or "" for (text,) in read_table_rows(sample, "documents", "text")]
    assert_encoding_matches_reference(name, [*tokens, *texts, "".join(tokens[::50])])


@pytest.mark.parametrize("name", RANK_FILES)
@settings(deadline=None, max_examples=50)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=20
    )
)
def test_encoding_matches_tiktoken_for_mixed_scripts_and_special_tokens(name, texts):
    assert_encoding_matches_reference(name, texts)


@pytest.mark.parametrize(
    ("first_byte", "more", "problem"),
    [
        (1, {}, "lacks a token"),
        (0, {b"abc": 256}, "no merges lead"),
        (0, {b"ab": 7}, "share an"),
    ],
)
def test_rejects_invalid_vocabularies(tmp_path, first_byte, more, problem):
    ranks = {bytes([byte]): byte for byte in range(first_byte, 256)} | more
    lines = (b"%s %d\n" % (b64encode(token), rank) for token, rank in ranks.items())
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match=problem):
        read_ranks(tmp_path / "ranks")
