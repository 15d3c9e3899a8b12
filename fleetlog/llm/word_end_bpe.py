r"""BPE tokenizer with end-of-word markers that lowercases text and discards whitespace.

Normalized text is pre-tokenized into words matching

    's|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+

Each word is terminated with a sentinel byte that never occurs in UTF-8, and the highest-priority
merges join the sentinel to the preceding byte. The rest is standard byte-level BPE, so tokens are
proposed and verified as in ``ByteBPE``.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from fleetlog.llm import arrays
from fleetlog.llm.bpe import ByteBPE, unicode_to_bytes
from fleetlog.llm.pretokens import numeral_starts, word_starts
from fleetlog.llm.tokens import Tokenizer, Tokens

_END_OF_WORD = b"\xff"

# The normalizer and pre-tokenizer steps of a tokenizer file that this module implements.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PREPROCESSING_STEPS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


class WordEndBPE(Tokenizer):
    """End-of-word BPE tokenizer built from a parsed JSON ``spec`` in the ``tokenizers`` format.

    Decoding is lossy: it returns the normalized words, each followed by a space.
    """

    def __init__(self, spec: dict) -> None:
        _check_supported(spec)
        model = spec["model"]
        byte_decoder = unicode_to_bytes()

        def token_to_bytes(token: str, suffix: bytes = _END_OF_WORD) -> bytes:
            stem = token.removesuffix(model["end_of_word_suffix"])
            return stem.translate(byte_decoder).encode("latin-1") + suffix * (
                stem != token
            )

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        vocab = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if token not in self._special
        }
        id_to_bytes = {
            token_id: token_to_bytes(token, b" ") for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        super().__init__(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        end_of_word_merges = [(bytes([byte]), _END_OF_WORD) for byte in range(256)]
        self._bpe = ByteBPE(
            {token_to_bytes(token): token_id for token, token_id in vocab.items()},
            end_of_word_merges
            + [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "WordEndBPE":
        """Load a local ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, texts: pa.Array, match_special: bool = False) -> Tokens:
        """Tokenize texts. With ``match_special``, exact special-token strings map to their IDs."""
        longest_first = sorted(
            self._special if match_special else (), key=len, reverse=True
        )
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Plain-text and special-token parts alternate, starting and ending with plain text.
        split_texts = [
            special_pattern.split(text)
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        plain_tokens = self._encode_plain(
            [part for parts in split_texts for part in parts[::2]]
        )
        special_ids = np.array(
            [self._special[part] for parts in split_texts for part in parts[1::2]],
            np.int32,
        )

        part_counts = np.array([len(parts) for parts in split_texts], np.int64)
        is_special = arrays.enumerate_runs(part_counts)[1] % 2 == 1
        part_indices = np.argsort(np.argsort(is_special, kind="stable"))
        ordered = plain_tokens.followed_by(
            Tokens(special_ids, np.arange(len(special_ids) + 1))
        ).take(part_indices)
        return Tokens(
            ordered.ids, ordered.offsets[arrays.lengths_to_offsets(part_counts)]
        )

    def encode_words(self, words: pa.Array) -> Tokens:
        """Append the end-of-word marker to each word and encode it with byte-level BPE."""
        data, offsets = arrays.flatten(words)
        terminated = np.insert(data, offsets[1:], _END_OF_WORD[0]), offsets + np.arange(
            len(offsets)
        )
        return self._bpe.encode_words(arrays.binary_array(*terminated))

    def _encode_plain(self, texts: list[str]) -> Tokens:
        collapse_whitespace = normalizers.Replace(Regex(r"\s+"), " ")
        normalizer = normalizers.Sequence(
            [normalizers.NFC(), collapse_whitespace, normalizers.Lowercase()]
        )
        normalized = map(normalizer.normalize_str, texts)
        text_bytes, offsets = arrays.flatten(pa.array(normalized, pa.large_string()))
        space_indices = np.flatnonzero(text_bytes == ord(" "))
        data = np.delete(text_bytes, space_indices)
        offsets = offsets - np.searchsorted(space_indices, offsets)
        is_word_start = word_starts(
            data, np.union1d(offsets, space_indices - np.arange(len(space_indices)))
        )
        is_word_start[numeral_starts(data)] = True
        return self._encode_by_word(data, offsets, is_word_start)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    steps = steps + (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    steps_match = len(steps) == len(_PREPROCESSING_STEPS) and all(
        step.items() >= expected.items()
        for step, expected in zip(steps, _PREPROCESSING_STEPS, strict=True)
    )
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("lstrip", "rstrip", "single_word", "normalized")
        ]
        unsupported_options.append(not token["special"])
    if (
        not steps_match
        or model["type"] != "BPE"
        or not model.get("end_of_word_suffix")
        or any(unsupported_options)
    ):
        raise ValueError("this is not a lower-casing BPE tokenizer with word ends")
