"""Tokenizer adapter for SentencePiece models that maps each token to a byte sequence."""

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fleetlog.llm import arrays
from fleetlog.llm.tokens import Tokenizer, Tokens, with_leading_space

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"
# Detects all common normalisations using a full-width letter, combining accent and extra whitespace.
_NORMALIZATION_PROBE = " \uff46  e\u0301\t "


class PieceTokenizer(Tokenizer):
    """Tokenizer for SentencePiece models whose only normalisation is adding a leading space."""

    adds_space = True

    def __init__(self, model: SentencePieceProcessor) -> None:
        if model.normalize(_NORMALIZATION_PROBE) != f" {_NORMALIZATION_PROBE}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                "the model must add a leading space and leave texts as they are"
            )
        vocab = [
            _piece_to_bytes(model, token_id) for token_id in range(model.vocab_size())
        ]
        super().__init__(vocab)
        self._model = model
        self._joins_words = any(
            re.search(rb"[^ ] ", token_bytes) for token_bytes in vocab
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceTokenizer":
        """Load a tokenizer from a local model file."""
        return cls(SentencePieceProcessor(model_proto=Path(path).read_bytes()))

    def encode(self, texts: pa.Array) -> Tokens:
        """Return the same token ids as encoding each full text with the model.

        If no piece contains a space after a non-space character, tokens can't span word boundaries.
        In that case texts are split into words, and each distinct word is encoded only once.
        """
        normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
        data, offsets = arrays.flatten(with_leading_space(normalized))
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self._joins_words:
            is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
            # Keep a trailing space with its word, since the model emits no token for empty input.
            is_word_start[offsets[1:] - 1] = False
        is_word_start[offsets] = True
        return self._encode_by_word(data, offsets, is_word_start)

    def encode_words(self, words: pa.Array) -> Tokens:
        """Encode space-prefixed words, stripping the space first because the model adds it back."""
        stripped = pc.binary_replace_slice(words, 0, 1, b"").to_pylist()
        token_ids = self._model.encode(stripped, num_threads=1)
        offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, token_ids), np.int64, len(token_ids))
        )
        return Tokens(
            np.fromiter(chain.from_iterable(token_ids), np.int32, offsets[-1]), offsets
        )


def _piece_to_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes([int(piece.strip("<>"), 16)])
    return piece.replace(_SPACE_MARK, " ").encode()
