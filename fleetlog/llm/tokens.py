"""Shared tokenizer types: a batch of token ids, and a base class that maps ids to bytes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlog.llm import arrays

# Size limit of a tokenizer's word cache. It keeps the first words seen and never evicts them.
_MEMORY_BYTES = 8 << 20


class Tokens(NamedTuple):
    """Token ids for a batch of texts. Text ``i`` has ``ids[offsets[i] : offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def take(self, texts: np.ndarray) -> "Tokens":
        """Return the tokens of the texts at the given indices, which may repeat."""
        counts = self.counts[texts]
        token_indices = arrays.concatenated_ranges(self.offsets[texts], counts)
        return Tokens(self.ids[token_indices], arrays.lengths_to_offsets(counts))

    def followed_by(self, other: "Tokens") -> "Tokens":
        """Return this batch concatenated with ``other``."""
        offsets = np.append(self.offsets[:-1], other.offsets + len(self.ids))
        return Tokens(np.append(self.ids, other.ids), offsets)

    def only(self, mask: np.ndarray) -> "Tokens":
        """Return a batch of the same size in which texts not selected by ``mask`` are empty."""
        ids = self.ids[np.repeat(mask, self.counts)]
        return Tokens(ids, arrays.lengths_to_offsets(self.counts * mask))


class Tokenizer(ABC):
    """Base tokenizer holding the vocabulary: each id's bytes (``spellings``) and ``lengths``."""

    # Whether ``encode`` prepends a space to every non-empty text.
    adds_space = False

    def __init__(self, token_bytes: Sequence[bytes]) -> None:
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.fromiter(map(len, token_bytes), np.int64)
        self._memory = self.spellings[:0], Tokens(
            np.empty(0, np.int32), np.zeros(1, np.int64)
        )

    @abstractmethod
    def encode(self, texts: pa.Array) -> Tokens:
        """Encode valid UTF-8 texts, treating special tokens as plain text."""

    @abstractmethod
    def encode_words(self, words: pa.Array) -> Tokens:
        """Encode byte strings, treating each as a single word."""

    def decode(self, tokens: Tokens) -> pa.LargeBinaryArray:
        """Return the concatenated token bytes of each text."""
        data, offsets = arrays.flatten(self.spellings.take(tokens.ids))
        return arrays.binary_array(data, offsets[tokens.offsets])

    def _encode_by_word(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> Tokens:
        """Tokenize the texts delimited by ``offsets``, encoding only words missing from the cache.

        ``is_word_start`` marks the first byte of every word, and the end of ``data``.
        """
        word_offsets = np.flatnonzero(is_word_start)
        words = arrays.binary_array(data, word_offsets).dictionary_encode()
        cached_words, tokens = self._memory
        cache_indices = np.full(len(words.dictionary), -1)
        dict_indices = (
            pc.index_in(cached_words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        tokens = tokens.followed_by(self.encode_words(new_words))
        if (
            sum(array.nbytes for array in (cached_words, new_words, *tokens))
            <= _MEMORY_BYTES
        ):
            self._memory = pa.concat_arrays([cached_words, new_words]), tokens
        word_tokens = tokens.take(cache_indices).take(words.indices.to_numpy())
        return Tokens(
            word_tokens.ids, word_tokens.offsets[np.searchsorted(word_offsets, offsets)]
        )


def with_leading_space(texts: pa.Array) -> pa.LargeBinaryArray:
    """Return each text as bytes with a space prepended."""
    return pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
