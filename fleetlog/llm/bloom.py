"""A pair of Bloom filters for detecting duplicate hashes."""

import math
from typing import NamedTuple

import numpy as np

from fleetlog.llm.arrays import enumerate_runs, run_start_mask, mix64

_BITS_PER_KEY = 32
_NUM_PROBES = 6
_MAX_LAYERS = 1024


class Layout(NamedTuple):
    """Blocked Bloom filter layout. A hash maps to one 64-bit word, so a lookup is one memory read.

    The filters are built with ``words * layers`` words. Only the ``twice`` filter is queried, and
    it is sparse enough that each group of ``layers`` adjacent words can be folded into one.
    """

    words: int
    layers: int

    @classmethod
    def sized_for(cls, num_keys: int, max_bytes: int) -> "Layout":
        """Return a layout for ``num_keys`` keys, limiting the folded filter to ``max_bytes``."""
        target_words = max(1, math.ceil(num_keys * _BITS_PER_KEY / 64))
        words = max(1, min(target_words, max_bytes // 8))
        # Bit collisions between distinct keys grow quadratically with the number of keys.
        return cls(words, min(math.ceil((target_words / words) ** 2), _MAX_LAYERS))

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's word index in the unfolded filter and its bit mask."""
        mixed = mix64(hashes)
        masks = np.zeros(len(hashes), np.uint64)
        for probe in range(_NUM_PROBES):
            masks |= np.uint64(1) << ((mixed >> 6 * probe) & 63)
        return (hashes % (self.words * self.layers)).astype(np.int64), masks

    def fold(self, filter_words: np.ndarray) -> np.ndarray:
        """Combine the layers of a filter or filter segment with bitwise OR."""
        return np.bitwise_or.reduce(filter_words.reshape(-1, self.layers), axis=1)

    def holds(self, folded: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Test membership in a folded filter, with possible false positives but no false negatives."""
        word_idx, masks = self.locate(hashes)
        return folded[word_idx // self.layers] & masks == masks


def build_sparse_filters(
    word_idx: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sparse ``(word_idx, once, twice)`` filters, sorted by index, from ``Layout.locate``.

    Empty words are omitted. Entries for the same word are merged pairwise until one remains.
    """
    order = np.argsort(word_idx)
    word_idx, once, twice = word_idx[order], masks[order], np.zeros_like(masks)
    while len(run_starts := np.flatnonzero(run_start_mask(word_idx))) < len(word_idx):
        right = np.flatnonzero(
            enumerate_runs(np.diff(run_starts, append=len(word_idx)))[1] % 2
        )
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        word_idx, once, twice = (
            np.delete(values, right) for values in (word_idx, once, twice)
        )
    return word_idx, once, twice


class DuplicateBloomFilters:
    """Filters that track the bits set at least ``once`` and at least ``twice``.

    The result is independent of insertion order, so separately built pairs can be merged.
    """

    def __init__(self, words: int) -> None:
        self.once = np.zeros(words, np.uint64)
        self.twice = np.zeros(words, np.uint64)

    def merge(self, word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray) -> None:
        """Merge in a sparse filter pair from ``build_sparse_filters``."""
        self.twice[word_idx] |= twice | (self.once[word_idx] & once)
        self.once[word_idx] |= once
