"""Shingle sets and their parity sketches.

In a parity sketch, each shingle flips the bit indexed by its hash. Shared shingles flip the same
bits, so the Hamming distance between two sketches is at most the size of their sets' symmetric
difference. The bound still holds when sketches are folded to fewer bits or compared block by block.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetlog.llm import arrays


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored in a flat array delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build sets of ``shingle_size``-word shingles. A shorter non-empty text is one shingle."""
        words = arrays.split_words(texts, arrays.WHITESPACE)
        word_counts = np.diff(words.first)
        # Zero-pad each text so that short texts still form one complete shingle.
        padded = np.insert(
            words.hashes(), np.repeat(words.first[1:], shingle_size - 1), 0
        )
        combined = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            combined = (
                combined * arrays.GOLDEN_RATIO_64
                + padded[shift : shift + len(combined)]
            )
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        text_idx, shingle_idx = arrays.enumerate_runs(shingle_counts)
        hashes = arrays.mix64(
            combined[
                words.first[text_idx] + text_idx * (shingle_size - 1) + shingle_idx
            ]
        )
        offsets = arrays.lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_idx = np.flatnonzero(
            arrays.run_start_mask(hashes) | (shingle_idx == 0)
        )
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @classmethod
    def unpacked(cls, packed: pa.Array) -> "ShingleSets":
        """Deserialize the output of ``packed``."""
        data, offsets = arrays.flatten(packed)
        return cls(data.view(np.uint64), offsets // 8)

    def packed(self) -> pa.Array:
        """Serialize each set to one binary value."""
        return arrays.binary_array(self.hashes, self.offsets)

    def sizes(self) -> np.ndarray:
        """Return the size of each set."""
        return np.diff(self.offsets)

    def shared(self, a: int, b: int) -> int:
        """Return the intersection size of the sets at indices ``a`` and ``b``."""
        merged = np.concatenate(
            [self.hashes[self.offsets[i] : self.offsets[i + 1]] for i in (a, b)]
        )
        merged.sort(kind="stable")
        return np.count_nonzero(merged[1:] == merged[:-1])

    def folded(self, num_words: int) -> np.ndarray:
        """Return each set's sketch, XOR-folded to a row of ``num_words`` 64-bit words."""
        sizes = self.sizes()
        word_idx = (self.hashes >> 6).view(np.int64) % num_words
        sketches = np.zeros(len(sizes) * num_words, np.uint64)
        row_start = np.repeat(np.arange(len(sizes)) * num_words, sizes)
        np.bitwise_xor.at(
            sketches, row_start + word_idx, np.uint64(1) << (self.hashes & 63)
        )
        return sketches.reshape(-1, num_words)


class SketchBlocks(NamedTuple):
    """Sketch blocks. ``key`` is a join key hashed from a block's band, position and set bits."""

    owner: np.ndarray
    key: np.ndarray
    is_empty: np.ndarray


class SizeBands:
    """Ranges of set sizes within which all sketches are partitioned into the same blocks.

    A pair is matched in the band of its smaller set. Each set therefore has one primary band, and
    also probes the next lower band if it could be similar to a set of that size.
    """

    def __init__(self, threshold: float) -> None:
        if not 0.01 <= threshold <= 1:
            raise ValueError("threshold must be between 0.01 and 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._part, self._whole = ratio.as_integer_ratio()
        min_sizes = [0, 1]
        while min_sizes[-1] < 1 << 31:
            min_sizes.append(math.ceil(min_sizes[-1] * max(Fraction(3, 2), 1 / ratio)))
        self._least = np.array(min_sizes)
        # Using more blocks than can differ lets the join skip each set's most frequent blocks.
        self._blocks = (
            self._least[1:] * (self._whole - self._part) // self._part * 4 // 3 + 16
        )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference that meets the threshold for these set sizes."""
        return (
            (size + other_size)
            * (self._whole - self._part)
            // (self._whole + self._part)
        )

    def needed(self, sizes: np.ndarray, use_lower_band: bool) -> np.ndarray:
        """Return the number of blocks each set must be joined on, or 0 if it skips the band.

        By the pigeonhole principle, comparing more blocks than can differ guarantees a match.
        """
        band_min_size = self._least[self._home(sizes)]
        if use_lower_band:
            is_eligible = (sizes > 0) & (
                sizes * self._part <= (band_min_size - 1) * self._whole
            )
            return (self.max_difference(sizes, band_min_size - 1) + 1) * is_eligible
        return (self.max_difference(sizes, sizes * self._whole // self._part) + 1) * (
            sizes > 0
        )

    def blocks(self, sets: ShingleSets, use_lower_band: bool) -> SketchBlocks:
        """Return all blocks of each eligible set, in its primary band or the next lower band.

        A full sketch has one bit per 64-bit hash and is never materialized. Each block is instead
        represented by the XOR of the positions of its set bits.
        """
        sizes = sets.sizes()
        band = self._home(sizes) - use_lower_band
        block_counts = self._blocks[band] * (self.needed(sizes, use_lower_band) > 0)
        hashes = sets.hashes.compress(np.repeat(block_counts > 0, sizes))
        hash_set_idx = np.repeat(np.arange(len(sizes)), sizes * (block_counts > 0))
        block_idx = (hashes >> 32).view(np.int64) * block_counts[hash_set_idx] >> 32
        block_xor = np.zeros(block_counts.sum(), np.uint64)
        np.bitwise_xor.at(
            block_xor,
            arrays.lengths_to_offsets(block_counts)[hash_set_idx] + block_idx,
            hashes,
        )
        set_idx, block_idx = arrays.enumerate_runs(block_counts)
        key = (
            block_xor
            + (block_idx << 8 | band[set_idx]).view(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        return SketchBlocks(set_idx, key.view(np.int64), block_xor == 0)

    def _home(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._least, sizes, "right") - 1


def find_spanning_edges(
    sets: ShingleSets, labels: np.ndarray, bands: SizeBands
) -> Iterator[tuple]:
    """Yield label pairs that form a spanning forest of the similarity graph.

    Pairs already in the same connected component are skipped. The rest are prefiltered by the
    Hamming distance of their folded sketches, then verified with an exact set comparison.
    """
    sizes, labels = sets.sizes(), labels.copy()
    sketches = sets.folded(int(sizes.mean()) // 8 + 1)
    for a in range(len(sizes) - 1):
        candidates = a + 1 + np.flatnonzero(labels[a + 1 :] != labels[a])
        max_diffs = bands.max_difference(sizes[a], sizes[candidates])
        is_close = (
            np.bitwise_count(sketches[candidates] ^ sketches[a]).sum(axis=1)
            <= max_diffs
        )
        for b, limit in zip(
            candidates[is_close].tolist(), max_diffs[is_close].tolist(), strict=True
        ):
            if (
                labels[a] != labels[b]
                and sizes[a] + sizes[b] - 2 * sets.shared(a, b) <= limit
            ):
                yield labels[a], labels[b]
                labels[labels == labels[b]] = labels[a]
