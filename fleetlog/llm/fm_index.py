"""An FM-index over a sequence of word ids. All operations are vectorized across queries."""

import numpy as np

from fleetlog.llm.arrays import lengths_to_offsets
from fleetlog.llm.suffixes import suffix_ranks


class BitVector:
    """Bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """Wavelet tree that answers symbol rank queries in O(log(alphabet size)) steps.

    The nodes of a level share one bit vector, with all left children before all right ones (Claude
    and Navarro, "The wavelet matrix", 2012), which scales to vocabulary-sized alphabets.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for bit in range(max(1, (alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << bit) != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((BitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each query, count all smaller symbols plus equal symbols before its position.

        ``symbols`` defaults to the symbols at ``positions``. The tree branches on the lowest bit
        first, so its leaves are sorted and the position in the last level equals this count.
        """
        for bit, (level, left_size) in enumerate(self._levels):
            is_right = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ones = level.rank(positions)
            positions = np.where(is_right, left_size + ones, positions - ones)
        return positions


class FMIndex:
    """Counts and locates phrases in a text of positive symbols (Ferragina and Manzini, 2000).

    Stores the Burrows-Wheeler transform in a wavelet tree and samples the suffix array at every
    ``sampling``-th text position.
    """

    def __init__(self, text: np.ndarray, sampling: int = 8) -> None:
        text = np.append(text, 0).astype(np.int32)
        rows = suffix_ranks(text)
        bwt = np.empty_like(text)
        bwt[rows] = np.roll(text, 1)
        self._size = len(text)
        self._alphabet_size = int(text.max()) + 1
        self._transform = WaveletTree(bwt, self._alphabet_size)
        is_sampled = np.zeros(len(text), bool)
        is_sampled[rows[::sampling]] = True
        self._is_sampled = BitVector(is_sampled)
        self._sampled_positions = np.argsort(rows[::sampling]) * sampling

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Find the suffix array range of each phrase ``symbols[start:end]`` by backward search."""
        ranges = np.tile([0, self._size], (len(starts), 1))
        active, cursor = np.arange(len(starts)), ends - 1
        while len(active):
            symbol = symbols[cursor, None]
            in_alphabet = (symbol > 0) & (symbol < self._alphabet_size)
            ranges[active] = narrowed = (
                self._transform.sorted_rank(ranges[active], symbol) * in_alphabet
            )
            can_extend = (narrowed[:, 0] < narrowed[:, 1]) & (cursor > starts[active])
            active = active[can_extend]
            cursor = cursor[can_extend] - 1
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF-mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            sample_idx = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._sampled_positions[sample_idx] + steps
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
