"""Suffix sorting within a shard, using prefix doubling and blockwise difference-cover sorting."""

from collections.abc import Iterator

import numpy as np

from fleetlog.llm.arrays import sliding_uint64, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_FIELD_BITS = 21
MAX_SYMBOLS = 1 << _FIELD_BITS

# A perfect difference cover: every number modulo the period is a difference of two of its members.
COVER_PERIOD = 73
DIFFERENCE_COVER = np.array([0, 1, 3, 7, 15, 31, 36, 54, 63])


def suffix_ranks(symbols: np.ndarray, stride: int = 1) -> np.ndarray:
    """Return the lexicographic rank of each suffix ``symbols[i::stride]``, using prefix doubling.

    Accepts at most ``MAX_SYMBOLS`` symbols, and each of the last ``stride`` must be unique.
    Each iteration sorts only the suffixes that are still tied.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"at most {MAX_SYMBOLS} symbols can be sorted at once")
    if symbols.max() >= MAX_SYMBOLS:
        _, symbols = np.unique(symbols, return_inverse=True)
    ranks = symbols.astype(np.int32)
    tied = np.arange(len(symbols))
    slots = tied.astype(np.int32)
    while len(tied):
        keys = ranks[tied].astype(np.int64)
        for field in (ranks.take(tied + stride, mode="clip"), tied):
            keys <<= _FIELD_BITS
            keys |= field
        keys.sort()
        tied = keys & (MAX_SYMBOLS - 1)
        is_run_start = run_start_mask(keys >> _FIELD_BITS)
        ranks[tied] = np.maximum.accumulate(slots * is_run_start)
        tied_indices = _find_tied_indices(is_run_start)
        tied = tied[tied_indices]
        slots = slots[tied_indices]
        stride *= 2
    return ranks


def _find_tied_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))


def _build_sample_step_table() -> np.ndarray:
    """Build the lookup table from pairs of residues to sample indices.

    Each entry is the first residue's sample index after the smallest shift that moves both
    residues onto sampled positions.
    """
    residues = np.arange(COVER_PERIOD)
    is_sampled = np.isin(
        (residues[:, None] + residues) % COVER_PERIOD, DIFFERENCE_COVER
    )
    shift = (is_sampled[:, None, :] & is_sampled[None, :, :]).argmax(axis=2)
    periods, residue = np.divmod(residues[:, None] + shift, COVER_PERIOD)
    return (
        periods * len(DIFFERENCE_COVER) + np.searchsorted(DIFFERENCE_COVER, residue)
    ).ravel()


_SAMPLE_STEP = _build_sample_step_table()


class BlockwiseSorter:
    """Sorts the suffixes of a byte string bucket by bucket, without storing the full suffix array.

    Only suffixes that start on the difference cover, an eighth of the total, are ranked up front.
    Any two positions reach sampled positions after a common shift below ``COVER_PERIOD``. Two
    suffixes that share their first ``COVER_PERIOD`` bytes can therefore be ordered by two stored
    ranks, however long their common prefix is
    (Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007).
    """

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(4 * COVER_PERIOD, np.uint8)])
        self._leads = sliding_uint64(padded, ">")
        self._prefixes = np.ndarray(
            len(padded) - COVER_PERIOD, f"S{COVER_PERIOD}", padded, strides=(1,)
        )
        samples = (
            np.arange(0, len(data) + COVER_PERIOD, COVER_PERIOD)[:, None]
            + DIFFERENCE_COVER
        ).ravel()
        order, is_run_start = self._by_prefix(samples)
        # End each residue's samples with a unique sentinel so that shorter suffixes sort first.
        symbols = np.empty(len(samples) + len(DIFFERENCE_COVER), np.int32)
        symbols[len(samples) :] = np.arange(len(DIFFERENCE_COVER))[::-1]
        symbols[order] = np.cumsum(is_run_start) + len(DIFFERENCE_COVER)
        self._sample_ranks = suffix_ranks(symbols, stride=len(DIFFERENCE_COVER))

    def buckets(
        self, positions: np.ndarray, max_size: int = 1 << 17
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct ``positions`` in order, in buckets of bounded size."""
        rng = np.random.default_rng(0)
        pending = [positions]
        while pending:
            bucket = pending.pop()
            if len(bucket) > max(max_size, 2):
                candidates = np.unique(bucket[rng.integers(len(bucket), size=31)])
                splitter = self._sorted(candidates, rng)[len(candidates) // 2]
                is_less = self._below(bucket, splitter)
                pending += [bucket.compress(~is_less), bucket.compress(is_less)]
            elif len(bucket):
                yield self._sorted(bucket, rng)

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the suffix pairs whose first ``length`` bytes are equal."""
        if length < 8:
            unused_bits = 64 - 8 * length
            return np.flatnonzero(
                (self._leads[left] ^ self._leads[right]) >> unused_bits == 0
            )
        # Suffix array neighbours share a prefix, so check the last bytes first to reject early.
        tail_offset = length - 8
        candidates = np.flatnonzero(
            self._leads[left + tail_offset] == self._leads[right + tail_offset]
        )
        shape = (max(len(self._leads) - length, 0), length // 8)
        words = np.ndarray(shape, np.uint64, self._leads.base, strides=(1, 8))
        chunks = np.array_split(candidates, len(candidates) * length // (1 << 19) + 1)
        match_masks = [
            (words[left[chunk]] == words[right[chunk]]).all(axis=1) for chunk in chunks
        ]
        return candidates[np.concatenate(match_masks)]

    def _by_prefix(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by ``COVER_PERIOD``-byte prefix and a mask of prefix changes."""
        index_bits = len(positions).bit_length()
        keys = self._leads[positions] >> index_bits << index_bits
        keys |= np.arange(len(positions), dtype=np.uint64)
        keys.sort()
        order = (keys & ((1 << index_bits) - 1)).astype(np.int64)
        # Sorting by the leading bytes leaves the prefixes nearly sorted, which merge sort exploits.
        prefixes = self._prefixes[positions[order]]
        prefix_order = np.argsort(prefixes, kind="stable")
        return order[prefix_order], run_start_mask(prefixes[prefix_order])

    def _sample_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first ``COVER_PERIOD`` bytes, using sample ranks.

        The result is negative if ``left`` sorts first, zero if equal, and positive otherwise.
        """
        left_period = left // COVER_PERIOD
        right_period = right // COVER_PERIOD
        left = left - left_period * COVER_PERIOD
        right = right - right_period * COVER_PERIOD
        left_sample = (
            left_period * len(DIFFERENCE_COVER)
            + _SAMPLE_STEP[left * COVER_PERIOD + right]
        )
        right_sample = (
            right_period * len(DIFFERENCE_COVER)
            + _SAMPLE_STEP[right * COVER_PERIOD + left]
        )
        return self._sample_ranks[left_sample] - self._sample_ranks[right_sample]

    def _below(self, positions: np.ndarray, splitter: np.integer) -> np.ndarray:
        """Return a mask of the suffixes that sort before the suffix at ``splitter``."""
        leading_bytes = self._leads[positions]
        is_less = leading_bytes < self._leads[splitter]
        tied_indices = np.flatnonzero(leading_bytes == self._leads[splitter])
        splitter_prefix = self._prefixes[splitter : splitter + 1]
        for chunk in np.array_split(tied_indices, len(tied_indices) // (1 << 16) + 1):
            prefixes = self._prefixes[positions[chunk]]
            has_lower_rank = self._sample_order(positions[chunk], splitter) < 0
            is_less[chunk] = np.where(
                prefixes == splitter_prefix, has_lower_rank, prefixes < splitter_prefix
            )
        return is_less

    def _sorted(self, positions: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sort a bucket by prefix, then break ties with a vectorized quicksort on sample ranks."""
        order, is_run_start = self._by_prefix(positions)
        positions = positions[order]
        slots = _find_tied_indices(is_run_start)
        tied = positions[slots]
        is_run_start = is_run_start[slots]
        while len(tied):
            run_starts = np.flatnonzero(is_run_start)
            sizes = np.diff(run_starts, append=len(tied))
            pivots = tied[
                run_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)
            ]
            signs = np.sign(self._sample_order(tied, np.repeat(pivots, sizes)))
            partition_ids = np.repeat(np.arange(len(sizes)) * 3, sizes) + signs
            permutation = np.argsort(partition_ids, kind="stable")
            tied = tied[permutation]
            is_run_start = run_start_mask(partition_ids[permutation])
            positions[slots] = tied
            tied_indices = _find_tied_indices(is_run_start)
            tied = tied[tied_indices]
            is_run_start = is_run_start[tied_indices]
            slots = slots[tied_indices]
        return positions
