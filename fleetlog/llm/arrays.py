"""Vectorized word splitting and hashing for texts stored in a single byte array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

WHITESPACE = " \t\n\v\f\r"
NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """Word boundaries for a batch of texts. Text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def spelled(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array by slicing ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: str) -> Words:
    """Split texts on runs of ASCII ``separators`` and lowercase ASCII letters."""
    data, offsets = flatten(texts)
    lowered = data.tobytes().lower()
    is_word_byte = bytes(chr(code) not in separators for code in range(256))
    in_word = np.frombuffer(lowered.translate(is_word_byte), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    first_word_idx = np.searchsorted(starts, offsets)
    return Words(
        np.frombuffer(lowered, np.uint8), offsets, starts, ends, first_word_idx
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray, order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{order}u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range."""
    lengths = ends - starts
    chunk_counts = lengths // 8 + 1
    range_idx, chunk_idx = enumerate_runs(chunk_counts)
    chunk_sizes = np.minimum(lengths[range_idx] - 8 * chunk_idx, 8)
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    chunks = (
        sliding_uint64(data)[starts[range_idx] + 8 * chunk_idx] & masks[chunk_sizes]
    )
    hashes = mix64(
        chunks + (8 * chunk_idx + chunk_sizes + 1).astype(np.uint64) * GOLDEN_RATIO_64
    )
    return np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, touching: bool
) -> tuple[np.ndarray, ...]:
    """Sort and merge overlapping half-open ranges, and adjacent ones if ``touching`` is true."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] >= max_ends[:-1] + touching
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of positions."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by slicing ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class IntMap:
    """A hash table with vectorized lookups. Keys must be distinct non-negative integers."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int) -> None:
        self._bits = (2 * len(keys) + 1).bit_length()
        home_slots = self._homes(keys)
        order = np.argsort(home_slots)
        ranks = np.arange(len(keys))
        # Linear probing: each key takes its home slot or, on collision, the next free slot.
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        size = slots.max(initial=1 << self._bits) + 2
        self._keys = np.full(size, -1, np.int64)
        self._values = np.full(size, default, values.dtype)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._homes(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._values[slots]

    def get(self, key: int) -> int:
        """Look up a single key, returning the default if it is missing."""
        slot = (key * int(GOLDEN_RATIO_64) % 2**64) >> 64 - self._bits
        while self._keys.item(slot) not in (key, -1):
            slot += 1
        return self._values.item(slot)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * GOLDEN_RATIO_64 >> 64 - self._bits).view(
            np.int64
        )
