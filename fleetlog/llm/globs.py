"""Match many glob patterns at once with a bit-parallel Shift-And automaton."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from fleetlog.llm import arrays

_TOKEN_PATTERN = re.compile(r"\*+|\\.|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 17

_BYTES = np.arange(256)
_EMPTY_MASK = np.zeros(256, bool)
_NON_SLASH_MASK = _BYTES != ord("/")
_UTF8_CONTINUATION_MASK = _BYTES >> 6 == 0b10


def escape(literal: str) -> str:
    """Escape glob metacharacters so the text is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobSet:
    """Glob matcher where ``**`` matches any text and ``*`` matches any text without a slash.

    ``?`` matches one non-slash character, and a backslash escapes the next character. Each pattern
    has one bit for its start state and one for each byte it must consume. The bits of all patterns
    are packed into 64-bit words, so one shift and two masks advance them all by a byte
    (Baeza-Yates and Gonnet, "A new approach to text searching", 1992).
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        # Each state has byte masks for the transition from the previous state and for its self-loop.
        transitions, self_loops, start_states, final_states = [], [], [], []
        for pattern in patterns:
            start_states.append(len(transitions))
            transitions.append(_EMPTY_MASK)
            self_loops.append(_EMPTY_MASK)
            for token in _TOKEN_PATTERN.findall(pattern):
                if token.startswith("*"):
                    self_loops[-1] = _NON_SLASH_MASK if token == "*" else ~_EMPTY_MASK
                elif token == "?":
                    transitions.append(_NON_SLASH_MASK & ~_UTF8_CONTINUATION_MASK)
                    self_loops.append(_UTF8_CONTINUATION_MASK)
                else:
                    transitions += [_BYTES == byte for byte in token[-1].encode()]
                    self_loops += [_EMPTY_MASK] * (len(transitions) - len(self_loops))
            final_states.append(len(transitions) - 1)
        states = np.arange(len(transitions))
        self._enter, self._keep = (
            _pack_bits(np.reshape(masks, (-1, 256)).T)
            for masks in (transitions, self_loops)
        )
        self._initial, self._final = _pack_bits(
            [np.isin(states, start_states), np.isin(states, final_states)]
        )
        self._lasts = np.array(final_states)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1."""
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._initial))
        batches = (
            texts.slice(start, batch_size)
            for start in range(0, max(len(texts), 1), batch_size)
        )
        return np.concatenate(
            [self._first_pattern(self._run(batch)) for batch in batches]
        )

    def _run(self, texts: pa.Array) -> np.ndarray:
        """Run the automaton over all texts in lockstep and return the states each one ends in."""
        data, offsets = arrays.flatten(texts)
        length_order = np.argsort(np.diff(offsets))
        starts = offsets[length_order]
        lengths = np.diff(offsets)[length_order]
        states = np.tile(self._initial, (len(texts), 1))
        finished_counts = np.searchsorted(
            lengths, np.arange(lengths.max(initial=0)), "right"
        )
        for position, n_finished in enumerate(finished_counts.tolist()):
            active = states[n_finished:]
            byte = data[starts[n_finished:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._keep.take(byte, axis=0)
            active |= shifted & self._enter.take(byte, axis=0)
        return states[np.argsort(length_order)]

    def _first_pattern(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word_idx)), word_idx]
        lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self._lasts, lowest_set_bit), -1)


def _pack_bits(flags: Sequence[np.ndarray]) -> np.ndarray:
    """Pack each row of boolean flags into one or more 64-bit words."""
    packed = np.packbits(np.asarray(flags, bool), axis=1, bitorder="little")
    return np.ascontiguousarray(
        np.pad(packed, ((0, 0), (0, 8 - packed.shape[1] % 8)))
    ).view("<u8")
