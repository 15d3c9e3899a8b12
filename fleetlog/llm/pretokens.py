r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

The words are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on the few characters around it, so the search is vectorized by
comparing shifted arrays of character classes.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _NUMBER, _OTHER, _SPACE, _UNASKED = range(5)
# Suffixes that form a separate word together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word starts over valid UTF-8 bytes, with a trailing True for the end.

    ``text_offsets`` are the boundaries between texts. Words never cross them.
    """
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, text_offsets)] = True

    classes = _classify_code_points(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    # Split off the last character of a whitespace run; if it is a space, it prefixes the next word.
    is_last_whitespace = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + shift]]
            matches = matches[code_points[matches + shift] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    byte_mask = np.zeros(len(data) + 1, bool)
    byte_mask[char_offsets] = is_start
    return byte_mask


def numeral_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of every numeric character in valid UTF-8."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return np.flatnonzero(data & 0xC0 != 0x80)[
        _classify_code_points(code_points) == _NUMBER
    ]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    class_cache = _get_class_cache()
    for code_point in np.unique(
        code_points[class_cache[code_points] == _UNASKED]
    ).tolist():
        class_cache[code_point] = _classify_character(chr(code_point))
    return class_cache[code_points]


@cache
def _get_class_cache() -> np.ndarray:
    return np.full(0x110000, _UNASKED, np.uint8)


def _classify_character(character: str) -> int:
    """Classify with the tokenizers library, since its Unicode version differs from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE
