"""Vectorized byte-level pre-tokenization: find the word boundaries that BPE merges cannot cross.

A word is a run of letters, digits, whitespace or other characters, or an English contraction suffix. The last
whitespace character before another word is split off, and is attached to that word if it is a plain space.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _WHITE = range(5)
_CHAR_CLASS_CACHE = np.zeros(0x110000, np.uint8)


def mark_word_starts(content: bytes, boundaries: np.ndarray) -> np.ndarray:
    """Return a byte mask of word starts in UTF-8 ``content``, plus its end. No word crosses the ``boundaries``."""
    is_start = np.zeros(len(content) + 1, bool)
    is_start[boundaries] = is_start[-1] = True
    is_char_start = np.append(np.frombuffer(content, np.uint8) & 0xC0 != 0x80, True)
    code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
    is_start[is_char_start] = _mark_code_point_starts(
        code_points, is_start[is_char_start]
    )
    return is_start


def _mark_code_point_starts(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    char_classes = _lookup_char_classes(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_last_whitespace = (
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


def _lookup_char_classes(code_points: np.ndarray) -> np.ndarray:
    char_classes = _CHAR_CLASS_CACHE[code_points]
    cache_misses = np.unique(code_points[char_classes == _UNKNOWN])
    if not len(cache_misses):
        return char_classes
    _CHAR_CLASS_CACHE[cache_misses] = [
        _classify_char(chr(code_point)) for code_point in cache_misses.tolist()
    ]
    return _CHAR_CLASS_CACHE[code_points]


def _classify_char(char: str) -> int:
    """Classify a character with the tokenizers library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, example in examples.items()
            if len(split(example + char)) == 1
        ),
        _WHITE,
    )
