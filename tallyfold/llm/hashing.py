"""Rabin-Karp hashes in numpy: of the words of a text, and of spans of consecutive words."""

from __future__ import annotations

import re

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
#: Bytes between words: white space; or all of ASCII but letters and digits.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_powers = np.ones((2, 1), np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of the base, and of its inverse, up to ``size``."""
    global _powers
    while _powers.shape[1] <= size:
        n = _powers.shape[1]
        step = np.array([[pow(_BASE, n, 2**64)], [pow(_BASE, -n, 2**64)]], np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled, so that all its bits depend on all bits of the old one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``; equal spans have equal hashes wherever they stand."""
    powers, inverses = _power_table(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def spaced(text: str) -> str:
    """A text in which each character of a script written without spaces is a word of its own."""
    return text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)


def word_spans(text: bytes, between: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends, in bytes."""
    solid = np.zeros(len(text) + 2, np.int8)
    solid[1:-1] = ~between[np.frombuffer(text, np.uint8)]
    edges = np.diff(solid)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: bytes, between: np.ndarray = BLANKS) -> np.ndarray:
    """A hash of each word of a text, in order."""
    starts, ends = word_spans(text, between)
    values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)  # so that a zero byte counts
    return span_hashes(values, starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` consecutive words, given the hashes of the words."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)
