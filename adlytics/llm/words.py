"""Hashes of a text's words and word n-grams, computed over whole arrays of bytes."""

from __future__ import annotations

import string

import numpy as np

#: Odd, so it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Joins words to n-grams; other than BASE, so that the place of a blank counts.
JOIN = np.uint64(0xD1342543DE82EF95)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: a-z for A-Z, 0 for blanks, and 255, which UTF-8 doesn't use, for a zero byte.
FOLDED = bytes.maketrans(
    b"\0 \t\n\x0b\x0c\r" + string.ascii_uppercase.encode(), b"\xff" + bytes(6) + string.ascii_lowercase.encode()
)
_powers = np.ones((2, 1), np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """`x` with every input bit spread over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """Rows of BASE**i and INVERSE**i for i below `n` at least."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 2 * _powers.shape[1], 1 << 14)
        steps = np.empty((2, size), np.uint64)
        steps[0], steps[1] = BASE, INVERSE
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def word_hashes(text: str | None) -> np.ndarray:
    """A number for each word of `text` in order; A-Z count as a-z. `ngram_hashes` spreads its bits.

    Words are runs without space, tab, newline, vertical tab, form feed and
    carriage return.
    """
    if not text:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(b"\0" + text.encode("utf-8", "surrogatepass").translate(FOLDED) + b"\0", np.uint8)
    inside = raw != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power = powers(len(raw))
    sums = np.cumsum(raw * power[0, : len(raw)])
    return (sums[ends] - sums[starts]) * power[1, starts]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of `n` words; of all words if there are fewer."""
    if not len(words):
        return words
    n = min(n, len(words))
    last = len(words) - n + 1
    total = np.full(last, n, np.uint64)
    for k in range(n):
        total = total * JOIN + words[k : k + last]
    return mixed(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]
