"""Hash the words of many texts at once with numpy."""

from __future__ import annotations

import numpy as np

# Byte classes. White space separates words; letters, digits and all bytes of non-ASCII characters belong together.
BLANK, LETTER, SIGN = 0, 1, 2
WORDS = np.full(256, LETTER, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = BLANK
WORDS_AND_SIGNS = WORDS.copy()
WORDS_AND_SIGNS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = SIGN

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * FACTORS[0]
    x = (x ^ (x >> np.uint64(27))) * FACTORS[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str], classes: np.ndarray = WORDS, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every word: a longest run of bytes of one class, in order of appearance.

    Words hash the polynomial of their bytes modulo 2**64, mixed with their length.
    """
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    kind = classes[data]
    starts = np.flatnonzero(np.diff(kind, prepend=BLANK))
    ends = np.append(starts[1:], len(data))
    lengths = ends - starts
    place = np.arange(starts[0] if len(starts) else 0, len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), BASE))
    values = (LOWER[data] if lower else data)[len(data) - len(place) :].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(values * powers[place], starts - (starts[0] if len(starts) else 0)) if len(starts) else values[:0]
    keep = kind[starts] != BLANK
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    text = np.searchsorted(begins, starts[keep], side="right") - 1
    return text, mixed(sums[keep] + lengths[keep].astype(np.uint64) * FACTORS[2])
