"""Hashed words and word shingles of many texts at once.

A word is a run of ASCII letters and digits and of characters outside ASCII; ASCII
capitals count as small letters.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[65:91] = IN_WORD[128:] = True

#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODE = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hashed_words(texts: list[str], in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each text's words begin (one border more than texts).

    ``in_word`` says of every byte whether it belongs to words; the space must not.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b" "]), np.uint8)
    borders = np.cumsum([0] + [len(e) + 1 for e in encoded])
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODE[LOWER[data]] * powers(BASE, len(data)), dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    return words, np.searchsorted(starts, borders)


def hashed_shingles(texts: list[str], size: int = SHINGLE_WORDS, in_word: np.ndarray = IN_WORD) -> list[np.ndarray]:
    """The set of word shingles of each text, as sorted distinct hashes.

    A text of fewer than ``size`` words has all of them as its one shingle; a text
    without words has none.
    """
    words, borders = hashed_words(texts, in_word)
    n = max(len(words) - size + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for i in range(size):
        rolled = (rolled + words[i:i + n]) * np.uint64(BASE)
    rolled = mix(rolled)
    out = []
    for first, last in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        if last - first >= size:
            out.append(np.unique(rolled[first:last - size + 1]))
        elif last > first:
            value = np.full(1, last - first, np.uint64)
            for word in words[first:last]:
                value = (value + word) * np.uint64(BASE)
            out.append(mix(value))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
