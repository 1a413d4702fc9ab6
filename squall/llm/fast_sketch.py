"""Fast similarity sketches: the share of equal coordinates estimates the Jaccard similarity.

In every round each element of a set is placed into one coordinate at random and the
least value there stays. Values of later rounds are larger, so a set is done with the
first round that leaves no coordinate empty: large sets need one or two. From round
``SIZE`` on all elements go to one coordinate after another, so that after twice ``SIZE``
rounds even a single element has filled them all. The estimate keeps the concentration
of independent trials, which bounds how seldom a similar pair is passed over.
"""

from __future__ import annotations

import functools
import math

import numpy as np

from squall.llm.words import mix

BANDS, ROWS = 40, 5
SIZE = BANDS * ROWS
#: A value holds the round in its upper bits and a hash in these lower ones.
HASH_BITS = 32 - (2 * SIZE - 1).bit_length()
EMPTY = np.uint32(0xFFFFFFFF)
ROUND_MASKS = np.random.default_rng(20170423).integers(0, 1 << 63, 2 * SIZE, dtype=np.uint64)


def fill(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SIZE`` values per set of 64-bit hashes; the row of an empty set stays ``EMPTY``."""
    out = np.full((len(sets), SIZE), EMPTY, np.uint32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for number in range(2 * SIZE):
        if not len(values):
            break
        hashed = mix(values ^ ROUND_MASKS[number])
        place = (hashed >> np.uint64(32)) * np.uint64(SIZE) >> np.uint64(32) if number < SIZE else np.uint64(number - SIZE)
        value = (hashed & np.uint64((1 << HASH_BITS) - 1)).astype(np.uint32) | np.uint32(number << HASH_BITS)
        np.minimum.at(out.reshape(-1), owner * SIZE + place.astype(np.int64), value)
        open_ = np.zeros(len(sets), bool)
        rows = np.unique(owner)
        open_[rows] = (out[rows] == EMPTY).any(1)
        left = open_[owner]
        owner, values = owner[left], values[left]
    return out


def signatures(sets: list[np.ndarray]) -> list[bytes]:
    """The sketches with 16 bits a coordinate, as they are stored and compared."""
    return [row.tobytes() for row in ((fill(sets) * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2")]


@functools.lru_cache
def least_agreement(threshold: float, missed: float = 1e-6) -> int:
    """Equal coordinates below which a pair reaches ``threshold`` with a chance under ``missed``, by the Chernoff bound."""
    def chance(share: float) -> float:
        rest = 1 - share
        away = (share * math.log(share / threshold) if share else 0) + (rest * math.log(rest / (1 - threshold)) if rest else 0)
        return math.exp(-SIZE * away)

    return next(n for n in range(SIZE + 1) if n >= threshold * SIZE or chance(n / SIZE) >= missed)


def agreeing(left: list[bytes], right: list[bytes], threshold: float) -> np.ndarray:
    """Which signatures of ``left`` (rows) may belong to sets as similar as ``threshold`` to those of ``right`` (columns)."""
    a, b = (np.frombuffer(b"".join(s), "<u2").reshape(len(s), SIZE) for s in (left, right))
    return np.stack([(a == row).sum(1) for row in b], 1) >= least_agreement(threshold)
