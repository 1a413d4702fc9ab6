"""MinHash signatures and the Bayesian test that drops pairs early."""

from __future__ import annotations

import functools
import math

import numpy as np

BANDS, ROWS = 20, 4
HASHES = BANDS * ROWS
#: Hashes compared before each decision.
STEP = 8

_SEEDS = np.random.default_rng(20240229)
MULTIPLIERS = _SEEDS.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
MASKS = _SEEDS.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``HASHES`` minima per shingle set; an empty set has the largest values."""
    out = np.full((len(sets), HASHES), np.iinfo(np.uint32).max, np.uint32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        values = (np.concatenate([sets[i] for i in filled]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(sets[i]) for i in filled[:-1]])
        for k in range(HASHES):
            hashed = (values ^ MASKS[k]) * MULTIPLIERS[k]
            hashed ^= hashed >> np.uint32(15)
            out[filled, k] = np.minimum.reduceat(hashed * np.uint32(0x2C1B3C6D), starts)
    return out


@functools.lru_cache
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Equal hashes that a pair needs after each step to stay.

    With a uniform prior, the similarity after m matches in n hashes follows a beta
    distribution, and its chance of reaching the threshold t is that of at most m
    successes in n + 1 trials of chance t. A pair goes once this falls below
    ``tolerance``.
    """
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def likely_pairs(signs: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Which pairs of rows of ``signs`` are left after comparing their hashes step by step."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int32)
    for step, needed in enumerate(fewest_matches(threshold, tolerance)):
        part = signs[:, step * STEP:(step + 1) * STEP]
        matches = matches + (part[left[alive]] == part[right[alive]]).sum(1, dtype=np.int32)
        stay = matches >= needed
        alive, matches = alive[stay], matches[stay]
    return alive
