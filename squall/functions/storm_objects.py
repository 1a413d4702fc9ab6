"""Storms as bodies of strong pixels that touch in space or from one frame to the next."""

from __future__ import annotations

import numpy as np


def first_of_body(strong: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each strong pixel of ``[t, y, x]``, in order, the number of the first one of its body.

    Pixels touch along one axis at a time. Frames touch only if their ``times`` are one apart.
    Each round joins every body to the least one that it touches, so the rounds needed grow
    with the logarithm of a body's size, whatever its shape.
    """
    count = int(np.count_nonzero(strong))
    number = np.full(strong.shape, -1)
    number[strong] = np.arange(count)
    touching = []
    for axis in range(3):
        along = np.moveaxis(number, axis, 0)
        both = (along[:-1] >= 0) & (along[1:] >= 0)
        if axis == 0:
            both &= (np.diff(times) == 1)[:, None, None]
        touching.append(np.stack([along[:-1][both], along[1:][both]]))
    one, other = np.concatenate(touching, axis=1)
    first = np.arange(count)
    while len(one):
        a, b = first[one], first[other]
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(first, first[first]):
            first = first[first]
        apart = first[one] != first[other]
        one, other = one[apart], other[apart]
    return first


def storms(frames: np.ndarray, times: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """One entry per storm of the ``[t, y, x]`` frames taken at ascending ``times``.

    ``t, y, x`` is a storm's first pixel; ``dy, dx`` is how far the mean place of its pixels moved
    from its first frame to its last one.
    """
    strong = frames >= threshold
    t, y, x = np.nonzero(strong)
    first, storm = np.unique(first_of_body(strong, times), return_inverse=True)
    n = len(first)
    last, peak, area = np.zeros(n, int), np.zeros(n), np.zeros(n, int)
    np.maximum.at(last, storm, t)
    np.maximum.at(peak, storm, frames[strong])
    per_frame, size = np.unique(storm * len(times) + t, return_counts=True)
    np.maximum.at(area, per_frame // max(len(times), 1), size)

    def centre(frame: np.ndarray, place: np.ndarray) -> np.ndarray:
        there = t == frame[storm]
        return np.bincount(storm[there], place[there], n) / np.bincount(storm[there], minlength=n)

    return {"t": times[t[first]], "y": y[first], "x": x[first], "last_t": times[last], "n_pixels": np.bincount(storm, minlength=n),
            "max_area": area, "peak": peak, "dy": centre(last, y) - centre(t[first], y), "dx": centre(last, x) - centre(t[first], x)}
