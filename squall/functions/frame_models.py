"""Linear models of radar frames: what a pixel will be, from where the storms move, and what
radar would show, from infrared and lightning.

Both are regressions on a few values per pixel, so they are fitted from sums over all
training frames and apply to frames of any size.
"""

from __future__ import annotations

import numpy as np

from squall.functions.kernels import bilinear
from squall.schemas import N_OUT, ZSCORE

#: How many frames apart the frames are that each step of the motion estimate compares.
LAGS = ((1, 2, 3),) * 2 + ((2, 4, 6),) * 2 + ((4, 8, 12),) * 2
#: Values per pixel that each model weighs.
NOWCAST_TERMS, SYNTHESIS_TERMS = 8, 18
#: Column of the nowcast terms that holds the last frame: the forecast when nothing was learned.
LAST_FRAME = 6


def smoothed(frames: np.ndarray) -> np.ndarray:
    """Each pixel averaged with its neighbours, weighted 1, 2, 1 in both directions."""
    wide = np.pad(frames, [(0, 0)] * (frames.ndim - 2) + [(1, 1), (1, 1)], mode="edge")
    rows = (wide[..., :-2, :] + 2 * wide[..., 1:-1, :] + wide[..., 2:, :]) / 4
    return (rows[..., :-2] + 2 * rows[..., 1:-1] + rows[..., 2:]) / 4


def moved(frames: np.ndarray, dy: np.ndarray, dx: np.ndarray) -> np.ndarray:
    """``[n, h, w]`` frames, each shifted by its own fractions of pixels, edges repeated."""
    n, h, w = frames.shape
    y, x = np.clip(np.arange(h) - dy[:, None], 0, h - 1), np.clip(np.arange(w) - dx[:, None], 0, w - 1)
    i, j = np.minimum(y.astype(int), max(h - 2, 0)), np.minimum(x.astype(int), max(w - 2, 0))
    a, b, k = (y - i)[:, :, None], (x - j)[:, None, :], np.arange(n)[:, None, None]
    below, right = np.minimum(i + 1, h - 1)[:, :, None], np.minimum(j + 1, w - 1)[:, None, :]
    i, j = i[:, :, None], j[:, None, :]
    return (frames[k, i, j] * (1 - b) + frames[k, i, right] * b) * (1 - a) + (frames[k, below, j] * (1 - b) + frames[k, below, right] * b) * a


def motion_per_frame(frames: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns by which the content of ``[n, t, h, w]`` sequences moves from one frame to the next.

    Earlier frames are moved onto the last one, and the motion is corrected by least
    squares on what differs, first over short and then over long distances in time.
    """
    soft = smoothed(smoothed(frames))
    n, count = frames.shape[:2]
    speed = np.zeros((n, 2))
    for lags in LAGS:
        slopes, rest = np.zeros((n, 2, 2)), np.zeros((n, 2))
        for lag in (k for k in lags if k < count):
            at = moved(soft[:, -1 - lag], lag * speed[:, 0], lag * speed[:, 1])
            slope = np.stack(np.gradient(at, axis=(1, 2)), 1)[:, :, 1:-1, 1:-1].reshape(n, 2, -1) * lag
            differs = (soft[:, -1] - at)[:, 1:-1, 1:-1].reshape(n, -1, 1)
            slopes += slope @ slope.swapaxes(1, 2)
            rest -= (slope @ differs)[:, :, 0]
        slopes += np.eye(2) * (1e-3 * np.trace(slopes, axis1=1, axis2=2) + 1e-9)[:, None, None]
        speed += np.clip(np.linalg.solve(slopes, rest[:, :, None])[:, :, 0], -1, 1)
    return speed[:, 0], speed[:, 1]


def nowcast_terms(frames: np.ndarray):
    """Yields the terms ``[n, h, w, NOWCAST_TERMS]`` of leads 1, 2, ... for ``[n, t, h, w]`` input frames."""
    dy, dx = motion_per_frame(frames)
    count, last = frames.shape[1], frames[:, -1]
    aligned = np.stack([moved(frames[:, -1 - k], k * dy, k * dx) for k in range(count)], 1)
    recent, steady = aligned[:, :4].mean(1), aligned.mean(1)
    growth = recent - aligned[:, 4:8].mean(1) if count > 4 else np.zeros_like(last)
    lead = 0
    while True:
        lead += 1
        ahead = [moved(f, lead * dy, lead * dx) for f in (last, recent, steady, growth)]
        yield np.stack([*ahead, smoothed(ahead[0]), smoothed(ahead[2]), last, np.ones_like(last)], -1)


class MotionNowcast:
    """Forecasts frames from z-scored input frames; ``weights[lead - 1]`` are those of the nowcast terms."""

    def __init__(self, weights: np.ndarray):
        self.weights = np.asarray(weights)
        shift, scale = ZSCORE["vil"]
        self.range = (0 - shift) / scale, (255 - shift) / scale

    def __call__(self, frames: np.ndarray) -> np.ndarray:
        leads = zip(self.weights, nowcast_terms(np.asarray(frames, np.float64)))
        return np.stack([np.clip(terms @ weights, *self.range) for weights, terms in leads], 1)


def counts_on_grid(counts: np.ndarray, side: int) -> np.ndarray:
    """Flash counts ``[n, s, s]`` on a grid of another size, with the same total."""
    own = counts.shape[1]
    if own < side:
        return bilinear(counts, side, side) * (own / side) ** 2
    starts = -(-np.arange(side) * own // side)
    return np.add.reduceat(np.add.reduceat(counts, starts, axis=1), starts, axis=2)


def synthesis_terms(ir069: np.ndarray, ir107: np.ndarray, lightning: np.ndarray, side: int) -> np.ndarray:
    """``[n, side, side, SYNTHESIS_TERMS]`` from raw infrared (temperature x 100) and flash counts."""
    terms = []
    for frames in (ir069, ir107):
        frames = np.asarray(frames, np.float64) / 1000
        fine, nearest = bilinear(frames, side, side), np.arange(side) * frames.shape[1] // side
        plain = frames[:, nearest][:, :, nearest]
        terms += [fine, plain, smoothed(fine), fine**2, plain**2, fine**3]
    flashes = counts_on_grid(np.asarray(lightning, np.float64), side)
    near = smoothed(flashes)
    wide = smoothed(smoothed(near))
    return np.stack([*terms, flashes, near, wide, np.sqrt(near), np.sqrt(wide), np.ones_like(near)], -1)


class SensorRegression:
    """Radar frames of ``side`` squared pixels from infrared and lightning frames."""

    def __init__(self, weights: np.ndarray, side: int):
        self.weights, self.side = np.asarray(weights), side

    def __call__(self, ir069: np.ndarray, ir107: np.ndarray, lightning: np.ndarray) -> np.ndarray:
        return np.clip(synthesis_terms(ir069, ir107, lightning, self.side) @ self.weights, 0, 255)


def equations(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Products of the terms with each other and, in the last column, with the wanted values."""
    flat = terms.reshape(-1, terms.shape[-1])
    return flat.T @ np.column_stack([flat, wanted.ravel()])


def nowcast_equations(frames: np.ndarray, starts, n_in: int, n_out: int = N_OUT) -> np.ndarray:
    """The equations of every lead, added up over the windows of one ``[t, h, w]`` sequence."""
    windows = np.stack([frames[s:s + n_in + n_out] for s in starts])
    leads = zip(range(n_out), nowcast_terms(windows[:, :n_in]))
    return np.stack([equations(terms, windows[:, n_in + lead]) for lead, terms in leads])
