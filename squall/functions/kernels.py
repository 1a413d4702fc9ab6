"""Vectorised per-frame kernels as Arrow-batched pandas UDFs.

Spark has no built-in for bilinear resampling or for block matching; written as
higher-order array functions these run interpreted, element by element. These UDFs process a whole
Arrow batch of frames at once with NumPy. They are pure functions of their row:
partitioning, grouping and shuffles stay in Spark.
"""

from __future__ import annotations

from typing import Iterator, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Frames worked on at once; an Arrow batch can hold many thousands.
FRAMES = 256


def _pieces(batches):
    """The columns of each batch, a bounded number of rows at a time."""
    for columns in batches:
        for first in range(0, len(columns[0]), FRAMES):
            yield tuple(c.iloc[first:first + FRAMES] for c in columns)


def _stack(series: pd.Series, size: int, dtype=np.float64) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, size), dtype=dtype)
    return np.stack([np.asarray(v, dtype=dtype) for v in series])


def _axis(n_out: int, n_in: int):
    u = np.clip((np.arange(n_out) + 0.5) * n_in / n_out - 0.5, 0.0, n_in - 1.0)
    i0 = np.floor(u).astype(np.int64)
    return i0, np.minimum(i0 + 1, n_in - 1), u - i0


def bilinear(frames: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resampling of ``[n, h, w]`` with half-pixel centres and edge clamping."""
    _, h, w = frames.shape
    i0, i1, fu = _axis(out_h, h)
    j0, j1, fv = _axis(out_w, w)
    fu, fv = fu[None, :, None], fv[None, None, :]
    top = frames[:, i0][:, :, j0] * (1 - fv) + frames[:, i0][:, :, j1] * fv
    bottom = frames[:, i1][:, :, j0] * (1 - fv) + frames[:, i1][:, :, j1] * fv
    return top * (1 - fu) + bottom * fu


def _by_shape(h: pd.Series, w: pd.Series):
    """Row positions of a batch for each frame size in it, a bounded number at a time."""
    shapes = pd.DataFrame({"h": h.to_numpy(), "w": w.to_numpy()})
    for (rows, columns), at in shapes.groupby(["h", "w"]).indices.items():
        for first in range(0, len(at), FRAMES):
            yield at[first:first + FRAMES], int(rows), int(columns)


def resize_udf(out_side: int):
    """UDF: a row-major ``h x w`` frame to a square one of ``out_side``, as DOUBLE."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def resize(px: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        out = np.empty(len(px), dtype=object)
        for at, rows, columns in _by_shape(h, w):
            frames = bilinear(_stack(px.iloc[at], rows * columns).reshape(-1, rows, columns), out_side, out_side)
            for i, frame in zip(at, frames.reshape(len(at), -1)):
                out[i] = frame
        return pd.Series(out)
    return resize


def resized_batches(batches, sides: dict[str, int], out_side: int):
    """Each batch with the square frames in the columns of ``sides`` resampled to ``out_side``, a bounded number of rows at a time."""
    for whole in batches:
        for first in range(0, len(whole), FRAMES):
            batch = whole.slice(first, FRAMES)
            borders, columns = pa.array(np.arange(len(batch) + 1) * out_side**2, pa.int32()), []
            for name, column in zip(batch.schema.names, batch.columns, strict=True):
                if name in sides:
                    frames = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), sides[name], sides[name])
                    column = pa.ListArray.from_arrays(borders, pa.array(bilinear(frames, out_side, out_side).ravel(), from_pandas=True))
                columns.append(column)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _shift(frames: np.ndarray, dy: int, dx: int):
    """Source frames shifted by ``(dy, dx)`` and a mask of pixels whose source is inside."""
    n, h, w = frames.shape
    out = np.zeros_like(frames)
    mask = np.zeros((h, w), dtype=bool)
    ys, yd = (slice(0, h - dy), slice(dy, h)) if dy >= 0 else (slice(-dy, h), slice(0, h + dy))
    xs, xd = (slice(0, w - dx), slice(dx, w)) if dx >= 0 else (slice(-dx, w), slice(0, w + dx))
    out[:, yd, xd] = frames[:, ys, xs]
    mask[yd, xd] = True
    return out, mask


def motion_udf(radius: int):
    """UDF: best integer displacement ``(dy, dx)`` from ``prev`` to ``last`` by block matching.

    Each candidate is scored by the mean squared difference over pixels whose
    source lies inside the frame; ties go to the smaller shift, then smaller dy, dx.
    """
    shifts = sorted(((dy, dx) for dy in range(-radius, radius + 1) for dx in range(-radius, radius + 1)),
                    key=lambda s: (abs(s[0]) + abs(s[1]), s[0], s[1]))
    schema = T.StructType([T.StructField("dy", T.IntegerType()), T.StructField("dx", T.IntegerType())])

    @F.pandas_udf(schema)
    def motion(prev: pd.Series, last: pd.Series, h: pd.Series, w: pd.Series) -> pd.DataFrame:
        best = np.zeros((len(prev), 2), dtype=np.int32)
        for at, rows, columns in _by_shape(h, w):
            p = _stack(prev.iloc[at], rows * columns).reshape(-1, rows, columns)
            q = _stack(last.iloc[at], rows * columns).reshape(-1, rows, columns)
            errs = np.full((len(at), len(shifts)), np.inf)
            for k, (dy, dx) in enumerate(shifts):
                if abs(dy) < rows and abs(dx) < columns:
                    moved, mask = _shift(p, dy, dx)
                    errs[:, k] = ((moved - q)[:, mask] ** 2).mean(axis=1)
            best[at] = np.array(shifts)[errs.argmin(axis=1)]
        return pd.DataFrame({"dy": best[:, 0], "dx": best[:, 1]})
    return motion


def advect_udf(n_out: int):
    """UDF: the last frame moved ``lead * (dy, dx)`` for each lead, by backward lookup with
    edge clamping; returns ``n_out`` frames flattened in lead order."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def advect(batches: Iterator[Tuple[pd.Series, pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        leads = np.arange(1, n_out + 1)[:, None]
        for columns_of in _pieces(batches):
            out = []
            for frame, rows, columns, a, b in zip(*columns_of):
                sy = np.clip(np.arange(rows) - leads * a, 0, rows - 1)
                sx = np.clip(np.arange(columns) - leads * b, 0, columns - 1)
                out.append(np.asarray(frame, np.float32).reshape(rows, columns)[sy[:, :, None], sx[:, None, :]].ravel())
            yield pd.Series(out)
    return advect


def squared_error_udf():
    """UDF: mean squared difference of two frames with as many values."""
    @F.pandas_udf(T.DoubleType())
    def squared_error(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([float(np.mean((np.asarray(p, np.float64) - np.asarray(q, np.float64)) ** 2)) for p, q in zip(a, b, strict=True)], dtype="float64")
    return squared_error


def structural_similarity(a: np.ndarray, b: np.ndarray, data_range: float, win: int) -> float:
    """Mean structural similarity of two frames over all full ``win x win`` windows."""
    def window_sums(v: np.ndarray) -> np.ndarray:
        rows = sum(v[i:len(v) - win + 1 + i] for i in range(win))
        return sum(rows[:, i:rows.shape[1] - win + 1 + i] for i in range(win))

    n, c1, c2 = win * win, (0.01 * data_range) ** 2, (0.03 * data_range) ** 2
    sa, sb = window_sums(a), window_sums(b)
    ma, mb = sa / n, sb / n
    va, vb, cov = ((window_sums(x * y) - s * m) / (n - 1) for x, y, s, m in ((a, a, sa, ma), (b, b, sb, mb), (a, b, sa, mb)))
    return float((((2 * ma * mb + c1) * (2 * cov + c2)) / ((ma * ma + mb * mb + c1) * (va + vb + c2))).mean())


def dssim_udf(data_range: float, win: int):
    """UDF: structural dissimilarity of two row-major ``h x w`` frames, NULL where it is undefined."""
    @F.pandas_udf(T.DoubleType())
    def dssim(truth: pd.Series, pred: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        out = []
        for a, b, rows, columns in zip(truth, pred, h, w, strict=True):
            if a is None or b is None or min(rows, columns) < win or not len(a) == len(b) == rows * columns:
                out.append(None)
                continue
            a, b = (np.asarray(v, np.float64).reshape(int(rows), int(columns)) for v in (a, b))
            out.append(None if np.isnan(a).any() or np.isnan(b).any() else (1 - structural_similarity(a, b, data_range, win)) / 2)
        return pd.Series(out, dtype="Float64")
    return dssim


def lead_counts(frames: list[pa.Array], n_out: int, threshold: float) -> np.ndarray:
    """Pixel pairs, hits, misses, false alarms and correct rejections per lead, each frame forecasting the next ``n_out``.

    The last ``n_out`` frames are only forecast. Where frames differ in size, the
    pixels that one of them lacks count as missing.
    """
    sizes = np.array([len(f) for f in frames])
    known, event = np.zeros((2, len(frames), sizes.max()), bool)
    for i, frame in enumerate(frames):
        values = frame.cast("float64").to_numpy(zero_copy_only=False)  # nulls become NaN
        known[i, :len(values)], event[i, :len(values)] = ~np.isnan(values), values >= threshold
    n, out = len(frames) - n_out, []
    for lead in range(1, n_out + 1):
        known_t, event_t, known_p, event_p = known[lead:lead + n], event[lead:lead + n], known[:n], event[:n]
        valid, hits, observed, forecast = (np.count_nonzero(x & y) for x, y in (
            (known_t, known_p), (event_t, event_p), (event_t, known_p), (known_t, event_p)))
        pairs = np.maximum(sizes[lead:lead + n], sizes[:n]).sum()
        out.append([pairs, hits, observed - hits, forecast - hits, valid - observed - forecast + hits])
    return np.array(out, np.int64)


def partial_products(batches, keys: list[str]):
    """Sums over the rows of a batch of ``f_c * f_d``, and how many rows have both, per key and pair of channels.

    Batches hold ``keys`` and then the list column ``feats``. The sums are returned as a
    flat list of ``channels * channels``, about a million of them at a time.
    """
    def rows_of(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        rows, sizes, totals, counts = zip(*found, strict=True)
        borders = pa.array(np.cumsum([0, *(len(t) for t in totals)]), pa.int32())
        lists = [pa.ListArray.from_arrays(borders, pa.array(np.concatenate(v))) for v in (totals, counts)]
        return pa.RecordBatch.from_arrays([*batch.select(keys).take(pa.array(rows)).columns, pa.array(sizes, pa.int32()), *lists],
                                          [*keys, "channels", "total", "n"])

    for batch in batches:
        feats = batch.column(len(keys))
        sizes = feats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        starts, values = np.cumsum(sizes) - sizes, feats.flatten()
        known = values.is_valid().to_numpy(zero_copy_only=False)
        numbers = values.cast("float64").fill_null(0.0).to_numpy(zero_copy_only=False)
        names = batch.select(keys).to_pandas().assign(_size=sizes)
        codes = names.groupby([*keys, "_size"], dropna=False, sort=False).ngroup().to_numpy()
        order = np.argsort(codes, kind="stable")
        found, held = [], 0
        for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
            if len(rows) and (size := int(sizes[rows[0]])):
                at = starts[rows][:, None] + np.arange(size)
                f, has = numbers[at], known[at].astype(np.float64)
                found.append((int(rows[0]), size, (f.T @ f).ravel(), (has.T @ has).ravel()))
                held += size * size
                if held >= 1 << 20:
                    yield rows_of(batch, found)
                    found, held = [], 0
        if found:
            yield rows_of(batch, found)
