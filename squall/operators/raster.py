"""Per-frame raster functions: resampling, channel stacking and value statistics.

Frames are arrays; resampling reads four clamped neighbours per output pixel with
``transform`` over the output indices, inside the frame's row, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import level_of
from squall.schemas import RADAR_EDGES


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bilinear_table(in_h: int, in_w: int, out_h: int, out_w: int) -> list[tuple]:
    """For each output pixel: the four 1-based source positions and their weights.

    Output pixel ``(i, j)`` samples the input at ``u = (i + 0.5) * in_h / out_h - 0.5``
    and ``v = (j + 0.5) * in_w / out_w - 0.5``, each clamped to the grid; neighbours
    beyond the edge take the edge (half-pixel centres).
    """
    def axis(n_out, n_in):
        out = []
        for i in range(n_out):
            u = min(max((i + 0.5) * n_in / n_out - 0.5, 0.0), n_in - 1.0)
            i0 = int(u // 1)
            out.append((i0, min(i0 + 1, n_in - 1), u - i0))
        return out

    rows = []
    for i0, i1, fu in axis(out_h, in_h):
        for j0, j1, fv in axis(out_w, in_w):
            rows.append((i0 * in_w + j0 + 1, i0 * in_w + j1 + 1, i1 * in_w + j0 + 1, i1 * in_w + j1 + 1,
                         (1 - fu) * (1 - fv), (1 - fu) * fv, fu * (1 - fv), fu * fv))
    return rows


def resize_fixed(pixels: str | Column, in_h: int, in_w: int, out_h: int, out_w: int) -> Column:
    """Bilinear resampling between known grid sizes, from a literal index/weight table.

    ``pixels`` should be a column reference: each output pixel reads it four times.
    """
    px = _c(pixels)
    table = F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(("a", "b", "c", "d"), r[:4])],
                 *[F.lit(float(v)).alias(n) for n, v in zip(("wa", "wb", "wc", "wd"), r[4:])])
        for r in bilinear_table(in_h, in_w, out_h, out_w)])

    def at(pos):
        return F.element_at(px, pos).cast("double")

    return F.transform(table, lambda s: s["wa"] * at(s["a"]) + s["wb"] * at(s["b"])
                       + s["wc"] * at(s["c"]) + s["wd"] * at(s["d"]))


def resize_bilinear(pixels: str | Column, in_h: str | Column | int, in_w: str | Column | int,
                    out_h: int, out_w: int) -> Column:
    """Bilinear resampling with half-pixel centres onto an ``out_h x out_w`` grid.

    With integer input sizes the literal table of :func:`resize_fixed` is used;
    with size columns the positions are computed per pixel. Returns DOUBLE values,
    row-major. ``pixels`` should be a column reference, not a computed array.
    """
    if isinstance(in_h, int) and isinstance(in_w, int):
        return resize_fixed(pixels, in_h, in_w, out_h, out_w)
    px = _c(pixels)
    mh = F.lit(in_h) if isinstance(in_h, int) else _c(in_h)
    mw = F.lit(in_w) if isinstance(in_w, int) else _c(in_w)

    def sample(k):
        i = F.floor(k / out_w)
        j = k - i * out_w
        u = F.least(F.greatest((i + 0.5) * mh / out_h - 0.5, F.lit(0.0)), mh - 1)
        v = F.least(F.greatest((j + 0.5) * mw / out_w - 0.5, F.lit(0.0)), mw - 1)
        i0, j0 = F.floor(u), F.floor(v)
        i1, j1 = F.least(i0 + 1, mh - 1), F.least(j0 + 1, mw - 1)
        fu, fv = u - i0, v - j0

        def at(a, b):
            return F.element_at(px, (a * mw + b + 1).cast("int")).cast("double")

        return ((1 - fu) * ((1 - fv) * at(i0, j0) + fv * at(i0, j1))
                + fu * ((1 - fv) * at(i1, j0) + fv * at(i1, j1)))

    return F.transform(F.sequence(F.lit(0), F.lit(out_h * out_w - 1)), sample)


def pixel_values(frames: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per pixel value; placed directly under an aggregate so Spark combines map-side."""
    return frames.select(*keep, F.explode("pixels").alias("v"))


def level_counts(frames: DataFrame, by: Sequence[str] = ("id",), edges: Sequence[float] = RADAR_EDGES) -> DataFrame:
    """Pixels per intensity level on the radar scale."""
    return pixel_values(frames, by).select(*by, level_of("v", edges).alias("level")) \
        .groupBy(*by, "level").agg(F.count(F.lit(1)).alias("n"))


def channel_statistics(frames: DataFrame) -> DataFrame:
    """Count, mean, population standard deviation, minimum and maximum per channel."""
    vals = pixel_values(frames, ["channel"]).select("channel", F.col("v").cast("double").alias("v"))
    return vals.groupBy("channel").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
        F.min("v").cast("int").alias("min_value"), F.max("v").cast("int").alias("max_value"))


def pixel_quantiles(frames: DataFrame, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of pixel values per channel (rank error at most ``n / accuracy``)."""
    vals = pixel_values(frames, ["channel"]).select("channel", F.col("v").cast("double").alias("v"))
    agg = vals.groupBy("channel").agg(F.percentile_approx("v", list(qs), accuracy).alias("vals"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select("channel", F.posexplode("vals").alias("i", "value")).select(
        "channel", F.element_at(qarr, F.col("i") + 1).alias("q"), F.col("value").cast("double"))
