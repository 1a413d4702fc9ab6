"""Motion extrapolation: estimate a displacement between the last two input frames by
block matching, then move the last frame along it for each lead.

Candidate shifts are exploded per window (a fixed, small set), each scored by the
mean squared difference over the overlapping pixels, and the best one is chosen
with ``min_by``. The forecast reads the last frame backwards along the shift, with
edge clamping. No pixel leaves its window row, so nothing is shuffled but the
small per-candidate scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.kernels import advect_udf, motion_udf
from squall.schemas import N_OUT


def _shift_error(prev: Column, last: Column, h: Column, w: Column, dy: Column, dx: Column) -> Column:
    """Mean of ``(prev[y-dy, x-dx] - last[y, x])^2`` over pixels whose source is inside the frame."""
    def step(acc, k):
        y = F.floor(k / w)
        x = k - y * w
        sy, sx = y - dy, x - dx
        inside = (sy >= 0) & (sy < h) & (sx >= 0) & (sx < w)
        d = F.element_at(prev, (sy * w + sx + 1).cast("int")).cast("double") - \
            F.element_at(last, (k + 1).cast("int")).cast("double")
        return F.struct(
            (acc["s"] + F.when(inside, d * d).otherwise(0.0)).alias("s"),
            (acc["n"] + F.when(inside, 1).otherwise(0)).alias("n"))

    total = F.aggregate(F.sequence(F.lit(0), h * w - 1),
                        F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")), step)
    return F.when(total["n"] > 0, total["s"] / total["n"])


def estimate_motion(pairs: DataFrame, key: Sequence[str], radius: int = 2) -> DataFrame:
    """Best displacement ``(dy, dx)`` per window, from ``prev_px`` to ``last_px``.

    Ties go to the smaller shift, then to the smaller ``dy`` and ``dx``.
    """
    shifts = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                       for dy in range(-radius, radius + 1) for dx in range(-radius, radius + 1)])
    cand = pairs.select(*key, "h", "w", "prev_px", "last_px", F.explode(shifts).alias("_s")).select(
        *key, F.col("_s.dy").alias("dy"), F.col("_s.dx").alias("dx"),
        _shift_error(F.col("prev_px"), F.col("last_px"), F.col("h"), F.col("w"),
                     F.col("_s.dy"), F.col("_s.dx")).alias("err"))
    order = F.struct(F.col("err"), F.abs("dy") + F.abs("dx"), F.col("dy"), F.col("dx"))
    return cand.where(F.col("err").isNotNull()).groupBy(*key).agg(
        F.min_by(F.struct("dy", "dx"), order).alias("_m")).select(*key, "_m.dy", "_m.dx")


def extrapolate(last: DataFrame, motion: DataFrame, key: Sequence[str], n_out: int = N_OUT) -> DataFrame:
    """Lead ``L`` frame: ``last[clamp(y - L*dy), clamp(x - L*dx)]`` for every pixel."""
    j = last.join(motion, list(key))

    def frame(lead):
        def pixel(k):
            y = F.floor(k / F.col("w"))
            x = k - y * F.col("w")
            sy = F.least(F.greatest(y - lead * F.col("dy"), F.lit(0)), F.col("h") - 1)
            sx = F.least(F.greatest(x - lead * F.col("dx"), F.lit(0)), F.col("w") - 1)
            return F.element_at(F.col("last_px"), (sy * F.col("w") + sx + 1).cast("int")).cast("float")
        return F.transform(F.sequence(F.lit(0), F.col("h") * F.col("w") - 1), pixel)

    leads = F.explode(F.sequence(F.lit(1), F.lit(n_out))).alias("lead")
    return j.select(*key, "dy", "dx", "h", "w", "last_px", leads).select(
        *key, F.col("lead").cast("int"), "dy", "dx", frame(F.col("lead")).alias("pixels"))


def estimate_motion_batched(pairs: DataFrame, key: Sequence[str], radius: int = 2) -> DataFrame:
    """:func:`estimate_motion` with a vectorised kernel."""
    m = motion_udf(radius)("prev_px", "last_px", "h", "w")
    return pairs.select(*key, m.alias("_m")).select(*key, "_m.dy", "_m.dx")


def extrapolate_batched(last: DataFrame, motion: DataFrame, key: Sequence[str], n_out: int = N_OUT) -> DataFrame:
    """:func:`extrapolate` with a vectorised kernel."""
    j = last.join(motion, list(key))
    flat = advect_udf(n_out)("last_px", "h", "w", "dy", "dx")
    size = F.col("h") * F.col("w")
    frames = F.transform(F.sequence(F.lit(0), F.lit(n_out - 1)), lambda i: F.slice("_f", i * size + 1, size))
    return j.select(*key, "dy", "dx", "h", "w", flat.alias("_f")).select(
        *key, "dy", "dx", F.posexplode(frames).alias("_i", "pixels")).select(
        *key, (F.col("_i") + 1).cast("int").alias("lead"), "dy", "dx", "pixels")
