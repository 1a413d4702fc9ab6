"""Motion-extrapolation forecasts for every radar window of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators.motion import estimate_motion_batched, extrapolate_batched
from squall.plans.datasets import sized_windows
from squall.schemas import N_IN, N_OUT
from squall.session import checkpoint_root

KEY = ["id", "start"]


def window_tail(windows: DataFrame, n_in: int = N_IN) -> DataFrame:
    """Each window's last two input frames side by side: ``(id, start, h, w, prev_px, last_px)``."""
    tail = windows.where((F.col("role") == "IN") & (F.col("step") >= n_in - 2))
    g = tail.groupBy(*KEY).agg(
        F.first(F.when(F.col("step") == n_in - 2, F.col("pixels")), ignorenulls=True).alias("prev_px"),
        F.first(F.when(F.col("step") == n_in - 1, F.col("pixels")), ignorenulls=True).alias("last_px"),
        F.first("h").alias("h"), F.first("w").alias("w"))
    return g.where(F.col("prev_px").isNotNull() & F.col("last_px").isNotNull()) \
        .select(*KEY, "h", "w", "prev_px", "last_px")


def advection_forecast(spark: SparkSession, root: str, radius: int = 2, n_out: int = N_OUT) -> DataFrame:
    """Extrapolate each radar window's last frame along its estimated motion.

    Returns ``(id, start, lead, dy, dx, pixels)``: the displacement per frame step
    (rows, columns) and the forecast frame for leads ``1 .. n_out``.
    """
    checkpoint_root(spark)
    tail = window_tail(sized_windows(spark, root)).checkpoint(eager=True)
    return extrapolate_batched(tail, estimate_motion_batched(tail, KEY, radius), KEY, n_out)
