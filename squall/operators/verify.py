"""Forecast verification: pixel pairs, contingency counts, scores and histograms.

Pairs are ``(model, id, start, lead, k, truth, pred)``. Contingency counts are
grouped aggregates, so Spark runs them as a partial aggregate right after the
pixel explode and shuffles only the per-group counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.kernels import dssim_udf, lead_counts
from squall.schemas import EPS, EVENT_THRESHOLD, FRAME_COUNT, N_IN, N_OUT, RADAR_EDGES

FORECAST_KEY = ["model", "id", "start", "lead"]


def _num(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def is_missing(c: str | Column) -> Column:
    v = _num(c)
    return v.isNull() | F.isnan(v)


def valid_pair(truth: str | Column = "truth", pred: str | Column = "pred") -> Column:
    """Both sides present and not NaN. (``NaN >= x`` is true in Spark, so guard first.)"""
    return ~is_missing(truth) & ~is_missing(pred)


def forecast_pairs(forecasts: DataFrame, observed: DataFrame, n_in: int = N_IN) -> tuple[DataFrame, DataFrame]:
    """Pair every forecast pixel with the observed pixel it predicts.

    A forecast ``(model, id, start, lead)`` predicts frame ``start + n_in - 1 + lead``
    of its event. ``observed`` holds usable frames ``(id, t, h, w, pixels)``. Returns
    ``(pairs, unmatched)``: pairs per pixel index ``k`` with ``truth`` and ``pred``
    as DOUBLE (NaN kept), and the forecasts without an observed frame of the same size.
    The join is on whole frames; pixels are exploded after it.
    """
    fc = forecasts.dropDuplicates(FORECAST_KEY).select(
        *FORECAST_KEY, "h", "w", F.col("pixels").alias("pred_px"),
        (F.col("start") + (n_in - 1) + F.col("lead")).alias("t"),
    )
    obs = observed.select("id", "t", F.col("h").alias("oh"), F.col("w").alias("ow"),
                          F.col("pixels").alias("truth_px"))
    joined = fc.join(obs, ["id", "t"], "left")
    matched = (
        F.col("truth_px").isNotNull() & (F.col("oh") == F.col("h")) & (F.col("ow") == F.col("w"))
        & (F.size("pred_px") == F.size("truth_px"))
    )
    joined = joined.withColumn("_matched", F.coalesce(matched, F.lit(False)))
    zipped = F.arrays_zip(F.col("pred_px").alias("p"), F.col("truth_px").alias("t"))
    pairs = joined.where("_matched").select(
        *FORECAST_KEY, F.posexplode_outer(zipped).alias("k", "_z"),
    ).where(F.col("k").isNotNull()).select(
        *FORECAST_KEY, F.col("k").cast("int").alias("k"),
        F.col("_z.t").cast("double").alias("truth"),
        F.col("_z.p").cast("double").alias("pred"),
    )
    unmatched = joined.where(~F.col("_matched")).select(
        *FORECAST_KEY, "t",
        F.when(F.col("truth_px").isNull(), F.lit("no observed frame"))
        .otherwise(F.lit("size differs")).alias("reason"),
    )
    return pairs, unmatched


def binarize(pairs: DataFrame, threshold: float = EVENT_THRESHOLD,
             truth: str = "truth", pred: str = "pred") -> DataFrame:
    """Event flags ``value >= threshold``; a pair with NaN on either side is no event on both."""
    valid = valid_pair(truth, pred)
    return pairs.select(
        *[c for c in pairs.columns if c not in (truth, pred)],
        F.when(valid & (F.col(truth) >= threshold), 1).otherwise(0).alias("truth_flag"),
        F.when(valid & (F.col(pred) >= threshold), 1).otherwise(0).alias("pred_flag"),
        valid.alias("valid"),
    )


def outcome_class(truth: str | Column = "truth", pred: str | Column = "pred",
                  threshold: float | Column = EVENT_THRESHOLD) -> Column:
    """Per pixel: 4 hit, 3 miss, 2 false alarm, 1 correct rejection, 0 when either side is NaN."""
    t, p = _num(truth), _num(pred)
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (
        F.when(~valid_pair(t, p), 0)
        .when((t >= thr) & (p >= thr), 4)
        .when(t >= thr, 3)
        .when(p >= thr, 2)
        .otherwise(1)
    )


def contingency_aggs(threshold: float | Column = EVENT_THRESHOLD,
                     truth: str = "truth", pred: str = "pred") -> list[Column]:
    """Aggregate expressions for hits, misses, false alarms and correct rejections.

    Pairs with NaN on either side count nowhere.
    """
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    valid = valid_pair(truth, pred)
    t_ev = _num(truth) >= thr
    p_ev = _num(pred) >= thr
    return [
        F.count_if(valid & t_ev & p_ev).alias("hits"),
        F.count_if(valid & t_ev & ~p_ev).alias("misses"),
        F.count_if(valid & ~t_ev & p_ev).alias("false_alarms"),
        F.count_if(valid & ~t_ev & ~p_ev).alias("correct_rejections"),
    ]


def contingency_counts(pairs: DataFrame, by: Sequence[str], threshold: float | Column = EVENT_THRESHOLD,
                       truth: str = "truth", pred: str = "pred") -> DataFrame:
    return pairs.groupBy(*by).agg(*contingency_aggs(threshold, truth, pred))


def scores_by_channel(pairs: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ("model",),
                      slice_col: str = "lead") -> DataFrame:
    """Counts per slice (lead), each slice ``i`` (1-based) scored at ``thresholds[i-1]``.

    The threshold list is a literal array, looked up per row: no join is needed.
    """
    thr_arr = F.array(*[F.lit(float(v)) for v in thresholds])
    thr = F.element_at(thr_arr, F.col(slice_col).cast("int"))
    counts = (
        pairs.withColumn("threshold", thr)
        .groupBy(*by, slice_col, "threshold")
        .agg(*contingency_aggs(F.col("threshold")))
    )
    return counts


def contingency_scores(counts: DataFrame, hit_w: float = 1.0, miss_w: float = 0.0,
                       partial_hits: str | None = None, partial_misses: str | None = None,
                       keep_counts: bool = True) -> DataFrame:
    """Unsmoothed scores from counts, with optional weighted partial hits and misses.

    ``H = hits + partial_hits*hit_w`` and ``M = misses + partial_misses*miss_w``.
    A zero denominator gives ``pod = csi = bias = 1`` and ``far = 0``.
    """
    h = F.col("hits").cast("double")
    m = F.col("misses").cast("double")
    if partial_hits:
        h = h + F.col(partial_hits) * hit_w
    if partial_misses:
        m = m + F.col(partial_misses) * miss_w
    f = F.col("false_alarms").cast("double")
    n_truth, n_pred, n_any = h + m, h + f, h + m + f
    out = counts
    if partial_hits or partial_misses:
        out = out.withColumn("hits", h).withColumn("misses", m)
    return out.select(
        "*",
        F.when(n_truth > 0, h / n_truth).otherwise(1.0).alias("pod"),
        F.when(n_pred > 0, f / n_pred).otherwise(0.0).alias("far"),
        F.when(n_any > 0, h / n_any).otherwise(1.0).alias("csi"),
        F.when(n_truth > 0, n_pred / n_truth).otherwise(1.0).alias("bias"),
    )


def smoothed_ratios(counts: DataFrame, eps: float = EPS) -> DataFrame:
    """Per-slice smoothed ratios: detection, success, threat and bias."""
    h, m, f = (F.col(c).cast("double") for c in ("hits", "misses", "false_alarms"))
    return counts.select(
        "*",
        ((h + eps) / (h + m + eps)).alias("r_pod"),
        ((h + eps) / (h + f + eps)).alias("r_sr"),
        ((h + eps) / (h + m + f + eps)).alias("r_csi"),
        ((h + f + eps) / (h + m + eps)).alias("r_bias"),
    )


def mean_over_slices(counts: DataFrame, by: Sequence[str] = ("model",), eps: float = EPS) -> DataFrame:
    """Per group: arithmetic means of the smoothed pod, success rate and csi over
    slices, and the geometric mean of the smoothed bias. Ratios are averaged; counts
    are not pooled."""
    r = smoothed_ratios(counts, eps)
    return r.groupBy(*by).agg(
        F.avg("r_pod").alias("pod"),
        F.avg("r_sr").alias("success_rate"),
        F.avg("r_csi").alias("csi"),
        F.exp(F.avg(F.log("r_bias"))).alias("bias"),
    )


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Bin ``i`` holds ``edges[i] <= v < edges[i+1]``; the last bin also holds the top edge.
    Values outside the edges (and NaN) give NULL."""
    lo, hi = float(edges[0]), float(edges[-1])
    expr = None
    for i in range(1, len(edges) - 1):
        cond = value < float(edges[i])
        expr = F.when(cond, i - 1) if expr is None else expr.when(cond, i - 1)
    last = len(edges) - 2
    inside = (value >= lo) & (value <= hi) & ~F.isnan(value)
    body = F.lit(last) if expr is None else expr.otherwise(last)
    return F.when(inside, body).cast("int")


def uniform_edges(bins: int, low: float, high: float) -> list[float]:
    """Edges of ``bins`` bins of one width from ``low`` to ``high``."""
    return [low + (high - low) * i / bins for i in range(bins)] + [high]


def edges_of_data(pairs: DataFrame, bins: int) -> list[float]:
    """Edges of equal bins from the least to the largest value on either side; from 0 to 1 without pairs.

    If all values are equal, the bins reach half a unit to either side of them.
    """
    low, high = pairs.where(valid_pair()).agg(F.min(F.least("truth", "pred")), F.max(F.greatest("truth", "pred"))).first()
    if low is None:
        return uniform_edges(bins, 0.0, 1.0)
    return uniform_edges(bins, low, high) if low < high else uniform_edges(bins, low - 0.5, high + 0.5)


def joint_histogram(pairs: DataFrame, edges: Sequence[float] = RADAR_EDGES,
                    pred_edges: Sequence[float] | None = None, by: Sequence[str] = ("model",),
                    weight: str | None = None) -> DataFrame:
    """Truth-by-forecast counts on the given edges; rows (``truth_bin``) are truth.

    With ``weight``, ``n`` is the sum of that column instead of the number of pairs.
    """
    pe = edges if pred_edges is None else pred_edges
    binned = pairs.where(valid_pair()).select(
        *by,
        bin_index(F.col("truth"), edges).alias("truth_bin"),
        bin_index(F.col("pred"), pe).alias("pred_bin"),
        *([F.col(weight).alias("_weight")] if weight else []),
    )
    return (
        binned.where(F.col("truth_bin").isNotNull() & F.col("pred_bin").isNotNull())
        .groupBy(*by, "truth_bin", "pred_bin").agg((F.sum("_weight") if weight else F.count("*")).alias("n"))
    )


def snap_index(threshold: Column, edges: Sequence[float]) -> Column:
    """Index of the first edge at or above the threshold; past every edge, ``len(edges)``."""
    expr = None
    for i, e in enumerate(edges):
        cond = threshold <= float(e)
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr.otherwise(len(edges))


def score_histogram(hist: DataFrame, thresholds: Sequence[float], edges: Sequence[float] = RADAR_EDGES,
                    pred_edges: Sequence[float] | None = None, by: Sequence[str] = ("model",)) -> DataFrame:
    """Contingency scores at many thresholds from one joint histogram's quadrant sums.

    A threshold snaps up to the first edge at or above it, per axis; bins from that
    edge on are events; a threshold above every edge makes nothing an event. The
    histogram is small (groups x bins x bins), so the threshold list is exploded
    onto it in place rather than joined.
    """
    pe = edges if pred_edges is None else pred_edges
    thr = F.explode(F.array(*[F.lit(float(v)) for v in thresholds])).alias("threshold")
    h = hist.select("*", thr)
    ti = snap_index(F.col("threshold"), edges)
    pi = snap_index(F.col("threshold"), pe)
    t_ev = F.col("truth_bin") >= ti
    p_ev = F.col("pred_bin") >= pi
    n = F.col("n")
    counts = h.groupBy(*by, "threshold").agg(
        F.sum(F.when(t_ev & p_ev, n).otherwise(0)).cast("long").alias("hits"),
        F.sum(F.when(t_ev & ~p_ev, n).otherwise(0)).cast("long").alias("misses"),
        F.sum(F.when(~t_ev & p_ev, n).otherwise(0)).cast("long").alias("false_alarms"),
        F.sum(F.when(~t_ev & ~p_ev, n).otherwise(0)).cast("long").alias("correct_rejections"),
    )
    return contingency_scores(counts)


CSI_BANDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
BIAS_BANDS = (0.25, 0.5, 1.0, 2.0, 4.0)


def band(value: Column, bands: Sequence[float]) -> Column:
    """Largest band not above the value, 0 if none, NULL for a NULL value."""
    expr = None
    for b in sorted(bands, reverse=True):
        cond = value >= b
        expr = F.when(cond, F.lit(float(b))) if expr is None else expr.when(cond, F.lit(float(b)))
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(expr.otherwise(0.0))


def performance_table(counts: DataFrame, by: Sequence[str] = ("model", "lead")) -> DataFrame:
    """Success ratio and detection of each group, with threat score and bias and their bands."""
    h, m, f = (F.col(c).cast("double") for c in ("hits", "misses", "false_alarms"))
    sr = F.when(h + f > 0, h / (h + f))
    pod = F.when(h + m > 0, h / (h + m))
    df = counts.select(*by, sr.alias("sr"), pod.alias("pod"))
    usable = (F.col("sr").isNotNull() & F.col("pod").isNotNull()
              & (F.col("sr") != 0) & (F.col("pod") != 0))
    df = df.select(
        "*",
        F.when(usable, 1.0 / (1.0 / F.col("sr") + 1.0 / F.col("pod") - 1.0)).alias("csi"),
        F.when(usable, F.col("pod") / F.col("sr")).alias("bias"),
    )
    return df.select("*", band(F.col("csi"), CSI_BANDS).alias("csi_band"),
                     band(F.col("bias"), BIAS_BANDS).alias("bias_band"))


def pixel_errors(pairs: DataFrame, by: Sequence[str] = ("model", "lead"), peak: float = 255.0) -> DataFrame:
    """MAE, MSE, ``l2 = MSE / (2 peak^2)`` and PSNR (infinite at MSE 0) over valid pairs."""
    d = F.col("pred") - F.col("truth")
    agg = pairs.where(valid_pair()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(d)).alias("mae"),
        F.avg(d * d).alias("mse"),
    )
    return agg.select(
        "*",
        (F.col("mse") / (2.0 * peak * peak)).alias("l2"),
        F.when(F.col("mse") == 0, F.lit(float("inf")))
        .otherwise(10.0 * F.log10(F.lit(peak * peak) / F.col("mse"))).alias("psnr"),
    )


def dssim(frame_pairs: DataFrame, key: Sequence[str], data_range: float = 255.0, win: int = 7) -> DataFrame:
    """Structural dissimilarity ``(1 - SSIM) / 2`` per frame pair.

    ``frame_pairs`` holds ``key``, ``h``, ``w``, ``truth_px`` and ``pred_px``. Frames
    stay whole, so nothing is shuffled. Means use the 49 pixels of a window, variances
    and covariance divide by 48. A frame with any NaN or null, or smaller than the
    window, gives NULL.
    """
    return frame_pairs.select(*key, dssim_udf(data_range, win)("truth_px", "pred_px", "h", "w").alias("dssim"))


def persistence_counts(sequences: DataFrame, threshold: float = EVENT_THRESHOLD, n_in: int = N_IN, n_out: int = N_OUT,
                       n_frames: int = FRAME_COUNT) -> DataFrame:
    """Contingency counts per lead when the last input frame of each window forecasts the next ``n_out``.

    ``sequences`` holds the complete frames ``(id, t, pixels)`` of each event. Each frame
    is thresholded once and the flags of one event are compared in one task; only
    ``n_out`` rows per event are left to add up. ``n_pairs`` counts missing pixels too.
    """
    first, columns = n_in - 1, ["n_pairs", "hits", "misses", "false_alarms", "correct_rejections"]

    def count(event: pa.Table) -> pa.Table:
        frames = event.sort_by("t").combine_chunks()["pixels"]
        return pa.table([pa.array(np.arange(1, n_out + 1)), *map(pa.array, lead_counts([f.values for f in frames], n_out, threshold).T)],
                        ["lead", *columns])

    used = sequences.where(F.col("t").between(first, n_frames - 1)).select("id", "t", "pixels")
    per_event = used.groupBy("id").applyInArrow(count, ", ".join(f"{c} long" for c in ["lead", *columns]))
    return per_event.groupBy("lead").agg(*[F.sum(c).alias(c) for c in columns])
