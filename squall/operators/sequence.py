"""Sequence operators: window cutting, persistence, unwrapping and restacking.

A window of a 49-frame sequence is ``IN = [s, s+13)`` and ``OUT = [s+13, s+25)``.
Which windows a frame belongs to depends only on its frame number, so windows are
cut by looking the frame number up in a small literal table and exploding the
memberships: no join and no shuffle, and every frame row is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.schemas import FRAME_COUNT, N_IN, N_OUT


def window_starts(n_frames: int = FRAME_COUNT, n_in: int = N_IN, n_out: int = N_OUT,
                  stride: int = 1) -> list[int]:
    """Starts of complete windows; none when the sequence is shorter than a window."""
    last = n_frames - (n_in + n_out)
    return list(range(0, last + 1, stride)) if last >= 0 else []


def _memberships(starts: Sequence[int], n_frames: int, n_in: int, n_out: int) -> Column:
    """Literal table: for frame t (at index t), the (start, role, step) it fills."""
    per_frame = []
    for t in range(n_frames):
        cells = []
        for s in starts:
            if s <= t < s + n_in:
                cells.append(F.struct(F.lit(s).alias("start"), F.lit("IN").alias("role"),
                                      F.lit(t - s).alias("step")))
            elif s + n_in <= t < s + n_in + n_out:
                cells.append(F.struct(F.lit(s).alias("start"), F.lit("OUT").alias("role"),
                                      F.lit(t - s - n_in).alias("step")))
        per_frame.append(F.array(*cells) if cells else F.array().cast(_SLOT_TYPE))
    return F.array(*per_frame)


_SLOT_TYPE = "array<struct<start:int,role:string,step:int>>"


def cut_windows(frames: DataFrame, starts: Sequence[int], n_frames: int = FRAME_COUNT,
                n_in: int = N_IN, n_out: int = N_OUT, t_col: str = "t") -> DataFrame:
    """Each frame row becomes one row per window position it fills.

    Adds ``start``, ``role`` ('IN' or 'OUT') and ``step`` (0-based within the role).
    Frames outside ``0 .. n_frames-1`` fill no window.
    """
    table = _memberships(starts, n_frames, n_in, n_out)
    t = F.col(t_col)
    slot = F.when((t >= 0) & (t < n_frames), F.element_at(table, t + 1))
    cols = [c for c in frames.columns]
    return frames.select(*cols, F.explode(slot).alias("_w")).select(
        *cols,
        F.col("_w.start").cast("int").alias("start"),
        F.col("_w.role").alias("role"),
        F.col("_w.step").cast("int").alias("step"),
    )


def window_index(event_ids: DataFrame, n_frames: int = FRAME_COUNT, n_in: int = N_IN,
                 n_out: int = N_OUT, stride: int = 1) -> DataFrame:
    """``(id, start, role, step, t)`` for every window of every event in ``event_ids``."""
    starts = window_starts(n_frames, n_in, n_out, stride)
    frames = event_ids.select("id", F.explode(F.sequence(F.lit(0), F.lit(n_frames - 1))).alias("t")) \
        if n_frames > 0 else event_ids.select("id", F.lit(None).cast("int").alias("t")).where("false")
    return cut_windows(frames, starts, n_frames, n_in, n_out).select(
        "id", "start", "role", "step", F.col("t").cast("int").alias("t"))


def persistence_forecast(windows: DataFrame, n_in: int = N_IN, n_out: int = N_OUT,
                         key: Sequence[str] = ("id", "start")) -> DataFrame:
    """The last input frame of each window, repeated at every lead ``1 .. n_out``."""
    last = windows.where((F.col("role") == "IN") & (F.col("step") == n_in - 1))
    return last.select(*key, F.explode(F.sequence(F.lit(1), F.lit(n_out))).alias("lead"), "pixels")


def lead_pairs(sequences: DataFrame, n_in: int = N_IN, n_out: int = N_OUT,
               n_frames: int = FRAME_COUNT) -> DataFrame:
    """Persistence pairs of complete sequences: ``(id, start, lead, pred_px, truth_px)``.

    For window start ``s`` the forecast is frame ``s + n_in - 1`` and the truth of
    lead ``L`` is frame ``s + n_in - 1 + L``. The truth frame of lead ``L`` is read
    with a one-frame range window ``[t + L, t + L]`` over the event's frames, so the
    pairing happens inside one partitioning by event instead of a self-join, and a
    missing frame gives a NULL truth rather than a shifted one.
    """
    w = Window.partitionBy("id").orderBy("t")
    leads = [F.first("pixels").over(w.rangeBetween(k, k)).alias(f"_l{k}") for k in range(1, n_out + 1)]
    base = sequences.select("id", "t", "pixels", *leads)
    first, last = n_in - 1, n_frames - n_out - 1
    base = base.where((F.col("t") >= first) & (F.col("t") <= last))
    truths = F.array(*[F.struct(F.lit(k).alias("lead"), F.col(f"_l{k}").alias("truth_px"))
                       for k in range(1, n_out + 1)])
    return base.select(
        "id", (F.col("t") - first).cast("int").alias("start"), F.col("pixels").alias("pred_px"),
        F.explode(truths).alias("_p"),
    ).select("id", "start", F.col("_p.lead").cast("int").alias("lead"), "pred_px",
             F.col("_p.truth_px").alias("truth_px")).where(F.col("truth_px").isNotNull())


def explode_pixel_pairs(frame_pairs: DataFrame, key: Sequence[str],
                        pred: str = "pred_px", truth: str = "truth_px") -> DataFrame:
    """One row per pixel index ``k`` with ``truth`` and ``pred`` as DOUBLE.

    The two arrays are zipped first, so each output row carries one value pair
    rather than a copy of a whole frame.
    """
    zipped = F.arrays_zip(F.col(pred).alias("p"), F.col(truth).alias("t"))
    # The outer form keeps the optimizer from copying the zip into a filter below joins.
    return frame_pairs.select(*key, F.posexplode_outer(zipped).alias("k", "_z")).where(F.col("k").isNotNull()).select(
        *key, F.col("k").cast("int").alias("k"),
        F.col("_z.t").cast("double").alias("truth"),
        F.col("_z.p").cast("double").alias("pred"),
    )


def unwrap_time(events: DataFrame, n_frames: int = FRAME_COUNT) -> DataFrame:
    """One sample row per event and frame ``t = 0 .. n_frames-1``."""
    return events.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_frames - 1))).alias("t")) \
        .withColumn("t", F.col("t").cast("int"))
