"""Raster frame selection: validity, repeats, single-source sequences and frame picking.

A frame row is ``(file_name, file_index, id, channel, t, h, w, pixels)`` with the
pixel at ``(y, x)`` stored at ``pixels[y*w + x]``. Frames are wide rows, so these
operators shuffle whole frames at most once, keyed by event, and never explode
pixels before an aggregate needs them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.schemas import FRAME_COUNT, RASTER_CHANNELS

FRAME_KEY = ["file_name", "file_index", "t"]


def full_pixels() -> Column:
    """True when the pixel list holds exactly ``h*w`` values."""
    return F.size("pixels") == F.col("h") * F.col("w")


def frame_problem(max_t: int = FRAME_COUNT - 1, channels: Iterable[str] = RASTER_CHANNELS) -> Column:
    """The reason a decoded frame is damaged, or NULL when it is valid."""
    chans = list(channels)
    return (
        F.when(~F.col("channel").isin(chans) | F.col("channel").isNull(), F.lit("unknown channel"))
        .when(F.col("t").isNull() | (F.col("t") < 0) | (F.col("t") > max_t), F.lit("frame number out of range"))
        .when(F.col("h").isNull() | F.col("w").isNull() | (F.col("h") <= 0) | (F.col("w") <= 0),
              F.lit("non-positive size"))
        .when(F.col("pixels").isNull() | ~full_pixels(), F.lit("pixel count differs from h*w"))
        .when(
            (F.col("channel") == "vil")
            & F.exists("pixels", lambda v: v.isNull() | (v < 0) | (v > 255)),
            F.lit("radar value outside 0..255"),
        )
    )


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """One row per frame key; rows equal in ``(file_name, file_index, t)`` are copies."""
    return frames.dropDuplicates(FRAME_KEY)


def usable_frames(frames: DataFrame, channels: Iterable[str] | str | None = None) -> DataFrame:
    """Frames with a full pixel list, of the given channels, each frame once."""
    df = frames
    if channels is not None:
        chans = [channels] if isinstance(channels, str) else list(channels)
        df = df.where(F.col("channel").isin(chans))
    return dedupe_frames(df.where(full_pixels()))


def sequences(frames: DataFrame, channel: str = "vil", n_frames: int | None = FRAME_COUNT,
              keep_pixels: bool = True) -> DataFrame:
    """Usable frames of one channel for events whose frames come from one payload.

    Frames must hold ``h*w`` values; copies are kept once; an event whose frames
    come from more than one ``(file_name, file_index)`` is dropped. With
    ``n_frames`` set, only events whose frames cover ``t = 0 .. n_frames-1`` are
    kept. Everything is computed within one hash partitioning by ``id``: copies
    are adjacent once sorted, and the per-event checks are window aggregates, so
    the wide frame rows cross the network once. With ``keep_pixels=False`` the
    pixel arrays are dropped right after the validity check, before any shuffle.
    """
    df = frames.where((F.col("channel") == channel) & full_pixels())
    if not keep_pixels:
        df = df.drop("pixels")
    ordered = Window.partitionBy("id").orderBy("file_name", "file_index", "t")
    same_as_prev = (
        (F.lag("file_name").over(ordered) == F.col("file_name"))
        & (F.lag("file_index").over(ordered) == F.col("file_index"))
        & (F.lag("t").over(ordered) == F.col("t"))
    )
    df = df.withColumn("_copy", F.coalesce(same_as_prev, F.lit(False))).where(~F.col("_copy"))
    per_event = Window.partitionBy("id")
    single = (
        (F.min("file_name").over(per_event) == F.max("file_name").over(per_event))
        & (F.min("file_index").over(per_event) == F.max("file_index").over(per_event))
    )
    df = df.withColumn("_single", single)
    keep = F.col("_single")
    if n_frames is not None:
        in_range = F.when((F.col("t") >= 0) & (F.col("t") < n_frames), 1)
        df = df.withColumn("_covered", F.count(in_range).over(per_event))
        keep = keep & (F.col("_covered") == n_frames)
    return df.where(keep).drop("_copy", "_single", "_covered")


def one_payload_frames(frames: DataFrame, channel: str = "vil") -> DataFrame:
    """The frames of :func:`sequences` of any length, partitioned by ``(id, t)`` for a join on both.

    Which events have one payload is found without their pixels, so whole frames cross the
    network once, on their way to that join.
    """
    df = frames.where((F.col("channel") == channel) & full_pixels())
    single = df.groupBy("id").agg(F.min("file_name") == F.max("file_name"), F.min("file_index") == F.max("file_index")).toDF("id", "a", "b")
    return df.join(single.where("a AND b").select("id"), "id", "left_semi").repartition("id", "t").dropDuplicates(["id", "t"])


def select_frames(frames: DataFrame, start: int = 13, stop: int = 25, step: int = 3,
                  channel: str | None = "vil", indices: Iterable[int] | None = None) -> DataFrame:
    """Every ``step``-th frame in ``[start, stop)``, or an explicit list of frames.

    Adds ``minutes = 5 * ((t - start) + 1)``, the lead time such a frame shows
    beside a forecast whose first target is frame ``start``.
    """
    df = frames if channel is None else frames.where(F.col("channel") == channel)
    if indices is not None:
        df = df.where(F.col("t").isin(list(indices)))
    else:
        df = df.where((F.col("t") >= start) & (F.col("t") < stop)
                      & (F.pmod(F.col("t") - start, F.lit(step)) == 0))
    df = dedupe_frames(df)
    return df.withColumn("minutes", (F.lit(5) * ((F.col("t") - start) + 1)).cast("int"))


def restack_frames(frames: DataFrame) -> DataFrame:
    """Frames of one payload become one time-ordered sequence; the inverse of unwrapping.

    The group is one payload's frames, bounded by the frame count of a sequence.
    """
    grouped = frames.groupBy("file_name", "file_index").agg(
        F.first("id").alias("id"),
        F.array_sort(F.collect_list(F.struct("t", "pixels"))).alias("_tp"),
    )
    return grouped.select(
        "file_name", "file_index", "id",
        F.size("_tp").cast("int").alias("n_frames"),
        F.transform("_tp", lambda s: s["pixels"]).alias("frames"),
    )


def unwrap_frames(stacked: DataFrame) -> DataFrame:
    """A restacked sequence back to one row per frame (needs the ``t`` order)."""
    return stacked.select(
        "file_name", "file_index", "id",
        F.posexplode("frames").alias("pos", "pixels"),
    )


def complete_frames(frames: DataFrame, key: str = "id", n_frames: int | None = FRAME_COUNT) -> DataFrame:
    """Usable frames once each, of groups whose frames cover ``t = 0 .. n_frames-1``.

    As in :func:`sequences`, copies are dropped and coverage counted within one
    partitioning by ``key``, so the wide rows are shuffled once.
    """
    df = frames.where(full_pixels())
    ordered = Window.partitionBy(key).orderBy("file_name", "file_index", "t")
    same_as_prev = (
        (F.lag("file_name").over(ordered) == F.col("file_name"))
        & (F.lag("file_index").over(ordered) == F.col("file_index"))
        & (F.lag("t").over(ordered) == F.col("t"))
    )
    df = df.withColumn("_copy", F.coalesce(same_as_prev, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    if n_frames is None:
        return df
    in_range = F.when((F.col("t") >= 0) & (F.col("t") < n_frames), F.col("t"))
    df = df.withColumn("_covered", F.size(F.collect_set(in_range).over(Window.partitionBy(key))))
    return df.where(F.col("_covered") == n_frames).drop("_covered")
