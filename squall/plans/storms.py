"""Storms followed through the radar frames of their events."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from squall.functions.storm_objects import storms
from squall.operators import frames as fr
from squall.schemas import EVENT_THRESHOLD
from squall.sources.tables import read_table

STORM = pa.schema([("id", pa.string()), ("t", pa.int32()), ("y", pa.int32()), ("x", pa.int32()), ("last_t", pa.int32()), ("n_pixels", pa.int64()),
                   ("max_area", pa.int64()), ("peak", pa.int32()), ("dy", pa.float64()), ("dx", pa.float64())])


def stacked(frames: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Frame numbers, ascending, and frames ``[t, y, x]`` of one event; NaN where a frame is smaller than others."""
    frames = frames.sort_by("t").combine_chunks()
    sizes = list(zip(frames["h"].to_pylist(), frames["w"].to_pylist(), strict=True))
    out = np.full((len(frames), max(h for h, _ in sizes), max(w for _, w in sizes)), np.nan, np.float32)
    for i, (h, w) in enumerate(sizes):
        out[i, :h, :w] = frames["pixels"][i].values.to_numpy(zero_copy_only=False).reshape(h, w)
    return frames["t"].to_numpy(), out


def track_storms(spark: SparkSession, root: str, threshold: float = EVENT_THRESHOLD) -> DataFrame:
    """Every storm of every event: first pixel, last frame, size, strength and movement.

    A storm is all pixels of at least ``threshold`` that touch, side by side or from one frame to the
    next. Storms never leave their event, whose frames of one payload are few and meet in one task.
    """
    def track(frames: pa.Table) -> pa.Table:
        found = storms(*reversed(stacked(frames)), threshold)
        found["id"] = np.repeat(frames["id"][0].as_py(), len(found["t"])).astype(object)
        return pa.table({f.name: pa.array(found[f.name]).cast(f.type) for f in STORM})

    radar = fr.sequences(read_table(spark, root, "raster_frames"), "vil", n_frames=None).select("id", "t", "h", "w", "pixels")
    return radar.groupBy("id").applyInArrow(
        track, "id string, t int, y int, x int, last_t int, n_pixels long, max_area long, peak int, dy double, dx double")
