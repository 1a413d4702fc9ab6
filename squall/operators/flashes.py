"""Lightning gridding: flash records to per-frame counts on the 48x48 lightning grid.

A flash at ``t_sec`` seconds from the event time falls in frame
``floor((t_sec + 7200) / 300)``; cell ``(floor(y), floor(x))``. Counting is a
grouped aggregate on ``(id, t, y, x)``; one event can hold a large share of all
flashes, but repeats are removed and cells counted by keys that spread it over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import dense_counts
from squall.schemas import CENTER_FRAME, FRAME_COUNT, FRAME_STEP_S, LIGHTNING_GRID

CELL_KEY = ["id", "t", "y", "x"]
FLASH_COLUMNS = ["id", "t_sec", "lat", "lon", "x", "y", "received_utc"]


def clip_points(df: DataFrame, w: int = LIGHTNING_GRID, h: int = LIGHTNING_GRID) -> DataFrame:
    """Flashes inside the grid, tested before truncation: ``0 <= x < w`` and ``0 <= y < h``."""
    return df.where((F.col("x") >= 0) & (F.col("x") < w) & (F.col("y") >= 0) & (F.col("y") < h))


def flash_frame(t_sec: str | Column = "t_sec", n_frames: int = FRAME_COUNT, step_s: int = FRAME_STEP_S,
                center: int = CENTER_FRAME, early: str = "clamp") -> Column:
    """Frame of a flash. Late flashes go to the last frame; early ones go to frame 0
    with ``early="clamp"`` and are dropped (NULL) with ``early="drop"``."""
    ts = F.col(t_sec) if isinstance(t_sec, str) else t_sec
    raw = F.floor((ts + center * step_s) / step_s)
    capped = F.least(raw, F.lit(n_frames - 1))
    if early == "clamp":
        frame = F.greatest(capped, F.lit(0))
    elif early == "drop":
        frame = F.when(raw >= 0, capped)
    else:
        raise ValueError("early must be 'clamp' or 'drop'")
    return F.when(ts.isNotNull(), frame).cast("int")


def located_flashes(points: DataFrame, w: int = LIGHTNING_GRID, h: int = LIGHTNING_GRID,
                    n_frames: int = FRAME_COUNT, early: str = "clamp") -> DataFrame:
    """Distinct in-grid flashes with a time, with their frame and cell.

    The rows are hash-partitioned by cell once; the exact-repeat removal and any
    later count per cell both run inside that partitioning, so the flash table is
    shuffled a single time.
    """
    pts = clip_points(points.where(F.col("t_sec").isNotNull()), w, h)
    pts = pts.select(
        *FLASH_COLUMNS,
        flash_frame("t_sec", n_frames, early=early).alias("t"),
        F.floor("y").cast("int").alias("cy"),
        F.floor("x").cast("int").alias("cx"),
    ).where(F.col("t").isNotNull())
    return pts.repartition("id", "t", "cy", "cx").dropDuplicates()


def grid_points(points: DataFrame, w: int = LIGHTNING_GRID, h: int = LIGHTNING_GRID,
                n_frames: int = FRAME_COUNT, early: str = "clamp") -> DataFrame:
    """Flash count per ``(id, t, y, x)`` cell with at least one flash."""
    located = located_flashes(points, w, h, n_frames, early)
    return located.groupBy("id", "t", "cy", "cx").agg(F.count(F.lit(1)).alias("n")) \
        .select("id", "t", F.col("cy").alias("y"), F.col("cx").alias("x"), "n")


def grid_points_frame(points: DataFrame, t: int, w: int = LIGHTNING_GRID, h: int = LIGHTNING_GRID,
                      n_frames: int = FRAME_COUNT) -> DataFrame:
    """Counts per ``(id, y, x)`` for one frame: ``[T(t), T(t+1))``, the last frame open-ended,
    flashes before the first frame dropped."""
    grid = grid_points(points, w, h, n_frames, early="drop")
    return grid.where(F.col("t") == t).select("id", "y", "x", "n")


def densify(counts: DataFrame, events: DataFrame, n_frames: int = FRAME_COUNT,
            w: int = LIGHTNING_GRID, h: int = LIGHTNING_GRID) -> DataFrame:
    """Full grids ``(id, t, counts)`` with zeros, row-major ``y*w + x``, for every event and frame.

    Counts are gathered per ``(id, t)`` (at most ``w*h`` entries) and the gaps between
    them filled with zeros; an event without flashes gets all-zero grids.
    """
    cells = counts.groupBy("id", "t", "y", "x").agg(F.sum("n").cast("int").alias("n"))
    sparse = cells.groupBy("id", "t").agg(
        F.sort_array(F.collect_list(F.struct((F.col("y") * w + F.col("x")).alias("c"), "n"))).alias("_s"))
    frames = events.select("id").distinct() \
        .select("id", F.explode(F.sequence(F.lit(0), F.lit(n_frames - 1))).alias("t"))
    # Spread the (small) sparse rows before the dense grids are built, so that many
    # tasks build them even when the sparse input is tiny.
    n_parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = frames.join(sparse, ["id", "t"], "left").repartition(n_parts, "id", "t")
    return joined.select("id", F.col("t").cast("int").alias("t"), dense_counts("_s", w * h).alias("counts"))


def flash_summary(grid: DataFrame) -> DataFrame:
    """Per event: total flashes, the busiest frame (smallest on ties), its count, active frames."""
    per_frame = grid.groupBy("id", "t").agg(F.sum("n").alias("nt"))
    return per_frame.groupBy("id").agg(
        F.sum("nt").cast("long").alias("n_flashes"),
        F.min_by("t", F.struct(-F.col("nt"), F.col("t"))).cast("int").alias("peak_t"),
        F.max("nt").cast("long").alias("peak_n"),
        F.count(F.lit(1)).cast("int").alias("active_frames"),
    )


def active_cells(points: DataFrame, w: int = LIGHTNING_GRID, h: int = LIGHTNING_GRID, n_frames: int = FRAME_COUNT) -> DataFrame:
    """Number of distinct active ``(t, y, x)`` cells per event.

    Cells are made distinct before they are counted, so a very large event is spread
    over many tasks and its count costs no more than its cells.
    """
    pts = clip_points(points.where(F.col("t_sec").isNotNull()), w, h).select(
        "id", (flash_frame("t_sec", n_frames) * (w * h) + F.floor("y").cast("int") * w
               + F.floor("x").cast("int")).alias("cell"))
    return pts.distinct().groupBy("id").agg(F.count("cell").alias("approx_cells"))
