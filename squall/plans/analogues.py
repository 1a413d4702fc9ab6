"""Past radar windows that looked most like a recent one.

Windows are compared by sketches, whose distance is never above that of the windows themselves.
Past sketches are sorted into cells around centres; a recent window visits the cells nearest to
it, as many as a sample of recent windows needs to find what a search of all cells finds. The best by
sketch are then compared pixel by pixel.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions.kernels import squared_error_udf
from squall.plans.datasets import NOWCAST_STARTS, nowcast_frames
from squall.plans.storms import stacked
from squall.schemas import N_IN
from squall.session import work_path

#: Blocks per side that a sketch averages each frame over.
SIDE = 8
#: Windows of a cell, or visiting it, that one task compares at a time.
BLOCK = 4096
#: Distances that a task holds at once.
PAIRS = 1 << 20
#: Most cells, most past windows that place their centres, and recent windows that set the number of visits.
MOST_CELLS, CENTRE_SAMPLE, VISIT_SAMPLE = 4096, 20_000, 64
#: Share of the sample's nearest windows that the visits must reach.
WANTED = 0.98

WINDOW = "split string, id string, start int, h int, w int, pixels array<short>, sketch array<float>"
FOUND = "id string, start int, match_id string, match_start int, visit int, bound double"


def block_weights(n: int) -> np.ndarray:
    """``[SIDE, n]``: the part of each of ``n`` pixels in the mean of each block."""
    edges, at = np.linspace(0, n, SIDE + 1), np.arange(n)
    inside = np.minimum(edges[1:, None], at + 1) - np.maximum(edges[:-1, None], at)
    return np.clip(inside, 0, None) * SIDE / n


def sketch(frames: np.ndarray) -> np.ndarray:
    """Block means of ``[t, h, w]`` frames, and how much the pixels vary around them.

    The squared distance of two sketches is at most the mean squared difference of the frames.
    """
    means = block_weights(frames.shape[1]) @ frames @ block_weights(frames.shape[2]).T / math.sqrt(len(frames) * SIDE * SIDE)
    rest = max(0.0, float(np.mean(np.square(frames, dtype=np.float64)) - np.square(means).sum()))
    return np.r_[means.ravel(), math.sqrt(rest)].astype(np.float32)


def sketched_windows(frames: DataFrame) -> DataFrame:
    """Input frames of each window of whole radar sequences, one after another, with their sketch."""
    def cut(event: pa.Table) -> pa.Table:
        times, pixels = stacked(event)
        rows = []
        for start in NOWCAST_STARTS:
            window = pixels[np.searchsorted(times, start):][:N_IN]
            if not np.isnan(window).any():
                rows.append({"split": event["split"][0].as_py(), "id": event["id"][0].as_py(), "start": start, "h": window.shape[1], "w": window.shape[2],
                             "pixels": window.ravel().astype(np.int16), "sketch": sketch(window)})
        return pa.Table.from_pylist(rows, pa.schema([("split", pa.string()), ("id", pa.string()), *[(c, pa.int32()) for c in ("start", "h", "w")],
                                                     ("pixels", pa.list_(pa.int16())), ("sketch", pa.list_(pa.float32()))]))

    return frames.select("split", "id", "t", "h", "w", "pixels").groupBy("id").applyInArrow(cut, WINDOW)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.maximum(0, np.square(one).sum(1)[:, None] + np.square(other).sum(1) - 2 * one @ other.T)


def centres_of(past: DataFrame, n_cells: int, rounds: int = 5) -> np.ndarray:
    """Centres of the cells, moved to the mean of the sampled windows nearest to them."""
    drawn = past.orderBy(F.xxhash64("id", "start")).limit(min(CENTRE_SAMPLE, 16 * n_cells)).select("sketch").toArrow()
    points = matrix(drawn["sketch"])
    centres = points[:n_cells].copy()
    for _ in range(rounds if n_cells > 1 else 0):
        nearest = distances(points, centres).argmin(1)
        for cell in np.unique(nearest):
            centres[cell] = points[nearest == cell].mean(0)
    return centres


def in_cells(windows: DataFrame, centres: np.ndarray, visits: int) -> DataFrame:
    """Each window once for each of the ``visits`` cells nearest to it, numbered from 0 in ``visit``."""
    def place(batches):
        for batch in batches:
            for first in range(0, len(batch), step := max(1, PAIRS // len(centres))):
                part = batch.slice(first, step)
                order = distances(matrix(part["sketch"]), centres).argsort(1, kind="stable")[:, :visits]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))], [*part.schema.names, "cells"])

    kept = windows.select("id", "start", "h", "w", "sketch")
    placed = kept.mapInArrow(place, "id string, start int, h int, w int, sketch array<float>, cells array<int>")
    return placed.select("id", "start", "h", "w", "sketch", F.posexplode("cells").alias("visit", "cell"))


def nearest_by_sketch(recent: DataFrame, past: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` past windows of equal size with the nearest sketches, among the cells each recent window visits.

    Full cells are cut into blocks on both sides, so a task never holds more than two blocks.
    """
    def blocks(side: DataFrame) -> DataFrame:
        return side.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))

    sizes = blocks(past).withColumnRenamed("n", "n_past").join(blocks(recent).withColumnRenamed("n", "n_recent"), "cell")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(f"{other}_block")
        return side.join(sizes, "cell").select(*side.columns, F.pmod(F.xxhash64("id", "start"), F.col(f"n_{own}")).cast("int").alias(f"{own}_block"), every)

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        step = max(1, PAIRS // max(1, len(others)))
        return pa.concat_tables([compare_part(queries.slice(first, step), others) for first in range(0, max(1, len(queries)), step)])

    def compare_part(queries: pa.Table, others: pa.Table) -> pa.Table:
        out = {name: [] for name in ("id", "start", "match_id", "match_start", "visit", "bound")}
        if len(queries) and len(others):
            bound = distances(matrix(queries["sketch"]), matrix(others["sketch"]))
            for side in ("h", "w"):
                bound[queries[side].to_numpy()[:, None] != others[side].to_numpy()] = np.inf
            best = np.argsort(bound, 1, kind="stable")[:, :keep]
            row, column = np.nonzero(np.isfinite(np.take_along_axis(bound, best, 1)))
            match = best[row, column]
            out = {"id": queries["id"].take(row), "start": queries["start"].take(row), "match_id": others["id"].take(match), "match_start": others["start"].take(match),
                   "visit": queries["visit"].take(row), "bound": bound[row, match]}
        return pa.table(out).cast(pa.schema([("id", pa.string()), ("start", pa.int32()), ("match_id", pa.string()), ("match_start", pa.int32()),
                                             ("visit", pa.int32()), ("bound", pa.float64())]))

    key = ["cell", "past_block", "recent_block"]
    pairs = dealt(recent, "recent", "past").groupBy(key).cogroup(dealt(past, "past", "recent").groupBy(key)).applyInArrow(compare, FOUND)
    return ranked(pairs, "bound", keep).drop("rank")


def ranked(pairs: DataFrame, distance: str, keep: int) -> DataFrame:
    order = Window.partitionBy("id", "start").orderBy(distance, "match_id", "match_start")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def similar_storms(spark: SparkSession, root: str, k: int = 5, out: str | None = None, cell_size: int = BLOCK) -> DataFrame:
    """The ``k`` past radar windows most like each recent one, with the mean squared difference of their pixels.

    Recent windows are those of the test set, past ones those of the training set. All the
    distances are exact; a nearer window may be missed where its cell was not visited.
    """
    out = out or work_path(spark, "similar_storms")
    sketched_windows(nowcast_frames(spark, root)).write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.schema(WINDOW).parquet(f"{out}/windows")
    recent, past = windows.where("split = 'test'"), windows.where("split = 'train'")
    n_cells = min(MOST_CELLS, max(1, math.ceil(past.count() / cell_size)))
    centres = centres_of(past, n_cells)
    if len(centres):
        in_cells(past, centres, 1).write.mode("overwrite").parquet(f"{out}/cells")
        cells = spark.read.parquet(f"{out}/cells")
        visits = 1
        if n_cells > 1:
            sample = recent.orderBy(F.xxhash64("id", "start")).limit(VISIT_SAMPLE)
            needed = nearest_by_sketch(in_cells(sample, centres, n_cells), cells, k).agg(F.percentile("visit", F.lit(WANTED))).first()[0]
            visits = math.ceil(needed or 0) + 1
        nearest_by_sketch(in_cells(recent, centres, visits), cells, 2 * k).write.mode("overwrite").parquet(f"{out}/found")
        if visits < n_cells:  # windows that met too few of their own size look everywhere
            enough = spark.read.parquet(f"{out}/found").groupBy("id", "start").count().where(F.col("count") >= k)
            rest = recent.join(enough, ["id", "start"], "left_anti")
            nearest_by_sketch(in_cells(rest, centres, n_cells), cells, 2 * k).write.mode("append").parquet(f"{out}/found")
        found = spark.read.schema(FOUND).parquet(f"{out}/found").select("id", "start", "match_id", "match_start").distinct()
    else:
        found = spark.createDataFrame([], FOUND).select("id", "start", "match_id", "match_start")
    matches = past.select(F.col("id").alias("match_id"), F.col("start").alias("match_start"), F.col("pixels").alias("past_pixels"))
    both = found.join(recent.select("id", "start", "pixels"), ["id", "start"]).join(matches, ["match_id", "match_start"])
    exact = both.select("id", "start", "match_id", "match_start", squared_error_udf()("pixels", "past_pixels").alias("distance"))
    return ranked(exact, "distance", k).select("id", "start", F.col("rank").cast("int"), "match_id", "match_start", "distance")
