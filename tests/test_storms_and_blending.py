"""Storm tracking against a plain flood fill, and what the blended forecast may and may not do."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.functions.storm_objects import storms
from squall.plans.blending import GATHERED, blend_forecasts, blend_weights
from squall.plans.storms import track_storms

from conftest import data_dir


def filled(frames, times, threshold):
    """Storms found pixel by pixel, as the tuples that ``storms`` returns."""
    at = {(t, y, x): v for t, frame in zip(times.tolist(), frames) for (y, x), v in np.ndenumerate(frame) if v >= threshold}
    out, seen = [], set()
    for start in sorted(at):
        if start in seen:
            continue
        body, todo = [], [start]
        seen.add(start)
        while todo:
            t, y, x = todo.pop()
            body.append((t, y, x))
            near = {(t + 1, y, x), (t - 1, y, x), (t, y + 1, x), (t, y - 1, x), (t, y, x + 1), (t, y, x - 1)}
            todo += [p for p in near if p in at and p not in seen]
            seen |= near & at.keys()
        frame = defaultdict(list)
        for t, y, x in body:
            frame[t].append((y, x))
        last = max(frame)
        dy, dx = np.mean(frame[last], axis=0) - np.mean(frame[start[0]], axis=0)
        out.append((*start, last, len(body), max(map(len, frame.values())), max(at[p] for p in body), round(dy, 6), round(dx, 6)))
    return out


@pytest.mark.parametrize("share", [0.0, 0.2, 0.35, 0.6, 1.0])
def test_storms_equal_a_flood_fill(share):
    rng = np.random.default_rng(int(share * 100))
    for shape in ((9, 7, 8), (1, 1, 1), (6, 1, 12)):
        frames = np.where(rng.random(shape) < share, rng.integers(74, 256, shape), 10).astype(np.float32)
        times = np.sort(rng.choice(shape[0] + 3, shape[0], replace=False))
        found = storms(frames, times, 74)
        assert [tuple(round(float(v), 6) for v in row) for row in zip(*found.values())] == filled(frames, times, 74)


def test_a_winding_storm_is_one():
    frames = np.zeros((1, 41, 41))
    frames[0, ::2] = 100
    frames[0, 1::4, -1] = frames[0, 3::4, 0] = 100
    assert storms(frames, np.array([0]), 74)["n_pixels"].tolist() == [21 * 41 + 20]


def test_tracked_pixels_add_up(spark, tmp_path):
    """Made-up frames: one repeated, one short of pixels, one of another size, and an event from two payloads."""
    rng = np.random.default_rng(4)
    rows = [("f", 0, "a", "vil", t, 5, 6, rng.choice([0, 80, 200], 30).tolist()) for t in (0, 1, 2, 5)]
    rows += [rows[1], ("f", 0, "a", "vil", 3, 5, 6, [200] * 7), ("f", 0, "a", "vil", 6, 2, 3, [90] * 6), ("f", 0, "a", "ir069", 4, 1, 1, [9000])]
    rows += [(f, 0, "b", "vil", 0, 1, 1, [200]) for f in "gh"] + [("k", 0, "c", "vil", 0, 1, 1, [0])]
    frame = "file_name string, file_index long, id string, channel string, t int, h int, w int, pixels array<short>"
    spark.createDataFrame(rows, frame).write.parquet(f"{tmp_path}/raster_frames.parquet")
    frames, times = np.full((5, 5, 6), np.nan), np.array([0, 1, 2, 5, 6])
    for i, r in enumerate([*rows[:4], rows[6]]):
        frames[i, :r[5], :r[6]] = np.reshape(r[7], r[5:7])
    found = track_storms(spark, str(tmp_path)).orderBy("t", "y", "x").collect()
    assert [(*map(float, r[1:8]), round(r.dy, 6), round(r.dx, 6)) for r in found] == filled(frames, times, 74)
    assert {r.id for r in found} == {"a"}


def test_blend_beats_every_model(spark, tmp_path):
    root = data_dir("sf0.1")
    found = blend_forecasts(spark, root, str(tmp_path))
    stored = spark.read.parquet(f"{root}/model_forecasts.parquet").select("id", "start", "lead", F.size("pixels").alias("n")).distinct()
    sizes = found.select("id", "start", "lead", F.size("pixels").alias("n"))
    assert sizes.exceptAll(stored).isEmpty() and stored.exceptAll(sizes).isEmpty()
    assert found.where("exists(pixels, p -> p IS NULL OR isnan(p))").isEmpty()
    errors = {r.model: r.mse for r in spark.read.parquet(f"{tmp_path}/errors").groupBy("model").agg((F.sum(F.col("mse") * F.col("n")) / F.sum("n")).alias("mse")).collect()}
    assert errors.pop("blend") <= 0.9 * min(errors.values())


def test_an_event_teaches_nothing_about_itself(spark):
    rng = np.random.default_rng(5)

    def weights(changed):
        rows = [(str(i), 0, 1 + i % 12, 3, 4, *(rng_.uniform(0, 200, n).tolist() for n in (24, 12)), (rng_.uniform(0, 200, 12) + changed * (i % 2 == 0)).tolist(), i % 2)
                for rng_ in [np.random.default_rng(1)] for i in range(48)]
        return blend_weights(spark.createDataFrame(rows, f"{GATHERED}, fold int"), 2, 2)

    one, other = weights(0), weights(rng.uniform(50, 90))
    assert np.allclose(one[0], other[0]) and not np.allclose(one[1], other[1])


def test_no_forecasts_give_no_blend(spark, tmp_path):
    for name in ("model_forecasts", "raster_frames"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert blend_forecasts(spark, str(tmp_path)).isEmpty()
