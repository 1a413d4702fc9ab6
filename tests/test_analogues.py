"""Similar radar windows against a comparison of every two windows."""

import numpy as np
import pytest

from squall.plans.analogues import similar_storms, sketch
from squall.plans.datasets import nowcast_windows

from conftest import data_dir


def test_sketches_are_no_farther_than_frames():
    rng = np.random.default_rng(2)
    for h, w in ((16, 16), (8, 24), (20, 13), (3, 5), (1, 1)):
        for noise in (0, 1, 80):
            a = rng.integers(0, 256, (13, h, w)).astype(float)
            b = np.clip(a + rng.normal(0, noise, a.shape), 0, 255)
            assert np.square(sketch(a).astype(float) - sketch(b)).sum() <= np.square(a - b).mean() + 0.01


@pytest.mark.parametrize("folder,cell_size", [("sf0.01", 4096), ("sf0.1", 40), ("odd", 5)])
def test_nearest_past_windows_are_found(spark, folder, cell_size):
    root = data_dir(folder)
    windows = {}
    for r in nowcast_windows(spark, root).where("role = 'IN'").select("split", "id", "start", "step", "pixels").toArrow().to_pylist():
        windows.setdefault((r["split"], r["id"], r["start"]), {})[r["step"]] = r["pixels"]
    flat = {key: np.concatenate([steps[i] for i in range(13)]) for key, steps in windows.items()}
    past = {key[1:]: v for key, v in flat.items() if key[0] == "train"}
    table = np.array(list(past.values()))
    found = {}
    for r in similar_storms(spark, root, cell_size=cell_size).collect():
        found.setdefault((r.id, r.start), []).append(r)
    assert set(found) == {key[1:] for key in flat if key[0] == "test"}
    near = []
    for key, rows in found.items():
        own = flat["test", *key]
        limit = np.sort(np.square(table - own).mean(1))[:5][-1]
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(5, len(past)) + 1)) and len({(r.match_id, r.match_start) for r in rows}) == len(rows)
        assert [(r.distance, r.match_id, r.match_start) for r in rows] == sorted((r.distance, r.match_id, r.match_start) for r in rows)
        for r in rows:
            assert r.distance == pytest.approx(np.square(past[r.match_id, r.match_start] - own).mean())
            near.append(r.distance <= limit * (1 + 1e-9))
    assert np.mean(near) >= 0.9


def test_no_past_windows_give_no_rows(spark, tmp_path):
    for name in ("event_catalog", "raster_frames"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert similar_storms(spark, str(tmp_path)).isEmpty()
