import numpy as np
import pyarrow as pa
import pytest

from squall.functions.kernels import FRAMES, resized_batches
from squall.operators.flashes import densify
from squall.plans import lightning as L

from conftest import data_dir, duck


def _bilinear(img, n):
    m = img.shape[0]
    out = np.zeros((n, n))
    for i in range(n):
        for j in range(n):
            u = min(max((i + 0.5) * m / n - 0.5, 0), m - 1)
            v = min(max((j + 0.5) * m / n - 0.5, 0), m - 1)
            i0, j0 = int(np.floor(u)), int(np.floor(v))
            i1, j1 = min(i0 + 1, m - 1), min(j0 + 1, m - 1)
            fu, fv = u - i0, v - j0
            out[i, j] = ((1 - fu) * ((1 - fv) * img[i0, j0] + fv * img[i0, j1])
                         + fu * ((1 - fv) * img[i1, j0] + fv * img[i1, j1]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_active_cells_close_to_exact(spark, folder):
    root = data_dir(folder)
    got = {r.id: r.approx_cells for r in L.active_cells_approx(spark, root).collect()}
    exact = dict(duck(root).execute(L.ACTIVE_CELLS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v <= 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_dense_grids_need_no_python_workers(spark, small):
    plan = L.dense_flash_grids(spark, small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_dense_grids_fill_gaps_and_add_repeated_cells(spark):
    counts = spark.createDataFrame([("a", 0, 0, 1, 2), ("a", 0, 1, 1, 3), ("a", 0, 1, 1, 4), ("a", 1, 0, 0, 5)], "id string, t int, y int, x int, n long")
    grids = densify(counts, spark.createDataFrame([("a",), ("b",)], "id string"), n_frames=2, w=2, h=2)
    assert sorted(map(tuple, grids.collect())) == [("a", 0, [0, 2, 0, 7]), ("a", 1, [5, 0, 0, 0]), ("b", 0, [0] * 4), ("b", 1, [0] * 4)]


def test_resampling_yields_a_bounded_number_of_frames():
    whole = pa.RecordBatch.from_pydict({"t": list(range(600)), "a": pa.array([[float(i)] * 4 for i in range(600)], pa.list_(pa.float32()))})
    parts = list(resized_batches([whole], {"a": 2}, 3))
    assert max(map(len, parts)) == FRAMES
    assert [row for part in parts for row in part.to_pylist()] == [{"t": i, "a": [float(i)] * 9} for i in range(600)]
