import numpy as np

from squall.operators.motion import estimate_motion, extrapolate
from squall.plans import motion as MO


def _blob(shift_y=0, shift_x=0, n=16):
    img = np.zeros((n, n))
    img[5 + shift_y:9 + shift_y, 6 + shift_x:11 + shift_x] = 200.0
    img[6 + shift_y, 7 + shift_x] = 120.0
    return img


def test_block_matching_recovers_a_known_shift(spark):
    prev, last = _blob(0, 0), _blob(1, -2)
    df = spark.createDataFrame([("e", 0, 16, 16, prev.ravel().tolist(), last.ravel().tolist())],
                               "id string, start int, h int, w int, prev_px array<double>, last_px array<double>")
    m = estimate_motion(df, ["id", "start"]).collect()[0]
    assert (m.dy, m.dx) == (1, -2)
    fc = {r.lead: np.array(r.pixels).reshape(16, 16) for r in extrapolate(df, estimate_motion(df, ["id", "start"]),
                                                                          ["id", "start"]).collect()}
    np.testing.assert_allclose(fc[1], _blob(2, -4))
    assert len(fc) == 12


def test_advection_covers_every_window(spark, small):
    from squall.plans.datasets import nowcast_windows
    res = MO.advection_forecast(spark, small)
    n_windows = nowcast_windows(spark, small).select("id", "start").distinct().count()
    assert res.count() == 12 * n_windows
    assert all(len(r.pixels) == 256 for r in res.limit(20).collect())


def test_vectorised_motion_matches_expression_version(spark):
    from squall.operators.motion import estimate_motion_batched, extrapolate_batched
    rng = np.random.default_rng(3)
    rows = []
    for i in range(6):
        prev = rng.integers(0, 255, (16, 16)).astype(float)
        last = np.roll(prev, (i % 3 - 1, 1 - i % 2), axis=(0, 1))
        rows.append((f"e{i}", 0, 16, 16, prev.ravel().tolist(), last.ravel().tolist()))
    df = spark.createDataFrame(rows, "id string, start int, h int, w int, prev_px array<double>, last_px array<double>")
    key = ["id", "start"]
    a = {(r.id, r.dy, r.dx) for r in estimate_motion(df, key).collect()}
    b = {(r.id, r.dy, r.dx) for r in estimate_motion_batched(df, key).collect()}
    assert a == b
    fa = {(r.id, r.lead): r.pixels for r in extrapolate(df, estimate_motion(df, key), key).collect()}
    fb = {(r.id, r.lead): r.pixels for r in extrapolate_batched(df, estimate_motion_batched(df, key), key).collect()}
    assert fa.keys() == fb.keys()
    for k in fa:
        np.testing.assert_allclose(fa[k], fb[k])
