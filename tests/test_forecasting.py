import sys

import numpy as np
from pyspark import cloudpickle

from squall.plans import datasets as D
from squall.plans import forecasting as FC

from conftest import duck

# Python workers cannot import this test module, so its models travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _linear_nowcast():
    class Linear:
        def __call__(self, x):
            leads = np.arange(1, 13, dtype=np.float32)[None, :, None, None]
            return [x[:, -1:, :, :] * 0.9 + 0.01 * leads]
    return Linear()


def _windows_numpy(root):
    rows = duck(root).execute(
        f"SELECT id, start, step, pixels FROM ({D.NOWCAST_DATASET_SQL}) WHERE role = 'IN' AND step = 12").fetchall()
    return {(i, s): np.array(p, dtype=np.float64) for i, s, _, p in rows}


def test_nowcast_inference_follows_linear_model(spark, small):
    got = FC.nowcast_inference(spark, small, _linear_nowcast).collect()
    last = _windows_numpy(small)
    assert len(got) == 12 * len(last)
    for r in got[:300]:
        z = (last[(r.id, r.start)] - 33.44) / 47.54
        want = (z * 0.9 + 0.01 * r.lead) * 47.54 + 33.44
        np.testing.assert_allclose(np.array(r.pixels), want, rtol=1e-4, atol=1e-3)


def test_nowcast_inference_ignores_batch_size(spark, small):
    a = FC.nowcast_inference(spark, small, _linear_nowcast, batch_size=1)
    b = FC.nowcast_inference(spark, small, _linear_nowcast, batch_size=64)
    key = lambda r: (r.id, r.start, r.lead)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def _linear_synth():
    class Blend:
        def __call__(self, a, b, c):
            up = np.kron(a, np.ones((1, 2, 2))) * 0.001 + np.kron(b, np.ones((1, 2, 2))) * 0.002
            return up + c.reshape(len(c), 16, 3, 16, 3).sum(axis=(2, 4))
    return Blend()


def test_synrad_inference_follows_linear_model(spark, small):
    got = {(r.id, r.t): r.pixels for r in FC.synrad_inference(spark, small, _linear_synth).collect()}
    samples = D.synrad_samples(spark, small).collect()
    assert len(got) == len(samples)
    for s in samples[:100]:
        a = np.array(s.ir069).reshape(1, 8, 8)
        b = np.array(s.ir107).reshape(1, 8, 8)
        c = np.array(s.lght).reshape(1, 48, 48)
        want = _linear_synth()(a, b, c).ravel()
        np.testing.assert_allclose(got[(s.id, s.t)], want, rtol=1e-5, atol=1e-3)


def test_compare_models_persistence_matches_sql(spark, small):
    res = {r.lead: r for r in FC.compare_models(spark, small, {}).where("model = 'persistence'").collect()}
    sql = f"""
      WITH w AS (SELECT * FROM ({D.NOWCAST_DATASET_SQL}) WHERE split = 'test'),
      p AS (SELECT a.id, b.step + 1 AS lead, unnest(a.pixels) AS pred, unnest(b.pixels) AS truth
            FROM w a JOIN w b ON a.id = b.id AND a.start = b.start
            WHERE a.role = 'IN' AND a.step = 12 AND b.role = 'OUT')
      SELECT lead, count(*) FILTER (WHERE truth >= 74 AND pred >= 74),
             count(*) FILTER (WHERE truth >= 74 AND pred < 74),
             count(*) FILTER (WHERE truth < 74 AND pred >= 74),
             count(*) FILTER (WHERE truth < 74 AND pred < 74) FROM p GROUP BY lead"""
    want = duck(small).execute(sql).fetchall()
    assert len(res) == len(want) == 12
    for lead, h, m, f, c in want:
        r = res[lead]
        assert (r.hits, r.misses, r.false_alarms, r.correct_rejections) == (h, m, f, c)


def test_stage_replaces_only_its_run(spark, small, tmp_path):
    out = str(tmp_path / "staged")
    FC.stage_synthetic_radar(spark, small, _linear_synth, "a", out)
    FC.stage_synthetic_radar(spark, small, _linear_synth, "b", out)
    again = FC.stage_synthetic_radar(spark, small, _linear_synth, "a", out)
    n = D.synrad_keys(spark, small).count()
    counts = {r.run_id: r["count"] for r in again.groupBy("run_id").count().collect()}
    assert counts == {"a": n, "b": n}


def test_synthesize_and_nowcast_classes_cover_every_pixel(spark, small, tmp_path):
    res = FC.synthesize_and_nowcast(spark, small, _linear_synth, _linear_nowcast,
                                    staging=str(tmp_path / "s"))
    per = res.groupBy("id", "start", "lead").sum("n").collect()
    assert per and all(r["sum(n)"] == 256 for r in per)
    assert {r["class"] for r in res.select("class").distinct().collect()} <= {0, 1, 2, 3, 4}
