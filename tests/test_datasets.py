import numpy as np
import pytest

from squall.functions.kernels import bilinear
from squall.plans import datasets as D
from squall.schemas import ZSCORE

from conftest import assert_same, data_dir, duck


def capped_tail(spark, root):
    return D.split_tail(spark, root, end=1024)


CASES = [
    (D.nowcast_windows, D.NOWCAST_DATASET_SQL),
    (D.dataset_counts, D.DATASET_COUNTS_SQL),
    (D.persistence_forecast, D.PERSISTENCE_FORECAST_SQL),
    (capped_tail, D.SPLIT_TAIL_SQL),
    (D.read_training_shard, D.READ_TRAINING_SHARD_SQL),
    (D.synrad_keys, D.SYNRAD_KEYS_SQL),
    (D.assign_batches, D.ASSIGN_BATCHES_SQL),
    (D.page_batches, D.PAGE_BATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root, digits=4)


def test_nowcast_dataset_written_whole_and_rerun_idempotent(spark, small, tmp_path):
    out = str(tmp_path / "nowcast")
    first = D.nowcast_dataset(spark, small, out=out, n_chunks=4)
    n = first.count()
    assert n == D.nowcast_windows(spark, small).count()
    again = D.nowcast_dataset(spark, small, out=out, n_chunks=4)
    assert again.count() == n


def test_synrad_samples_lightning_counts(spark, small):
    s = D.synrad_samples(spark, small)
    rows = s.select("id", "t", "lght").collect()
    assert rows and all(len(r.lght) == 48 * 48 for r in rows)
    total = sum(sum(r.lght) for r in rows)
    sql = f"""
      WITH k AS ({D.SYNRAD_KEYS_SQL})
      SELECT count(*) FROM (SELECT DISTINCT * FROM flash_points) f JOIN k
        ON k.id = f.id AND k.t = least(floor((f.t_sec + 7200) / 300), 48)
      WHERE f.t_sec IS NOT NULL AND f.t_sec >= -7200 AND f.x >= 0 AND f.x < 48 AND f.y >= 0 AND f.y < 48"""
    assert total == duck(small).execute(sql).fetchall()[0][0]


def test_shuffle_is_a_permutation_that_ignores_partitioning(spark, small):
    a = D.shuffle_samples(spark, small).collect()
    positions = sorted(r.position for r in a)
    assert positions == list(range(len(a)))
    b = D.shuffle_samples(spark, small, epoch=1).collect()
    assert {r.id: r.position for r in a} != {r.id: r.position for r in b}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        c = D.shuffle_samples(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {r.id: r.position for r in a} == {r.id: r.position for r in c}


def test_stacked_channels_are_normalised_and_on_the_radar_grid(spark, small):
    sample = D.synrad_samples(spark, small).orderBy("id", "t").first()
    stacked = D.stack_channels(spark, small)
    assert stacked.count() == D.synrad_keys(spark, small).count() * 256
    got = np.zeros((16, 16, 3))
    for r in stacked.where(f"id = '{sample.id}' AND t = {sample.t}").collect():
        got[r.y, r.x] = r.f
    for k, (name, side) in enumerate((("ir069", 8), ("ir107", 8), ("lght", 48))):
        shift, scale = ZSCORE[name]
        frame = (np.array(sample[name]).reshape(1, side, side) - shift) / scale
        assert np.allclose(got[:, :, k], bilinear(frame, 16, 16)[0], atol=1e-5)


def test_synthesis_samples_need_no_python_workers(spark, small):
    plan = D.synrad_samples(spark, small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
