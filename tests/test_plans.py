import pytest

from squall.plans import features as FE
from squall.plans import lightning as L
from squall.plans import models as M
from squall.plans import verification as V


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [V.persistence_verification, L.grid_flashes, M.contingency_stats,
                                 M.joint_histogram, FE.perceptual_distance],
                         ids=lambda j: j.__name__)
def test_no_single_partition_stage(spark, small, job):
    plan = _plan(job(spark, small))
    assert "SinglePartition" not in plan


def test_pixel_pairs_aggregate_partially_before_shuffle(spark, small):
    plan = _plan(M.contingency_stats(spark, small))
    assert "partial_count" in plan
    generate_at = plan.index("Generate posexplode")
    partial_at = plan.index("partial_count")
    assert partial_at < generate_at


@pytest.mark.parametrize("job", [V.persistence_verification, M.dssim_by_frame], ids=lambda j: j.__name__)
def test_frames_stay_whole(spark, small, job):
    assert "Generate posexplode" not in _plan(job(spark, small))


def test_flash_table_is_shuffled_once(spark, small):
    plan = _plan(L.grid_flashes(spark, small))
    assert plan.count("Exchange") == 1
