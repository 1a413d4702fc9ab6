"""Learned models: error limits on held-out data, saved models that give the same results, and the fits themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.functions import frame_models as fm
from squall.operators import features as ft
from squall.operators import inference as inf
from squall.operators import learning
from squall.plans import features, training
from squall.plans.datasets import nowcast_windows

from conftest import data_dir


@pytest.fixture(scope="module")
def larger():
    return data_dir("sf0.01")


def test_nowcast_beats_persistence_and_is_saved(spark, larger, tmp_path):
    out = str(tmp_path)
    forecasts = training.train_nowcast_model(spark, larger, out)
    windows = nowcast_windows(spark, larger).where("split = 'test'")
    assert forecasts.count() == 12 * windows.select("id", "start").distinct().count() > 0
    assert forecasts.where(F.exists("pixels", lambda v: v.isNull() | F.isnan(v)) | (F.size("pixels") != 256)).count() == 0
    errors = spark.read.parquet(f"{out}/errors").collect()
    assert {r.lead for r in errors} == set(range(1, 13))
    assert sum(r.mse for r in errors) < 0.8 * sum(r.persistence_mse for r in errors)
    seen = {(r.id, r.start, r.step): r.pixels for r in windows.where("role = 'OUT' AND step = 4").collect()}
    got = {(r.id, r.start, 4): r.pixels for r in forecasts.where("lead = 5").collect()}
    mse = np.mean([np.mean((np.array(got[k]) - np.array(seen[k])) ** 2) for k in seen])
    assert mse == pytest.approx(next(r.mse for r in errors if r.lead == 5), rel=1e-5)
    again = inf.predict_sequences(windows, training.load_nowcast_model(spark, out), 16)
    assert again.join(forecasts.withColumnRenamed("pixels", "first"), ["id", "start", "lead"]).where("pixels = first").count() == forecasts.count()


def test_synthesis_beats_a_constant_frame_and_is_saved(spark, larger, tmp_path):
    frames = training.train_synthesis_model(spark, larger, str(tmp_path))
    assert frames.count() > 0 and frames.where(F.exists("pixels", lambda v: v.isNull() | F.isnan(v)) | (F.size("pixels") != 256)).count() == 0
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.n == frames.count() and errors.mse < 0.25 * errors.constant_mse
    model = training.load_synthesis_model(spark, str(tmp_path), 16)()
    assert model(np.zeros((2, 8, 8)), np.zeros((2, 8, 8)), np.zeros((2, 48, 48))).shape == (2, 16, 16)


def test_nothing_to_learn_from_gives_no_rows(spark, small, tmp_path):
    for name in ("event_catalog", "raster_frames", "flash_points", "sensor_channels"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        (table if name == "sensor_channels" else table.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert training.train_nowcast_model(spark, str(tmp_path)).count() == 0
    assert training.train_synthesis_model(spark, str(tmp_path)).count() == 0


def test_learned_distance_weights_agree_with_judges(spark, larger):
    rows = training.fit_distance_weights(spark, larger).collect()
    assert {r.layer: len(r.w) for r in rows} == {1: 8, 2: 16, 3: 32}
    assert min(w for r in rows for w in r.w) >= 0 and rows[0].n_trials > 20
    assert rows[0].score >= rows[0].equal_score


def test_differences_add_up_to_the_perceptual_distance(spark, small):
    trials = spark.read.parquet(f"{small}/afc_trials.parquet").select("trial_id", "judge")
    features_ = spark.read.parquet(f"{small}/afc_features.parquet")
    d = ft.trial_differences(features_, trials)
    ones = d.select("layer", "channel").distinct().withColumn("weight", F.lit(1.0))
    got = {r.trial_id: r.d1 for r in ft.weighted_trials(d, ones).collect()}
    once = features_.dropDuplicates(["trial_id", "layer", "loc"])
    as_maps = [once.select(F.col("trial_id").cast("string").alias("id"), F.lit(0).alias("start"), F.lit(1).alias("lead"), F.lit(s).alias("source"),
                           "layer", "loc", F.col(c).alias("feats")) for s, c in (("truth", "ref"), ("m", "f1"))]
    want = {int(r.id): r.distance for r in ft.perceptual_distance(as_maps[0].unionByName(as_maps[1])).collect()}
    assert got == pytest.approx(want, abs=1e-9) and got


def test_distance_maps_average_to_the_distance(spark, small):
    want = {(r.id, r.start, r.lead, r.model): r.distance for r in features.perceptual_distance(spark, small).collect()}
    maps = features.perceptual_distance_map(spark, small).collect()
    assert {(r.id, r.start, r.lead, r.model): np.mean(r.distance_map) for r in maps} == pytest.approx(want, abs=1e-9)
    assert all(len(r.distance_map) == 256 for r in maps)


def test_distance_map_places_locations_in_rows(spark):
    made = [("e", 0, 1, s, 1, loc, [1.0, 1.0 if s == "m" and loc == 2 else 0.0]) for s in ("truth", "m") for loc in range(4)]
    r = ft.perceptual_distance_map(spark.createDataFrame(made, "id string, start int, lead int, source string, layer int, loc int, feats array<float>"), 2).first()
    assert [round(v, 6) for v in r.distance_map] == [0, 0, round(2 - 2**0.5, 6), 0]


def test_motion_and_least_squares_find_what_was_put_in():
    y, x = np.mgrid[:32, :32]
    frames = np.stack([np.exp(-((y - 10 - 0.4 * t) ** 2 + (x - 20 + 0.3 * t) ** 2) / 12) for t in range(13)])[None]
    dy, dx = fm.motion_per_frame(frames)
    assert dy[0] == pytest.approx(0.4, abs=0.02) and dx[0] == pytest.approx(-0.3, abs=0.02)
    assert fm.counts_on_grid(np.ones((1, 48, 48)), 16).tolist() == np.full((1, 16, 16), 9.0).tolist()
    assert fm.counts_on_grid(np.ones((1, 48, 48)), 96).sum() == pytest.approx(48 * 48)
    rng = np.random.default_rng(2)
    terms, weights = rng.normal(size=(500, 4)), np.array([0.5, 0.0, 2.0, 1.0])
    sums = fm.equations(terms, terms @ weights)
    assert learning.solve(sums) == pytest.approx(weights, abs=1e-4)
    assert learning.solve_non_negative(sums) == pytest.approx(weights, abs=1e-6)
    sums = fm.equations(terms, terms @ -weights + rng.normal(size=500))
    found = learning.solve_non_negative(sums)
    slope = sums[:, :-1] @ found - sums[:, -1]  # no change that keeps the weights at or above zero improves the fit
    assert (found >= 0).all() and (slope > -1e-4).all() and np.abs(slope[found > 0]).max(initial=0) < 1e-4
    assert learning.solve(np.zeros((2, 3)), np.array([0.0, 1.0])).tolist() == [0, 1]
