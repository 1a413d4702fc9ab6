"""Model application jobs over a data folder: nowcasts, synthesis, model comparison,
synthesis followed by nowcasting, staging of synthetic radar and motion extrapolation.

Models are parameters (factories, see ``squall.operators.inference``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import inference as inf
from squall.operators import sequence as sq
from squall.operators import verify as vf
from squall.operators.sequence import cut_windows, window_starts
from squall.plans.datasets import nowcast_windows, synrad_samples
from squall.schemas import EVENT_THRESHOLD, FRAME_COUNT, N_IN, N_OUT
from squall.session import work_path
from squall.sources.samples import stage_result
from squall.sources.tables import read_table


def grid_sides(spark: SparkSession, root: str) -> dict[str, int]:
    """Stored frame side per channel, from the fixed per-channel table."""
    rows = read_table(spark, root, "sensor_channels").select("channel", "grid_size").collect()
    return {r.channel: int(r.grid_size) for r in rows}


def nowcast_inference(spark: SparkSession, root: str, model_factory: inf.ModelFactory,
                      batch_size: int = 32, out: str | None = None) -> DataFrame:
    """Apply a nowcast model to every radar window; forecasts are written as a table."""
    side = grid_sides(spark, root)["vil"]
    fc = inf.predict_sequences(nowcast_windows(spark, root), model_factory, side, batch_size=batch_size)
    target = out or work_path(spark, "nowcasts")
    fc.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("id", "start", "lead", "pixels")


def synrad_inference(spark: SparkSession, root: str, model_factory: inf.ModelFactory,
                     batch_size: int = 32) -> DataFrame:
    """Apply a synthesis model (raw infrared and lightning in, radar out) to every sample."""
    sides = grid_sides(spark, root)
    return inf.predict_frames(synrad_samples(spark, root), model_factory, sides["ir069"], sides["lght"],
                              sides["vil"], batch_size)


def compare_models(spark: SparkSession, root: str, models: Mapping[str, inf.ModelFactory],
                   threshold: float = EVENT_THRESHOLD, batch_size: int = 32) -> DataFrame:
    """Several nowcast models beside persistence on the test windows, scored per lead."""
    side = grid_sides(spark, root)["vil"]
    windows = nowcast_windows(spark, root).where(F.col("split") == "test")
    forecasts = sq.persistence_forecast(windows).select("id", "start", F.col("lead").cast("int"), "pixels", F.lit("persistence").alias("model"))
    for name, factory in models.items():
        forecasts = forecasts.unionByName(
            inf.predict_sequences(windows, factory, side, batch_size=batch_size).withColumn("model", F.lit(name)))
    truth = windows.where(F.col("role") == "OUT").select(
        "id", "start", (F.col("step") + 1).alias("lead"), F.col("pixels").alias("truth_px"))
    pairs = forecasts.join(truth, ["id", "start", "lead"])
    exploded = sq.explode_pixel_pairs(pairs, ["model", "lead"], pred="pixels", truth="truth_px")
    counts = vf.contingency_counts(exploded, ["model", "lead"], threshold)
    return vf.contingency_scores(counts).select(
        "model", "lead", "hits", "misses", "false_alarms", "correct_rejections", "pod", "far", "csi", "bias")


def stage_synthetic_radar(spark: SparkSession, root: str, model_factory: inf.ModelFactory,
                          run_id: str = "run-0", out: str | None = None) -> DataFrame:
    """Synthesise radar for every sample and stage it under ``run_id`` for later jobs."""
    synthetic = synrad_inference(spark, root, model_factory)
    target = out or work_path(spark, "staged_radar")
    staged = stage_result(synthetic, target, run_id)
    return staged.select("run_id", "id", F.col("t").cast("int"), "pixels")


def synthesize_and_nowcast(spark: SparkSession, root: str, synth_factory: inf.ModelFactory,
                           nowcast_factory: inf.ModelFactory, threshold: float = EVENT_THRESHOLD,
                           truth: str = "synthetic", run_id: str = "run-0", staging: str | None = None) -> DataFrame:
    """Synthesise radar, forecast from it, and count forecast pixels per outcome class.

    The synthetic sequences are staged under ``run_id`` first; the forecast step
    reads them back. Truth is the synthetic sequence or the observed radar.
    Classes: 4 hit, 3 miss, 2 false alarm, 1 correct rejection, 0 when a side is NaN.
    """
    staged = stage_synthetic_radar(spark, root, synth_factory, run_id, staging).where(F.col("run_id") == run_id)
    seq = staged.groupBy("id").agg(F.count_distinct("t").alias("_n")).where(F.col("_n") == FRAME_COUNT)
    frames = staged.join(seq.select("id"), "id", "left_semi").select("id", "t", "pixels")
    starts = window_starts(FRAME_COUNT, N_IN, N_OUT)
    windows = cut_windows(frames, starts, FRAME_COUNT, N_IN, N_OUT)
    side = grid_sides(spark, root)["vil"]
    fc = inf.predict_sequences(windows, nowcast_factory, side)
    if truth == "synthetic":
        obs = frames.select("id", "t", F.col("pixels").alias("truth_px"))
    elif truth == "observed":
        obs = synrad_samples(spark, root).select("id", "t", F.col("vil").alias("truth_px"))
    else:
        raise ValueError("truth must be 'synthetic' or 'observed'")
    j = fc.withColumn("t", F.col("start") + (N_IN - 1) + F.col("lead")).join(obs, ["id", "t"])
    px = sq.explode_pixel_pairs(j, ["id", "start", "lead"], pred="pixels", truth="truth_px").select(
        "id", "start", "lead", vf.outcome_class("truth", "pred", threshold).alias("class"))
    return px.groupBy("id", "start", "lead", "class").agg(F.count(F.lit(1)).alias("n"))
