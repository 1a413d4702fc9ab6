"""Jobs that learn a model from the training sets, save it and judge it on what it has not seen.

Each job writes below one folder: ``model`` (the weights), ``forecasts`` and ``errors`` (beside a
simple reference), and ``load_*`` makes a model factory for the inference jobs of it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import frame_models as fm
from squall.functions.kernels import squared_error_udf
from squall.operators import features as ft
from squall.operators import inference as inf
from squall.operators.learning import solve, solve_non_negative, summed
from squall.operators.sequence import persistence_forecast
from squall.plans.datasets import NOWCAST_STARTS, nowcast_frames, nowcast_windows, synrad_samples
from squall.plans.forecasting import grid_sides
from squall.schemas import FRAME_COUNT, N_IN, N_OUT, ZSCORE
from squall.session import work_path
from squall.sources.tables import read_table


def _saved(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


# ------------------------------------------------------------------ nowcast

def fit_nowcast(frames: DataFrame) -> np.ndarray | None:
    """Weights per lead from whole radar sequences ``(id, t, h, w, pixels)``; None without any."""
    shift, scale = ZSCORE["vil"]

    def add(sequence: pa.Table) -> pa.Table:
        order = np.argsort(sequence["t"].to_numpy())
        h, w = sequence["h"][0].as_py(), sequence["w"][0].as_py()
        pixels = np.stack([np.asarray(sequence["pixels"][int(i)].values, np.float64) for i in order])
        sums = fm.nowcast_equations((pixels.reshape(-1, h, w) - shift) / scale, NOWCAST_STARTS, N_IN)
        return pa.table({"sums": pa.array([sums.ravel()], pa.list_(pa.float64()))})

    whole = frames.where(F.col("t").between(0, FRAME_COUNT - 1)).select("id", "t", "h", "w", "pixels")
    sums = summed(whole.groupBy("id").applyInArrow(add, "sums array<double>"), (N_OUT, fm.NOWCAST_TERMS, fm.NOWCAST_TERMS + 1))
    prior = np.eye(fm.NOWCAST_TERMS)[fm.LAST_FRAME]
    return np.stack([solve(lead, prior) for lead in sums]) if sums.any() else None


def load_nowcast_model(spark: SparkSession, path: str) -> inf.ModelFactory:
    """Factory of a nowcast model that ``train_nowcast_model`` saved below ``path``."""
    rows = spark.read.schema("lead int, weights array<double>").parquet(f"{path}/model").orderBy("lead").collect()
    return partial(fm.MotionNowcast, np.array([r.weights for r in rows]))


def train_nowcast_model(spark: SparkSession, root: str, out: str | None = None, batch_size: int = 32) -> DataFrame:
    """Learn a radar nowcast from the training windows and forecast every test window.

    The model estimates how the storms of a window move, averages its frames along that
    motion and weighs what arrives at each pixel; the weights of each lead are learned.
    Returns ``id, start, lead, pixels`` in raw radar units. ``errors`` holds the mean squared
    error per lead beside that of persistence. Without training or test windows there
    are no forecasts.
    """
    out = out or work_path(spark, "nowcast-model")
    weights = fit_nowcast(nowcast_frames(spark, root).where("split = 'train'"))
    table = [(lead + 1, w.tolist()) for lead, w in enumerate(weights)] if weights is not None else []
    _saved(spark.createDataFrame(table, "lead int, weights array<double>"), f"{out}/model")
    tests = nowcast_windows(spark, root).where("split = 'test'" if table else "false")
    forecasts = _saved(inf.predict_sequences(tests, partial(fm.MotionNowcast, weights), grid_sides(spark, root)["vil"], batch_size=batch_size),
                       f"{out}/forecasts")

    seen = tests.where("role = 'OUT'").select("id", "start", (F.col("step") + 1).alias("lead"), F.col("pixels").alias("seen"))
    still = persistence_forecast(tests).withColumnRenamed("pixels", "still")
    error = squared_error_udf()
    judged = forecasts.join(seen, ["id", "start", "lead"]).join(still, ["id", "start", "lead"])
    _saved(judged.select("lead", error("pixels", "seen").alias("model"), error("still", "seen").alias("still")).groupBy("lead").agg(
        F.count("*").alias("n"), F.avg("model").alias("mse"), F.avg("still").alias("persistence_mse")), f"{out}/errors")
    return forecasts


# ------------------------------------------------------------------ synthesis

def fit_synthesis(samples: DataFrame, sides: dict[str, int]) -> tuple[np.ndarray | None, float]:
    """Weights from samples ``(ir069, ir107, lght, vil)``, and the mean radar value; None without any."""
    def frames(column: pa.Array, side: int) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, side, side)

    def add(batches):
        total = np.zeros((fm.SYNTHESIS_TERMS, fm.SYNTHESIS_TERMS + 1))
        for batch in batches:
            for first in range(0, len(batch), 64):
                a, b, c, radar = (frames(batch.slice(first, 64).column(i), sides[name]) for i, name in enumerate(("ir069", "ir107", "lght", "vil")))
                total += fm.equations(fm.synthesis_terms(a, b, c, sides["vil"]), radar)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    sums = summed(samples.select("ir069", "ir107", "lght", "vil").mapInArrow(add, "sums array<double>"), (fm.SYNTHESIS_TERMS, fm.SYNTHESIS_TERMS + 1))
    n = sums[-1, -2]  # the last term is 1 everywhere
    return (solve(sums), sums[-1, -1] / n) if n else (None, 0.0)


def load_synthesis_model(spark: SparkSession, path: str, side: int) -> inf.ModelFactory:
    """Factory of a synthesis model that ``train_synthesis_model`` saved, for radar frames of ``side`` squared pixels."""
    row = spark.read.schema("weights array<double>").parquet(f"{path}/model").first()
    return partial(fm.SensorRegression, np.array(row.weights), side)


def train_synthesis_model(spark: SparkSession, root: str, out: str | None = None, batch_size: int = 32) -> DataFrame:
    """Learn radar frames from infrared and lightning on the training samples and synthesize those of the test samples.

    Returns ``id, t, pixels`` in raw radar units. ``errors`` holds the mean squared error beside
    that of a constant frame with the mean training value. Without training or test
    samples there are no frames.
    """
    out = out or work_path(spark, "synthesis-model")
    sides, samples = grid_sides(spark, root), synrad_samples(spark, root)
    weights, mean = fit_synthesis(samples.where("split = 'train'"), sides)
    _saved(spark.createDataFrame([(weights.tolist(),)] if weights is not None else [], "weights array<double>"), f"{out}/model")
    tests = samples.where("split = 'test'" if weights is not None else "false")
    factory = partial(fm.SensorRegression, weights, sides["vil"])
    both = _saved(inf.predict_frames(tests, factory, sides["ir069"], sides["lght"], sides["vil"], batch_size, key=("id", "t", "vil")), f"{out}/frames")
    error = squared_error_udf()
    constant = F.transform("vil", lambda _: F.lit(mean).cast("float"))
    _saved(both.select(error("pixels", "vil").alias("model"), error(constant, "vil").alias("constant")).agg(
        F.count("*").alias("n"), F.avg("model").alias("mse"), F.avg("constant").alias("constant_mse")), f"{out}/errors")
    return both.select("id", "t", "pixels")


# ------------------------------------------------------------------ distance weights

def fit_distance_weights(spark: SparkSession, root: str, out: str | None = None, folds: int = 5) -> DataFrame:
    """Learn non-negative channel weights of the perceptual distance from two-alternative judgements.

    Returns ``layer, w, n_trials, score, equal_score``: the weights of each layer's channels, as
    ``perceptual_distance`` takes them, and on the trials of one of ``folds`` folds, which
    the fit leaves out, how far distances with these and with equal weights agree with the
    judges. Trials without features take no part.
    """
    out = out or work_path(spark, "distance-weights")
    judged = ft.trial_differences(read_table(spark, root, "afc_features"), read_table(spark, root, "afc_trials").select("trial_id", "judge"))
    trials = _saved(judged.withColumn("held_out", F.pmod(F.xxhash64("trial_id"), F.lit(folds)) == 0), f"{out}/trials")
    weights = _saved(spark.createDataFrame(ft.distance_weights(trials.where("NOT held_out")), "layer int, channel int, weight double"), f"{out}/model")

    held_out = trials.where("held_out")
    score, equal = (ft.two_afc_score(ft.weighted_trials(held_out, used), by=()).first() for used in (weights, weights.withColumn("weight", F.lit(1.0))))
    return weights.groupBy("layer").agg(F.array_sort(F.collect_list(F.struct("channel", "weight"))).alias("at")).select(
        "layer", F.col("at.weight").alias("w"), F.lit(score.n).alias("n_trials"), F.lit(score.score).cast("double").alias("score"),
        F.lit(equal.score).cast("double").alias("equal_score"))
