"""One forecast from several: stored models and the last observed frame, weighed by how each has done.

What is learned from an event never enters its own forecast: events are dealt into folds, and
each fold's weights come from the events of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions.frame_models import equations, smoothed
from squall.operators.learning import solve, summed
from squall.plans.models import observed
from squall.schemas import N_IN, N_OUT
from squall.session import work_path
from squall.sources.tables import read_table

GATHERED = "id string, start int, lead int, h int, w int, given array<float>, last array<float>, truth array<float>"


def gathered(forecasts: DataFrame, radar: DataFrame, models: list[str]) -> DataFrame:
    """One row per forecast frame ``(id, start, lead)`` with what every model said about it.

    ``given`` holds the models' frames one after another, ``last`` the last frame seen before the window's
    forecasts and ``truth`` the frame they predict. Missing pixels and frames, and those of
    another size than the first model's, are NaN.
    """
    def values(table: pa.Table, i: int) -> np.ndarray:
        return table["pixels"][i].values.to_numpy(zero_copy_only=False).astype(np.float32)

    def gather(stored: pa.Table, seen: pa.Table) -> pa.Table:
        stored, seen = stored.sort_by("model").combine_chunks(), seen.combine_chunks()
        at, rows = {t: i for i, t in enumerate(seen["t"].to_pylist())}, {}
        for i, (model, start, lead, h, w) in enumerate(zip(*(stored[c].to_pylist() for c in ("model", "start", "lead", "h", "w")), strict=True)):
            pixels = values(stored, i)
            row = rows.get((start, lead))
            if row is None:
                h, w = (h, w) if h * w == len(pixels) else (1, len(pixels))
                row = rows[start, lead] = {"h": h, "w": w, "given": np.full((len(models), len(pixels)), np.nan, np.float32)}
                for name, t in (("last", start + N_IN - 1), ("truth", start + N_IN - 1 + lead)):
                    k = at.get(t)
                    fits = k is not None and (seen["h"][k].as_py(), seen["w"][k].as_py()) == (h, w)
                    row[name] = values(seen, k) if fits else np.full(len(pixels), np.nan, np.float32)
            if len(pixels) == row["given"].shape[1]:
                row["given"][models.index(model)] = pixels
        arrays = {c: pa.array([r[c].ravel() for r in rows.values()], pa.list_(pa.float32())) for c in ("given", "last", "truth")}
        plain = {"start": [s for s, _ in rows], "lead": [k for _, k in rows], "h": [r["h"] for r in rows.values()], "w": [r["w"] for r in rows.values()]}
        return pa.table({"id": pa.array([stored["id"][0].as_py()] * len(rows)), **{c: pa.array(v, pa.int32()) for c, v in plain.items()}, **arrays})

    stored = forecasts.select("id", "model", "start", "lead", "h", "w", "pixels").groupBy("id")
    return stored.cogroup(radar.select("id", "t", "h", "w", "pixels").groupBy("id")).applyInArrow(gather, GATHERED)


def blend_terms(given: np.ndarray, last: np.ndarray, h: int, w: int) -> np.ndarray:
    """``[h, w, terms]``: every model's frame and the last one, each also smoothed, and 1.

    A model's gap takes the mean of the other models there, or the last frame, or 0.
    """
    known = ~np.isnan(given)
    mean = np.where(known, given, 0).sum(0) / np.maximum(known.sum(0), 1)
    mean = np.where(known.any(0), mean, np.nan_to_num(last))
    frames = np.concatenate([np.where(known, given, mean), np.where(np.isnan(last), mean, last)[None]]).astype(np.float64).reshape(-1, h, w)
    return np.stack([*frames, *smoothed(frames), np.ones((h, w))], -1)


def _frames(batch: pa.RecordBatch, n_models: int) -> Iterator[tuple]:
    """``lead, fold, given, truth, terms`` of each row."""
    for i in range(len(batch)):
        given, last, truth = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("given", "last", "truth"))
        given = given.reshape(n_models, -1)
        yield (min(max(batch["lead"][i].as_py(), 1), N_OUT) - 1, batch["fold"][i].as_py(), given, truth,
               blend_terms(given, last, batch["h"][i].as_py(), batch["w"][i].as_py()))


def blend_weights(frames: DataFrame, n_models: int, folds: int) -> np.ndarray:
    """Weights ``[fold, lead, terms]``, those of a fold learned from the other folds' events."""
    n_terms = 2 * (n_models + 1) + 1
    shape = (folds, N_OUT, n_terms, n_terms + 1)

    def add(batches):
        total = np.zeros(shape)
        for batch in batches:
            for lead, fold, given, truth, terms in _frames(batch, n_models):
                known = ~np.isnan(truth + given.sum(0))
                total[fold, lead] += equations(terms.reshape(-1, n_terms)[known], truth[known])
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    sums = summed(frames.mapInArrow(add, "sums array<double>"), shape)
    prior = np.r_[np.full(n_models, 1 / n_models), np.zeros(n_terms - n_models)]
    return np.array([[solve(lead, prior) for lead in sums.sum(0) - own] for own in sums])


def blend_forecasts(spark: SparkSession, root: str, out: str | None = None, folds: int = 5) -> DataFrame:
    """Combine the stored models and the last observed frame into one forecast per window and lead.

    Below ``out``, ``forecasts`` holds the result and ``errors`` its mean squared error per lead beside
    that of each stored model, over the pixels that were observed and that every model forecast.
    """
    out = out or work_path(spark, "blend")
    stored = read_table(spark, root, "model_forecasts")
    models = sorted(r.model for r in stored.select("model").distinct().collect())
    gathered(stored, observed(spark, root, stored), models).write.mode("overwrite").parquet(f"{out}/gathered")
    frames = spark.read.schema(GATHERED).parquet(f"{out}/gathered").withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int"))
    weights = blend_weights(frames, len(models), folds) if models else None

    def blend(batches):
        for batch in batches:
            pixels, counts, errors = [], [], []
            for lead, fold, given, truth, terms in _frames(batch, len(models)):
                pixels.append(np.clip(terms @ weights[fold, lead], 0, 255).ravel().astype(np.float32))
                known = ~np.isnan(truth + given.sum(0))
                counts.append(int(known.sum()))
                errors.append(((np.vstack([pixels[-1], given])[:, known].astype(np.float64) - truth[known]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["start"], batch["lead"], pa.array(pixels, pa.list_(pa.float32())), pa.array(counts, pa.int64()), pa.array(errors, pa.list_(pa.float64()))],
                ["id", "start", "lead", "pixels", "n", "squares"])

    schema = "id string, start int, lead int, pixels array<float>, n long, squares array<double>"
    frames.mapInArrow(blend, schema).write.mode("overwrite").parquet(f"{out}/forecasts")
    blended = spark.read.schema(schema).parquet(f"{out}/forecasts")
    by_model = F.explode(F.arrays_zip(F.array(*map(F.lit, ["blend", *models])).alias("model"), F.col("squares").alias("sum")))
    blended.select("lead", "n", by_model.alias("of")).groupBy("lead", "of.model").agg(
        F.sum("n").alias("n"), F.try_divide(F.sum("of.sum"), F.sum("n")).alias("mse")).write.mode("overwrite").parquet(f"{out}/errors")
    return blended.select("id", "start", "lead", "pixels")
