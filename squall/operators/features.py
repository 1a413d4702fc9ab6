"""Feature-space distances and agreement with human judgements.

Feature maps are rows ``(frame key, source, layer, loc, feats)``: one feature
vector per location. Gram matrices add up matrix products of whole batches; distances are
grouped aggregates over per-location array expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.kernels import partial_products, resize_udf
from squall.operators.learning import solve_non_negative, summed
from squall.operators.ordering import scan

FRAME = ["id", "start", "lead"]
FEATURE_KEY = ["id", "start", "lead", "source", "layer", "loc"]
EXACT = "decimal(20,12)"


def dedupe_features(fm: DataFrame) -> DataFrame:
    return fm.dropDuplicates(FEATURE_KEY)


def gram_matrix(fm: DataFrame) -> DataFrame:
    """``G[c, d]`` = mean over locations of ``f_c * f_d`` per frame, source and layer.

    The locations of a frame that lie in one Arrow batch are summed by one matrix
    product; Spark adds up the parts, so a frame may be spread over any number of tasks.
    They are added a whole row of the matrix at a time, as a row of its own for every
    entry would fill the memory of a task with keys.
    """
    keys = [*FRAME, "source", "layer"]
    rows = fm.select(*keys, "feats")
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("channels", T.IntegerType()),
                           T.StructField("total", T.ArrayType(T.DoubleType())), T.StructField("n", T.ArrayType(T.DoubleType()))])
    parts = rows.mapInArrow(lambda batches: partial_products(batches, keys), schema)
    width = F.col("channels")
    lines = F.transform(F.sequence(F.lit(0), width - 1), lambda c: F.arrays_zip(
        F.slice("total", c * width + 1, width).alias("total"), F.slice("n", c * width + 1, width).alias("n")))
    blank = F.array().cast("array<struct<total: double, n: double>>")

    def plus(a: Column, b: Column) -> Column:
        # A part with fewer channels lacks the last entries.
        return F.struct(*[(F.coalesce(a[v], F.lit(0.0)) + F.coalesce(b[v], F.lit(0.0))).alias(v) for v in ("total", "n")])

    rows = parts.select(*keys, F.posexplode(lines).alias("c", "line")).groupBy(*keys, "c").agg(F.collect_list("line").alias("lines"))
    sums = F.aggregate("lines", blank, lambda total, line: F.zip_with(total, line, plus))
    return rows.select(*keys, "c", F.posexplode(sums).alias("d", "_z")).select(*keys, "c", "d", F.try_divide("_z.total", "_z.n").alias("g"))


def _sq_diff_sum(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) ** 2),
                       F.lit(0.0), lambda acc, v: acc + v)


def _pair_with_truth(fm: DataFrame, truth: str = "truth", extra: Sequence[str] = ()) -> DataFrame:
    """Model feature rows joined to the observed rows of the same frame, layer and location."""
    t = fm.where(F.col("source") == truth).select(*FRAME, "layer", "loc", F.col("feats").alias("ft"), *extra)
    m = fm.where(F.col("source") != truth).select(*FRAME, F.col("source").alias("model"), "layer", "loc",
                                                  F.col("feats").alias("fm"))
    return m.join(t, [*FRAME, "layer", "loc"])


def style_content(fm: DataFrame, style_layers: Sequence[int] = (1, 2), content_layer: int = 3,
                  truth: str = "truth") -> DataFrame:
    """Per frame and model: summed squared Gram differences over the style layers and
    summed squared feature differences over the content layer."""
    g = gram_matrix(fm.where(F.col("layer").isin(list(style_layers))))
    gt = g.where(F.col("source") == truth).select(*FRAME, "layer", "c", "d", F.col("g").alias("gt"))
    gm = g.where(F.col("source") != truth).select(*FRAME, F.col("source").alias("model"), "layer", "c", "d", "g")
    style = gm.join(gt, [*FRAME, "layer", "c", "d"]).groupBy(*FRAME, "model").agg(
        F.sum((F.col("g") - F.col("gt")) ** 2).alias("style"))
    content = _pair_with_truth(fm.where(F.col("layer") == content_layer), truth) \
        .groupBy(*FRAME, "model").agg(F.sum(_sq_diff_sum("fm", "ft")).alias("content"))
    return style.join(content, [*FRAME, "model"])


def feature_mse(fm: DataFrame, truth: str = "truth") -> DataFrame:
    """Per frame and model: mean squared difference over all layers, locations and channels."""
    p = _pair_with_truth(fm, truth)
    return p.groupBy(*FRAME, "model").agg(
        (F.sum(_sq_diff_sum("fm", "ft")) / F.sum(F.size("fm"))).alias("feature_mse"))


def _unit(feats: str) -> Column:
    norm = F.sqrt(F.aggregate(F.col(feats), F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))
    return F.transform(F.col(feats), lambda v: v.cast("double") / (norm + 1e-10))


def perceptual_distance(fm: DataFrame, weights: DataFrame | None = None, truth: str = "truth") -> DataFrame:
    """Per frame and model: unit-normalised features compared per location with channel
    weights, averaged over locations and summed over layers.

    ``weights`` holds ``(layer, w ARRAY<DOUBLE>)``; without it every weight is 1.
    """
    p = _pair_with_truth(fm, truth).select("*", _unit("fm").alias("nm"), _unit("ft").alias("nt"))
    if weights is None:
        per_loc = F.aggregate(F.zip_with("nm", "nt", lambda a, b: (a - b) ** 2), F.lit(0.0), lambda acc, v: acc + v)
    else:
        p = p.join(weights.select("layer", F.col("w").alias("_w")), "layer")
        per_loc = F.aggregate(
            F.zip_with(F.zip_with("nm", "nt", lambda a, b: (a - b) ** 2), "_w", lambda d, w: d * w),
            F.lit(0.0), lambda acc, v: acc + v)
    per_layer = p.select(*FRAME, "model", "layer", per_loc.alias("dl")) \
        .groupBy(*FRAME, "model", "layer").agg(F.avg("dl").alias("dl"))
    return per_layer.groupBy(*FRAME, "model").agg(F.sum("dl").alias("distance"))


def perceptual_distance_map(fm: DataFrame, side: int = 16, truth: str = "truth") -> DataFrame:
    """Where the perceptual distance of each frame and model arises: ``distance_map``, ``side`` by ``side``, row-major.

    The locations of a layer form a square. Each layer's distances per location are
    resampled to the common grid and the layers added, so the mean of a map is the
    frame's distance where ``side`` is a multiple of the layers' sides.
    """
    p = _pair_with_truth(fm, truth).select(*FRAME, "model", "layer", "loc", _unit("fm").alias("nm"), _unit("ft").alias("nt"))
    per_loc = F.aggregate(F.zip_with("nm", "nt", lambda a, b: (a - b) ** 2), F.lit(0.0), lambda acc, v: acc + v)
    layers = p.select(*FRAME, "model", "layer", "loc", per_loc.alias("e")).groupBy(*FRAME, "model", "layer").agg(
        F.array_sort(F.collect_list(F.struct("loc", "e"))).alias("at"))
    own = F.sqrt(F.size("at")).cast("int")
    maps = layers.select(*FRAME, "model", resize_udf(side)(F.col("at.e"), own, own).alias("map"))
    blank = F.array_repeat(F.lit(0.0), side * side)
    return maps.groupBy(*FRAME, "model").agg(F.collect_list("map").alias("maps")).select(
        *FRAME, "model", F.aggregate("maps", blank, lambda total, m: F.zip_with(total, m, lambda a, b: a + b)).alias("distance_map"))


def trial_differences(features: DataFrame, trials: DataFrame) -> DataFrame:
    """``trial_id, judge, layer, channel, d0, d1``: how far each distortion is from the reference per channel.

    Features are unit-normalised per location and their squared differences averaged over
    the locations; with weights, they add up to the perceptual distance. Copies count once.
    """
    unit = features.dropDuplicates(["trial_id", "layer", "loc"]).select("trial_id", "layer", *[_unit(c).alias(c) for c in ("ref", "f0", "f1")])
    each = unit.select("trial_id", "layer", F.posexplode(F.arrays_zip("ref", "f0", "f1")).alias("channel", "v"))
    away = [F.avg((F.col(f"v.f{k}") - F.col("v.ref")) ** 2).alias(f"d{k}") for k in (0, 1)]
    return each.groupBy("trial_id", "layer", "channel").agg(*away).join(trials.where("judge IS NOT NULL"), "trial_id")


def distance_weights(differences: DataFrame) -> list[tuple[int, int, float]]:
    """``(layer, channel, weight)``, none negative, that best turn differences into the judges' choices.

    The share of judges who chose the second image, less one half, is explained by how much
    nearer it is to the reference. Trials that lack a channel are left out.
    """
    channels = [tuple(r) for r in differences.select("layer", "channel").distinct().orderBy("layer", "channel").collect()]
    nearer = F.array_sort(F.collect_list(F.struct("layer", "channel", (F.col("d0") - F.col("d1")).alias("v"))))
    terms = differences.groupBy("trial_id").agg(nearer.alias("at"), F.first("judge").alias("judge")).where(F.size("at") == len(channels))

    def add(batches):
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(channels))
            products = x.T @ np.column_stack([x, np.asarray(batch.column(1)) - 0.5])
            yield pa.RecordBatch.from_pydict({"sums": pa.array([products.ravel()], pa.list_(pa.float64()))})

    sums = summed(terms.select("at.v", "judge").mapInArrow(add, "sums array<double>"), (len(channels), len(channels) + 1))
    return [(*at, float(w)) for at, w in zip(channels, solve_non_negative(sums), strict=True)]


def weighted_trials(differences: DataFrame, weights: DataFrame) -> DataFrame:
    """``trial_id, judge, d0, d1`` with the distances that ``weights (layer, channel, weight)`` give."""
    return differences.join(weights, ["layer", "channel"]).groupBy("trial_id").agg(
        F.first("judge").alias("judge"), *[F.sum(F.col("weight") * F.col(d)).alias(d) for d in ("d0", "d1")])


def two_afc_score(trials: DataFrame, d0: str = "d0", d1: str = "d1", judge: str = "judge",
                  by: Sequence[str] = ("dataset",), ties_as_judge_complement: bool = False) -> DataFrame:
    """Agreement of a distance with two-alternative human choices, per judgement set.

    Per trial: ``1 - judge`` if ``d0 < d1``, ``judge`` if ``d1 < d0`` and ``0.5`` on a tie
    (``1 - judge`` on a tie with ``ties_as_judge_complement``, as when training).
    """
    t = trials.where(F.col(d0).isNotNull() & F.col(d1).isNotNull())
    tie = (1 - F.col(judge)) if ties_as_judge_complement else F.lit(0.5)
    score = F.when(F.col(d0) < F.col(d1), 1 - F.col(judge)).when(F.col(d1) < F.col(d0), F.col(judge)).otherwise(tie)
    return t.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("score"))


def precision_recall_curve(pairs: DataFrame, distance: str = "distance", same: str = "same",
                           key: str = "pair_id", by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Running precision and recall as the distance cut rises (ties broken by key)."""
    by = list(by)
    # Exact decimal accumulation: running sums do not depend on how rows are bucketed.
    s = F.col(same).cast(EXACT)
    curve = scan(pairs, by, [distance, key], {"tp": s, "fp": (F.lit(1).cast(EXACT) - s).cast(EXACT),
                                              "rank": F.lit(1).cast("long")})
    totals = curve.groupBy(*by).agg(F.max_by("tp", "rank").cast("double").alias("_total"))
    curve = curve.join(totals, by).withColumn("tp", F.col("tp").cast("double")) \
        .withColumn("fp", F.col("fp").cast("double"))
    return curve.select(
        *by, key, "rank", "tp", "fp", same,
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("_total") != 0, F.col("tp") / F.col("_total")).alias("recall"),
        "_total", distance)


def average_precision(curve: DataFrame, same: str = "same", distance: str = "distance", key: str = "pair_id",
                      by: Sequence[str] = ("dataset",)) -> DataFrame:
    """All-point average precision (precision envelope times recall rise) and the
    eleven-point form (mean best precision at recall >= 0, 0.1, ..., 1.0)."""
    by = list(by)
    env = scan(curve, by, [distance, key], {"env": F.col("precision")}, how="max", reverse=True)
    rise = F.when(F.col("_total") != 0, F.col(same) / F.col("_total"))
    levels = [k * 0.1 for k in range(11)]
    best = [F.coalesce(F.max(F.when(F.col("recall") >= r, F.col("precision"))), F.lit(0.0)) for r in levels]
    out = env.groupBy(*by).agg(F.sum(rise * F.col("env")).alias("ap"), *[b.alias(f"_p{i}") for i, b in enumerate(best)])
    ap11 = sum((F.col(f"_p{i}") for i in range(11)), F.lit(0.0)) / 11.0
    return out.select(*by, "ap", ap11.alias("ap11"))
