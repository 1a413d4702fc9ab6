"""Scoring of stored model forecasts over a data folder.

Stored forecasts are paired pixel by pixel with the observed radar frame they
predict; every score below is a grouped aggregate over those pairs, so Spark
shuffles only per-group partial results after the pixel explode.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import frames as fr
from squall.operators import sequence as sq
from squall.operators import verify as vf
from squall.schemas import EVENT_THRESHOLD, N_IN, N_OUT, RADAR_EDGES
from squall.session import work_path
from squall.sources.tables import read_table

KEY = ["model", "id", "start", "lead"]
COUNTS = ["hits", "misses", "false_alarms", "correct_rejections"]
SCORES = ["pod", "far", "csi", "bias"]


def observed(spark: SparkSession, root: str, wanted: DataFrame) -> DataFrame:
    """Usable radar frames of the events in ``wanted`` whose radar comes from one payload.

    Other events are left out before the frames are shuffled.
    """
    frames = read_table(spark, root, "raster_frames").join(wanted.select("id").distinct(), "id", "left_semi")
    return fr.sequences(frames, "vil", n_frames=None)


def stored_pairs(spark: SparkSession, root: str) -> DataFrame:
    fc = read_table(spark, root, "model_forecasts")
    pairs, _ = vf.forecast_pairs(fc, observed(spark, root, fc))
    return pairs


def pair_truth_pred(spark: SparkSession, root: str, unmatched: str | None = None) -> DataFrame:
    """Every stored forecast pixel with the observed pixel it predicts; the forecasts
    without an observed frame of their size are listed in the table ``unmatched``."""
    unmatched_forecasts(spark, root).write.mode("overwrite").parquet(unmatched or work_path(spark, "unmatched_forecasts"))
    return stored_pairs(spark, root)


def unmatched_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts with no observed frame of the same size, with the reason."""
    fc = read_table(spark, root, "model_forecasts")
    _, unmatched = vf.forecast_pairs(fc, observed(spark, root, fc))
    return unmatched


_OBS_SQL = """
  WITH f AS (SELECT DISTINCT file_name, file_index, id, t, h, w, pixels FROM raster_frames
             WHERE channel = 'vil' AND len(pixels) = h * w),
  ev AS (SELECT id FROM f GROUP BY id HAVING count(DISTINCT (file_name, file_index)) = 1)
  SELECT f.* FROM f JOIN ev USING (id)
"""

PAIR_TRUTH_PRED_SQL = f"""
WITH o AS ({_OBS_SQL}),
fc AS (SELECT DISTINCT ON (model, id, start, lead) * FROM model_forecasts),
j AS (SELECT fc.model, fc.id, fc.start, fc.lead, fc.pixels AS p, o.pixels AS tr
      FROM fc JOIN o ON o.id = fc.id AND o.t = fc.start + 12 + fc.lead
      WHERE o.h = fc.h AND o.w = fc.w AND len(fc.pixels) = len(o.pixels))
SELECT model, id, start, lead, (generate_subscripts(p, 1) - 1)::INTEGER AS k,
       CAST(unnest(tr) AS DOUBLE) AS truth, CAST(unnest(p) AS DOUBLE) AS pred
FROM j
"""


def binarize_pairs(spark: SparkSession, root: str, threshold: float = EVENT_THRESHOLD) -> DataFrame:
    return vf.binarize(stored_pairs(spark, root), threshold)


BINARIZE_PAIRS_SQL = f"""
SELECT model, id, start, lead, k,
  CASE WHEN NOT isnan(truth) AND NOT isnan(pred) AND truth >= 74 THEN 1 ELSE 0 END AS truth_flag,
  CASE WHEN NOT isnan(truth) AND NOT isnan(pred) AND pred >= 74 THEN 1 ELSE 0 END AS pred_flag,
  NOT isnan(truth) AND NOT isnan(pred) AS valid
FROM ({PAIR_TRUTH_PRED_SQL})
"""


def lead_counts(spark: SparkSession, root: str, thresholds: Sequence[float] = (EVENT_THRESHOLD,) * N_OUT) -> DataFrame:
    """Counts per model and lead, each lead at its own threshold."""
    return vf.scores_by_channel(stored_pairs(spark, root), thresholds, by=["model"], slice_col="lead")


def scores_by_lead(spark: SparkSession, root: str) -> DataFrame:
    return lead_counts(spark, root).select("model", "lead", "threshold", *COUNTS)


_COUNTS_SQL = f"""
  SELECT model, lead, 74.0::DOUBLE AS threshold,
    count(*) FILTER (WHERE NOT isnan(truth) AND NOT isnan(pred) AND truth >= 74 AND pred >= 74)::BIGINT AS hits,
    count(*) FILTER (WHERE NOT isnan(truth) AND NOT isnan(pred) AND truth >= 74 AND pred < 74)::BIGINT AS misses,
    count(*) FILTER (WHERE NOT isnan(truth) AND NOT isnan(pred) AND truth < 74 AND pred >= 74)::BIGINT AS false_alarms,
    count(*) FILTER (WHERE NOT isnan(truth) AND NOT isnan(pred) AND truth < 74 AND pred < 74)::BIGINT
      AS correct_rejections
  FROM ({PAIR_TRUTH_PRED_SQL}) GROUP BY model, lead
"""

SCORES_BY_LEAD_SQL = _COUNTS_SQL


def _by_model(spark, root, column):
    return vf.mean_over_slices(lead_counts(spark, root), by=["model"]).select("model", column)


def pod_by_model(spark: SparkSession, root: str) -> DataFrame:
    return _by_model(spark, root, "pod")


def success_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    return _by_model(spark, root, "success_rate")


def csi_by_model(spark: SparkSession, root: str) -> DataFrame:
    return _by_model(spark, root, "csi")


def bias_by_model(spark: SparkSession, root: str) -> DataFrame:
    return _by_model(spark, root, "bias")


POD_BY_MODEL_SQL = f"""
SELECT model, avg((hits + 1e-6) / (hits + misses + 1e-6)) AS pod FROM ({_COUNTS_SQL}) GROUP BY model
"""
SUCCESS_RATE_BY_MODEL_SQL = f"""
SELECT model, avg((hits + 1e-6) / (hits + false_alarms + 1e-6)) AS success_rate FROM ({_COUNTS_SQL}) GROUP BY model
"""
CSI_BY_MODEL_SQL = f"""
SELECT model, avg((hits + 1e-6) / (hits + misses + false_alarms + 1e-6)) AS csi FROM ({_COUNTS_SQL}) GROUP BY model
"""
BIAS_BY_MODEL_SQL = f"""
SELECT model, exp(avg(ln((hits + false_alarms + 1e-6) / (hits + misses + 1e-6)))) AS bias
FROM ({_COUNTS_SQL}) GROUP BY model
"""


def contingency_stats(spark: SparkSession, root: str, hit_w: float = 1.0, miss_w: float = 0.0) -> DataFrame:
    """Pooled counts and unsmoothed scores per model and lead (no partial hits here)."""
    counts = lead_counts(spark, root)
    scored = vf.contingency_scores(counts, hit_w, miss_w)
    return scored.select(
        "model", "lead", *COUNTS,
        (F.col("hits") + F.col("misses")).cast("long").alias("n_truth"),
        (F.col("hits") + F.col("false_alarms")).cast("long").alias("n_pred"),
        *SCORES)


_SCORES_SQL = """
  CASE WHEN hits + misses > 0 THEN hits / (hits + misses) ELSE 1.0 END AS pod,
  CASE WHEN hits + false_alarms > 0 THEN false_alarms / (hits + false_alarms) ELSE 0.0 END AS far,
  CASE WHEN hits + misses + false_alarms > 0 THEN hits / (hits + misses + false_alarms) ELSE 1.0 END AS csi,
  CASE WHEN hits + misses > 0 THEN (hits + false_alarms) / (hits + misses) ELSE 1.0 END AS bias
"""

CONTINGENCY_STATS_SQL = f"""
SELECT model, lead, hits, misses, false_alarms, correct_rejections,
       (hits + misses)::BIGINT AS n_truth, (hits + false_alarms)::BIGINT AS n_pred, {_SCORES_SQL}
FROM ({_COUNTS_SQL})
"""


def joint_histogram(spark: SparkSession, root: str, edges: Sequence[float] | int = RADAR_EDGES) -> DataFrame:
    """Truth-by-forecast counts per model, on the given edges or in a number of equal bins over the data's range."""
    pairs = stored_pairs(spark, root)
    return vf.joint_histogram(pairs, vf.edges_of_data(pairs, edges) if isinstance(edges, int) else edges, by=["model"])


def _bin_sql(v):
    return ("CASE WHEN {v} < 0 OR {v} > 255 OR isnan({v}) THEN NULL WHEN {v} < 16 THEN 0 WHEN {v} < 31 THEN 1 "
            "WHEN {v} < 59 THEN 2 WHEN {v} < 74 THEN 3 WHEN {v} < 100 THEN 4 WHEN {v} < 133 THEN 5 "
            "WHEN {v} < 160 THEN 6 WHEN {v} < 181 THEN 7 WHEN {v} < 219 THEN 8 ELSE 9 END").format(v=v)


JOINT_HISTOGRAM_SQL = f"""
SELECT model, truth_bin::INTEGER AS truth_bin, pred_bin::INTEGER AS pred_bin, count(*)::BIGINT AS n FROM (
  SELECT model, {_bin_sql('truth')} AS truth_bin, {_bin_sql('pred')} AS pred_bin
  FROM ({PAIR_TRUTH_PRED_SQL}) WHERE NOT isnan(truth) AND NOT isnan(pred))
WHERE truth_bin IS NOT NULL AND pred_bin IS NOT NULL GROUP BY ALL
"""


def score_histogram(spark: SparkSession, root: str, thresholds: Sequence[float] = (16, 70, 133, 300),
                    edges: Sequence[float] = RADAR_EDGES) -> DataFrame:
    hist = vf.joint_histogram(stored_pairs(spark, root), edges, by=["model"])
    return vf.score_histogram(hist, thresholds, edges, by=["model"]) \
        .select("model", "threshold", *COUNTS, *SCORES)


SCORE_HISTOGRAM_SQL = f"""
WITH h AS ({JOINT_HISTOGRAM_SQL}),
th AS (SELECT * FROM (VALUES (16.0, 1), (70.0, 4), (133.0, 6), (300.0, 11)) v(threshold, j)),
c AS (SELECT model, threshold::DOUBLE AS threshold,
        sum(CASE WHEN truth_bin >= j AND pred_bin >= j THEN n ELSE 0 END)::BIGINT AS hits,
        sum(CASE WHEN truth_bin >= j AND pred_bin < j THEN n ELSE 0 END)::BIGINT AS misses,
        sum(CASE WHEN truth_bin < j AND pred_bin >= j THEN n ELSE 0 END)::BIGINT AS false_alarms,
        sum(CASE WHEN truth_bin < j AND pred_bin < j THEN n ELSE 0 END)::BIGINT AS correct_rejections
      FROM h, th GROUP BY model, threshold)
SELECT *, {_SCORES_SQL} FROM c
"""


def performance_table(spark: SparkSession, root: str) -> DataFrame:
    """Each model and lead on the performance diagram, with threat-score and bias bands."""
    return vf.performance_table(lead_counts(spark, root), by=["model", "lead"])


def _band_sql(v, bands):
    cases = " ".join(f"WHEN {v} >= {b} THEN {float(b)}" for b in sorted(bands, reverse=True))
    return f"CAST(CASE WHEN {v} IS NULL THEN NULL {cases} ELSE 0.0 END AS DOUBLE)"


PERFORMANCE_TABLE_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
s AS (SELECT model, lead,
        CASE WHEN hits + false_alarms > 0 THEN hits / (hits + false_alarms) END AS sr,
        CASE WHEN hits + misses > 0 THEN hits / (hits + misses) END AS pod FROM c),
x AS (SELECT *, CASE WHEN sr > 0 AND pod > 0 THEN 1 / (1 / sr + 1 / pod - 1) END AS csi,
                CASE WHEN sr > 0 AND pod > 0 THEN pod / sr END AS bias FROM s)
SELECT *, {_band_sql('csi', vf.CSI_BANDS)} AS csi_band, {_band_sql('bias', vf.BIAS_BANDS)} AS bias_band FROM x
"""


def pixel_errors(spark: SparkSession, root: str) -> DataFrame:
    return vf.pixel_errors(stored_pairs(spark, root), by=["model", "lead"])


PIXEL_ERRORS_SQL = f"""
SELECT model, lead, count(*)::BIGINT AS n, avg(abs(pred - truth)) AS mae, avg((pred - truth) ^ 2) AS mse,
       avg((pred - truth) ^ 2) / (2 * 255.0 * 255.0) AS l2,
       CASE WHEN avg((pred - truth) ^ 2) = 0 THEN 'inf'::DOUBLE
            ELSE 10 * log10(255.0 * 255.0 / avg((pred - truth) ^ 2)) END AS psnr
FROM ({PAIR_TRUTH_PRED_SQL}) WHERE NOT isnan(truth) AND NOT isnan(pred) GROUP BY model, lead
"""


def persistence_pairs_for(windows: DataFrame, obs: DataFrame, n_in: int = N_IN, n_out: int = N_OUT) -> DataFrame:
    """Persistence pairs for the given ``(id, start)`` windows from the observed frames of their events."""
    pairs = sq.lead_pairs(obs, n_in, n_out)
    pairs = pairs.join(windows.select("id", "start").distinct(), ["id", "start"], "left_semi")
    return sq.explode_pixel_pairs(pairs.withColumn("model", F.lit("persistence")), ["model", "id", "start", "lead"])


def forecast_skill_report(spark: SparkSession, root: str, thresholds: Sequence[float] = (16, 74, 133)) -> DataFrame:
    """Every stored model beside persistence on the same windows, per lead and threshold.

    One aggregation computes the counts for all thresholds at once (conditional
    counts per threshold), and the per-threshold rows are then unstacked, so the
    pixel pairs are read a single time.
    """
    fc = read_table(spark, root, "model_forecasts")
    obs = observed(spark, root, fc)
    stored, _ = vf.forecast_pairs(fc, obs)
    persist = persistence_pairs_for(fc.select("id", "start"), obs)
    pairs = stored.unionByName(persist)
    valid = vf.valid_pair()
    aggs = [F.avg(F.when(valid, F.abs(F.col("pred") - F.col("truth")))).alias("mae")]
    for i, thr in enumerate(thresholds):
        for name, agg in zip(COUNTS, vf.contingency_aggs(float(thr))):
            aggs.append(agg.alias(f"{name}_{i}"))
    wide = pairs.groupBy("model", "lead").agg(*aggs)
    per_thr = F.explode(F.array(*[
        F.struct(F.lit(float(thr)).alias("threshold"), *[F.col(f"{n}_{i}").alias(n) for n in COUNTS])
        for i, thr in enumerate(thresholds)]))
    long = wide.select("model", "lead", "mae", per_thr.alias("_t")).select("model", "lead", "mae", "_t.*")
    return vf.contingency_scores(long).select("model", "lead", "threshold", *COUNTS, *SCORES, "mae")


def persistence_counts_at(frames: DataFrame, starts: Sequence[int], threshold: float) -> DataFrame:
    """``id, lead`` and counts of the last input frames of the windows at ``starts``, held against what followed.

    ``frames`` are those of :func:`observed`. The frames of an event meet in one task as
    they are; only counts leave it.
    """
    def count(event: pa.Table) -> pa.Table:
        at = {t: (h, w, np.asarray(event["pixels"][i].values, np.float64) >= threshold)
              for i, (t, h, w) in enumerate(zip(*(event[c].to_pylist() for c in ("t", "h", "w")), strict=True))}
        out = []
        for lead in range(1, N_OUT + 1):
            pairs = [(at[s], at[s + lead]) for s in (start + N_IN - 1 for start in starts) if s in at and s + lead in at and at[s][:2] == at[s + lead][:2]]
            if pairs:
                out.append((event["id"][0].as_py(), lead, *(sum(int(np.count_nonzero((p == f) & (t == s))) for (_, _, p), (_, _, t) in pairs)
                                                            for f, s in ((True, True), (False, True), (True, False), (False, False)))))
        names = ["id", "lead", *COUNTS]
        return pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in out],
                                    pa.schema([("id", pa.string()), ("lead", pa.int32()), *[(c, pa.int64()) for c in COUNTS]]))

    schema = "id string, lead int, " + ", ".join(f"{c} long" for c in COUNTS)
    return frames.select("id", "t", "h", "w", "pixels").groupBy("id").applyInArrow(count, schema)


def skill_by_month(spark: SparkSession, root: str, threshold: float = EVENT_THRESHOLD, starts: Sequence[int] = (0, 12, 24)) -> DataFrame:
    """Contingency scores of persistence and every stored model per calendar month of the event, model and lead."""
    months = read_table(spark, root, "event_catalog").groupBy("id").agg(F.trunc(F.min("time_utc"), "month").alias("month"))
    stored = vf.contingency_counts(stored_pairs(spark, root), ["id", "model", "lead"], threshold).where(" + ".join(COUNTS) + " > 0")
    radar = fr.sequences(read_table(spark, root, "raster_frames"), "vil", n_frames=None)
    still = persistence_counts_at(radar, starts, threshold).withColumn("model", F.lit("persistence"))
    counts = stored.unionByName(still).join(months, "id").groupBy("month", "model", "lead").agg(
        F.count_distinct("id").alias("n_events"), *[F.sum(c).cast("long").alias(c) for c in COUNTS])
    return vf.contingency_scores(counts).select("month", "model", "lead", "n_events", *COUNTS, *SCORES)


SKILL_BY_MONTH_SQL = f"""
WITH o AS ({_OBS_SQL}),
m AS (SELECT id, CAST(date_trunc('month', min(time_utc)) AS DATE) AS month FROM event_catalog GROUP BY id),
p AS (SELECT a.id, 'persistence' AS model, (b.t - a.t)::INTEGER AS lead, unnest(a.pixels)::DOUBLE AS pred, unnest(b.pixels)::DOUBLE AS truth
      FROM o a JOIN o b ON a.id = b.id AND b.t - a.t BETWEEN 1 AND 12 AND a.h = b.h AND a.w = b.w WHERE a.t IN (12, 24, 36)
      UNION ALL SELECT id, model, lead, pred, truth FROM ({PAIR_TRUTH_PRED_SQL}) WHERE NOT isnan(truth) AND NOT isnan(pred)),
c AS (SELECT month, model, lead, count(DISTINCT id)::BIGINT AS n_events, (count(*) FILTER (WHERE truth >= 74 AND pred >= 74))::BIGINT AS hits,
             (count(*) FILTER (WHERE truth >= 74 AND pred < 74))::BIGINT AS misses, (count(*) FILTER (WHERE truth < 74 AND pred >= 74))::BIGINT AS false_alarms,
             (count(*) FILTER (WHERE truth < 74 AND pred < 74))::BIGINT AS correct_rejections FROM p JOIN m USING (id) GROUP BY month, model, lead)
SELECT *, CASE WHEN hits + misses > 0 THEN hits / (hits + misses) ELSE 1.0 END AS pod,
  CASE WHEN hits + false_alarms > 0 THEN false_alarms / (hits + false_alarms) ELSE 0.0 END AS far,
  CASE WHEN hits + misses + false_alarms > 0 THEN hits / (hits + misses + false_alarms) ELSE 1.0 END AS csi,
  CASE WHEN hits + misses > 0 THEN (hits + false_alarms) / (hits + misses) ELSE 1.0 END AS bias
FROM c
"""


def dssim_by_frame(spark: SparkSession, root: str) -> DataFrame:
    """Structural dissimilarity of each stored forecast frame against its observed frame."""
    fc = read_table(spark, root, "model_forecasts").dropDuplicates(KEY)
    obs = observed(spark, root, fc).select("id", "t", F.col("h").alias("oh"), F.col("w").alias("ow"),
                                           F.col("pixels").alias("truth_px"))
    j = fc.withColumn("t", F.col("start") + (N_IN - 1) + F.col("lead")).join(obs, ["id", "t"]) \
        .where((F.col("oh") == F.col("h")) & (F.col("ow") == F.col("w"))
               & (F.size("pixels") == F.size("truth_px")))
    return vf.dssim(j.select(*KEY, "h", "w", "truth_px", F.col("pixels").alias("pred_px")), KEY) \
        .select("model", "id", "start", "lead", "dssim")


def adversarial_scores(spark: SparkSession, root: str, lam: float = 100.0) -> DataFrame:
    """Generator and discriminator losses from stored critic logits and forecast errors."""
    logits = read_table(spark, root, "critic_logits").dropDuplicates(["id", "model", "start", "lead", "side"])
    z = F.col("logit")

    def bce(y):
        return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))

    parts = logits.groupBy("model", "lead").agg(
        F.avg(F.when(F.col("side") == "fake", bce(1.0))).alias("g_fake"),
        F.avg(F.when(F.col("side") == "real", bce(1.0))).alias("d_real"),
        F.avg(F.when(F.col("side") == "fake", bce(0.0))).alias("d_fake"),
    )
    mae = stored_pairs(spark, root).where(vf.valid_pair()).groupBy("model", "lead").agg(
        F.avg(F.abs(F.col("pred") - F.col("truth"))).alias("mae"))
    return parts.join(mae, ["model", "lead"], "left").select(
        "model", "lead", (F.col("g_fake") + lam * F.col("mae")).alias("gen_loss"),
        (F.col("d_real") + F.col("d_fake")).alias("disc_loss"))


ADVERSARIAL_SCORES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM critic_logits),
b AS (SELECT model, lead,
        avg(CASE WHEN side = 'fake' THEN greatest(logit, 0) - logit + ln(1 + exp(-abs(logit))) END) AS g_fake,
        avg(CASE WHEN side = 'real' THEN greatest(logit, 0) - logit + ln(1 + exp(-abs(logit))) END) AS d_real,
        avg(CASE WHEN side = 'fake' THEN greatest(logit, 0) + ln(1 + exp(-abs(logit))) END) AS d_fake
      FROM l GROUP BY model, lead),
m AS (SELECT model, lead, avg(abs(pred - truth)) AS mae FROM ({PAIR_TRUTH_PRED_SQL})
      WHERE NOT isnan(truth) AND NOT isnan(pred) GROUP BY model, lead)
SELECT b.model, b.lead, g_fake + 100 * mae AS gen_loss, d_real + d_fake AS disc_loss
FROM b LEFT JOIN m USING (model, lead)
"""


def reconstruction_scores(spark: SparkSession, root: str, sigma: float = 1.0) -> DataFrame:
    """Autoencoder reconstruction likelihood and latent divergence over observed radar frames."""
    codes = read_table(spark, root, "latent_codes").dropDuplicates(["id", "model", "t"])
    obs = observed(spark, root, codes).select("id", "t", F.col("pixels").alias("x"))
    j = codes.join(obs, ["id", "t"])
    const = 0.5 * math.log(2 * math.pi * sigma * sigma)
    nll = F.aggregate(
        F.zip_with("x", "recon", lambda a, r: (a.cast("double") - r.cast("double")) ** 2 / (2 * sigma * sigma)
                   + F.lit(const)),
        F.lit(0.0), lambda acc, v: acc + v)
    kl = -0.5 * F.aggregate(
        F.zip_with("mu", "logvar", lambda m, lv: 1 + lv.cast("double") - F.exp(lv.cast("double"))
                   - m.cast("double") * m.cast("double")),
        F.lit(0.0), lambda acc, v: acc + v)
    per = j.select("model", nll.alias("nll"), kl.alias("kl"))
    return per.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg("nll").alias("nll"), F.avg("kl").alias("kl"))


RECONSTRUCTION_SCORES_SQL = f"""
WITH o AS ({_OBS_SQL}),
c AS (SELECT DISTINCT ON (id, model, t) * FROM latent_codes),
s AS (SELECT c.model,
        list_sum(list_transform(list_zip(o.pixels, c.recon),
                 lambda p: (p[1] - p[2]) ^ 2 / 2.0 + 0.5 * ln(2 * pi()))) AS nll,
        -0.5 * list_sum(list_transform(list_zip(c.mu, c.logvar),
                 lambda p: 1 + p[2] - exp(p[2]) - p[1] ^ 2)) AS kl
      FROM c JOIN o ON o.id = c.id AND o.t = c.t)
SELECT model, count(*)::BIGINT AS n, avg(nll) AS nll, avg(kl) AS kl FROM s GROUP BY model
"""


FORECAST_SCORES_SQL = f"""
SELECT model, lead, hits, misses, false_alarms, correct_rejections, csi FROM ({CONTINGENCY_STATS_SQL})
"""
