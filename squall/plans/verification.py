"""Verification jobs over a data folder: persistence skill, stored-model scores,
histograms, image distances and the model comparison report.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the tables,
and returns a DataFrame. SQL constants beside a job state the same result for
DuckDB over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import frames as fr
from squall.operators import verify as vf
from squall.schemas import EVENT_THRESHOLD, N_IN, N_OUT
from squall.sources.tables import read_table

SCORE_COLUMNS = ["pod", "far", "csi", "bias"]
COUNT_COLUMNS = ["hits", "misses", "false_alarms", "correct_rejections"]


# ---------------------------------------------------------------- persistence skill

def persistence_verification(spark: SparkSession, root: str, threshold: float = EVENT_THRESHOLD,
                             n_in: int = N_IN, n_out: int = N_OUT) -> DataFrame:
    """How good is a persistence forecast at each lead time?

    Over every complete radar sequence and every window start, the last input frame
    forecasts each of the next ``n_out`` frames. Returns contingency counts and
    scores per lead at ``threshold``: one row per lead.
    """
    seq = fr.sequences(read_table(spark, root, "raster_frames"), "vil")
    return vf.contingency_scores(vf.persistence_counts(seq, threshold, n_in, n_out)).select(
        F.col("lead").cast("int"), "n_pairs", *COUNT_COLUMNS, *SCORE_COLUMNS)


# Sequences: usable radar frames once each, events with one payload and all 49 frames.
_SEQ_SQL = """
  WITH f AS (
    SELECT DISTINCT file_name, file_index, id, t, pixels FROM raster_frames
    WHERE channel = 'vil' AND len(pixels) = h * w),
  ev AS (
    SELECT id FROM f GROUP BY id
    HAVING count(DISTINCT (file_name, file_index)) = 1
       AND count(DISTINCT t) FILTER (WHERE t BETWEEN 0 AND 48) = 49)
  SELECT f.* FROM f JOIN ev USING (id)
"""

PERSISTENCE_VERIFICATION_SQL = f"""
WITH seq AS ({_SEQ_SQL}),
pairs AS (
  SELECT b.t - a.t AS lead, unnest(a.pixels) AS pred, unnest(b.pixels) AS truth
  FROM seq a JOIN seq b ON a.id = b.id AND b.t - a.t BETWEEN 1 AND 12
  WHERE a.t BETWEEN 12 AND 36),
c AS (
  SELECT CAST(lead AS INTEGER) AS lead, count(*)::BIGINT AS n_pairs,
         count(*) FILTER (WHERE truth >= 74 AND pred >= 74)::BIGINT AS hits,
         count(*) FILTER (WHERE truth >= 74 AND pred < 74)::BIGINT AS misses,
         count(*) FILTER (WHERE truth < 74 AND pred >= 74)::BIGINT AS false_alarms,
         count(*) FILTER (WHERE truth < 74 AND pred < 74)::BIGINT AS correct_rejections
  FROM pairs GROUP BY lead)
SELECT *,
  CASE WHEN hits + misses > 0 THEN hits / (hits + misses) ELSE 1.0 END AS pod,
  CASE WHEN hits + false_alarms > 0 THEN false_alarms / (hits + false_alarms) ELSE 0.0 END AS far,
  CASE WHEN hits + misses + false_alarms > 0 THEN hits / (hits + misses + false_alarms) ELSE 1.0 END AS csi,
  CASE WHEN hits + misses > 0 THEN (hits + false_alarms) / (hits + misses) ELSE 1.0 END AS bias
FROM c
"""
