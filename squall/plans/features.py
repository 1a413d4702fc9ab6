"""Feature-distance and human-judgement jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import features as ft
from squall.sources.tables import read_table


def _fm(spark, root):
    return read_table(spark, root, "feature_maps")


def gram_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Uncentred Gram matrix of feature channels per frame, source and layer."""
    return ft.gram_matrix(_fm(spark, root))


GRAM_MATRIX_SQL = """
SELECT id, start, lead, source, layer, (c - 1)::INTEGER AS c, (d - 1)::INTEGER AS d,
       avg(CAST(feats[c] AS DOUBLE) * CAST(feats[d] AS DOUBLE)) AS g
FROM feature_maps, LATERAL (SELECT c.c, d.d FROM range(1, len(feats) + 1) c(c), range(1, len(feats) + 1) d(d)) x
GROUP BY id, start, lead, source, layer, c, d
"""


def style_content_distance(spark: SparkSession, root: str) -> DataFrame:
    """Style plus content distance of each model to the observed features, summed over frames."""
    per_frame = ft.style_content(_fm(spark, root))
    return per_frame.groupBy("id", "start", "model").agg(
        F.sum("style").alias("style"), F.sum("content").alias("content"),
        F.sum(F.col("style") + F.col("content")).alias("total"))


STYLE_CONTENT_DISTANCE_SQL = f"""
WITH g AS ({GRAM_MATRIX_SQL.replace("FROM feature_maps,", "FROM feature_maps WHERE layer IN (1, 2) AND true,")}),
st AS (SELECT m.id, m.start, m.lead, m.source AS model, sum((m.g - t.g) ^ 2) AS style
       FROM g m JOIN g t ON t.source = 'truth' AND m.source <> 'truth' AND m.id = t.id AND m.start = t.start
        AND m.lead = t.lead AND m.layer = t.layer AND m.c = t.c AND m.d = t.d
       GROUP BY ALL),
ct AS (SELECT m.id, m.start, m.lead, m.source AS model,
              sum(list_sum(list_transform(list_zip(m.feats, t.feats), lambda p: (CAST(p[1] AS DOUBLE) - p[2]) ^ 2)))
                AS content
       FROM feature_maps m JOIN feature_maps t ON t.source = 'truth' AND m.source <> 'truth' AND m.id = t.id
        AND m.start = t.start AND m.lead = t.lead AND m.layer = t.layer AND m.loc = t.loc
       WHERE m.layer = 3 GROUP BY ALL)
SELECT id, start, model, sum(style) AS style, sum(content) AS content, sum(style + content) AS total
FROM st JOIN ct USING (id, start, lead, model) GROUP BY id, start, model
"""
STYLE_CONTENT_DISTANCE_SQL = STYLE_CONTENT_DISTANCE_SQL.replace(
    "FROM feature_maps WHERE layer IN (1, 2) AND true, LATERAL",
    "FROM (SELECT * FROM feature_maps WHERE layer IN (1, 2)) feature_maps, LATERAL")


def feature_mse(spark: SparkSession, root: str, skip: int = 1) -> DataFrame:
    """Mean squared feature difference per event window and model, over every ``skip``-th lead."""
    per_frame = ft.feature_mse(_fm(spark, root).where(F.pmod(F.col("lead") - 1, F.lit(skip)) == 0))
    return per_frame.groupBy("id", "start", "model").agg(F.avg("feature_mse").alias("feature_mse"))


FEATURE_MSE_SQL = """
WITH p AS (
  SELECT m.id, m.start, m.lead, m.source AS model,
         sum(list_sum(list_transform(list_zip(m.feats, t.feats), lambda p: (CAST(p[1] AS DOUBLE) - p[2]) ^ 2)))
           / sum(len(m.feats)) AS v
  FROM feature_maps m JOIN feature_maps t ON t.source = 'truth' AND m.source <> 'truth' AND m.id = t.id
   AND m.start = t.start AND m.lead = t.lead AND m.layer = t.layer AND m.loc = t.loc
  GROUP BY ALL)
SELECT id, start, model, avg(v) AS feature_mse FROM p GROUP BY id, start, model
"""


def perceptual_distance(spark: SparkSession, root: str) -> DataFrame:
    """Learned-style perceptual distance per forecast frame and model (unit channel weights)."""
    return ft.perceptual_distance(_fm(spark, root)).select("id", "start", "lead", "model", "distance")


PERCEPTUAL_DISTANCE_SQL = """
WITH n AS (
  SELECT *, list_transform(feats, lambda v: CAST(v AS DOUBLE)
              / (sqrt(list_sum(list_transform(feats, lambda u: CAST(u AS DOUBLE) * u))) + 1e-10)) AS nf
  FROM feature_maps),
l AS (SELECT m.id, m.start, m.lead, m.source AS model, m.layer,
             avg(list_sum(list_transform(list_zip(m.nf, t.nf), lambda p: (p[1] - p[2]) ^ 2))) AS dl
      FROM n m JOIN n t ON t.source = 'truth' AND m.source <> 'truth' AND m.id = t.id AND m.start = t.start
       AND m.lead = t.lead AND m.layer = t.layer AND m.loc = t.loc
      GROUP BY ALL)
SELECT id, start, lead, model, sum(dl) AS distance FROM l GROUP BY id, start, lead, model
"""


def perceptual_distance_map(spark: SparkSession, root: str) -> DataFrame:
    """Where in each forecast frame the perceptual distance arises, on the radar grid."""
    return ft.perceptual_distance_map(_fm(spark, root))


def distance_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Mean perceptual distance per model and lead; every frame weighs the same."""
    d = ft.perceptual_distance(_fm(spark, root))
    return d.groupBy("model", "lead").agg(F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean_distance"))


DISTANCE_BY_LEAD_SQL = f"""
SELECT model, lead, count(*)::BIGINT AS n, avg(distance) AS mean_distance FROM ({PERCEPTUAL_DISTANCE_SQL})
GROUP BY model, lead
"""


def two_afc_score(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the stored distances with human two-alternative choices, per judgement set."""
    return ft.two_afc_score(read_table(spark, root, "afc_trials"))


TWO_AFC_SCORE_SQL = """
SELECT dataset, count(*)::BIGINT AS n,
       avg(CASE WHEN d0 < d1 THEN 1 - judge WHEN d1 < d0 THEN judge ELSE 0.5 END) AS score
FROM afc_trials WHERE d0 IS NOT NULL AND d1 IS NOT NULL GROUP BY dataset
"""


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the distance at detecting judged sameness, as the cut rises."""
    return ft.precision_recall_curve(read_table(spark, root, "jnd_pairs")) \
        .select("dataset", "pair_id", "rank", "tp", "fp", "precision", "recall")


PRECISION_RECALL_CURVE_SQL = """
WITH x AS (SELECT *, CAST(same AS DECIMAL(38, 12)) AS s FROM jnd_pairs),
c AS (
  SELECT dataset, pair_id, row_number() OVER w AS rank, CAST(sum(s) OVER w AS DOUBLE) AS tp,
         CAST(sum(1 - s) OVER w AS DOUBLE) AS fp, CAST(sum(s) OVER (PARTITION BY dataset) AS DOUBLE) AS total
  FROM x WINDOW w AS (PARTITION BY dataset ORDER BY distance, pair_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT dataset, pair_id, rank::BIGINT AS rank, tp, fp, tp / (tp + fp) AS precision,
       CASE WHEN total <> 0 THEN tp / total END AS recall
FROM c
"""


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """All-point and eleven-point average precision per judgement set."""
    curve = ft.precision_recall_curve(read_table(spark, root, "jnd_pairs"))
    return ft.average_precision(curve)


AVERAGE_PRECISION_SQL = f"""
WITH c AS (
  SELECT p.dataset, distance, p.pair_id, same, total, precision, recall
  FROM ({PRECISION_RECALL_CURVE_SQL.replace("tp / total END AS recall", "tp / total END AS recall, total")}) p
  JOIN jnd_pairs j USING (pair_id)),
e AS (SELECT *, max(precision) OVER (PARTITION BY dataset ORDER BY distance, pair_id
                                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS env FROM c),
ap AS (SELECT dataset, sum(CASE WHEN total <> 0 THEN same / total END * env) AS ap FROM e GROUP BY dataset),
lv AS (SELECT k * CAST(0.1 AS DOUBLE) AS r FROM range(11) t(k)),
b AS (SELECT d.dataset, lv.r, coalesce(max(c.precision) FILTER (WHERE c.recall >= lv.r), 0) AS p
      FROM (SELECT DISTINCT dataset FROM jnd_pairs) d CROSS JOIN lv LEFT JOIN c ON c.dataset = d.dataset
      GROUP BY d.dataset, lv.r)
SELECT ap.dataset, ap.ap, avg(b.p) AS ap11 FROM ap JOIN b USING (dataset) GROUP BY ap.dataset, ap.ap
"""
