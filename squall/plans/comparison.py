"""Whether one forecast model beats another, beyond what differs from event to event."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.plans.models import _OBS_SQL, PAIR_TRUTH_PRED_SQL, observed
from squall.schemas import EVENT_THRESHOLD, N_IN, N_OUT
from squall.session import work_path
from squall.sources.tables import read_table

PAIR = ["model_a", "model_b", "lead"]
#: Hits, and pixels that are a hit, a miss or a false alarm, of either model.
SUMS = ["hits_a", "any_a", "hits_b", "any_b"]


def paired_counts(forecasts: DataFrame, radar: DataFrame, threshold: float) -> DataFrame:
    """Counts per event for every two models and lead, over the pixels that both forecast and that were observed.

    ``persistence``, the last frame before a window's forecasts, is one of the models. The
    forecasts and frames of an event meet in one task as they are; only counts leave it.
    """
    def count(stored: pa.Table, seen: pa.Table) -> pa.Table:
        def frames(table: pa.Table, *key: str) -> dict:
            table = table.combine_chunks()
            names = zip(*(table[k].to_pylist() for k in key), strict=True)
            return {name: (h, w, table["pixels"][i].values.to_numpy(zero_copy_only=False).astype(np.float64))
                    for i, (name, h, w) in enumerate(zip(names, table["h"].to_pylist(), table["w"].to_pylist(), strict=True))}

        radar_at, windows, sums = frames(seen, "t"), {}, {}
        for (model, start, lead), forecast in frames(stored, "model", "start", "lead").items():
            windows.setdefault((start, lead), {})[model] = forecast
        for (start, lead), models in windows.items():
            last, truth = radar_at.get((start + N_IN - 1,)), radar_at.get((start + N_IN - 1 + lead,))
            if truth is None:
                continue
            if last is not None and 1 <= lead <= N_OUT:
                models["persistence"] = last
            alike = {m: f[2] for m, f in models.items() if f[:2] == truth[:2] and len(f[2]) == len(truth[2])}
            for a, b in combinations(sorted(alike), 2):
                known = ~np.isnan(alike[a] + alike[b] + truth[2])
                if known.any():
                    storm = truth[2][known] >= threshold
                    flags = [alike[m][known] >= threshold for m in (a, b)]
                    new = np.array([np.count_nonzero(c) for f in flags for c in (f & storm, f | storm)])
                    sums[a, b, lead] = sums.get((a, b, lead), 0) + new
        rows = [dict(zip(["id", *PAIR, *SUMS], [stored["id"][0].as_py(), *pair, *map(int, n)], strict=True)) for pair, n in sums.items()]
        return pa.Table.from_pylist(rows, pa.schema([("id", pa.string()), ("model_a", pa.string()), ("model_b", pa.string()), ("lead", pa.int32()),
                                                     *[(s, pa.int64()) for s in SUMS]]))

    schema = "id string, model_a string, model_b string, lead int, " + ", ".join(f"{s} long" for s in SUMS)
    stored = forecasts.select("id", "model", "start", "lead", "h", "w", "pixels").groupBy("id")
    return stored.cogroup(radar.select("id", "t", "h", "w", "pixels").groupBy("id")).applyInArrow(count, schema)


def threat_score(hits: Column, either: Column) -> Column:
    return F.when(either > 0, hits / either).otherwise(1.0)


def model_skill_differences(spark: SparkSession, root: str, threshold: float = EVENT_THRESHOLD, out: str | None = None) -> DataFrame:
    """Difference of the threat scores of every two models per lead, with its standard error between events.

    The error is what the difference varies by as each event in turn is left out. Counts per
    event are written to ``out`` once and read for both the totals and the error.
    """
    out = out or work_path(spark, "model_differences")
    forecasts = read_table(spark, root, "model_forecasts")
    made = paired_counts(forecasts, observed(spark, root, forecasts), threshold)
    made.write.mode("overwrite").parquet(out)
    events = spark.read.schema(made.schema).parquet(out)

    total = events.groupBy(PAIR).agg(F.count("*").alias("n_events"), *[F.sum(s).alias(f"all_{s}") for s in SUMS])
    scores = [threat_score(F.col(f"all_hits_{m}"), F.col(f"all_any_{m}")) for m in "ab"]
    without = [threat_score(F.col(f"all_hits_{m}") - F.col(f"hits_{m}"), F.col(f"all_any_{m}") - F.col(f"any_{m}")) for m in "ab"]
    spread = events.join(total, PAIR).groupBy(*PAIR, "n_events", scores[0].alias("csi_a"), scores[1].alias("csi_b")).agg(
        F.var_pop(without[0] - without[1]).alias("spread"))
    error = F.sqrt((F.col("n_events") - 1) * F.col("spread"))
    return spread.select(*PAIR, "n_events", "csi_a", "csi_b", (F.col("csi_a") - F.col("csi_b")).alias("diff"),
                         F.when(F.col("n_events") > 1, F.when(error < 1e-12, 0.0).otherwise(error)).alias("std_error"))


def _csi_sql(hits: str, either: str) -> str:
    return f"(CASE WHEN {either} > 0 THEN ({hits}) / ({either}) ELSE 1.0 END)"


MODEL_SKILL_DIFFERENCES_SQL = f"""
WITH o AS ({_OBS_SQL}),
p AS (SELECT model, id, start, lead, k, truth, pred FROM ({PAIR_TRUTH_PRED_SQL}) WHERE NOT isnan(truth) AND NOT isnan(pred)
      UNION ALL
      SELECT 'persistence', a.id, a.t - 12, b.t - a.t, generate_subscripts(a.pixels, 1) - 1, unnest(b.pixels)::DOUBLE, unnest(a.pixels)::DOUBLE
      FROM o a JOIN o b ON a.id = b.id AND b.t - a.t BETWEEN 1 AND 12 AND a.h = b.h AND a.w = b.w
      WHERE (a.id, a.t - 12) IN (SELECT (id, start) FROM model_forecasts)),
e AS (SELECT a.model AS model_a, b.model AS model_b, a.lead::INTEGER AS lead, a.id,
             count(*) FILTER (WHERE a.truth >= 74 AND a.pred >= 74) AS ha, count(*) FILTER (WHERE a.truth >= 74 OR a.pred >= 74) AS na,
             count(*) FILTER (WHERE a.truth >= 74 AND b.pred >= 74) AS hb, count(*) FILTER (WHERE a.truth >= 74 OR b.pred >= 74) AS nb
      FROM p a JOIN p b ON a.id = b.id AND a.start = b.start AND a.lead = b.lead AND a.k = b.k AND a.model < b.model GROUP BY ALL),
s AS (SELECT model_a, model_b, lead, count(*) AS n, sum(ha) AS sha, sum(na) AS sna, sum(hb) AS shb, sum(nb) AS snb FROM e GROUP BY ALL),
d AS (SELECT s.*, {_csi_sql('sha - ha', 'sna - na')} - {_csi_sql('shb - hb', 'snb - nb')} AS d FROM e JOIN s USING (model_a, model_b, lead))
SELECT model_a, model_b, lead, n::BIGINT AS n_events, {_csi_sql('sha', 'sna')} AS csi_a, {_csi_sql('shb', 'snb')} AS csi_b,
       {_csi_sql('sha', 'sna')} - {_csi_sql('shb', 'snb')} AS diff, CASE WHEN n > 1 THEN sqrt((n - 1) * var_pop(d)) END AS std_error
FROM d GROUP BY model_a, model_b, lead, n, sha, sna, shb, snb
"""
