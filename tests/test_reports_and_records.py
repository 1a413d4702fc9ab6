"""Audits, report jobs and the record reader against DuckDB and plain Python."""

import csv
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions import geo
from squall.plans import catalog, comparison, datasets, lightning, models, reports
from squall.schemas import CATALOG
from squall.sources import records

from conftest import assert_same, data_dir

CASES = [
    (reports.storm_impact_summary, reports.STORM_IMPACT_SUMMARY_SQL),
    (reports.radar_at_reports, reports.RADAR_AT_REPORTS_SQL),
    (datasets.nowcast_exclusions, datasets.NOWCAST_EXCLUSIONS_SQL),
    (lightning.flash_radar_agreement, lightning.FLASH_RADAR_AGREEMENT_SQL),
    (models.skill_by_month, models.SKILL_BY_MONTH_SQL),
    (reports.reports_in_view, reports.REPORTS_IN_VIEW_SQL),
    (comparison.model_skill_differences, comparison.MODEL_SKILL_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder), digits=5)


def test_used_events_are_those_of_the_training_set(spark):
    root = data_dir("sf0.01")
    used = {r.id for r in datasets.nowcast_exclusions(spark, root).where("status = 'used'").collect()}
    assert used == {r.id for r in datasets.nowcast_windows(spark, root).select("id").distinct().collect()} and used


def test_reports_of_other_events_are_seen(spark, tmp_path):
    """Reports under made-up event numbers, with months in small letters and some unreadable times."""
    spark.read.parquet(f"{data_dir('sf0.01')}/event_catalog.parquet").write.parquet(f"{tmp_path}/event_catalog.parquet")
    moved = spark.read.parquet(f"{data_dir('sf0.01')}/storm_reports.parquet").withColumns({
        "event_id": F.col("event_id") + 5_000_000, "begin_date_time": F.when(F.col("event_id") % 5 == 0, "31-FEB-19 10:00:00").otherwise(F.lower("begin_date_time"))})
    moved.write.parquet(f"{tmp_path}/storm_reports.parquet")
    found = reports.reports_in_view(spark, str(tmp_path))
    assert_same(found, reports.REPORTS_IN_VIEW_SQL, str(tmp_path))
    assert found.count() > 5 and found.where("own").isEmpty()


def test_cells_hold_every_point_of_a_grid(spark):
    rng = np.random.default_rng(8)
    grids = [tuple(map(float, (i, rng.uniform(-180, 180), rng.uniform(-90, 90), 6.4e6, *rng.uniform(-6e6, 6e6, 2), *rng.uniform(1e4, 3e6, 2)))) for i in range(40)]
    made = spark.createDataFrame(grids, "grid double, lon_0 double, lat_0 double, radius double, x0 double, y0 double, width_m double, height_m double")
    points = made.crossJoin(spark.range(400)).withColumns({"x": F.col("x0") + F.rand(1) * F.col("width_m"), "y": F.col("y0") + F.rand(2) * F.col("height_m")})
    lon, lat = geo.laea_inverse("x", "y", "lon_0", "lat_0", "radius")
    rows = points.where("hypot(x, y) < 2 * radius").select("grid", geo.place_cell(lon, lat).alias("cell")).distinct().collect()
    cells = {g[0]: set(geo.grid_cells(*g[1:])) for g in grids}
    assert len(rows) > 100 and all(r.cell in cells[r.grid] for r in rows)
    assert geo.grid_cells(0.0, 0.0, float("nan"), 0.0, 0.0, 1.0, 1.0) == []


def test_amounts_in_dollars(spark):
    made = {"10.00K": 10_000, " 1.5m ": 1_500_000, "2B": 2e9, "250": 250, "0": 0, "": None, "K": None, "1.5.2K": None, "5 K": None, "-3K": None, "1.K": None, None: None}
    rows = spark.createDataFrame([(k,) for k in made], "t string").select("t", reports.dollars("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == made


def test_agreement_equals_numpy_on_made_up_frames(spark, tmp_path):
    rng = np.random.default_rng(3)
    pixels = rng.integers(0, 255, 36)
    spark.createDataFrame([("e", "lght")], "id string, img_type string").write.parquet(f"{tmp_path}/event_catalog.parquet")
    frame = "file_name string, file_index long, id string, channel string, t int, h int, w int, pixels array<short>"
    frames = [("f", 0, "e", "vil", t, 4, 9, [7] * 36 if t == 1 else pixels.tolist()) for t in (0, 1, 2)]
    spark.createDataFrame(frames, frame).write.parquet(f"{tmp_path}/raster_frames.parquet")
    points = [("e", -7200.0 + 600 * (i % 2), 0.0, 0.0, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 48, (60, 2)))]
    points = spark.createDataFrame(points, "id string, t_sec double, lat float, lon float, x double, y double").withColumn("received_utc", F.lit("2019-01-01").cast("timestamp"))
    points.write.parquet(f"{tmp_path}/flash_points.parquet")
    found = {r.t: r for r in lightning.flash_radar_agreement(spark, str(tmp_path)).collect()}
    for t in (0, 2):
        counts = np.zeros((4, 9))
        for p in points.where(f"t_sec = {-7200 + 300 * t}").collect():
            counts[int(p.y * 4 / 48), int(p.x * 9 / 48)] += 1
        assert found[t].corr == pytest.approx(np.corrcoef(counts.ravel(), pixels)[0, 1]) and found[t].n_flashes == 30
    assert found[1].corr is None and found[1].n_flashes == 0


def test_records_are_read_whole_from_small_splits(spark, tmp_path):
    """Made-up records with quotes, commas and line breaks, in files that are cut anywhere."""
    rng = random.Random(6)
    values = ["", "a", "b,c", 'say ""hi""', "two\nlines", '"', ",\n,", "\n\n", "é\r", "x" * 200]
    rows = [[rng.choice(values) for _ in range(rng.randrange(2, 6))] for _ in range(1500)]
    for part in range(2):
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows(rows[part::2])
        (tmp_path / f"{part}.csv").write_text(text.getvalue(), encoding="utf-8", newline="")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = records.read_records(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count() > 10
        got = found.select(F.transform(records.fields_of("record"), records.plain_value).alias("f")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted([v or "" for v in r.f] for r in got) == sorted(rows)


def test_short_and_long_records_are_set_apart(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    (tmp_path / "d.csv").write_text('a,b\n1,x\n2,"y\nz"\n3\n4,p,\nq,""\n')
    kept, rejected = records.typed_records(records.read_records(spark, str(tmp_path)), schema)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "x"), (2, "y\nz"), (None, "")]
    assert sorted((r.fields, r.n_fields, r.reason) for r in rejected.collect()) == [(["3"], 1, "too few fields"), (["4", "p", ""], 3, "too many fields")]


def test_delivery_is_kept_and_set_aside(spark, tmp_path):
    names = CATALOG.fieldNames()
    whole = ",".join(["R1", "vil/a.h5", "3", "vil", "2019-01-02 03:04:05", *[""] * (len(names) - 5)])
    (tmp_path / "in.csv").write_text(",".join(names) + f"\n{whole}\n{whole},\nR2,f,x,vil\n")
    found = catalog.reject_catalog_lines(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")).collect()
    assert sorted((r.id, r.file_index, r.n_fields) for r in found if r.id == "R1") == [("R1", 3, len(names) + 1)]
    assert [(r.file_index, r.n_fields) for r in found if r.id == "R2"] == [(None, 4)]
    kept = spark.read.parquet(f"{tmp_path}/out/kept").collect()
    assert len(kept) == 1 and kept[0].file_index == 3 and str(kept[0].time_utc) == "2019-01-02 03:04:05"
