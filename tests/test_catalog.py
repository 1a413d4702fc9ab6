import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from squall.plans import catalog as C
from squall.schemas import CATALOG

from conftest import assert_same, data_dir

CASES = [
    (C.valid_events, C.VALID_EVENTS_SQL),
    (C.cleaned_catalog, C.CLEAN_CATALOG_SQL),
    (C.list_payload_files, C.LIST_PAYLOAD_FILES_SQL),
    (C.audit_incomplete_events, C.AUDIT_INCOMPLETE_EVENTS_SQL),
    (C.orphan_storm_events, C.ORPHAN_STORM_EVENTS_SQL),
    (C.complete_events, C.COMPLETE_EVENTS_SQL),
    (C.unambiguous_events, C.UNAMBIGUOUS_EVENTS_SQL),
    (C.sample_index, C.SAMPLE_INDEX_SQL),
    (C.referenced_files, C.REFERENCED_FILES_SQL),
    (C.events_in_time_range, C.EVENTS_IN_TIME_RANGE_SQL),
    (C.events_by_calendar, C.EVENTS_BY_CALENDAR_SQL),
    (C.lookup_event, C.LOOKUP_EVENT_SQL),
    (C.nth_event, C.NTH_EVENT_SQL),
    (C.split_by_time, C.SPLIT_BY_TIME_SQL),
    (C.frame_times, C.FRAME_TIMES_SQL),
    (C.unwrap_samples, C.UNWRAP_TIME_SQL),
    (C.attach_metadata, C.ATTACH_METADATA_SQL),
    (C.projection_params, C.PROJECTION_PARAMS_SQL),
    (C.laea_forward, C.LAEA_FORWARD_SQL),
    (C.laea_inverse, C.LAEA_INVERSE_SQL),
    (C.geolocate_grid, C.GEOLOCATE_GRID_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_job_matches_sql(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root, digits=5)


def test_pixel_positions_are_worked_out_by_all_tasks_alike(spark, tmp_path):
    grid = {"img_type": "lght", "file_name": "a", "file_index": 0, "proj": "+proj=laea +lat_0=38 +lon_0=-98 +a=6370997.0",
            "llcrnrlat": 35.0, "llcrnrlon": -100.0, "size_x": 4, "size_y": 3, "height_m": 3000.0, "width_m": 4000.0}
    rows = [grid | {"id": f"R{i}"} for i in range(21)]
    rows += [grid | {"id": "R0", "file_name": "b", "size_x": 9}] * 50
    rows += [grid | {"id": None}, grid | {"id": "no projection", "proj": None}, grid | {"id": "no corner", "llcrnrlat": None}]
    rows += [grid | {"id": "other channel", "img_type": "vil"}]
    pq.write_table(spark.createDataFrame(rows, CATALOG).toArrow(), tmp_path / "event_catalog.parquet")
    pixels = C.geolocate_grid(spark, str(tmp_path))
    assert [r["count"] for r in pixels.groupBy(F.spark_partition_id()).count().collect()] == [3 * 12] * 8
    assert_same(pixels, C.GEOLOCATE_GRID_SQL, str(tmp_path), digits=5)


def test_pixels_of_an_event_without_a_grid_or_of_no_event_are_none(spark, tmp_path):
    for name, rows in (("no size", [{"id": "R0", "img_type": "lght", "file_name": "a", "file_index": 0}]), ("empty", [])):
        spark.createDataFrame(rows, CATALOG).write.parquet(str(tmp_path / name / "event_catalog.parquet"))
        assert C.geolocate_grid(spark, str(tmp_path / name)).collect() == []


def test_clean_catalog_round_trips(spark, small):
    saved = C.clean_catalog(spark, small, header=True)
    assert_same(saved, C.CLEAN_CATALOG_SQL, small)


def test_enriched_export_reads_back(spark, small):
    rows = C.enriched_rows(spark, small)
    back = C.enrich_catalog_export(spark, small)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_enriched_rows_match_sql(spark, small):
    assert_same(C.enriched_rows(spark, small), C.ENRICH_CATALOG_EXPORT_SQL, small, digits=5)


def test_catalog_etl_and_load(spark, small):
    table = C.catalog_etl(spark, small)
    assert len(table.columns) == 54
    assert_same(table, C.ENRICH_CATALOG_EXPORT_SQL.replace("FROM event_catalog c", f"FROM ({C.CLEAN_CATALOG_SQL}) c"), small, digits=5)
    loaded = C.load_enriched_table(spark, small)
    assert loaded.count() == spark.read.parquet(f"{small}/event_catalog.parquet").count()
