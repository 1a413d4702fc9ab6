from pyspark.sql import functions as F

from squall.plans import lightning as L
from squall.plans import models as M
from squall.streaming import jobs as S

from conftest import assert_same, data_dir


def test_catalog_upsert_one_row_per_key(spark, odd, tmp_path):
    out = S.catalog_upsert_stream(spark, odd, str(tmp_path / "t"), str(tmp_path / "ck"))
    keys = ["id", "img_type", "file_name", "file_index"]
    sql = "SELECT DISTINCT id, img_type, file_name, file_index FROM event_catalog"
    assert_same(out.select(*keys), sql, odd)
    assert out.count() == out.select(*keys).distinct().count()


def test_catalog_upsert_restart_keeps_table(spark, small, tmp_path):
    t, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    first = S.catalog_upsert_stream(spark, small, t, ck).count()
    again = S.catalog_upsert_stream(spark, small, t, ck).count()
    assert first == again


def test_catalog_upsert_over_deliveries_and_replays(spark, small, tmp_path):
    catalog = spark.read.parquet(f"{small}/event_catalog.parquet").dropDuplicates(S.CATALOG_KEY)
    folder, target = str(tmp_path / "in" / "event_catalog.parquet"), str(tmp_path / "t")
    catalog.repartition(3).write.parquet(folder)
    assert S.catalog_upsert_stream(spark, str(tmp_path / "in"), target).exceptAll(catalog).isEmpty()

    newer = catalog.where("img_type = 'vil'").withColumn("data_max", F.lit(-1.0))
    newer.coalesce(1).write.mode("append").parquet(folder)
    expected = catalog.where("img_type <> 'vil'").unionByName(newer)
    out = S.catalog_upsert_stream(spark, str(tmp_path / "in"), target)
    assert out.exceptAll(expected).isEmpty() and out.count() == expected.count()

    S.upsert_catalog_batch(newer, 3, target)
    again = S.current_catalog(spark, target)
    assert again.exceptAll(expected).isEmpty() and again.count() == expected.count()


def test_flash_stream_equals_batch_grid(spark, odd, tmp_path):
    out = S.flash_grid_stream(spark, odd, str(tmp_path / "t"), str(tmp_path / "ck"))
    sql = f"""SELECT id, t, sum(n)::BIGINT AS n_flashes, count(*)::BIGINT AS n_cells
              FROM ({L.GRID_FLASHES_SQL}) GROUP BY id, t"""
    assert_same(out, sql, odd)
    again = S.flash_grid_stream(spark, odd, str(tmp_path / "t"), str(tmp_path / "ck"))
    assert_same(again, sql, odd)


def test_forecast_stream_equals_batch_counts(spark, small, tmp_path):
    out = S.forecast_scores_stream(spark, small, str(tmp_path / "t"), str(tmp_path / "ck"))
    sql = f"""SELECT model, lead, hits, misses, false_alarms, correct_rejections, csi
              FROM ({M.CONTINGENCY_STATS_SQL})"""
    assert_same(out, sql, small)


def test_flash_stream_over_part_files_in_any_order(spark, odd, tmp_path):
    flashes = spark.read.parquet(f"{odd}/flash_points.parquet")
    flashes.orderBy(F.desc("received_utc")).repartition(3).write.parquet(str(tmp_path / "in" / "flash_points.parquet"))
    flashes.limit(50).write.mode("append").parquet(str(tmp_path / "in" / "flash_points.parquet"))
    out = S.flash_grid_stream(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck"))
    sql = f"""SELECT id, t, sum(n)::BIGINT AS n_flashes, count(*)::BIGINT AS n_cells
              FROM ({L.GRID_FLASHES_SQL}) GROUP BY id, t"""
    assert_same(out, sql, odd)


def test_catalog_snapshots_hold_the_latest_rows(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "MERGED_BATCHES", 2)
    catalog, target = spark.read.parquet(f"{small}/event_catalog.parquet").dropDuplicates(S.CATALOG_KEY), str(tmp_path / "t")
    channels = [r.img_type for r in catalog.select("img_type").distinct().orderBy("img_type").collect()]
    expected = catalog.limit(0)
    for epoch, channel in enumerate([*channels, channels[0]]):
        batch = catalog.where(F.col("img_type") == channel).withColumn("data_max", F.lit(float(epoch)))
        S.upsert_catalog_batch(batch, epoch, target)
        S.upsert_catalog_batch(batch, epoch, target)  # a replay after a stop
        expected = expected.where(F.col("img_type") != channel).unionByName(batch)
        now = S.current_catalog(spark, target)
        assert now.count() == expected.count() and now.exceptAll(expected).isEmpty()
    merged = spark.read.parquet(f"{target}/{S.SNAPSHOT}")
    assert {r.epoch for r in merged.select("epoch").distinct().collect()} == {3, 5}


def test_flash_totals_are_current_after_every_batch(spark, odd, tmp_path):
    flashes, folder = spark.read.parquet(f"{odd}/flash_points.parquet"), str(tmp_path / "in" / "flash_points.parquet")
    sql = f"SELECT id, t, sum(n)::BIGINT AS n_flashes, count(*)::BIGINT AS n_cells FROM ({L.GRID_FLASHES_SQL}) GROUP BY id, t"
    for part in range(3):
        flashes.where(F.pmod(F.xxhash64("lat", "x"), F.lit(3)) <= part).coalesce(1).write.mode("append").parquet(folder)
        S.flash_grid_stream(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck"))
        sofar = str(tmp_path / f"sofar{part}")
        spark.read.parquet(folder).coalesce(1).write.parquet(sofar)
        totals = spark.read.parquet(str(tmp_path / "t" / "totals")).drop("part")
        assert_same(totals, sql.replace("flash_points", f"read_parquet('{sofar}/*.parquet')"), odd)


def test_streams_without_rows_or_matches(spark, small, tmp_path):
    for name in ("flash_points", "model_forecasts", "raster_frames"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert S.forecast_scores_stream(spark, f"{tmp_path}/none").count() == 0
    assert S.flash_grid_stream(spark, f"{tmp_path}/none").count() == 0
    spark.read.parquet(f"{small}/model_forecasts.parquet").repartition(2).write.parquet(f"{tmp_path}/unseen/model_forecasts.parquet")
    spark.read.parquet(f"{small}/raster_frames.parquet").limit(0).write.parquet(f"{tmp_path}/unseen/raster_frames.parquet")
    assert S.forecast_scores_stream(spark, f"{tmp_path}/unseen").count() == 0


def test_many_small_files_are_taken_together(spark, small, tmp_path):
    folder = str(tmp_path / "in" / "flash_points.parquet")
    spark.read.parquet(f"{small}/flash_points.parquet").repartition(6).write.parquet(folder)
    target = tmp_path / "t"
    out = S.flash_grid_stream(spark, str(tmp_path / "in"), str(target), str(tmp_path / "ck"))
    assert_same(out, L.FLASH_TOTALS_SQL, small)
    assert len(list((target / "flashes").glob("epoch=*"))) == 1


def test_forecast_scoring_sends_no_table_through_the_driver(spark, small, tmp_path, monkeypatch):
    plans, write = [], S._overwrite_partitions

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(S, "_overwrite_partitions", noted)
    spark.read.parquet(f"{small}/model_forecasts.parquet").repartition(2).write.parquet(f"{tmp_path}/in/model_forecasts.parquet")
    spark.read.parquet(f"{small}/raster_frames.parquet").write.parquet(f"{tmp_path}/in/raster_frames.parquet")
    S.forecast_scores_stream(spark, f"{tmp_path}/in", max_files=1)
    assert len(plans) == 4 and any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)
