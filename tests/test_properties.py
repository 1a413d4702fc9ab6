import numpy as np
from pyspark.sql import functions as F

from squall.functions import geo
from squall.functions.columns import zscore_pixels
from squall.operators import frames as fr
from squall.operators import verify as vf
from squall.plans import catalog as C
from squall.plans import lightning as L
from squall.plans import models as M
from squall.sources.tables import read_table

from conftest import duck


def test_counts_add_up_to_valid_pairs(spark, odd):
    pairs = M.stored_pairs(spark, odd)
    counts = vf.contingency_counts(pairs, ["model", "lead"]).collect()
    valid = {(r.model, r.lead): r["count"] for r in
             pairs.where(vf.valid_pair()).groupBy("model", "lead").count().collect()}
    for r in counts:
        assert r.hits + r.misses + r.false_alarms + r.correct_rejections == valid.get((r.model, r.lead), 0)


def test_grid_counts_sum_to_in_bounds_flashes(spark, odd):
    total = L.grid_flashes(spark, odd).agg(F.sum("n")).collect()[0][0]
    want = duck(odd).execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM flash_points) WHERE t_sec IS NOT NULL "
        "AND x >= 0 AND x < 48 AND y >= 0 AND y < 48").fetchall()[0][0]
    assert total == want


def test_projection_round_trip(spark, small):
    g = C.lightning_geometry(spark, small)
    fwd = C.laea_forward(spark, small).join(g, "id")
    x_m = F.col("x0") + F.col("px") * F.col("pixel_w")
    y_m = F.col("y0") + F.col("py") * F.col("pixel_h")
    lon, lat = geo.laea_inverse(x_m, y_m, "lon_0", "lat_0", "radius")
    rows = fwd.select("lat", "lon", lat.alias("lat2"), lon.alias("lon2")).collect()
    assert rows
    err = max(max(abs(r.lat - r.lat2), abs(r.lon - r.lon2)) for r in rows)
    assert err < 1e-8


def test_zscore_round_trip(spark, small):
    frames = fr.usable_frames(read_table(spark, small, "raster_frames"), "vil")
    back = frames.select("pixels", zscore_pixels(zscore_pixels("pixels", "vil"), "vil", reverse=True).alias("b"))
    for r in back.limit(200).collect():
        np.testing.assert_allclose(r.b, r.pixels, atol=1e-9)


def test_restack_then_unwrap_gives_the_frames(spark, small):
    frames = fr.usable_frames(read_table(spark, small, "raster_frames"), "vil")
    stacked = fr.restack_frames(frames)
    unwrapped = fr.unwrap_frames(stacked)
    a = sorted((r.file_name, r.file_index, tuple(r.pixels)) for r in frames.select("file_name", "file_index", "pixels").collect())
    b = sorted((r.file_name, r.file_index, tuple(r.pixels)) for r in unwrapped.collect())
    assert a == b


def test_results_ignore_partition_count(spark, odd):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        three = sorted(map(tuple, M.contingency_stats(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    eight = sorted(map(tuple, M.contingency_stats(spark, odd).collect()))
    assert three == eight
