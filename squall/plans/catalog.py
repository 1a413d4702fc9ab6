"""Catalog jobs over a data folder: cleaning, enrichment, export and load, event
selection, splits, frame times and geolocation.

Each job takes ``(spark, root)``. SQL constants state the same results for DuckDB
over views named after the tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import geo
from squall.functions.columns import frame_time
from squall.operators import catalog as cat
from squall.operators.sequence import unwrap_time
from squall.schemas import CATALOG, CHANNELS, ENRICHED, FRAME_COUNT, TRAIN_CUTOFF
from squall.session import work_path
from squall.sources import catalog_files as cf
from squall.sources.records import plain_value, read_records, typed_records
from squall.sources.tables import read_table

log = logging.getLogger(__name__)

LOCATOR = ["id", "img_type", "file_name", "file_index", "time_utc"]


def _catalog(spark, root):
    return read_table(spark, root, "event_catalog")


# ------------------------------------------------------------------ cleaning and ETL

def valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose payload file exists and whose event is random or reported."""
    return cat.valid_events(_catalog(spark, root), read_table(spark, root, "payload_files"),
                            read_table(spark, root, "storm_reports"))


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    return valid_rows(spark, root).select("id", "img_type", "file_name", "file_index")


VALID_EVENTS_SQL = """
SELECT id, img_type, file_name, file_index FROM event_catalog c
WHERE file_name IN (SELECT path FROM payload_files)
  AND (starts_with(id, 'R') OR id IN (SELECT 'S' || CAST(event_id AS VARCHAR) FROM storm_reports))
"""


def cleaned_catalog(spark: SparkSession, root: str, channels=CHANNELS) -> DataFrame:
    """Valid rows of events whose valid rows cover every channel; repeats kept."""
    valid = valid_rows(spark, root)
    return cat.keep_events(valid, cat.complete_events(valid, channels)).select(*CATALOG.fieldNames())


CLEAN_CATALOG_SQL = f"""
WITH v AS (
  SELECT * FROM event_catalog
  WHERE file_name IN (SELECT path FROM payload_files)
    AND (starts_with(id, 'R') OR id IN (SELECT 'S' || CAST(event_id AS VARCHAR) FROM storm_reports))),
ok AS (
  SELECT id FROM v WHERE img_type IN ('vis','ir069','ir107','vil','lght')
  GROUP BY id HAVING count(DISTINCT img_type) = 5)
SELECT {', '.join(CATALOG.fieldNames())} FROM v WHERE id IN (SELECT id FROM ok)
"""


def clean_catalog(spark: SparkSession, root: str, header: bool = False, out: str | None = None) -> DataFrame:
    """Keep valid rows of complete events and save them as delimited text.

    Returns the saved catalog read back under its schema; logs the events kept.
    """
    out = out or work_path(spark, "clean_catalog")
    cf.write_catalog(cleaned_catalog(spark, root), out, header=header)
    saved = cf.read_catalog(spark, out, header=header)
    log.info("clean_catalog kept %d events", saved.select("id").distinct().count())
    return saved


def enriched_rows(spark: SparkSession, root: str, catalog: DataFrame | None = None) -> DataFrame:
    reports = read_table(spark, root, "storm_reports")
    return cat.enrich_reports(catalog if catalog is not None else _catalog(spark, root), reports)


def list_orphans(catalog: DataFrame, reports: DataFrame, target: str | None) -> None:
    """Write the storm events that lack a report, by default to a new work folder."""
    target = target or work_path(catalog.sparkSession, "orphan_events")
    cat.orphan_storm_events(catalog, reports).write.mode("overwrite").parquet(target)
    log.info("storm events without a report are listed in %s", target)


def catalog_etl(spark: SparkSession, root: str, mode: str = "overwrite", out: str | None = None,
                orphans: str | None = None) -> DataFrame:
    """Raw catalog, reports and file listing to the typed 54-column enriched table.

    Valid rows of complete events are joined to their storm reports, given WKT
    points and written to ``out`` with an explicit mode; storm events lacking a report
    are listed in the table ``orphans``. Returns the loaded table; logs its row count.
    """
    catalog = read_table(spark, root, "event_catalog")
    reports = read_table(spark, root, "storm_reports")
    files = cf.select_payload_files(read_table(spark, root, "payload_files"), suffix="")
    valid = cat.valid_events(catalog, files, reports)
    kept = cat.keep_events(valid, cat.complete_events(valid))
    list_orphans(catalog, reports, orphans)
    out = out or work_path(spark, "enriched_table")
    cat.enrich_reports(kept, reports).write.mode(mode).parquet(out)
    table = spark.read.schema(ENRICHED).parquet(out)
    log.info("catalog_etl loaded %d rows", table.count())
    return table


def _wkt_sql(lon: str, lat: str) -> str:
    return (f"CASE WHEN {lon} IS NOT NULL AND {lat} IS NOT NULL THEN "
            f"'Point(' || CAST({lon} AS VARCHAR) || ' ' || CAST({lat} AS VARCHAR) || ')' END")


_REPORT_COLS = ENRICHED.fieldNames()[17:50]

_ENRICH_SELECT = (
    ", ".join([f"c.{n}" for n in ENRICHED.fieldNames()[:17]] + [f"r.{n}" for n in _REPORT_COLS])
    + ", " + _wkt_sql("c.llcrnrlon", "c.llcrnrlat") + " AS llcrnr"
    + ", " + _wkt_sql("c.urcrnrlon", "c.urcrnrlat") + " AS urcrnr"
    + ", " + _wkt_sql("r.begin_lon", "r.begin_lat") + " AS begin_loc"
    + ", " + _wkt_sql("r.end_lon", "r.end_lat") + " AS end_loc"
)

# Reports that agree on a key; keys with differing reports allow any one of them, so
# the SQL is a test only where each key's reports agree.
ENRICH_CATALOG_EXPORT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (event_id) 'S' || CAST(event_id AS VARCHAR) AS id, * EXCLUDE (event_id)
           FROM storm_reports ORDER BY event_id, event_narrative, episode_narrative)
SELECT {_ENRICH_SELECT} FROM event_catalog c LEFT JOIN r ON c.id = r.id
"""


def enrich_catalog_export(spark: SparkSession, root: str, sep: str = "^", out: str | None = None,
                          orphans: str | None = None) -> DataFrame:
    """Every catalog row joined to its report, exported as caret-delimited text.

    Returns the export read back; storm events without a report are listed in the
    table ``orphans``.
    """
    out = out or work_path(spark, "enriched_export")
    cf.write_delimited(enriched_rows(spark, root), out, sep=sep)
    list_orphans(_catalog(spark, root), read_table(spark, root, "storm_reports"), orphans)
    return cf.read_delimited(spark, out, ENRICHED, sep=sep)


def load_enriched_table(spark: SparkSession, root: str, mode: str = "overwrite", sep: str = "^", out: str | None = None) -> DataFrame:
    """Export the enriched rows as shards, then load all shards into the typed table ``out``."""
    shards = work_path(spark, "enriched_shards")
    cf.write_delimited(enriched_rows(spark, root), shards, sep=sep)
    table, n = cf.load_table(spark, shards, ENRICHED, out or work_path(spark, "enriched_loaded"), mode=mode, sep=sep)
    log.info("load_enriched_table loaded %d rows", n)
    return table


def list_payload_files(spark: SparkSession, root: str, suffix: str = ".h5", prefix: str = "") -> DataFrame:
    return cf.select_payload_files(read_table(spark, root, "payload_files"), suffix, prefix) \
        .select("path", "size_bytes")


LIST_PAYLOAD_FILES_SQL = "SELECT path, size_bytes FROM payload_files WHERE ends_with(path, '.h5')"


# ------------------------------------------------------------------ audits

def audit_incomplete_events(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return cat.audit_incomplete(_catalog(spark, root), k)


AUDIT_INCOMPLETE_EVENTS_SQL = """
SELECT id, count(*)::BIGINT AS n_rows FROM event_catalog GROUP BY id HAVING count(*) < 5
"""


def orphan_storm_events(spark: SparkSession, root: str) -> DataFrame:
    return cat.orphan_storm_events(_catalog(spark, root), read_table(spark, root, "storm_reports"))


ORPHAN_STORM_EVENTS_SQL = """
SELECT id, count(*)::BIGINT AS n_rows FROM event_catalog
WHERE starts_with(id, 'S') AND id NOT IN (SELECT 'S' || CAST(event_id AS VARCHAR) FROM storm_reports)
GROUP BY id
"""


def complete_events(spark: SparkSession, root: str) -> DataFrame:
    return cat.complete_events(_catalog(spark, root))


COMPLETE_EVENTS_SQL = """
SELECT id, count(*)::BIGINT AS n_rows FROM event_catalog
WHERE img_type IN ('vis','ir069','ir107','vil','lght')
GROUP BY id HAVING count(DISTINCT img_type) = 5
"""


def unambiguous_events(spark: SparkSession, root: str) -> DataFrame:
    return cat.unambiguous_events(_catalog(spark, root))


_UNAMBIGUOUS_SQL = """
SELECT id FROM event_catalog WHERE img_type IN ('vis','ir069','ir107','vil','lght')
GROUP BY id HAVING count(*) FILTER (WHERE img_type = 'vis') = 1
  AND count(*) FILTER (WHERE img_type = 'ir069') = 1
  AND count(*) FILTER (WHERE img_type = 'ir107') = 1
  AND count(*) FILTER (WHERE img_type = 'vil') = 1
  AND count(*) FILTER (WHERE img_type = 'lght') = 1
"""

UNAMBIGUOUS_EVENTS_SQL = _UNAMBIGUOUS_SQL


def sample_index(spark: SparkSession, root: str) -> DataFrame:
    return cat.sample_index(_catalog(spark, root))


SAMPLE_INDEX_SQL = f"""
WITH u AS ({_UNAMBIGUOUS_SQL}),
s AS (SELECT * FROM event_catalog WHERE id IN (SELECT id FROM u))
SELECT id,
  max(file_name) FILTER (WHERE img_type='vis') AS vis_filename, max(file_index) FILTER (WHERE img_type='vis') AS vis_index,
  max(file_name) FILTER (WHERE img_type='ir069') AS ir069_filename, max(file_index) FILTER (WHERE img_type='ir069') AS ir069_index,
  max(file_name) FILTER (WHERE img_type='ir107') AS ir107_filename, max(file_index) FILTER (WHERE img_type='ir107') AS ir107_index,
  max(file_name) FILTER (WHERE img_type='vil') AS vil_filename, max(file_index) FILTER (WHERE img_type='vil') AS vil_index,
  max(file_name) FILTER (WHERE img_type='lght') AS lght_filename, id AS lght_index
FROM s GROUP BY id
"""


def referenced_files(spark: SparkSession, root: str) -> DataFrame:
    return cat.referenced_files(cat.sample_index(_catalog(spark, root)))


REFERENCED_FILES_SQL = f"""
WITH u AS ({_UNAMBIGUOUS_SQL})
SELECT file_name, count(DISTINCT id)::BIGINT AS n_events FROM event_catalog
WHERE id IN (SELECT id FROM u) AND img_type IN ('vis','ir069','ir107','vil','lght')
GROUP BY file_name
"""


# ------------------------------------------------------------------ selections

def events_in_time_range(spark: SparkSession, root: str, start: str | None = "2018-01-01 00:00:00",
                         end: str | None = "2019-01-01 00:00:00") -> DataFrame:
    return cat.filter_time_range(_catalog(spark, root), start, end).select(*LOCATOR)


EVENTS_IN_TIME_RANGE_SQL = """
SELECT id, img_type, file_name, file_index, time_utc FROM event_catalog
WHERE time_utc > TIMESTAMP '2018-01-01 00:00:00' AND time_utc <= TIMESTAMP '2019-01-01 00:00:00'
"""


def events_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Afternoon hours (13-21) of the 2018 season before December."""
    mask = cat.calendar_mask(hours=(13, 21), years=[2018], month_below=12)
    return cat.filter_catalog(_catalog(spark, root), mask).select(*LOCATOR)


EVENTS_BY_CALENDAR_SQL = """
SELECT id, img_type, file_name, file_index, time_utc FROM event_catalog
WHERE hour(time_utc) BETWEEN 13 AND 21 AND year(time_utc) = 2018 AND month(time_utc) < 12
"""


def lookup_event(spark: SparkSession, root: str, event_id: str = "S999999", channel: str | None = None) -> DataFrame:
    return cat.lookup_event(_catalog(spark, root), event_id, channel).select(*LOCATOR, "pct_missing")


LOOKUP_EVENT_SQL = """
SELECT id, img_type, file_name, file_index, time_utc, pct_missing FROM event_catalog WHERE id = 'S999999'
"""


def nth_event(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return cat.nth_event(_catalog(spark, root), n)


NTH_EVENT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM event_catalog)
SELECT * FROM (SELECT 'nth' AS which, id FROM ids ORDER BY id LIMIT 1 OFFSET 10)
UNION ALL SELECT 'last', max(id) FROM ids
"""


def split_by_time(spark: SparkSession, root: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return _catalog(spark, root).select("id", "time_utc").distinct() \
        .select("id", "time_utc", cat.split_label("time_utc", cutoff).alias("split"))


SPLIT_BY_TIME_SQL = """
SELECT DISTINCT id, time_utc,
  CASE WHEN time_utc <= TIMESTAMP '2019-06-01 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM event_catalog
"""


def frame_times(spark: SparkSession, root: str, n_frames: int = FRAME_COUNT) -> DataFrame:
    events = _catalog(spark, root).select("id", "time_utc").distinct()
    return unwrap_time(events, n_frames).select(
        "id", "time_utc", "t", frame_time("time_utc", "t").alias("frame_time"))


FRAME_TIMES_SQL = """
SELECT id, time_utc, t::INTEGER AS t, time_utc + to_seconds(300 * t - 7200) AS frame_time
FROM (SELECT DISTINCT id, time_utc FROM event_catalog), range(49) r(t)
"""


def unwrap_samples(spark: SparkSession, root: str, n_frames: int = FRAME_COUNT) -> DataFrame:
    """Each unambiguous event as 49 single-frame samples pointing at its radar payload."""
    index = cat.sample_index(_catalog(spark, root))
    return unwrap_time(index.select("id", "vil_filename", "vil_index"), n_frames) \
        .select("id", "t", "vil_filename", "vil_index")


UNWRAP_TIME_SQL = f"""
WITH u AS ({_UNAMBIGUOUS_SQL})
SELECT c.id, r.t::INTEGER AS t, c.file_name AS vil_filename, c.file_index AS vil_index
FROM event_catalog c, range(49) r(t)
WHERE c.img_type = 'vil' AND c.id IN (SELECT id FROM u)
"""

_METADATA = ["episode_id", "event_id", "event_type", "llcrnrlat", "llcrnrlon", "urcrnrlat",
             "urcrnrlon", "proj", "height_m", "width_m"]


def attach_metadata(spark: SparkSession, root: str, n_frames: int = FRAME_COUNT) -> DataFrame:
    """Per-frame samples of unambiguous events with metadata from each event's first row.

    The first row is the least in ``(img_type, file_name, file_index)``, picked with
    ``min_by`` per event; the frame time replaces the event time.
    """
    catalog = _catalog(spark, root)
    ids = cat.unambiguous_events(catalog)
    rows = cat.keep_events(catalog, ids).select("id", "img_type", "file_name", "file_index", "time_utc", *_METADATA)
    first = cat.first_rows(rows, order=["img_type", "file_name", "file_index"])
    return unwrap_time(first, n_frames).select(
        "id", "t", frame_time("time_utc", "t").alias("time_utc"), *_METADATA)


ATTACH_METADATA_SQL = f"""
WITH u AS ({_UNAMBIGUOUS_SQL}),
f AS (SELECT DISTINCT ON (id) * FROM event_catalog WHERE id IN (SELECT id FROM u)
      ORDER BY id, img_type, file_name, file_index)
SELECT id, r.t::INTEGER AS t, time_utc + to_seconds(300 * r.t - 7200) AS time_utc, {', '.join(_METADATA)}
FROM f, range(49) r(t)
"""


# ------------------------------------------------------------------ geolocation

def _projection(df: DataFrame) -> DataFrame:
    return df.select("*", *geo.projection_columns()).select("*", *geo.grid_columns())


def projection_params(spark: SparkSession, root: str) -> DataFrame:
    """Projection centre and radius, pixel size and projected origin per (event, channel)."""
    first = cat.first_rows(
        _catalog(spark, root).select("id", "img_type", "file_name", "file_index", "proj", "llcrnrlat",
                                     "llcrnrlon", "size_x", "size_y", "height_m", "width_m"),
        order=["file_name", "file_index"], key=["id", "img_type"])
    return _projection(first).select("id", "img_type", "lat_0", "lon_0", "radius", "pixel_w", "pixel_h", "x0", "y0")


def _laea_fwd_sql(lon, lat, lon0, lat0, a):
    k = (f"{a} * sqrt(2 / (1 + sin(radians({lat0})) * sin(radians({lat})) + "
         f"cos(radians({lat0})) * cos(radians({lat})) * cos(radians({lon}) - radians({lon0}))))")
    x = f"{k} * cos(radians({lat})) * sin(radians({lon}) - radians({lon0}))"
    y = (f"{k} * (cos(radians({lat0})) * sin(radians({lat})) - sin(radians({lat0})) * "
         f"cos(radians({lat})) * cos(radians({lon}) - radians({lon0})))")
    return x, y


_PROJ_SQL = """
  SELECT *, TRY_CAST(regexp_extract(proj, '\\+lat_0=([-+0-9.eE]+)', 1) AS DOUBLE) AS lat_0,
            TRY_CAST(regexp_extract(proj, '\\+lon_0=([-+0-9.eE]+)', 1) AS DOUBLE) AS lon_0,
            TRY_CAST(regexp_extract(proj, '\\+a=([-+0-9.eE]+)', 1) AS DOUBLE) AS radius
  FROM (SELECT DISTINCT ON (id, img_type) * FROM event_catalog
        ORDER BY id, img_type, file_name, file_index, proj NULLS FIRST, llcrnrlat NULLS FIRST,
                 llcrnrlon NULLS FIRST, size_x NULLS FIRST, size_y NULLS FIRST, height_m NULLS FIRST,
                 width_m NULLS FIRST)
"""

_X0, _Y0 = _laea_fwd_sql("llcrnrlon", "llcrnrlat", "lon_0", "lat_0", "radius")

PROJECTION_PARAMS_SQL = f"""
SELECT id, img_type, lat_0, lon_0, radius, width_m / size_x AS pixel_w, height_m / size_y AS pixel_h,
       {_X0} AS x0, {_Y0} AS y0
FROM ({_PROJ_SQL})
"""


def channel_geometry(spark: SparkSession, root: str, channel: str, *more: str) -> DataFrame:
    """Projection and grid of each event in one channel, and ``more`` columns, from its least catalog row of that channel."""
    rows = _catalog(spark, root).where(F.col("img_type") == channel)
    first = cat.first_rows(
        rows.select("id", "file_name", "file_index", "proj", "llcrnrlat", "llcrnrlon", "size_x", "size_y",
                    "height_m", "width_m", *more),
        order=["file_name", "file_index"])
    return _projection(first).select("id", "lat_0", "lon_0", "radius", "pixel_w", "pixel_h", "x0", "y0",
                                     "size_x", "size_y", "height_m", "width_m", *more)


def lightning_geometry(spark: SparkSession, root: str) -> DataFrame:
    return channel_geometry(spark, root, "lght")


def _distinct_flashes(spark, root):
    return read_table(spark, root, "flash_points").distinct()


def laea_forward(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct flash's latitude and longitude projected onto its event's lightning grid."""
    fl = _distinct_flashes(spark, root).select("id", "t_sec", F.col("lat").cast("double").alias("lat"),
                                               F.col("lon").cast("double").alias("lon"))
    g = fl.join(lightning_geometry(spark, root), "id")
    x, y = geo.laea_forward("lon", "lat", "lon_0", "lat_0", "radius")
    return g.select("id", "t_sec", "lat", "lon",
                    ((x - F.col("x0")) / F.col("pixel_w")).alias("px"),
                    ((y - F.col("y0")) / F.col("pixel_h")).alias("py"))


_LGHT_GEOM_SQL = f"""
  SELECT id, lat_0, lon_0, radius, width_m / size_x AS pixel_w, height_m / size_y AS pixel_h,
         {_X0} AS x0, {_Y0} AS y0, size_x, size_y
  FROM ({_PROJ_SQL.replace("FROM event_catalog", "FROM event_catalog WHERE img_type = 'lght'")})
"""

_FX, _FY = _laea_fwd_sql("CAST(f.lon AS DOUBLE)", "CAST(f.lat AS DOUBLE)", "g.lon_0", "g.lat_0", "g.radius")

LAEA_FORWARD_SQL = f"""
SELECT f.id, f.t_sec, CAST(f.lat AS DOUBLE) AS lat, CAST(f.lon AS DOUBLE) AS lon,
       ({_FX} - g.x0) / g.pixel_w AS px, ({_FY} - g.y0) / g.pixel_h AS py
FROM (SELECT DISTINCT * FROM flash_points) f JOIN ({_LGHT_GEOM_SQL}) g USING (id)
"""


def laea_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Flash grid positions back to longitude and latitude with the event's projection."""
    fl = _distinct_flashes(spark, root).select("id", "x", "y")
    g = fl.join(lightning_geometry(spark, root), "id")
    lon, lat = geo.laea_inverse(F.col("x0") + F.col("x") * F.col("pixel_w"),
                                F.col("y0") + F.col("y") * F.col("pixel_h"), "lon_0", "lat_0", "radius")
    return g.select("id", "x", "y", lat.alias("lat"), lon.alias("lon"))


def _laea_inv_sql(xm, ym):
    u, v = f"(({xm}) / g.radius)", f"(({ym}) / g.radius)"
    rho = f"sqrt({u}*{u} + {v}*{v})"
    c = f"(2 * asin({rho} / 2))"
    lat = (f"CASE WHEN {rho} = 0 THEN g.lat_0 ELSE degrees(asin(cos({c}) * sin(radians(g.lat_0)) + "
           f"{v} * sin({c}) * cos(radians(g.lat_0)) / {rho})) END")
    lon = (f"CASE WHEN {rho} = 0 THEN g.lon_0 ELSE g.lon_0 + degrees(atan2({u} * sin({c}), "
           f"{rho} * cos(radians(g.lat_0)) * cos({c}) - {v} * sin(radians(g.lat_0)) * sin({c}))) END")
    return lat, lon


_ILAT, _ILON = _laea_inv_sql("g.x0 + f.x * g.pixel_w", "g.y0 + f.y * g.pixel_h")

LAEA_INVERSE_SQL = f"""
SELECT f.id, f.x, f.y, {_ILAT} AS lat, {_ILON} AS lon
FROM (SELECT DISTINCT * FROM flash_points) f JOIN ({_LGHT_GEOM_SQL}) g USING (id)
"""


def geolocate_grid(spark: SparkSession, root: str) -> DataFrame:
    """Longitude and latitude of every pixel of each event's lightning grid."""
    # An event's short row becomes a whole grid, so events are dealt out evenly first: their few bytes would all fit one task.
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = lightning_geometry(spark, root).repartition(n_parts)
    cells = g.select("*", F.explode(F.sequence(F.lit(0), F.col("size_y").cast("int") - 1)).alias("y")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("size_x").cast("int") - 1)).alias("x"))
    lon, lat = geo.laea_inverse(F.col("x0") + F.col("x") * F.col("pixel_w"),
                                F.col("y0") + F.col("y") * F.col("pixel_h"), "lon_0", "lat_0", "radius")
    return cells.select("id", F.col("y").cast("int"), F.col("x").cast("int"), lat.alias("lat"), lon.alias("lon"))


_GLAT, _GLON = _laea_inv_sql("g.x0 + f.x * g.pixel_w", "g.y0 + f.y * g.pixel_h")

GEOLOCATE_GRID_SQL = f"""
SELECT g.id, f.y::INTEGER AS y, f.x::INTEGER AS x, {_GLAT} AS lat, {_GLON} AS lon
FROM ({_LGHT_GEOM_SQL}) g,
     LATERAL (SELECT ys.y, xs.x FROM range(g.size_y) ys(y), range(g.size_x) xs(x)) f
"""


# ------------------------------------------------------------------ deliveries

def reject_catalog_lines(spark: SparkSession, delivery: str, out: str | None = None) -> DataFrame:
    """Read a catalog delivery as text, keep its whole records and return the others with a reason.

    Writes the typed catalog of all records of 21 fields to ``kept`` and what it sets aside to
    ``rejected``, both below ``out``. Returns of each rejected record the values of its first
    four fields, the number of its fields and why it was rejected.
    """
    out = out or work_path(spark, "catalog_delivery")
    kept, rejected = typed_records(read_records(spark, delivery), CATALOG)
    kept.write.mode("overwrite").parquet(f"{out}/kept")
    first = [plain_value(F.get("fields", F.lit(i))).try_cast(CATALOG[name].dataType).alias(name)
             for i, name in enumerate(("id", "file_name", "file_index", "img_type"))]
    rejected = rejected.select(*first, "n_fields", "reason", F.array_join("fields", ",").alias("record"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.schema(rejected.schema).parquet(f"{out}/rejected").drop("record")
