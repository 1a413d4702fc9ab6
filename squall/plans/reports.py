"""Storm reports summed up and held against the imagery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import geo
from squall.operators import frames as fr
from squall.plans.catalog import _LGHT_GEOM_SQL, _laea_fwd_sql, channel_geometry
from squall.plans.models import _OBS_SQL
from squall.schemas import FRAME_COUNT, FRAME_STEP_S, STORM_REPORTS
from squall.session import work_path
from squall.sources.records import read_records, typed_records
from squall.sources.tables import read_table

PEOPLE = ("injuries_direct", "injuries_indirect", "deaths_direct", "deaths_indirect")


def dollars(text: str) -> Column:
    """An amount such as ``10.00K``, ``1.5m`` or ``250`` in dollars; NULL for any other text."""
    number = F.regexp_extract(text, r"(?i)^ *([0-9]+(?:\.[0-9]+)?)[KMB]? *$", 1)
    unit = F.upper(F.regexp_extract(text, r"(?i)([KMB]) *$", 1))
    return F.when(number != "", number).cast("double") * F.when(unit == "K", 1e3).when(unit == "M", 1e6).when(unit == "B", 1e9).otherwise(1.0)


def distinct_storms(reports: DataFrame) -> DataFrame:
    """One row per ``event_id``: of reports that differ the largest numbers and amounts and the least names."""
    return reports.groupBy("event_id").agg(
        F.min("event_type").alias("event_type"), F.min("state").alias("state"), *[F.max(c).alias(c) for c in PEOPLE],
        F.max(dollars("damage_property")).alias("property_damage"), F.max(dollars("damage_crops")).alias("crop_damage"))


def storm_impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Storms, people hurt and damage in dollars per storm type and state, and how many of the storms have imagery."""
    seen = read_table(spark, root, "event_catalog").select(F.col("id").alias("seen_id")).distinct()
    storms = distinct_storms(read_table(spark, root, "storm_reports"))
    storms = storms.join(seen, F.concat(F.lit("S"), F.col("event_id").cast("string")) == seen.seen_id, "left")

    def total(*columns: str) -> Column:
        return F.coalesce(F.sum(sum((F.coalesce(c, F.lit(0.0)) for c in map(F.col, columns)), F.lit(0.0))), F.lit(0.0))

    return storms.groupBy("event_type", "state").agg(
        F.count("*").alias("n_storms"), F.count("seen_id").alias("n_imaged"), total(*PEOPLE[:2]).alias("injuries"), total(*PEOPLE[2:]).alias("deaths"),
        total("property_damage").alias("property_damage"), total("crop_damage").alias("crop_damage"))


def _dollars_sql(text: str) -> str:
    return f"""(CASE WHEN regexp_full_match({text}, ' *[0-9]+([.][0-9]+)?[KMBkmb]? *') THEN
      CAST(regexp_extract({text}, '[0-9.]+') AS DOUBLE) * CASE upper(right(trim({text}), 1)) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END END)"""


STORM_IMPACT_SUMMARY_SQL = f"""
WITH s AS (
  SELECT event_id, min(event_type) AS event_type, min(state) AS state, max(injuries_direct) AS a, max(injuries_indirect) AS b,
         max(deaths_direct) AS c, max(deaths_indirect) AS d, max({_dollars_sql('damage_property')}) AS p, max({_dollars_sql('damage_crops')}) AS q
  FROM storm_reports GROUP BY event_id)
SELECT event_type, state, count(*)::BIGINT AS n_storms, (count(*) FILTER (WHERE 'S' || event_id IN (SELECT id FROM event_catalog)))::BIGINT AS n_imaged,
       coalesce(sum(a), 0) + coalesce(sum(b), 0) AS injuries, coalesce(sum(c), 0) + coalesce(sum(d), 0) AS deaths,
       coalesce(sum(p), 0.0) AS property_damage, coalesce(sum(q), 0.0) AS crop_damage
FROM s GROUP BY event_type, state
"""


INSIDE = "u >= 0 AND u < 1 AND v >= 0 AND v < 1"


def share_of_grid() -> list[Column]:
    """How far to the east (``u``) and north (``v``) in its event's grid a report begins, as a share of the grid."""
    x, y = geo.laea_forward("begin_lon", "begin_lat", "lon_0", "lat_0", "radius")
    return [((x - F.col("x0")) / F.col("width_m")).alias("u"), ((y - F.col("y0")) / F.col("height_m")).alias("v")]


def radar_at_reports(spark: SparkSession, root: str) -> DataFrame:
    """The strongest radar value where each report says its storm began, and when it was seen.

    Reports are matched by event id to radar that comes from one payload. ``inside`` says whether
    the point lies within the event's grid; outside there is no value. ``event_peak`` is the
    strongest value anywhere in the event.
    """
    points = (read_table(spark, root, "storm_reports").where("begin_lat IS NOT NULL AND begin_lon IS NOT NULL")
              .select(F.concat(F.lit("S"), F.col("event_id").cast("string")).alias("id"), "begin_lat", "begin_lon").distinct())
    placed = points.join(channel_geometry(spark, root, "vil"), "id").select("id", "begin_lat", "begin_lon", *share_of_grid())
    placed = placed.where("u IS NOT NULL AND v IS NOT NULL").withColumn("inside", F.expr(INSIDE))

    frames = read_table(spark, root, "raster_frames").join(placed.select("id").distinct(), "id", "left_semi")
    radar = fr.sequences(frames, "vil", n_frames=None).select("id", "t", "h", "w", "pixels", F.array_max("pixels").alias("frame_peak"))
    cell = F.floor(F.col("v") * F.col("h")) * F.col("w") + F.floor(F.col("u") * F.col("w"))
    seen = radar.join(placed, "id").select(
        "id", "begin_lat", "begin_lon", "inside", "t", "frame_peak", F.when(F.col("inside"), F.get("pixels", cell.cast("int"))).alias("value"))
    return seen.groupBy("id", "begin_lat", "begin_lon", "inside").agg(
        F.max("value").cast("int").alias("peak"),
        F.min_by("t", F.when(F.col("value").isNotNull(), F.struct(-F.col("value").cast("int"), "t"))).cast("int").alias("peak_t"),
        F.max("frame_peak").cast("int").alias("event_peak"))


_RX, _RY = _laea_fwd_sql("r.begin_lon", "r.begin_lat", "g.lon_0", "g.lat_0", "g.radius")

RADAR_AT_REPORTS_SQL = f"""
WITH g AS ({_LGHT_GEOM_SQL.replace("'lght'", "'vil'")}), o AS ({_OBS_SQL}),
r AS (SELECT DISTINCT 'S' || event_id AS id, begin_lat, begin_lon FROM storm_reports WHERE begin_lat IS NOT NULL AND begin_lon IS NOT NULL),
p AS (SELECT r.*, ({_RX} - g.x0) / (g.pixel_w * g.size_x) AS u, ({_RY} - g.y0) / (g.pixel_h * g.size_y) AS v FROM r JOIN g USING (id)),
s AS (SELECT p.*, u >= 0 AND u < 1 AND v >= 0 AND v < 1 AS inside, o.t, list_max(o.pixels) AS m,
             CASE WHEN u >= 0 AND u < 1 AND v >= 0 AND v < 1 THEN o.pixels[CAST(floor(v * o.h) * o.w + floor(u * o.w) AS INTEGER) + 1] END AS value
      FROM p JOIN o USING (id))
SELECT id, begin_lat, begin_lon, inside, max(value)::INTEGER AS peak, (arg_min(t, -value::BIGINT * 1000 + t) FILTER (WHERE value IS NOT NULL))::INTEGER AS peak_t,
       max(m)::INTEGER AS event_peak
FROM s GROUP BY id, begin_lat, begin_lon, inside
"""


def seconds(time: str) -> Column:
    """Seconds since 1970 of a time without a zone."""
    return F.expr(f"CAST(CAST({time} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(20, 6))").cast("double")


def report_time(text: str) -> Column:
    """A time such as ``25-MAR-18 05:02:00``, of the years from 2000 on; NULL for any other text."""
    part = [F.regexp_extract(text, r"^ *(\d{1,2})-([A-Za-z]{3})-(\d\d) +(\d{1,2}):(\d\d):(\d\d) *$", i) for i in range(1, 7)]
    month = F.instr(F.lit("JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"), F.upper(part[1]))
    day, year, hour, minute, second = (part[i].try_cast("int") for i in (0, 2, 3, 4, 5))
    return F.when((part[1] != "") & (month > 0), F.try_make_timestamp_ntz(year + 2000, ((month + 3) / 4).cast("int"), day, hour, minute, second))


def reports_in_view(spark: SparkSession, root: str) -> DataFrame:
    """Every storm report that begins within an event's grid and imagery, whichever event it belongs to.

    ``t`` is the frame that shows the moment and ``own`` says whether the report is the event's own.
    Reports and events meet by cells of place and time, so neither side is sent to all of the other.
    """
    half = FRAME_STEP_S * (FRAME_COUNT - 1) // 2
    events = channel_geometry(spark, root, "vil", "time_utc").withColumn("at", seconds("time_utc"))
    slots = F.sequence(*(F.floor((F.col("at") + s * half) / (2 * half)) for s in (-1, 1)))
    cells = geo.grid_cells_udf("lon_0", "lat_0", "radius", "x0", "y0", "width_m", "height_m")
    events = events.withColumn("cell", F.explode(cells)).withColumn("slot", F.explode(slots))

    reports = read_table(spark, root, "storm_reports").select("event_id", "event_type", "begin_lat", "begin_lon", report_time("begin_date_time").alias("begun"))
    reports = reports.where("begun IS NOT NULL AND NOT isnan(begin_lat + begin_lon)").distinct().withColumn("begun", seconds("begun")).withColumns(
        {"cell": geo.place_cell("begin_lon", "begin_lat"), "slot": F.floor(F.col("begun") / (2 * half))})

    after = F.col("begun") - F.col("at")
    near = events.join(reports, ["cell", "slot"]).where(after.between(-half, half))
    return near.select("*", *share_of_grid()).where(INSIDE).select(
        "id", "event_id", "event_type", F.floor((after + half) / FRAME_STEP_S).cast("int").alias("t"),
        (F.col("id") == F.concat(F.lit("S"), F.col("event_id").cast("string"))).alias("own")).distinct()


REPORTS_IN_VIEW_SQL = f"""
WITH g AS ({_LGHT_GEOM_SQL.replace("'lght'", "'vil'")}),
c AS (SELECT DISTINCT ON (id) id, time_utc, width_m, height_m FROM event_catalog WHERE img_type = 'vil' ORDER BY id, file_name, file_index),
r AS (SELECT *, try_strptime(begin_date_time, '%d-%b-%y %H:%M:%S') AS begun FROM storm_reports),
p AS (SELECT g.id, r.event_id, r.event_type, epoch(r.begun) - epoch(c.time_utc) AS s,
             ({_RX} - g.x0) / c.width_m AS u, ({_RY} - g.y0) / c.height_m AS v
      FROM g JOIN c USING (id) JOIN r ON abs(epoch(r.begun) - epoch(c.time_utc)) <= 7200)
SELECT DISTINCT id, event_id, event_type, floor((s + 7200) / 300)::INTEGER AS t, id = 'S' || event_id AS own
FROM p WHERE u >= 0 AND u < 1 AND v >= 0 AND v < 1
"""


def ingest_storm_reports(spark: SparkSession, delivery: str, out: str | None = None) -> DataFrame:
    """Load yearly files of storm reports, compressed or not, into the typed table ``reports`` below ``out``.

    Reports that are equal in all columns are kept once. The table is parted by year and a year
    in the delivery replaces what the table held of it, so loading a file again changes nothing.
    Records with another number of fields are set aside in ``rejected``.
    """
    out = out or work_path(spark, "storm_reports")
    kept, rejected = typed_records(read_records(spark, delivery), STORM_REPORTS)
    rejected.write.mode("append").parquet(f"{out}/rejected")
    by_year = kept.distinct().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year")
    by_year.parquet(f"{out}/reports")
    return spark.read.schema(STORM_REPORTS).parquet(f"{out}/reports").select(*STORM_REPORTS.fieldNames())
