"""Lightning jobs over a data folder: flash grids, dense grids, storm summaries and
the points table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import flashes as fl
from squall.operators import frames as fr
from squall.session import work_path
from squall.plans.models import _OBS_SQL
from squall.schemas import LIGHTNING_GRID
from squall.sources.ingest import ingest_points
from squall.sources.tables import read_table


def _points(spark, root):
    return read_table(spark, root, "flash_points")


def grid_flashes(spark: SparkSession, root: str) -> DataFrame:
    """Flashes per event, frame and grid cell; early and late flashes clamped to the ends."""
    return fl.grid_points(_points(spark, root))


_CELLS_SQL = """
  SELECT id, CAST(least(greatest(floor((t_sec + 7200) / 300), 0), 48) AS INTEGER) AS t,
         CAST(floor(y) AS INTEGER) AS y, CAST(floor(x) AS INTEGER) AS x,
         CAST(floor((t_sec + 7200) / 300) AS BIGINT) AS raw_t
  FROM (SELECT DISTINCT * FROM flash_points)
  WHERE t_sec IS NOT NULL AND x >= 0 AND x < 48 AND y >= 0 AND y < 48
"""

GRID_FLASHES_SQL = f"""
SELECT id, t, y, x, count(*)::BIGINT AS n FROM ({_CELLS_SQL}) GROUP BY id, t, y, x
"""


def grid_flashes_frame(spark: SparkSession, root: str, t: int = 48) -> DataFrame:
    """Flashes per event and cell for one frame; the last frame is open-ended."""
    return fl.grid_points_frame(_points(spark, root), t)


GRID_FLASHES_FRAME_SQL = f"""
SELECT id, y, x, count(*)::BIGINT AS n FROM ({_CELLS_SQL}) WHERE raw_t >= 48 GROUP BY id, y, x
"""


def dense_flash_grids(spark: SparkSession, root: str) -> DataFrame:
    """Full 48x48 grids for all 49 frames of every catalog event with a lightning row."""
    events = read_table(spark, root, "event_catalog").where(F.col("img_type") == "lght").select("id")
    counts = fl.grid_points(_points(spark, root).join(events.distinct(), "id", "left_semi"))
    return fl.densify(counts, events)


DENSE_FLASH_GRIDS_SQL = f"""
WITH ev AS (SELECT DISTINCT id FROM event_catalog WHERE img_type = 'lght'),
g AS (SELECT id, t, y * 48 + x AS c, count(*)::INTEGER AS n FROM ({_CELLS_SQL}) GROUP BY ALL),
frames AS (SELECT id, r.t::INTEGER AS t FROM ev, range(49) r(t)),
cells AS (SELECT f.id, f.t, c.c FROM frames f, range(2304) c(c))
SELECT cells.id, cells.t, list(coalesce(g.n, 0) ORDER BY cells.c) AS counts
FROM cells LEFT JOIN g ON g.id = cells.id AND g.t = cells.t AND g.c = cells.c
GROUP BY cells.id, cells.t
"""


def storm_flash_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event: total gridded flashes, the busiest frame, its count and the active frames."""
    return fl.flash_summary(fl.grid_points(_points(spark, root)))


STORM_FLASH_SUMMARY_SQL = f"""
WITH pf AS (SELECT id, t, count(*) AS nt FROM ({_CELLS_SQL}) GROUP BY id, t)
SELECT id, sum(nt)::BIGINT AS n_flashes, arg_min(t, (-nt, t))::INTEGER AS peak_t,
       max(nt)::BIGINT AS peak_n, count(*)::INTEGER AS active_frames
FROM pf GROUP BY id
"""


def active_cells_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active cells per event: a cheap storm-size measure."""
    return fl.active_cells(_points(spark, root))


ACTIVE_CELLS_EXACT_SQL = f"""
SELECT id, count(DISTINCT (t, y, x))::BIGINT AS approx_cells FROM ({_CELLS_SQL}) GROUP BY id
"""


def ingest_flash_points(spark: SparkSession, root: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Clean flash records into the points table; records without a time go to ``quarantine``."""
    table, _ = ingest_points(_points(spark, root), out or work_path(spark, "points"), quarantine or work_path(spark, "untimed_flashes"))
    return table


INGEST_FLASH_POINTS_SQL = """
SELECT DISTINCT id, t_sec, x, y, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, received_utc
FROM flash_points WHERE t_sec IS NOT NULL
"""


FLASH_TOTALS_SQL = f"""
SELECT id, t, sum(n)::BIGINT AS n_flashes, count(*)::BIGINT AS n_cells FROM ({GRID_FLASHES_SQL}) GROUP BY id, t
"""


def flash_radar_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of flash counts and radar values over the cells of each observed radar frame.

    Frames with many flashes where radar sees nothing, or the reverse, would mislead a model
    that learns radar from lightning. Cells without flashes count as zero, but only sums
    over the others are formed. ``corr`` is null where either is the same everywhere.
    """
    lit = read_table(spark, root, "event_catalog").where("img_type = 'lght'").select("id").distinct()
    radar = fr.one_payload_frames(read_table(spark, root, "raster_frames").join(lit, "id", "left_semi")).select("id", "t", "h", "w", "pixels")
    flashes = fl.clip_points(_points(spark, root).join(lit, "id", "left_semi").where("t_sec IS NOT NULL")).distinct()
    # The place of a flash is kept exact until the size of its radar frame is known.
    sizes = read_table(spark, root, "raster_frames").where((F.col("channel") == "vil") & fr.full_pixels()).select("id", "t", "h", "w").distinct()
    placed = flashes.select("id", fl.flash_frame(early="drop").alias("t"), "x", "y").join(sizes, ["id", "t"])
    cell = F.floor(F.col("y") * F.col("h") / LIGHTNING_GRID) * F.col("w") + F.floor(F.col("x") * F.col("w") / LIGHTNING_GRID)
    counts = placed.groupBy("id", "t", "h", "w", cell.cast("int").alias("cell")).agg(F.count("*").alias("n"))
    counts = counts.groupBy("id", "t", "h", "w").agg(F.collect_list(F.struct("cell", "n")).alias("cells"))

    def total(values: str, term: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda sum_, v: sum_ + term(v))

    both = radar.join(counts, ["id", "t", "h", "w"], "left").withColumn("cells", F.coalesce("cells", F.array().cast("array<struct<cell: int, n: bigint>>")))
    sums = both.select(
        "id", "t", (F.col("h") * F.col("w")).cast("long").alias("k"), total("cells", lambda c: c["n"]).alias("f"), total("cells", lambda c: c["n"] * c["n"]).alias("ff"),
        total("pixels", lambda p: p.cast("long")).alias("r"), total("pixels", lambda p: p.cast("long") * p).alias("rr"),
        total("cells", lambda c: c["n"] * F.get("pixels", c["cell"])).alias("fr"))
    spread = (F.col("k") * F.col("ff") - F.col("f") * F.col("f")).cast("double") * (F.col("k") * F.col("rr") - F.col("r") * F.col("r"))
    corr = F.when(spread > 0, (F.col("k") * F.col("fr") - F.col("f") * F.col("r")) / F.sqrt(spread))
    return sums.select("id", F.col("t").cast("int"), F.col("f").alias("n_flashes"), corr.alias("corr"))


FLASH_RADAR_AGREEMENT_SQL = f"""
WITH o AS (SELECT * FROM ({_OBS_SQL}) WHERE id IN (SELECT id FROM event_catalog WHERE img_type = 'lght')),
c AS (SELECT id, t, h, w, unnest(pixels) AS r, generate_subscripts(pixels, 1) - 1 AS cell FROM o),
p AS (SELECT id, least(floor((t_sec + 7200) / 300), 48) AS t, x, y FROM (SELECT DISTINCT * FROM flash_points)
      WHERE t_sec >= -7200 AND x >= 0 AND x < 48 AND y >= 0 AND y < 48),
n AS (SELECT o.id, o.t, floor(y * h / 48) * w + floor(x * w / 48) AS cell, count(*) AS n FROM p JOIN o ON o.id = p.id AND o.t = p.t GROUP BY ALL),
a AS (SELECT c.id, c.t, c.r, coalesce(n.n, 0) AS n FROM c LEFT JOIN n ON n.id = c.id AND n.t = c.t AND n.cell = c.cell)
SELECT id, t, sum(n)::BIGINT AS n_flashes, CASE WHEN min(n) < max(n) AND min(r) < max(r) THEN corr(n, r) END AS corr FROM a GROUP BY id, t
"""
