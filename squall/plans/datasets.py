"""Training-set jobs over a data folder: radar nowcast windows, multi-sensor synthesis
samples, their counts, orders, batches, splits, shards and stacked features.

The selection runs on the catalog (small rows); frames are joined to it by payload
position and cut into windows by frame number, so pixels are read once and never
regrouped by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions.columns import zscore_pixels
from squall.functions.kernels import resized_batches
from squall.operators import catalog as cat
from squall.operators import flashes as fl
from squall.operators import frames as fr
from squall.operators import raster as rs
from squall.operators import sampling as sm
from squall.operators.sequence import cut_windows, persistence_forecast as persist
from squall.schemas import FRAME_COUNT, LIGHTNING_GRID, N_IN, N_OUT, ZSCORE
from squall.session import work_path
from squall.sources.samples import append_chunks, chunk_count
from squall.sources.tables import read_table

NOWCAST_STARTS = (0, 12, 24)
SYNRAD_CHANNELS = ("ir069", "ir107", "lght", "vil")
SYNRAD_RASTERS = ("ir069", "ir107", "vil")


# ------------------------------------------------------------------ radar windows

def nowcast_selection(catalog: DataFrame) -> DataFrame:
    """Radar rows with nothing missing, of events with exactly one such row, with their split."""
    rows = cat.filter_quality(catalog.where(F.col("img_type") == "vil"))
    single = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("id")
    return cat.keep_events(rows, single).select(
        "id", "file_name", "file_index", "time_utc", cat.split_label("time_utc").alias("split"))


def _resolved(selection: DataFrame, frames: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Frames of the selected catalog rows, found by payload position."""
    f = frames.select("file_name", "file_index", "t", "h", "w", "pixels")
    return f.join(selection.select("id", "file_name", "file_index", "split", *extra), ["file_name", "file_index"])


def in_chunk(chunk: int | None, n_chunks: int) -> Column:
    """Whether an event belongs to a chunk of the data; every event does without one."""
    return F.lit(True) if chunk is None else F.pmod(F.xxhash64("id"), F.lit(n_chunks)) == chunk


def nowcast_frames(spark: SparkSession, root: str, chunk: int | None = None, n_chunks: int = 1) -> DataFrame:
    """Frames of the complete radar sequences that windows are cut from, with their split; of all events or one chunk of them."""
    sel = nowcast_selection(read_table(spark, root, "event_catalog")).where(in_chunk(chunk, n_chunks))
    radar = read_table(spark, root, "raster_frames").where(F.col("channel") == "vil")
    return fr.complete_frames(_resolved(sel, radar), "id", FRAME_COUNT)


def sized_windows(spark: SparkSession, root: str, starts=NOWCAST_STARTS, chunk: int | None = None, n_chunks: int = 1) -> DataFrame:
    """Windows of complete radar sequences, with the height and width of their frames."""
    return cut_windows(nowcast_frames(spark, root, chunk, n_chunks), list(starts), FRAME_COUNT, N_IN, N_OUT)


def nowcast_windows(spark: SparkSession, root: str, starts=NOWCAST_STARTS, chunk: int | None = None, n_chunks: int = 1) -> DataFrame:
    """``(split, id, start, role, step, t, pixels)`` windows of complete radar sequences."""
    return sized_windows(spark, root, starts, chunk, n_chunks).select("split", "id", "start", "role", "step", F.col("t").cast("int"),
                          F.col("pixels").cast("array<float>").alias("pixels"))


def nowcast_dataset(spark: SparkSession, root: str, out: str | None = None, n_chunks: int | None = None) -> DataFrame:
    """Train and test radar windows, written apart by split and role in chunks, bounded by the size of their input unless their number is given."""
    n_chunks = n_chunks or chunk_count(read_table(spark, root, "raster_frames"))
    target = out or work_path(spark, "nowcast_dataset")
    written = append_chunks(lambda c: nowcast_windows(spark, root, chunk=c, n_chunks=n_chunks), target, n_chunks, ("split", "role"))
    return written.select("split", "id", "start", "role", "step", "t", "pixels")


def _nowcast_sel_sql() -> str:
    return """
  WITH r AS (SELECT * FROM event_catalog WHERE img_type = 'vil' AND pct_missing = 0),
  s AS (SELECT * FROM r WHERE id IN (SELECT id FROM r GROUP BY id HAVING count(*) = 1))
  SELECT id, file_name, file_index,
         CASE WHEN time_utc <= TIMESTAMP '2019-06-01 00:00:00' THEN 'train' ELSE 'test' END AS split FROM s
"""


NOWCAST_DATASET_SQL = f"""
WITH sel AS ({_nowcast_sel_sql()}),
f AS (SELECT DISTINCT file_name, file_index, t, pixels FROM raster_frames WHERE len(pixels) = h * w),
j AS (SELECT sel.split, sel.id, f.t, f.pixels FROM f JOIN sel USING (file_name, file_index)),
ok AS (SELECT id FROM j GROUP BY id HAVING count(DISTINCT t) FILTER (WHERE t BETWEEN 0 AND 48) = 49),
w AS (SELECT s.s AS start, 'IN' AS role, k.k AS step, s.s + k.k AS t FROM (VALUES (0), (12), (24)) s(s), range(13) k(k)
      UNION ALL
      SELECT s.s, 'OUT', k.k, s.s + 13 + k.k FROM (VALUES (0), (12), (24)) s(s), range(12) k(k))
SELECT j.split, j.id, w.start::INTEGER AS start, w.role, w.step::INTEGER AS step, j.t::INTEGER AS t,
       CAST(j.pixels AS FLOAT[]) AS pixels
FROM j JOIN ok USING (id) JOIN w ON w.t = j.t
"""


def nowcast_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Whether the radar training set uses each catalogued event and, if not, the first reason why.

    ``n_frames`` counts the frames with all their pixels, where one clean radar row names a payload.
    """
    clean = (F.col("img_type") == "vil") & (F.col("pct_missing") == 0)
    rows = read_table(spark, root, "event_catalog").groupBy("id").agg(
        F.count_if(F.col("img_type") == "vil").alias("radar"), F.count_if(clean).alias("clean"),
        F.first(F.when(clean, F.struct("file_name", "file_index")), ignorenulls=True).alias("payload"))
    rows = rows.select("id", "radar", "clean", F.when(F.col("clean") == 1, F.col("payload.file_name")).alias("file_name"),
                       F.when(F.col("clean") == 1, F.col("payload.file_index")).alias("file_index"))
    # A bit per frame number, so that copies count once and only the payload's key and one number are shuffled.
    full = F.when(fr.full_pixels() & F.col("t").between(0, FRAME_COUNT - 1), F.expr("shiftleft(1L, t)")).otherwise(F.lit(0).cast("long"))
    stored = read_table(spark, root, "raster_frames").groupBy("file_name", "file_index").agg(F.bit_count(F.bit_or(full)).alias("full"))
    found = rows.join(stored, ["file_name", "file_index"], "left")
    status = (F.when(F.col("radar") == 0, "no_radar").when(F.col("clean") == 0, "missing_pixels").when(F.col("clean") > 1, "repeated")
              .when(F.col("full").isNull(), "no_frames").when(F.col("full") < FRAME_COUNT, "incomplete").otherwise("used"))
    return found.select("id", status.alias("status"), F.when(F.col("clean") == 1, F.coalesce("full", F.lit(0))).cast("int").alias("n_frames"))


NOWCAST_EXCLUSIONS_SQL = """
WITH c AS (SELECT DISTINCT id FROM event_catalog),
r AS (SELECT id, count(*) AS n FROM event_catalog WHERE img_type = 'vil' GROUP BY id),
k AS (SELECT id, count(*) AS n, min(file_name) AS file_name, min(file_index) AS file_index
      FROM event_catalog WHERE img_type = 'vil' AND pct_missing = 0 GROUP BY id),
f AS (SELECT file_name, file_index, count(DISTINCT t) FILTER (WHERE t BETWEEN 0 AND 48 AND len(pixels) = h * w) AS n FROM raster_frames GROUP BY ALL)
SELECT c.id, CASE WHEN r.n IS NULL THEN 'no_radar' WHEN k.n IS NULL THEN 'missing_pixels' WHEN k.n > 1 THEN 'repeated'
                  WHEN f.n IS NULL THEN 'no_frames' WHEN f.n < 49 THEN 'incomplete' ELSE 'used' END AS status,
       CASE WHEN k.n = 1 THEN coalesce(f.n, 0)::INTEGER END AS n_frames
FROM c LEFT JOIN r USING (id) LEFT JOIN k USING (id) LEFT JOIN f ON k.n = 1 AND f.file_name = k.file_name AND f.file_index = k.file_index
"""


def dataset_counts(spark: SparkSession, root: str, batch_size: int = 8, cap: int | None = None) -> DataFrame:
    """Events, catalog rows and full batches of the radar-window selection, per split."""
    sel = nowcast_selection(read_table(spark, root, "event_catalog"))
    counts = sel.groupBy("split").agg(F.count_distinct("id").alias("n_events"), F.count(F.lit(1)).alias("n_rows"))
    batches = F.floor(F.col("n_events") / batch_size)
    if cap is not None:
        batches = F.least(batches, F.lit(cap))
    return counts.select("split", "n_events", "n_rows", batches.cast("long").alias("n_batches"))


DATASET_COUNTS_SQL = f"""
SELECT split, count(DISTINCT id)::BIGINT AS n_events, count(*)::BIGINT AS n_rows,
       floor(count(DISTINCT id) / 8)::BIGINT AS n_batches
FROM ({_nowcast_sel_sql()}) GROUP BY split
"""


def persistence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The persistence baseline for every radar window: its last input frame at each lead."""
    return persist(nowcast_windows(spark, root)).select("id", "start", F.col("lead").cast("int"), "pixels")


PERSISTENCE_FORECAST_SQL = f"""
SELECT id, start, l.l::INTEGER AS lead, pixels FROM ({NOWCAST_DATASET_SQL}) w, range(1, 13) l(l)
WHERE role = 'IN' AND step = 12
"""


def _train_windows(spark, root):
    return nowcast_windows(spark, root).where(F.col("split") == "train")


def split_tail(spark: SparkSession, root: str, pct: float = 0.2, end: int | None = None) -> DataFrame:
    """The last share of the ordered training windows is validation; ``end`` reads only so many of them."""
    keys = _train_windows(spark, root).select("id", "start").distinct()
    return sm.split_tail(keys, ["id", "start"], pct, end).select("id", "start", "ordinal", "subset")


SPLIT_TAIL_SQL = f"""
WITH k AS (SELECT DISTINCT id, start FROM ({NOWCAST_DATASET_SQL}) WHERE split = 'train'),
o AS (SELECT id, start, (row_number() OVER (ORDER BY id, start) - 1)::BIGINT AS ordinal FROM k),
n AS (SELECT least(count(*), 1024) AS n FROM k)
SELECT id, start, ordinal, CASE WHEN ordinal < floor((1 - 0.2) * n) THEN 'train' ELSE 'validation' END AS subset
FROM o, n WHERE ordinal < n
"""


def read_training_shard(spark: SparkSession, root: str, rank: int = 1, size: int = 3,
                        end: int | None = None) -> DataFrame:
    """One worker's strided share of the training windows, radar values z-scored."""
    mine = sm.shard(_train_windows(spark, root).select("id", "start").distinct(), ["id", "start"], rank, size, end)
    # The few window numbers join the frames of their event, so no window is shuffled.
    chosen = mine.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("start", "ordinal"))).alias("chosen"))
    frames = nowcast_frames(spark, root).where(F.col("split") == "train").select("id", "t", "pixels").join(chosen, "id")
    shift, scale = ZSCORE["vil"]
    return cut_windows(frames, list(NOWCAST_STARTS), FRAME_COUNT, N_IN, N_OUT).where(F.map_contains_key("chosen", F.col("start"))).select(
        "id", "start", F.col("chosen")[F.col("start")].alias("ordinal"), "role", "step",
        zscore_pixels("pixels", shift=shift, scale=scale).cast("array<float>").alias("pixels"))


READ_TRAINING_SHARD_SQL = f"""
WITH w AS (SELECT * FROM ({NOWCAST_DATASET_SQL}) WHERE split = 'train'),
k AS (SELECT DISTINCT id, start FROM w),
o AS (SELECT id, start, (row_number() OVER (ORDER BY id, start) - 1)::BIGINT AS ordinal FROM k)
SELECT w.id, w.start, o.ordinal, w.role, w.step,
       CAST(list_transform(w.pixels, lambda v: (CAST(v AS DOUBLE) - 33.44) / 47.54) AS FLOAT[]) AS pixels
FROM w JOIN o USING (id, start) WHERE o.ordinal >= 1 AND (o.ordinal - 1) % 3 = 0
"""


# ------------------------------------------------------------------ synthesis samples

def synrad_selection(catalog: DataFrame, channels=SYNRAD_CHANNELS) -> DataFrame:
    """Rows of the synthesis channels with nothing missing, of events with exactly one
    such row per channel, with their split."""
    rows = cat.filter_quality(cat.filter_channels(catalog, channels))
    ids = cat.unambiguous_events(rows, channels)
    return cat.keep_events(rows, ids).select(
        "id", "img_type", "file_name", "file_index", cat.split_label("time_utc").alias("split"))


def _synrad_rasters(spark, root, chunk: int | None = None, n_chunks: int = 1) -> DataFrame:
    """``(split, id, t, ir069, ir107, vil)`` where all three raster frames exist.

    The small selection names the event of each frame, and frames of one event and time then
    meet once: copies fall together there and the channels line up.
    """
    sel = synrad_selection(read_table(spark, root, "event_catalog")).where((F.col("img_type") != "lght") & in_chunk(chunk, n_chunks))
    stored = read_table(spark, root, "raster_frames").where(F.col("channel").isin(list(SYNRAD_RASTERS)) & fr.full_pixels())
    wide = _resolved(sel, stored, ("img_type",)).groupBy("id", "t").agg(
        F.first("split").alias("split"), *[F.first(F.when(F.col("img_type") == c, F.col("pixels")), ignorenulls=True).alias(c) for c in SYNRAD_RASTERS])
    return wide.where(" AND ".join(f"{c} IS NOT NULL" for c in SYNRAD_RASTERS))


def synrad_keys(spark: SparkSession, root: str) -> DataFrame:
    return _synrad_rasters(spark, root).select("id", "t")


def synrad_samples(spark: SparkSession, root: str, chunk: int | None = None, n_chunks: int = 1) -> DataFrame:
    """Per-frame samples: raw infrared and radar frames with the gridded lightning counts; of all events or one chunk of them."""
    rasters = _synrad_rasters(spark, root, chunk, n_chunks)
    ids = synrad_selection(read_table(spark, root, "event_catalog")).where(in_chunk(chunk, n_chunks)).select("id").distinct()
    pts = read_table(spark, root, "flash_points").join(ids, "id", "left_semi")
    counts = fl.grid_points(pts, early="drop")
    dense = fl.densify(counts, ids)
    return rasters.join(dense, ["id", "t"]).select(
        "split", "id", F.col("t").cast("int"),
        F.col("ir069").cast("array<float>").alias("ir069"), F.col("ir107").cast("array<float>").alias("ir107"),
        F.col("counts").cast("array<float>").alias("lght"), F.col("vil").cast("array<float>").alias("vil"))


def synrad_dataset(spark: SparkSession, root: str, out: str | None = None, n_chunks: int | None = None) -> DataFrame:
    """Train and test synthesis samples, written apart by split in chunks, bounded by the size of their input unless their number is given."""
    n_chunks = n_chunks or chunk_count(read_table(spark, root, "raster_frames"))
    target = out or work_path(spark, "synrad_dataset")
    written = append_chunks(lambda c: synrad_samples(spark, root, c, n_chunks), target, n_chunks, ("split",))
    return written.select("split", "id", "t", "ir069", "ir107", "lght", "vil")


def _synrad_sel_sql() -> str:
    return """
  WITH r AS (SELECT * FROM event_catalog WHERE img_type IN ('ir069','ir107','lght','vil') AND pct_missing = 0),
  ok AS (SELECT id FROM r GROUP BY id
         HAVING count(*) FILTER (WHERE img_type = 'ir069') = 1 AND count(*) FILTER (WHERE img_type = 'ir107') = 1
            AND count(*) FILTER (WHERE img_type = 'lght') = 1 AND count(*) FILTER (WHERE img_type = 'vil') = 1)
  SELECT id, img_type, file_name, file_index,
         CASE WHEN time_utc <= TIMESTAMP '2019-06-01 00:00:00' THEN 'train' ELSE 'test' END AS split
  FROM r WHERE id IN (SELECT id FROM ok)
"""


SYNRAD_KEYS_SQL = f"""
WITH sel AS ({_synrad_sel_sql()}),
f AS (SELECT DISTINCT file_name, file_index, t FROM raster_frames WHERE len(pixels) = h * w),
j AS (SELECT sel.id, sel.img_type, f.t FROM f JOIN sel USING (file_name, file_index) WHERE sel.img_type <> 'lght')
SELECT id, t FROM j GROUP BY id, t HAVING count(DISTINCT img_type) = 3
"""


def stack_channels(spark: SparkSession, root: str, size: int = 16) -> DataFrame:
    """Per radar pixel of each synthesis sample: normalised infrared and lightning, resampled
    onto the radar grid, as one feature vector ``[ir069, ir107, lght]``.

    The raw arrays are resampled first and z-scored after: bilinear weights sum to
    one, so the two orders agree, and the resampler then reads plain columns.
    """
    s = synrad_samples(spark, root)
    grid = {r.channel: int(r.grid_size) for r in read_table(spark, root, "sensor_channels").collect()}
    sides = {"ir069": grid["ir069"], "ir107": grid["ir069"], "lght": grid["lght"]}
    resized = s.select("id", "t", *sides).mapInArrow(lambda batches: resized_batches(batches, sides, size),
                                                     "id string, t int, ir069 array<double>, ir107 array<double>, lght array<double>")
    normed = resized.select("id", "t", *[zscore_pixels(c, c).alias(c) for c in ("ir069", "ir107", "lght")])
    stacked = normed.select("id", "t", F.arrays_zip(F.col("ir069").alias("a"), F.col("ir107").alias("b"),
                                                    F.col("lght").alias("c")).alias("_z"))
    return stacked.select("id", "t", F.posexplode_outer("_z").alias("k", "v")).select(
        "id", "t", (F.col("k") / size).cast("int").alias("y"), F.pmod(F.col("k"), F.lit(size)).cast("int").alias("x"),
        F.array(F.col("v.a"), F.col("v.b"), F.col("v.c")).alias("f"))


# ------------------------------------------------------------------ orders and batches

def shuffle_samples(spark: SparkSession, root: str, seed: int = 1, epoch: int = 0) -> DataFrame:
    """A reproducible random order of the selected five-channel events."""
    events = cat.sample_index(read_table(spark, root, "event_catalog")).select("id")
    return sm.shuffle_samples(events, ["id"], seed, epoch).select("id", "position")


def assign_batches(spark: SparkSession, root: str, size: int = 32) -> DataFrame:
    """Synthesis samples in ``(id, t)`` order cut into full batches of ``size``."""
    return sm.assign_batches(synrad_keys(spark, root), ["id", "t"], size).select("id", "t", "ordinal", "batch")


ASSIGN_BATCHES_SQL = f"""
WITH k AS ({SYNRAD_KEYS_SQL}),
o AS (SELECT id, t::INTEGER AS t, (row_number() OVER (ORDER BY id, t) - 1)::BIGINT AS ordinal FROM k)
SELECT id, t, ordinal, (ordinal // 32)::BIGINT AS batch FROM o
WHERE ordinal // 32 < (SELECT count(*) // 32 FROM k)
"""


def page_batches(spark: SparkSession, root: str, offset: int = 2, n_batches: int = 4) -> DataFrame:
    """A run of consecutive batches from ``offset``; ``-1`` batches means all remaining."""
    return sm.page_batches(assign_batches(spark, root), offset, n_batches).select("id", "t", "batch")


PAGE_BATCHES_SQL = f"SELECT id, t, batch FROM ({ASSIGN_BATCHES_SQL}) WHERE batch >= 2 AND batch < 6"
