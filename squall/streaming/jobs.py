"""Incremental jobs on Structured Streaming.

Each job reads a table folder as a file stream, handles every micro-batch in
``foreachBatch`` and keeps its progress in a checkpoint folder. Every batch write
is idempotent for its epoch (a dynamic overwrite of partitions the epoch owns), so
a batch replayed after a restart replaces what it wrote before: nothing is lost
and nothing is counted twice. The final tables are plain Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.operators import flashes as fl
from squall.operators import frames as fr
from squall.operators import verify as vf
from squall.schemas import CATALOG, EVENT_THRESHOLD, FLASH_POINTS, MODEL_FORECASTS, TABLES
from squall.session import checkpoint_root, work_path
from squall.sources.samples import is_folder, path_exists
from squall.sources.tables import read_table, table_path

CATALOG_KEY = ["id", "img_type", "file_name", "file_index"]
#: Batches after which the catalog is merged, and the folder for that, which readers of the batches skip.
MERGED_BATCHES, SNAPSHOT = 10, "_snapshot"
#: Parts of the flash totals by event; a batch rewrites only those of its events.
TOTAL_PARTS = 64
#: Size of the files that one micro-batch reads.
BATCH_SIZE = 1 << 30


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` in folder ``root``.

    A micro-batch takes up to ``max_files`` files or, by default, as many as have
    ``BATCH_SIZE`` together: each batch reads what earlier ones stored, so many small files
    one by one would take time with the square of their number. The table may be one file
    or a folder of part files.
    """
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if max_files is None else ("maxFilesPerTrigger", max_files)
    stream = spark.readStream.schema(TABLES[name]).option(*limit)
    if is_folder(spark, table_path(root, name)):
        return stream.parquet(table_path(root, name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run(stream_df: DataFrame, handler, checkpoint: str) -> None:
    checkpoint_root(stream_df.sparkSession)  # batches cut their lineage there
    q = (stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


# ------------------------------------------------------------------ catalog upsert

def upsert_catalog_batch(batch: DataFrame, epoch: int, target: str) -> None:
    """Store one batch, one row per key, in the partition of its epoch.

    Rows of earlier batches are never rewritten, so a stop at any moment loses none of
    them, and a replayed batch replaces only itself. Every ``MERGED_BATCHES`` batches the
    table is also written as one snapshot, so readers need only the batches after it. Two
    snapshots take turns: the older one is replaced while the newer one is in use.
    """
    fresh = batch.dropDuplicates(CATALOG_KEY).withColumn("epoch", F.lit(epoch).cast("long"))
    _overwrite_partitions(fresh, target, ["epoch"])
    turn, rest = divmod(epoch + 1, MERGED_BATCHES)
    if not rest:
        merged = current_catalog(batch.sparkSession, target, epoch).withColumns({"epoch": F.lit(epoch).cast("long"), "turn": F.lit(turn % 2)})
        _overwrite_partitions(merged, f"{target}/{SNAPSHOT}", ["turn"])


def current_catalog(spark: SparkSession, target: str, merging: int | None = None) -> DataFrame:
    """The catalog stored at ``target``: of each key the row of the latest batch. Null key parts count as equal.

    While batch ``merging`` is merged into a snapshot, only older snapshots are read.
    """
    if not path_exists(spark, target):
        return spark.createDataFrame([], CATALOG)
    numbered = T.StructType([*CATALOG.fields, T.StructField("epoch", T.LongType())])
    stored = spark.read.schema(numbered).parquet(target)
    if path_exists(spark, f"{target}/{SNAPSHOT}"):
        merged = spark.read.schema(numbered.add("turn", T.IntegerType())).parquet(f"{target}/{SNAPSHOT}").drop("turn")
        last = merged.where("true" if merging is None else F.col("epoch") < merging).agg(F.max("epoch")).first()[0]
        if last is not None:
            stored = stored.where(F.col("epoch") > last).unionByName(merged.where(F.col("epoch") == last))
    latest = stored.groupBy(*CATALOG_KEY).agg(F.max_by(F.struct(*CATALOG.fieldNames()), "epoch").alias("row"))
    return latest.select("row.*")


def catalog_upsert_stream(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None, max_files: int = 1) -> DataFrame:
    """Merge catalog deliveries, arriving as a stream, into a table keyed by
    ``(id, img_type, file_name, file_index)``; a newer row replaces a known key.

    ``target`` and ``checkpoint`` belong together, since batches are numbered by the
    checkpoint; by default it lies beside the target. Read the table with
    ``current_catalog``.
    """
    target = target or work_path(spark, "catalog_table")
    _run(stream_table(spark, root, "event_catalog", max_files),
         lambda df, epoch: upsert_catalog_batch(df, epoch, target), checkpoint or f"{target.rstrip('/')}-progress")
    return current_catalog(spark, target)


# ------------------------------------------------------------------ flash totals

def flash_grid_stream(spark: SparkSession, root: str, target: str | None = None,
                      checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-event, per-frame flash totals ``(id, t, n_flashes, n_cells)`` kept current as flashes arrive, in any order.

    Below ``target`` lie the table ``totals``, which every batch brings up to date, and what that takes:

    - ``flashes`` seen so far, by batch and arrival day. Repeats share their arrival time, so a
      batch is compared only with the days that it touches, however long ago they were.
    - ``cells``, the new flashes of each batch per grid cell. The totals of the events in a batch
      are added up from them anew, so a replayed batch counts nothing twice.
    """
    target = target or work_path(spark, "flash_totals")
    checkpoint = checkpoint or work_path(spark, "flash_stream_ck")
    columns = FLASH_POINTS.fieldNames()
    seen_type = T.StructType([*FLASH_POINTS, T.StructField("epoch", T.LongType()), T.StructField("day", T.DateType())])

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = batch.where(F.col("t_sec").isNotNull()).select(*columns, F.to_date("received_utc").alias("day")).dropDuplicates(columns)
        if path_exists(spark, f"{target}/flashes"):
            days = [r.day for r in fresh.select("day").distinct().collect()]
            seen = spark.read.schema(seen_type).parquet(f"{target}/flashes").where((F.col("epoch") < epoch) & F.col("day").isin(days))
            fresh = fresh.join(seen.select(*columns), columns, "left_anti")
        number = F.lit(epoch).cast("long").alias("epoch")
        # One task writes a day, or each of them would write a small file for every day.
        _overwrite_partitions(fresh.repartition("day").select("*", number), f"{target}/flashes", ["epoch", "day"])
        stored = spark.read.schema(seen_type).parquet(f"{target}/flashes").where(F.col("epoch") == epoch)
        cells = flash_cells(stored).select("*", number, F.pmod(F.xxhash64("id"), F.lit(TOTAL_PARTS)).cast("int").alias("part"))
        _overwrite_partitions(cells.repartition("part"), f"{target}/cells", ["epoch", "part"])
        known = spark.read.schema(cells.schema).parquet(f"{target}/cells").where(F.col("epoch") <= epoch)
        parts = [r.part for r in known.where(F.col("epoch") == epoch).select("part").distinct().collect()]
        _overwrite_partitions(cell_totals(known.where(F.col("part").isin(parts)), "part"), f"{target}/totals", ["part"])

    _run(stream_table(spark, root, "flash_points", max_files), handle, checkpoint)
    totals = "id string, t int, n_flashes long, n_cells long"
    if not path_exists(spark, f"{target}/totals"):
        return spark.createDataFrame([], totals)
    return spark.read.schema(totals).parquet(f"{target}/totals").select("id", "t", "n_flashes", "n_cells")


def flash_cells(flashes: DataFrame) -> DataFrame:
    """Number of flashes per event, frame and grid cell: ``(id, t, y, x, n)``."""
    return fl.clip_points(flashes).groupBy(
        "id", fl.flash_frame("t_sec").alias("t"), F.floor("y").cast("int").alias("y"), F.floor("x").cast("int").alias("x")).agg(F.count("*").alias("n"))


def cell_totals(cells: DataFrame, *also: str) -> DataFrame:
    """Flashes and different cells per event and frame; a cell may have several rows."""
    once = cells.groupBy("id", "t", "y", "x", *also).agg(F.sum("n").alias("n"))
    return once.groupBy("id", "t", *also).agg(F.sum("n").alias("n_flashes"), F.count("*").alias("n_cells"))


# ------------------------------------------------------------------ forecast scores

FORECAST_KEY = ["model", "id", "start", "lead"]


def forecast_scores_stream(spark: SparkSession, root: str, target: str | None = None,
                           checkpoint: str | None = None, max_files: int | None = None,
                           threshold: float = EVENT_THRESHOLD) -> DataFrame:
    """Contingency counts per model and lead kept current as forecasts arrive.

    Each batch keeps only forecast keys not written by an earlier epoch (the seen
    keys live in the output table itself, not in executor state), scores them
    against the static observed radar and writes keys and counts under its epoch.
    Keys and events grow with the table, so they are merged and never sent through the driver.
    """
    target = target or work_path(spark, "forecast_scores")
    checkpoint = checkpoint or work_path(spark, "forecast_stream_ck")
    keys_path, counts_path = f"{target}/keys", f"{target}/counts"
    radar = read_table(spark, root, "raster_frames")

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = batch.dropDuplicates(FORECAST_KEY)
        if path_exists(spark, keys_path):
            seen = spark.read.schema(batch.select(*FORECAST_KEY).schema.add("epoch", "long")).parquet(keys_path).where(F.col("epoch") < epoch).select(*FORECAST_KEY)
            fresh = fresh.join(seen.hint("merge"), FORECAST_KEY, "left_anti")
        fresh = fresh.checkpoint(eager=True)
        _overwrite_partitions(fresh.select(*FORECAST_KEY).withColumn("epoch", F.lit(epoch)), keys_path, ["epoch"])
        frames = radar.join(fresh.select("id").distinct().hint("merge"), "id", "left_semi")
        pairs, _ = vf.forecast_pairs(fresh, fr.sequences(frames, "vil", n_frames=None).hint("merge"))
        counts = vf.contingency_counts(pairs, ["model", "lead"], threshold).withColumn("epoch", F.lit(epoch))
        _overwrite_partitions(counts, counts_path, ["epoch"])

    _run(stream_table(spark, root, "model_forecasts", max_files).select(*MODEL_FORECASTS.fieldNames()),
         handle, checkpoint)
    return forecast_scores(spark, counts_path)


def forecast_scores(spark: SparkSession, counts_path: str) -> DataFrame:
    """Counts summed over epochs, with the threat score (1 when nothing was forecast or seen); no rows before any forecast was scored."""
    names = ["hits", "misses", "false_alarms", "correct_rejections"]
    stored = "model string, lead int, epoch long, " + ", ".join(f"{n} long" for n in names)
    counts = spark.read.schema(stored).parquet(counts_path) if path_exists(spark, counts_path) else spark.createDataFrame([], stored)
    c = counts.groupBy("model", "lead").agg(*[F.sum(n).cast("long").alias(n) for n in names])
    return vf.contingency_scores(c).select("model", "lead", "hits", "misses", "false_alarms",
                                           "correct_rejections", "csi")
