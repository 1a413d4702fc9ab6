"""Writers for sample sets and staged results.

Large sample sets are written in bounded chunks. Each chunk goes to its own
partition folder with dynamic partition overwrite and is marked done once written,
so a rerun after a stop skips finished chunks and rewrites an unfinished one
instead of appending it twice. Folders whose names start with ``_`` (the markers)
are ignored by Parquet readers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


#: Input that a chunk of a sample set is made from, at most.
CHUNK_BYTES = 256 << 30


def input_files(df: DataFrame) -> list[tuple[str, int, int]]:
    """Path, size and time of change of every file that ``df`` reads."""
    found = []
    for file in sorted(df.inputFiles()):
        fs, p = _fs(df.sparkSession, file)
        status = fs.getFileStatus(p)
        found.append((file, status.getLen(), status.getModificationTime()))
    return found


def chunk_count(df: DataFrame, limit: int = CHUNK_BYTES) -> int:
    """Into how many chunks to cut what is made from ``df`` so that each takes at most ``limit`` bytes of it."""
    return max(1, -(-sum(size for _, size, _ in input_files(df)) // limit))


def append_chunks(chunk: Callable[[int], DataFrame], path: str, n_chunks: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a sample set in ``n_chunks`` pieces and return the table read back.

    ``chunk(c)`` gives the rows of piece ``c``; together the pieces hold every row once, and each
    is written straight to its place. The set lies in a folder of ``path`` of its own for each state
    of the input files: a rerun adds the pieces that a stop left out, and changed input makes a new set.
    """
    rows = chunk(0)
    build = hashlib.sha256(repr(input_files(rows)).encode()).hexdigest()[:16]
    spark, target = rows.sparkSession, f"{path}/build={build}-{n_chunks}"
    for c in range(n_chunks):
        marker = f"{target}/_chunks/{c}.done"
        if path_exists(spark, marker):
            continue
        (chunk(c).withColumn("chunk", F.lit(c)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("chunk", *partition_by).parquet(target))
        _touch(spark, marker)
    schema = T.StructType([f for f in rows.schema if f.name not in partition_by] + [T.StructField("chunk", T.IntegerType())]
                          + [rows.schema[c] for c in partition_by])
    return spark.read.schema(schema).parquet(target)


def write_samples(df: DataFrame, path: str, partition_by: Sequence[str] = ("role",)) -> DataFrame:
    """Materialise samples partitioned by ``partition_by`` in one atomic job."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_result(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Store one run's rows under ``run_id``, replacing only that run's partition.

    Dynamic partition overwrite commits the new partition as a whole, so readers
    see the previous rows of the run or the new ones, never a mix.
    """
    (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
    columns = [f for f in df.schema if f.name != "run_id"]
    return df.sparkSession.read.schema(T.StructType([*columns, T.StructField("run_id", T.StringType())])).parquet(path)
