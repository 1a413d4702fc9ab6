"""Catalog files: payload listings, catalog and report CSVs, caret-delimited exports
and the typed enriched table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.schemas import CATALOG, STORM_REPORTS

# Text options that make a delimited export read back to the same rows: every
# field that needs it is quoted, embedded quotes are doubled, line breaks stay
# inside quoted fields, outer spaces are kept and NULL differs from ''.
_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# What a quoted empty field reads as until it becomes an empty string again: the
# reader would take the empty string itself for NULL.
_EMPTY = "\ue000empty\ue000"


def _with_empty_strings(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])


def list_files(spark: SparkSession, root: str, suffix: str = ".h5", prefix: str = "") -> DataFrame:
    """Manifest of stored files under ``root`` whose relative path ends with ``suffix``
    and starts with ``prefix``: ``(path, size_bytes, modified_utc)``.

    Only file metadata is selected, so the binary reader never loads contents.
    """
    base = root.rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split("://")[-1]) + "/", "")
    return select_payload_files(
        listing.select(rel.alias("path"), F.col("length").alias("size_bytes"),
                       F.col("modificationTime").cast("timestamp_ntz").alias("modified_utc")),
        suffix, prefix)


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def select_payload_files(listing: DataFrame, suffix: str = ".h5", prefix: str = "") -> DataFrame:
    """Listing rows whose path ends with ``suffix`` and starts with ``prefix``, as exact,
    case-sensitive text; empty objects included."""
    cond = F.col("path").endswith(suffix)
    if prefix:
        cond = cond & F.col("path").startswith(prefix)
    return listing.where(cond)


def read_catalog(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The 21-column catalog CSV under its explicit schema."""
    return _with_empty_strings(spark.read.schema(CATALOG).options(**_TEXT_OPTIONS).option("emptyValue", _EMPTY)
                               .option("multiLine", "true").option("header", str(header).lower()).csv(path))


def write_catalog(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write the catalog as comma-separated text, with or without a header line."""
    df.write.mode(mode).options(**_TEXT_OPTIONS).option("header", str(header).lower()).csv(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Storm-report CSV (gzipped or not) with a header and quoted fields; ``""`` decodes to ``"``."""
    return (spark.read.schema(STORM_REPORTS).option("header", "true").option("escape", '"')
            .option("multiLine", "true").csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = "^", mode: str = "overwrite",
                    max_records_per_file: int = 0) -> None:
    """Sharded text with separator ``sep`` that reads back to exactly the same rows.

    Uses the CSV writer, which quotes fields holding the separator, quotes or line
    breaks (joining fields by hand would silently shift columns at NULLs).
    """
    w = df.write.mode(mode).options(**_TEXT_OPTIONS).option("sep", sep).option("header", "false")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "^",
                   mode: str = "FAILFAST") -> DataFrame:
    """Read delimited shards under ``schema``; FAILFAST stops at the first malformed line."""
    return _with_empty_strings(
        spark.read.schema(schema).options(**_TEXT_OPTIONS).option("emptyValue", _EMPTY).option("sep", sep)
        .option("header", "false").option("multiLine", "true").option("mode", mode).csv(path))


def read_whole_lines(spark: SparkSession, path: str, schema: T.StructType, target: str,
                     sep: str = ",", header: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows of delimited text that fit ``schema``, and the rejected lines.

    A line with too few or too many fields, or with a value of another type, is
    rejected: its row has the fields that could be read, the text in ``line`` and the
    ``reason``. The text is parsed once, with all its columns, into the table ``target``,
    which both results read.
    """
    options = _TEXT_OPTIONS | {"emptyValue": _EMPTY, "sep": sep, "header": str(header).lower(), "multiLine": "true",
                               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "line"}
    both = T.StructType([*schema, T.StructField("line", T.StringType())])
    _with_empty_strings(spark.read.schema(both).options(**options).csv(path)).write.mode("overwrite").parquet(target)
    parsed = spark.read.schema(both).parquet(target)
    return (parsed.where(F.col("line").isNull()).drop("line"),
            parsed.where(F.col("line").isNotNull()).withColumn("reason", F.lit("fields do not fit the schema")))


def load_table(spark: SparkSession, shards: str, schema: T.StructType, table_path: str,
               mode: str = "overwrite", sep: str = "^") -> tuple[DataFrame, int]:
    """Load every shard under ``schema`` into one Parquet table in a single write.

    The shards are parsed once with FAILFAST before anything is written, so a
    malformed line stops the load and leaves the table as it was. ``mode`` is
    explicit: ``overwrite`` replaces the table, ``append`` adds the rows again.
    Returns the loaded table and its row count.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    parsed = read_delimited(spark, shards, schema, sep, "FAILFAST")
    parsed.write.format("noop").mode("overwrite").save()
    parsed.write.mode(mode).parquet(table_path)
    table = spark.read.schema(schema).parquet(table_path)
    return table, table.count()
