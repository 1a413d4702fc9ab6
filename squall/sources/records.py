"""Records of comma-separated text whose quoted values may hold line breaks.

Files are read in splits like any text. Whether a line begins inside a quoted value
follows from the number of lines with an odd number of quotes before it, which is added
up per split and then within each split, so no file has to be read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A separator and the field after it: quoted, with doubled quotes inside, or plain.
FIELD = ',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row ``record`` per record of the text files at ``path``, exactly as written.

    A quote that is never closed joins what follows it, up to the next quote, into one record.
    """
    place = ["_metadata.file_path", "_metadata.file_block_start"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col(place[0]).alias("file"), F.col(place[1]).alias("split"), F.monotonically_increasing_id().alias("line"), "value",
        (F.length(F.regexp_replace("value", '[^"]+', "")) % 2).alias("odd"))
    # One row per split of a file.
    splits = lines.groupBy("file", "split").agg(F.sum("odd").alias("odd_lines"))
    before = F.sum("odd_lines").over(Window.partitionBy("file").orderBy("split")) - F.col("odd_lines")
    splits = splits.select("file", "split", before.alias("odd_before"))
    running = F.sum("odd").over(Window.partitionBy("file", "split").orderBy("line"))
    counted = lines.withColumn("running", running).join(splits, ["file", "split"]).select(
        "file", "split", "line", "value", "odd", (F.col("odd_before") + F.col("running")).alias("upto"))
    within = (F.col("upto") - F.col("odd")) % 2 == 1
    whole = counted.where(~within & (F.col("odd") == 0)).select(F.col("value").alias("record"))
    # The first line of a record raises the count to an odd number, the last one to the even number after it.
    number = F.floor(F.when(within, F.col("upto") - F.col("odd")).otherwise(F.col("upto")) / 2)
    pieces = counted.where(within | (F.col("odd") == 1)).groupBy("file", number.alias("number")).agg(
        F.array_sort(F.collect_list(F.struct("split", "line", "value"))).alias("lines"))
    return whole.unionByName(pieces.select(F.array_join("lines.value", "\n").alias("record")))


def fields_of(record: str | Column) -> Column:
    """The fields of a record as they are written, quotes included."""
    text = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))


def plain_value(field: Column) -> Column:
    """What a field stands for: quotes taken off, an empty field as NULL."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).when(field != "", field)


def typed_records(records: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records with as many fields as ``schema``, typed, and all others as ``fields, n_fields, reason``.

    Header records, which hold the column names, are skipped. Values of another type become NULL.
    """
    header = ",".join(schema.fieldNames())
    split = records.where(F.col("record") != header).select(fields_of("record").alias("fields"))
    whole = F.size("fields") == len(schema)
    kept = split.where(whole).select(*[plain_value(F.get("fields", F.lit(i))).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])
    reason = F.when(F.size("fields") < len(schema), "too few fields").otherwise("too many fields")
    return kept, split.where(~whole).select("fields", F.size("fields").alias("n_fields"), reason.alias("reason"))
