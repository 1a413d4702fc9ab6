"""Readers for the Parquet tables of a data folder, each under its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its explicit schema.

    An explicit schema keeps the column types fixed whatever the files carry and
    lets Spark skip footer-based inference on large folders.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
