"""Vectors that the compression and the whitening of embeddings can use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, *others: str) -> tuple[DataFrame, int]:
    """``vec_id, vector`` and ``others`` of the rows with a usable vector, and the vectors' length.

    Null and empty vectors, those with null or non-finite components and those of another
    length than most are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), *others)
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = length.n if length else 0
    return rows.where(F.size("vector") == width), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
