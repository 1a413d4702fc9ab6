"""Whitening of embeddings: projections on the leading components, each with variance one.

Every task reduces its centred rows to a small triangle by blockwise QR, and triangles are
merged in rounds until one is left. Its singular values are the spreads of the data and
its right singular vectors the components, so no covariance matrix is ever formed, which
would square the rounding errors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of
from squall.llm.bidiagonal import leading_directions
from squall.llm.vectors import finite_vectors, matrix

#: Scale and offset that make integers of the components.
SCALE, OFFSET = 1024, 100_000
#: Triangles that are merged in one task.
MERGED = 16

TOTALS = pa.schema([("n", pa.int64()), ("total", pa.list_(pa.int64()))])
TRIANGLE = pa.schema([("rows", pa.list_(pa.float64()))])
PRODUCTS = pa.schema([("products", pa.list_(pa.float64()))])
WHITE = pa.schema([("vec_id", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])


class Whitening(NamedTuple):
    """A fit: ``(x - total / n) @ projection`` has unit covariance."""

    n: int
    total: np.ndarray
    projection: np.ndarray
    #: Share of the variance along each component.
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.total / self.n


def scaled(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * SCALE).astype(np.int64) + OFFSET


def column_totals(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum per dimension."""
    def add(batches):
        for batch in batches:
            yield batch_of(TOTALS, [len(batch)], [scaled(matrix(batch.column(0), width)).sum(0).tolist()])

    sums = vectors.select("vector").mapInArrow(add, "n long, total array<long>").select("n", F.posexplode("total").alias("at", "sum"))
    rows = sums.groupBy("at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).orderBy("at").collect()
    return (rows[0].n, np.array([r["sum"] for r in rows])) if rows else (0, np.zeros(width, np.int64))


def triangle(vectors: DataFrame, width: int, mean: np.ndarray) -> np.ndarray:
    """The triangular factor of the centred rows of all vectors."""
    def reduced(blocks):
        out = np.zeros((0, width))
        for block in blocks:
            out = np.linalg.qr(np.vstack([out, block]), mode="r")
        yield batch_of(TRIANGLE, [out.ravel().tolist()])

    def centre(batches):
        return reduced(scaled(matrix(b.column(0), width)) - mean for b in batches)

    def merge(batches):
        return reduced(matrix_of(rows) for b in batches for rows in b.column(0).to_pylist())

    def matrix_of(rows: list[float]) -> np.ndarray:
        return np.array(rows).reshape(-1, width)

    parts = vectors.select("vector")
    left, parts = parts.rdd.getNumPartitions(), parts.mapInArrow(centre, "rows array<double>")
    while left > 1:
        left = -(-left // MERGED)
        parts = parts.repartition(left).mapInArrow(merge, "rows array<double>")
    return matrix_of(parts.first().rows)


def fit_whitening(vectors: DataFrame, width: int, components: int) -> Whitening:
    """Fit on all ``vectors (vector)``; directions without any spread are left out."""
    n, total = column_totals(vectors, width)
    if not n:
        return Whitening(0, total, np.zeros((width, 0)), np.zeros(0))
    factor = triangle(vectors, width, total / n)
    square = np.zeros((width, width))
    square[:len(factor)] = factor
    squares, directions = leading_directions(square, components)
    whole = (factor**2).sum()
    spread = squares > whole * 1e-20
    return Whitening(n, total, directions[:, spread] / np.sqrt(squares[spread] / n), squares[spread] / (whole or 1))


def identity_error(vectors: DataFrame, width: int, fit: Whitening) -> float:
    """Largest absolute entry of the covariance of the whitened vectors less the identity."""
    size = fit.projection.shape[1]

    def multiply(batches):
        for batch in batches:
            white = fit.centred(scaled(matrix(batch.column(0), width))) @ fit.projection
            yield batch_of(PRODUCTS, [np.vstack([white.T @ white, white.sum(0)]).ravel().tolist()])

    sums = vectors.select("vector").mapInArrow(multiply, "products array<double>").select(F.posexplode("products").alias("at", "product"))
    rows = sums.groupBy("at").agg(F.sum("product").alias("product")).orderBy("at").collect()
    if not rows or not size:
        return 0.0
    products = np.array([r["product"] for r in rows]).reshape(size + 1, size) / fit.n
    return float(np.abs(products[:-1] - np.outer(products[-1], products[-1]) - np.eye(size)).max())


def whiten_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of ``vectors (vec_id, embedding)``, one row per vector and component.

    Each component c of a vector becomes the integer ``x = floor(1024 c) + 100000``. Returns
    ``vec_id, component, n, deviation, whitened, explained, identity_error``: ``component``
    counts from 1 by falling variance, ``n`` is the number of vectors, ``deviation`` the exact
    sum of ``(n x - sum of x)`` squared over the dimensions (null beyond the range of a long),
    ``whitened`` the coordinate, ``explained`` the component's share of the variance and
    ``identity_error`` how far the covariance of all results is from the identity. Vectors
    that are null or empty, hold null or non-finite components or have another length than
    most are left out; repeated rows are kept. There are as many components as the data
    have directions with any spread, so copies of one vector give no rows.
    """
    kept, width = finite_vectors(vectors)
    fit = fit_whitening(kept, width, components)
    error = identity_error(kept, width, fit)

    def project(batches):
        for batch in batches:
            x = scaled(matrix(batch.column(1), width)) if width else np.zeros((len(batch), 0), np.int64)
            # Whole-number arithmetic wraps around, so sums are exact wherever the result fits.
            away = x * fit.n - fit.total
            large = (away.astype(float) ** 2).sum(1) >= 2.0**63
            deviation = pa.array((away * away).sum(1), mask=large)
            yield batch_of(WHITE, batch.column(0), deviation, (fit.centred(x) @ fit.projection).tolist() if fit.n else [[]] * len(batch))

    white = kept.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
