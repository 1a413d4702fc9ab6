"""Ordered scans without a single-task window: ordinals, running sums and suffix maxima.

A bare ``Window.orderBy`` sends every row to one task. Here rows are first cut
into ordered buckets with ``repartitionByRange`` (the bucket assignment is then
checkpointed so a retried task cannot move rows between buckets), the scan runs
within each bucket, and a small table of per-bucket totals supplies each bucket's
offset. A key that holds a large share of the rows simply spans several buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.session import checkpoint_root


def _n_buckets(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucketed(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             n_buckets: int | None = None) -> DataFrame:
    """Rows range-partitioned by ``(keys, order)`` with their bucket number, checkpointed."""
    checkpoint_root(df.sparkSession)
    n = _n_buckets(df, n_buckets)
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_bucket", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Mapping[str, Column],
         how: str = "sum", reverse: bool = False, n_buckets: int | None = None) -> DataFrame:
    """Running ``sum`` or ``max`` of each value, per key, in ``order``.

    With ``reverse=False`` the scan covers rows up to and including the current one;
    with ``reverse=True`` it covers the current row and every later one. ``order``
    must be a total order within a key. Adds one column per entry of ``values``.
    """
    keys = list(keys)
    staged = df.withColumns({f"_v_{k}": v for k, v in values.items()})
    r = bucketed(staged, keys, order, n_buckets)
    agg = F.sum if how == "sum" else F.max
    if reverse:
        inner = Window.partitionBy("_bucket", *keys).orderBy(*order) \
            .rowsBetween(Window.currentRow, Window.unboundedFollowing)
        outer = Window.partitionBy(*keys).orderBy("_bucket") \
            .rowsBetween(1, Window.unboundedFollowing)
    else:
        inner = Window.partitionBy("_bucket", *keys).orderBy(*order) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        outer = Window.partitionBy(*keys).orderBy("_bucket") \
            .rowsBetween(Window.unboundedPreceding, -1)
    local = r.select("*", *[agg(f"_v_{k}").over(inner).alias(f"_l_{k}") for k in values])
    totals = r.groupBy(*keys, "_bucket").agg(*[agg(f"_v_{k}").alias(f"_t_{k}") for k in values])
    offsets = totals.select(*keys, "_bucket", *[agg(f"_t_{k}").over(outer).alias(f"_o_{k}") for k in values])
    if not keys:
        offsets = F.broadcast(offsets)  # one row per bucket
    joined = local.join(offsets, [*keys, "_bucket"])
    types = {k: local.schema[f"_l_{k}"].dataType for k in values}
    if how == "sum":
        combined = {k: (F.coalesce(F.col(f"_o_{k}"), F.lit(0)).cast(types[k]) + F.col(f"_l_{k}")).cast(types[k])
                    for k in values}
    else:
        combined = {k: F.greatest(F.col(f"_o_{k}"), F.col(f"_l_{k}")) for k in values}
    return joined.select(*df.columns, *[c.alias(k) for k, c in combined.items()])


def global_ordinal(df: DataFrame, order: Sequence[str | Column], name: str = "ordinal",
                   keys: Sequence[str] = (), n_buckets: int | None = None) -> DataFrame:
    """0-based position of every row in ``order`` (per key when ``keys`` are given)."""
    out = scan(df, keys, order, {name: F.lit(1).cast("long")}, "sum", False, n_buckets)
    return out.withColumn(name, (F.col(name) - 1).cast("long"))
