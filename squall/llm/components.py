"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.session import work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` of every node of ``edges (a, b)``; ``root`` is the least node reached.

    Alternates the large-star and small-star steps until every component is a star
    around its least node; edges that form stars from the start need no round. Each
    round is written to the shared work folder, so lost executors cost no more than a
    round. Only counts reach the driver.
    """
    spark = edges.sparkSession

    def kept(frame: DataFrame) -> DataFrame:
        path = work_path(spark, "stars")
        frame.write.parquet(path)
        return spark.read.schema("a long, b long").parquet(path)

    def star(pairs: DataFrame) -> DataFrame:
        """Every neighbour b of a, b > a or not, is linked to the least of a's neighbourhood."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a")

    def both(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def are_stars(pairs: DataFrame) -> bool:
        """Whether each node either has one lesser neighbour or only greater ones."""
        ends = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                             F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
        sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        return sums.agg(F.count_if(F.expr("up > 1 OR up = 1 AND down > 0"))).first()[0] == 0

    now = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not are_stars(now):
        large = star(both(now)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        small = star(large.distinct())
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        now = kept(small.where("a <> b").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
