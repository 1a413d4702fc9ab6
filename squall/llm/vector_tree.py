"""Nearest vectors by inner product with a hierarchical k-means tree.

The tree is fitted on a sample and every vector is put into a leaf. A query visits leaves
best bin first: a priority queue holds the branches not yet taken, the most promising on
top. How many leaves it visits is found beforehand by widening the search until it finds
the wanted share of true neighbours in the sample.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of
from squall.session import work_path

#: Vectors or queries of a leaf that meet in one task; larger leaves are cut into blocks.
BLOCK_ROWS = 16_384
FOUND = pa.schema([("query_id", pa.int64()), ("found", pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())])))])
FOUND_TYPE = "query_id long, found array<struct<away: double, vec_id: long>>"


class VectorTree(NamedTuple):
    """Centroids and children of all nodes; node 0 is the root, a leaf has no children."""

    centroids: np.ndarray
    children: list[np.ndarray]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        while True:
            inner = [n for n in np.unique(at).tolist() if len(self.children[n])]
            if not inner:
                return at
            for n in inner:
                rows, below = np.flatnonzero(at == n), self.children[n]
                at[rows] = below[nearest(vectors[rows], self.centroids[below])]

    def visits(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order."""
        likeness = self.centroids @ query
        queue, out = [(0.0, 0)], []
        while queue and len(out) < leaves:
            node = heapq.heappop(queue)[1]
            if not len(self.children[node]):
                out.append(node)
            for child in self.children[node].tolist():
                heapq.heappush(queue, (-likeness[child], child))
        return out


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * vectors @ centroids.T).argmin(1)


def fit_tree(vectors: np.ndarray, branches: int = 8, leaf_size: int = 150, rounds: int = 10) -> VectorTree:
    """Split the vectors by k-means again and again until a part has at most ``leaf_size``."""
    random = np.random.default_rng(7)
    centroids, children = [vectors.mean(0) if len(vectors) else np.zeros(0)], [np.zeros(0, np.int64)]
    open_ = [(0, vectors)]
    while open_:
        node, part = open_.pop()
        if len(part) <= leaf_size:
            continue
        centres = part[random.choice(len(part), min(branches, len(part)), replace=False)]
        for _ in range(rounds):
            own = nearest(part, centres)
            centres = np.stack([part[own == c].mean(0) if (own == c).any() else centres[c] for c in range(len(centres))])
        own = nearest(part, centres)
        filled = [c for c in range(len(centres)) if (own == c).any()]
        if len(filled) < 2:  # copies of one vector
            continue
        children[node] = np.arange(len(centroids), len(centroids) + len(filled))
        for c in filled:
            open_.append((len(centroids), part[own == c]))
            centroids.append(centres[c])
            children.append(np.zeros(0, np.int64))
    return VectorTree(np.stack(centroids), children)


def leaves_needed(tree: VectorTree, vectors: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """Leaves to visit until ``recall`` of the true ``k`` nearest of the sample are found.

    Neighbours in a sample lie further away than those among all vectors, so this errs on
    the side of more leaves.
    """
    leaf, ranks, total = tree.leaf_of(vectors), [], sum(not len(c) for c in tree.children)
    for i in np.linspace(0, len(vectors) - 1, min(queries, len(vectors))).astype(int):
        place = {node: n for n, node in enumerate(tree.visits(vectors[i], total))}
        likeness = vectors @ vectors[i]
        likeness[i] = -np.inf
        ranks += [place[leaf[j]] for j in np.argsort(-likeness, kind="stable")[:min(k, len(vectors) - 1)]]
    return int(np.quantile(ranks, recall, method="higher")) + 1 if ranks else 1


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[list[dict]]:
    """The ``k`` largest inner products of each query, ties to the smaller id, its own id left out.

    A matrix product finds those in question; their scores are then summed pair by pair,
    so equal vectors have equal scores in every task.
    """
    out = []
    for query, query_id, rough in zip(queries, query_ids, queries @ vectors.T, strict=True):
        rough[ids == query_id] = -np.inf
        bar = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        rows = np.flatnonzero((rough >= bar - 1e-9 * max(1.0, abs(bar) if np.isfinite(bar) else 1.0)) & (rough > -np.inf))
        scores = (vectors[rows] * query).sum(1)
        order = np.lexsort((ids[rows], -scores))[:k]
        out.append([{"away": -float(s), "vec_id": int(i)} for s, i in zip(scores[order], ids[rows][order], strict=True)])
    return out


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def in_blocks(asked: DataFrame, placed: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Deal the queries and vectors of each leaf to tasks ``(leaf, query_block, block)``.

    Each query meets each vector of its leaf in one task, which holds about ``rows`` of either at most.
    """
    def cut(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("leaf").agg(F.ceil(F.count("*") / rows).cast("int").alias(name))

    def own(member: str, blocks: str) -> Column:
        return F.pmod(F.xxhash64(member), blocks).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    # Leaves are few; their sizes say into how many blocks each is cut.
    sizes = F.broadcast(cut(placed, "blocks").join(cut(asked, "query_blocks"), "leaf"))
    return (asked.join(sizes, "leaf").withColumn("query_block", own("query_id", "query_blocks")).withColumn("block", every("blocks")),
            placed.join(sizes, "leaf").withColumn("block", own("vec_id", "blocks")).withColumn("query_block", every("query_blocks")))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.97, sample_size: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors (vec_id, embedding)`` for those that ``queries`` picks.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id, all
    other rows if there are fewer than ``k``. The score is the inner product in double
    precision. Rows without an id and vectors that are null, zero, hold null or
    non-finite components or have another length than most take no part. Rows that repeat
    both id and vector count once. The tree is
    fitted on at most ``sample_size`` vectors; all are searched.
    """
    spark, path = vectors.sparkSession, work_path(vectors.sparkSession, "vectors")
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = good.where(F.size("vector") == (length.n if length else 0))
    by_hash = [F.xxhash64("vec_id"), F.col("vec_id")]
    sample = good.orderBy(*by_hash).limit(sample_size).distinct().orderBy(*by_hash).select("vector").toArrow()
    points = matrix(sample.column(0)) if len(sample) else np.zeros((0, 1))
    tree = fit_tree(points)
    leaves = leaves_needed(tree, points, k, recall)

    def place(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf_of(matrix(batch.column(1))) if len(batch) else [], pa.int64())],
                                             ["vec_id", "vector", "leaf"])

    def spread(batches):
        for batch in batches:
            points = matrix(batch.column(1)) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([tree.visits(q, leaves) for q in points], pa.list_(pa.int64()))],
                                             ["query_id", "query", "leaves"])

    good.dropDuplicates(["vec_id", "vector"]).mapInArrow(place, "vec_id long, vector array<double>, leaf long").write.parquet(f"{path}/leaves")
    placed = spark.read.schema("vec_id long, vector array<double>, leaf long").parquet(f"{path}/leaves")
    visits = "query_id long, query array<double>, leaves array<long>"
    placed.where(queries).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).mapInArrow(spread, visits).write.parquet(f"{path}/visits")
    asked = spark.read.schema(visits).parquet(f"{path}/visits").select("query_id", "query", F.explode("leaves").alias("leaf"))
    asked_blocks, stored_blocks = in_blocks(asked, placed, BLOCK_ROWS)

    def search(questions: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(questions) or not len(answers):
            return FOUND.empty_table()
        points, ids = matrix(answers["vector"]), answers["vec_id"].to_numpy()
        parts = []
        for first in range(0, len(questions), 256):
            part = questions.slice(first, 256)
            names = part["query_id"].to_numpy()
            parts.append(batch_of(FOUND, names, best_of(matrix(part["query"]), names, points, ids, k)))
        return pa.Table.from_batches(parts)

    task = ["leaf", "query_block", "block"]
    found = (asked_blocks.select(*task, "query_id", "query").groupBy(*task)
             .cogroup(stored_blocks.select(*task, "vec_id", "vector").groupBy(*task)).applyInArrow(search, FOUND_TYPE))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    ranked = best.select("query_id", F.posexplode("found").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.away")).alias("score"))
