"""Groups of near copies by fast similarity sketches, banding and exact verification.

1. Documents with the same set of word shingles form one text.
2. Texts that agree in a band of their sketches share a key. The least text of each key
   leads it, and every text is compared with one leader. Only texts that this leaves
   unlike the others of a key are compared with all of them. What agrees forms clusters.
3. Within a cluster the full shingle sets are compared in the same way: all with the
   leader first, then only those that are not linked to it with all others.

So a group of n near copies costs n comparisons, not n squared, and no link between
different groups is lost. Large groups are cut into blocks that meet in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm import fast_sketch
from squall.llm.arrow import batch_of, text_blocks
from squall.llm.components import connected_components
from squall.llm.jaccard_join import EDGES, forest, whole_groups
from squall.llm.words import hashed_shingles
from squall.session import work_path

SHINGLE_WORDS = 2
#: Words are runs of anything but white space.
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
#: Rows that are compared with all others, and those others, that meet in one task.
PROBE_BLOCK, MEMBER_BLOCK = 128, 512

SKETCH = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("signature", pa.binary())])
SKETCH_TYPE = "doc_id long, row_key long, n_shingles long, set_key binary, signature binary"


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    return hashed_shingles(texts, SHINGLE_WORDS, IN_WORD)


def sketch(batches):
    for rows, texts in text_blocks(batches, 2):
        sets = shingle_sets(texts)
        signed = [s if len(x) else None for s, x in zip(fast_sketch.signatures(sets), sets, strict=True)]
        yield batch_of(SKETCH, rows.column(0), rows.column(1), [len(s) for s in sets],
                       [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], signed)


def row_key(docs: DataFrame) -> Column:
    """Tells apart different texts under one ``doc_id`` or without one."""
    return F.xxhash64(docs.doc_id, docs.text)


def shared_shingles(members: list[np.ndarray], probes: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every member (rows) with every probe (columns)."""
    values, owner = np.concatenate(probes), np.repeat(np.arange(len(probes)), [len(p) for p in probes])
    order = np.argsort(values, kind="stable")
    values, owner, out = values[order], owner[order], np.zeros((len(members), len(probes)), np.int64)
    for i, own in enumerate(members):
        first = np.searchsorted(values, own)
        found = np.searchsorted(values, own, "right") - first
        at = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
        out[i] = np.bincount(owner[at], minlength=len(probes))
    return out


def verified(members: list[np.ndarray], probes: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which members (rows) have a Jaccard similarity of at least ``threshold`` with which probes (columns)."""
    both = shared_shingles(members, probes)
    union = np.array([len(m) for m in members])[:, None] + np.array([len(p) for p in probes]) - both
    return both >= threshold * union - 1e-9


def meet(probes: DataFrame, members: DataFrame, contents: DataFrame, prepare: Callable[[list], list], alike: Callable) -> DataFrame:
    """Edges ``a, b`` between the probes and the members of each group that are alike.

    ``probes`` and ``members`` hold ``(group, text_id)``, ``contents`` ``(text_id, content)``.
    Every probe meets every member of its group in one task. A task returns at most one
    edge per text: the groups that its links form, not all of the links.
    """
    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("group").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = blocks(probes, PROBE_BLOCK, "probe_blocks").join(blocks(members, MEMBER_BLOCK, "member_blocks"), "group")

    def dealt(rows: DataFrame, own: str, other: str, role: int) -> DataFrame:
        return rows.join(sizes, "group").select(
            "group", "text_id", F.pmod(F.xxhash64("text_id"), f"{own}_blocks").cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"), F.lit(role).alias("role"))

    def compare(batches):
        for rows, borders in whole_groups(batches, 3):
            role, ids = np.asarray(rows.column(3)), np.asarray(rows.column(4))
            contents = prepare(rows.column(5).to_pylist())
            tied, roots = [], []
            for first, last in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
                split = first + int(np.count_nonzero(role[first:last] == 0))
                if first == split or split == last:
                    continue
                member, probe = np.nonzero(alike(contents[split:last], contents[first:split]))
                root = forest(last - first, probe, member + split - first)
                own = np.flatnonzero(root != np.arange(last - first))
                tied.append(ids[first + own])
                roots.append(ids[first + root[own]])
            if tied:
                yield batch_of(EDGES, np.concatenate(tied), np.concatenate(roots))

    task = ["group", "probe_block", "member_block", "role"]
    rows = dealt(probes, "probe", "member", 0).unionByName(dealt(members, "member", "probe", 1)).join(contents, "text_id")
    return (rows.repartition(*task[:3]).sortWithinPartitions(*task, "text_id").select(*task, "text_id", "content")
            .mapInArrow(compare, "a long, b long").where("a <> b"))


def all_sets(texts: list[str]) -> list[np.ndarray]:
    """The shingle sets of any number of texts, read a bounded amount of text at a time."""
    column = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [s for _, part in text_blocks([column], 0) for s in shingle_sets(part)]


def near_copy_components(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs (doc_id, text)``.

    Two documents are linked if the sets of their two-word shingles have a Jaccard
    similarity of at least ``threshold``; ``component_id`` is the least ``doc_id`` that
    links lead to, its own included. ASCII capitals count as small letters. A text of one
    word has that word as its shingle; null texts and texts without words have none, link
    to nothing and keep their own id. Rows may repeat or lack a ``doc_id``; the component of
    documents that all lack one is null.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "near-copies")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    sketches = stored(docs.mapInArrow(sketch, SKETCH_TYPE), "sketches")
    # A text is looked up in the document with the least id that has it.
    texts = stored(sketches.where("set_key IS NOT NULL").groupBy("set_key")
                   .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"), F.first("signature").alias("content"))
                   .select(F.monotonically_increasing_id().alias("text_id"), "set_key", "first.doc_id", "first.row_key", "content"), "texts")

    width = 2 * fast_sketch.ROWS
    keys = F.array(*[F.xxhash64(F.lit(band), F.substring("content", width * band + 1, width)) for band in range(fast_sketch.BANDS)])
    keyed = texts.select("text_id", F.explode(keys).alias("group"))
    leaders = keyed.groupBy("group").agg(F.min("text_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(keyed.join(leaders, "group"), "shared")

    def agree(pairs_of: DataFrame, with_all: DataFrame) -> DataFrame:
        return meet(pairs_of, with_all, texts.select("text_id", "content"), list, lambda m, p: fast_sketch.agreeing(m, p, threshold))

    led = shared.groupBy("text_id").agg(F.min("leader").alias("group")).where("group <> text_id")
    ties = stored(agree(led.select("group", F.col("group").alias("text_id")).distinct(), led), "ties")
    # Who agrees with the leader of a key, or both with the same text, needs no other comparison there.
    root = ties.select(F.col("a").alias("text_id"), F.col("b").alias("root"))
    leader_root = root.select(F.col("text_id").alias("leader"), F.col("root").alias("leader_root"))
    unlike = (shared.where("text_id <> leader").join(root, "text_id", "left").join(leader_root, "leader", "left")
              .where("coalesce(root, text_id) NOT IN (leader, coalesce(leader_root, leader))").select("group", "text_id"))
    unlike = stored(unlike, "unlike")
    more_ties = agree(unlike, shared.join(unlike.select("group").distinct(), "group", "left_semi").select("group", "text_id"))
    clusters = stored(connected_components(ties.unionByName(more_ties)), "clusters")

    places = clusters.join(texts, clusters.node == texts.text_id).select("text_id", F.col("root").alias("group"), "doc_id", "row_key")
    whole = docs.join(places, docs.doc_id.eqNullSafe(places.doc_id) & (docs.row_key == places.row_key))
    whole = stored(whole.select("text_id", "group", F.col("text").alias("content")), "whole")

    def link(pairs_of: DataFrame, with_all: DataFrame) -> DataFrame:
        return meet(pairs_of, with_all, whole.select("text_id", "content"), all_sets, lambda m, p: verified(m, p, threshold))

    members = whole.select("group", "text_id").distinct()
    led = members.where("group <> text_id")
    links = stored(link(members.where("group = text_id"), led), "links")
    alone = stored(led.join(links, led.text_id == links.a, "left_anti"), "alone")
    more_links = link(alone, led.join(alone.select("group").distinct(), "group", "left_semi"))
    roots = connected_components(links.unionByName(more_links)).withColumnRenamed("node", "text_id")

    rooted = texts.select("text_id", "set_key", "doc_id").join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(rooted.join(least, "root").select("set_key", "component_id"), "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
