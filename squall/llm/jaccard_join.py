"""Near duplicates: documents whose word shingles have a Jaccard similarity of at least 0.8.

1. Documents with the same shingle set form one text, which is compared once.
2. Texts that agree in a band of MinHash values are candidates. Their MinHash values are
   compared step by step and a pair goes once it is unlikely to reach the threshold.
   What is left ties texts into clusters.
3. Within each cluster the pairs are pruned likewise and the rest verified on the
   shingles themselves. Links are counted where they are found, so a group of n near
   copies returns n rows, not n squared.

Large groups are cut into blocks and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm import minhash
from squall.llm.arrow import batch_of, text_blocks
from squall.llm.components import connected_components
from squall.llm.words import hashed_shingles
from squall.session import work_path

#: Rows of a group that meet in one task: blocks of this size, two at a time.
SIGNATURE_BLOCK, TEXT_BLOCK = 1024, 256
#: Pairs compared at once.
PAIRS = 1 << 18

SKETCH = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("copy_key", pa.binary()), ("signature", pa.binary())])
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
LINKS = pa.schema([("text_id", pa.int64()), ("near_texts", pa.int64()), ("near_docs", pa.int64()), ("root", pa.int64())])


def sketch(batches):
    for rows, texts in text_blocks(batches):
        sets = hashed_shingles(texts)
        yield batch_of(SKETCH, rows.column(0), rows.column(2), [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                       [s.tobytes() for s in minhash.signatures(sets)])


def in_blocks(rows: DataFrame, keys: list[str], member: str, block: int) -> DataFrame:
    """Deal each row to the tasks ``(keys, row_block, column_block)`` in which its block meets another.

    Groups of one row are left out. A group of up to ``block`` rows is one task.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("size"))
    return (rows.join(sizes.where("size > 1").drop("size"), keys)
            .withColumn("own_block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("row_block", F.least("own_block", "other")).withColumn("column_block", F.greatest("own_block", "other"))
            .drop("blocks", "other"))


def gathered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each task side by side, least text first, so that links lead to the least text of a group."""
    return rows.repartition(*keys, "row_block", "column_block").sortWithinPartitions(*keys, "row_block", "column_block", "text_id")


def whole_groups(batches, n_keys: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Join and cut sorted batches so that no group of equal leading columns is split; with the group borders."""
    def borders(table: pa.RecordBatch) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for i in range(n_keys):
            column = np.asarray(table.column(i))
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0] if held else batch
        at = borders(table)
        if at[-1]:
            yield table.slice(0, at[-1]), at
        held = [table.slice(at[-1])]
    if held:
        yield held[0], np.array([0, len(held[0])])


def pairs_in(borders: np.ndarray, own: np.ndarray, row_block: np.ndarray, column_block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers within each group, a bounded number at a time.

    In a task of two different blocks only pairs across them count; pairs within a
    block are left to the task in which the block meets itself.
    """
    sizes = np.diff(borders)
    for size in np.unique(sizes[sizes > 1]).tolist():
        firsts = borders[:-1][sizes == size]
        for i in range(0, size - 1, step := max(1, PAIRS // size)):
            left = np.repeat(np.arange(i, min(i + step, size - 1)), size)
            right = np.tile(np.arange(size), len(left) // size)
            left, right = left[right > left], right[right > left]
            for k in range(0, len(firsts), groups := max(1, PAIRS // max(1, len(left)))):
                a = (firsts[k:k + groups, None] + left).ravel()
                b = (firsts[k:k + groups, None] + right).ravel()
                wanted = (row_block[a] == column_block[a]) | (own[a] != own[b])
                yield a[wanted], b[wanted]


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Root of each of ``n`` rows under the given links."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        low, high = np.minimum(a, b), np.maximum(a, b)
        open_ = low != high
        left, right, low, high = left[open_], right[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def candidate_edges(groups: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Tie the texts of each group that are likely near copies, with at most one edge per text."""
    def link(batches):
        for rows, borders in whole_groups(batches, 4):
            signs = np.frombuffer(b"".join(rows.column(6).to_pylist()), np.uint32).reshape(len(rows), minhash.HASHES)
            row_block, column_block, own, ids = (np.asarray(rows.column(i)) for i in (2, 3, 4, 5))
            root = np.arange(len(rows))
            for left, right in pairs_in(borders, own, row_block, column_block):
                new = root[left] != root[right]
                left, right = left[new], right[new]
                alive = minhash.likely_pairs(signs, left, right, threshold, tolerance)
                root = forest(len(rows), np.concatenate([np.arange(len(rows)), left[alive]]), np.concatenate([root, right[alive]]))
            tied = np.flatnonzero(root != np.arange(len(rows)))
            yield batch_of(EDGES, ids[tied], ids[root[tied]])

    return gathered(groups, ["band", "band_key"]).select("band", "band_key", "row_block", "column_block", "own_block", "text_id", "signature").mapInArrow(link, "a long, b long")


def equal_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Size of the intersection for each pair of sets; ``left`` is in ascending order."""
    if not len(left):
        return np.zeros(0, np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum([0] + [len(s) for s in sets])
    marked, out = np.zeros(codes.max(initial=0) + 1, bool), np.zeros(len(left), np.int64)
    for first, last in zip(edges := np.flatnonzero(np.diff(left, prepend=-1)), [*edges[1:], len(left)], strict=True):
        own = codes[starts[left[first]]:starts[left[first] + 1]]
        marked[own] = True
        for k in range(first, last):
            out[k] = np.count_nonzero(marked[codes[starts[right[k]]:starts[right[k] + 1]]])
        marked[own] = False
    return out


def verified_links(clusters: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Per text and task: how many near texts and documents it has there, and its root under those links."""
    def verify(batches):
        for rows, borders in whole_groups(batches, 3):
            row_block, column_block, own, ids, copies = (np.asarray(rows.column(i)) for i in (1, 2, 3, 4, 5))
            texts = rows.column(6)
            for first, last in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
                part = first + np.sort(np.unique(ids[first:last], return_index=True)[1])
                sets = hashed_shingles(texts.take(pa.array(part)).to_pylist())
                signs, sizes, n = minhash.signatures(sets), np.array([len(s) for s in sets]), len(part)
                near, docs, root = np.zeros(n, np.int64), np.zeros(n, np.int64), np.arange(n)
                for left, right in pairs_in(np.array([0, n]), own[part], row_block[part], column_block[part]):
                    alive = minhash.likely_pairs(signs, left, right, threshold, tolerance)
                    left, right = left[alive], right[alive]
                    both = equal_shingles(sets, left, right)
                    linked = both >= threshold * (sizes[left] + sizes[right] - both) - 1e-9
                    left, right = left[linked], right[linked]
                    for a, b in ((left, right), (right, left)):
                        near += np.bincount(a, minlength=n)
                        docs += np.bincount(a, copies[part][b], n).astype(np.int64)
                    root = forest(n, np.concatenate([np.arange(n), left]), np.concatenate([root, right]))
                found = np.flatnonzero(near)
                yield batch_of(LINKS, ids[part][found], near[found], docs[found], ids[part][root[found]])

    return gathered(clusters, ["cluster"]).select("cluster", "row_block", "column_block", "own_block", "text_id", "copies", "text").mapInArrow(
        verify, "text_id long, near_texts long, near_docs long, root long")


def with_text_hash(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_hash``, which tells apart different texts under one ``doc_id`` or without one."""
    return docs.withColumn("text_hash", F.xxhash64("text"))


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_hash == b.text_hash)


def judged_documents(docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """The columns of ``near_duplicates`` with ``text_hash`` and ``spare``: whether another document stands for this one."""
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "near-duplicates")
    docs = with_text_hash(docs.select(F.col("doc_id").cast("long"), "text"))
    sketch_type = "doc_id long, text_hash long, copy_key binary, signature binary"
    docs.mapInArrow(sketch, sketch_type).write.parquet(f"{path}/sketches")
    sketches = spark.read.schema(sketch_type).parquet(f"{path}/sketches")

    # Each text is looked up in the document with the least id that has it.
    (sketches.where("copy_key IS NOT NULL").groupBy("copy_key")
     .agg(F.min("doc_id").alias("doc_id"), F.coalesce(F.min_by("text_hash", "doc_id"), F.min("text_hash")).alias("text_hash"), F.count("*").alias("copies"))
     .withColumn("text_id", F.monotonically_increasing_id()).write.parquet(f"{path}/texts"))
    texts = spark.read.schema("copy_key binary, doc_id long, text_hash long, copies long, text_id long").parquet(f"{path}/texts")
    signed = sketches.join(texts, (sketches.copy_key == texts.copy_key) & same_document(sketches, texts)).select("text_id", "signature")

    bands = F.array(*[F.struct(F.lit(b).alias("band"), F.xxhash64(F.substring("signature", 4 * minhash.ROWS * b + 1, 4 * minhash.ROWS)).alias("band_key"))
                      for b in range(minhash.BANDS)])
    keyed = signed.select("text_id", F.inline(bands))
    # Only texts that share a band with another need their signature again.
    groups = in_blocks(keyed, ["band", "band_key"], "text_id", SIGNATURE_BLOCK).join(signed, "text_id")
    clusters = connected_components(candidate_edges(groups, threshold, tolerance))

    members = clusters.join(texts, clusters.node == texts.text_id).select("text_id", "doc_id", "text_hash", "copies", F.col("root").alias("cluster"))
    meeting = in_blocks(members, ["cluster"], "text_id", TEXT_BLOCK)
    whole = docs.join(meeting, same_document(docs, meeting)).drop("doc_id", "text_hash")
    verified_links(whole, threshold, tolerance).write.parquet(f"{path}/links")
    links = spark.read.schema("text_id long, near_texts long, near_docs long, root long").parquet(f"{path}/links")
    roots = connected_components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("text_id").agg(F.sum("near_texts").alias("near_texts"), F.sum("near_docs").alias("near_docs"))

    # The text with the least id leads its class; texts without an id come last.
    leads = (roots.join(texts, roots.node == texts.text_id).groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("lead")))
    led = roots.join(leads, "root").select(F.col("node").alias("text_id"), "lead")
    classes = (texts.join(counts, "text_id", "left").join(led, "text_id", "left")
               .select("copy_key", "copies", F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash"),
                       F.when(F.col("lead").isNull(), F.col("doc_id")).otherwise(F.col("lead.doc_id")).alias("class_id"),
                       F.coalesce(F.col("lead.text_id") == F.col("text_id"), F.lit(True)).alias("leads"),
                       F.coalesce("near_texts", F.lit(0)).alias("near_texts"), F.coalesce("near_docs", F.lit(0)).alias("near_docs")))
    first = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    return (sketches.select("doc_id", "text_hash", "copy_key").join(classes, "copy_key", "left")
            .select("doc_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce(F.col("copies") - 1 + F.col("near_docs"), F.lit(0)).alias("n_links"), F.coalesce("copies", F.lit(1)).alias("n_copies"),
                    F.coalesce("near_texts", F.lit(0)).alias("near_texts"), "text_hash", (F.col("copies").isNotNull() & ~first).alias("spare")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """Class and links of every document of ``docs (doc_id, text)``.

    Returns ``doc_id, class_id, n_links, n_copies, near_texts``: documents of one class
    are joined by links (similarity of at least ``threshold``), directly or through
    others, and ``class_id`` is the least ``doc_id`` of the class.
    ``n_links`` counts the other documents it links to, exact copies included,
    ``n_copies`` the documents with its shingles, ``near_texts`` the different texts it
    links to. Texts without words, null texts among them, link to nothing. Every row is
    a document of its own, also if its ``doc_id`` is repeated or null; ``class_id`` is
    null if no document of the class has an id.
    """
    return judged_documents(docs, threshold, tolerance).drop("text_hash", "spare")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, one with the least id.

    Of rows that repeat both ``doc_id`` and text one stays, also where the id is null.
    """
    spare = judged_documents(docs, threshold, tolerance).where("spare").select("doc_id", "text_hash")
    same = docs.doc_id.eqNullSafe(spare.doc_id) & (F.xxhash64(docs.text) == spare.text_hash)
    return docs.join(spare, same, "left_anti").dropDuplicates(["doc_id", "text"])
