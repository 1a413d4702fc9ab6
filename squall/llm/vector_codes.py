"""Vector compression: each part of a vector becomes the number of the nearest entry of a codebook.

Components are scaled to integers, so codebooks and errors are exact and do not depend on
how rows are spread. The distinct parts of a batch, sorted, are the leaves of a trie whose
levels are their dimensions. It is walked depth first: the squared distances to all
entries are summed up along each prefix once and shared by all parts that begin with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of
from squall.llm.vectors import finite_vectors, matrix

SCALE = 256
#: Sibling nodes whose distances are held at once on each level of the trie.
NODES = 4096

SUMS = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])
CODES = pa.schema([("vec_id", pa.int64()), ("code", pa.binary()), ("error", pa.int64())])


class Codebooks(NamedTuple):
    """``entries[part, entry]`` is an integer vector; all parts have as many entries."""

    entries: np.ndarray

    def text(self) -> str:
        """All components by part, entry and position, separated by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def scaled(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * SCALE).astype(np.int64)


def distances(parts: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Squared distances of sorted distinct ``parts`` to all ``entries``, as ``first, last, distances`` of a few leaves each."""
    new = np.ones(parts.shape, bool)
    new[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    borders = [np.append(np.flatnonzero(new[:, level]), len(parts)) for level in range(parts.shape[1])]

    def walk(level: int, first: int, last: int, prefixes: np.ndarray, sums: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Nodes of a level that begin within ``first:last``; ``prefixes`` are where their parents begin, ``sums`` the parents' distances."""
        starts = borders[level][np.searchsorted(borders[level], first):np.searchsorted(borders[level], last)]
        for i in range(0, len(starts), NODES):
            nodes = starts[i:i + NODES]
            end = starts[i + NODES] if i + NODES < len(starts) else last
            parent = np.searchsorted(prefixes, nodes, "right") - 1
            below = sums[parent] + (parts[nodes, level][:, None] - entries[:, level]) ** 2
            if level + 1 == parts.shape[1]:
                yield nodes[0], end, below
            else:
                yield from walk(level + 1, nodes[0], end, nodes, below)

    if len(parts):
        yield from walk(0, 0, len(parts), np.zeros(1, np.int64), np.zeros((1, len(entries)), np.int64))


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each of the sorted distinct ``parts``; ties go to the lower entry."""
    nearest, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for first, last, away in distances(parts, entries):
        nearest[first:last] = away.argmin(1)
        error[first:last] = away.min(1)
    return nearest, error


def part_sums(vectors: DataFrame, width: int, books: Codebooks) -> DataFrame:
    """``part, entry, n, total``: number and sum of the parts nearest to each entry, per batch."""
    n_parts = len(books.entries)

    def add(batches):
        for batch in batches:
            if not len(batch):
                continue
            whole = scaled(matrix(batch.column(0), width)).reshape(len(batch), n_parts, -1)
            out = []
            for part, entries in enumerate(books.entries):
                leaves, weight = np.unique(whole[:, part], axis=0, return_counts=True)
                nearest, _ = assign(leaves, entries)
                n = np.bincount(nearest, weight, len(entries)).astype(np.int64)
                total = np.zeros(entries.shape, np.int64)
                np.add.at(total, nearest, leaves * weight[:, None])
                out += [(part, e, int(n[e]), total[e].tolist()) for e in np.flatnonzero(n).tolist()]
            yield batch_of(SUMS, *map(list, zip(*out, strict=True)))

    return vectors.select("vector").mapInArrow(add, "part int, entry int, n long, total array<long>")


def fit_codebooks(vectors: DataFrame, width: int, parts: int, entries: int, rounds: int) -> Codebooks:
    """Codebooks that begin with the vectors of the least ids and move to the mean of their parts in each round."""
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    books = scaled(np.array([r.vector for r in first])).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        sums = part_sums(vectors, width, Codebooks(books)).select("part", "entry", "n", F.posexplode("total").alias("at", "sum"))
        # As many rows as the codebooks have components, whatever the number of vectors.
        for r in sums.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).collect():
            books[r.part, r.entry, r.at] = r["sum"] // r.n
    return Codebooks(books)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors (vec_id, embedding, label)`` and the codebooks that decode them.

    Returns ``vec_id, label, code, error``: ``code`` has a byte per part, ``error`` is the
    squared distance between the vector, scaled by 256 and rounded down, and what the code
    stands for. Vectors that are null or empty, hold null or non-finite components or have
    another length than most are left out; repeated rows are kept. With fewer vectors than
    ``entries`` the codebooks are that much shorter. Components are expected within
    plus or minus a million, so that sums of squares stay exact. The length must be a
    multiple of ``parts``, and ``entries`` at most 256.
    """
    kept, width = finite_vectors(vectors, "label")
    if not 0 < entries <= 256 or width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} parts of {entries} entries")
    types = dict(kept.dtypes)
    if not width:
        return kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = fit_codebooks(kept, width, parts, entries, rounds)

    def encode(batches):
        for batch in batches:
            whole = scaled(matrix(batch.column(1), width)).reshape(len(batch), parts, -1)
            code, error = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            for part, own in enumerate(books.entries):
                leaves, at = np.unique(whole[:, part], axis=0, return_inverse=True)
                nearest, away = assign(leaves, own)
                code[:, part], error = nearest[at.ravel()], error + away[at.ravel()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])

    return kept.select("vec_id", "vector", "label").mapInArrow(encode, f"vec_id long, label {types['label']}, code binary, error long"), books


def decoded(code: bytes, books: Codebooks) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([entries[c] for c, entries in zip(code, books.entries, strict=True)]) / SCALE
