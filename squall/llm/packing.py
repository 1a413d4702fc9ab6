"""Fixed-length training sequences from whole documents, without padding.

Documents longer than a window fill windows of their own. The rests are packed by
Karmarkar-Karp multiway differencing: partial partitions with opposing imbalances are
merged until one partition into near-equal windows is left, and the number of windows
rises while any of them exceeds the capacity. The small gaps that remain are closed by
cutting up the lightest window.
"""

from __future__ import annotations

import heapq
import itertools
import zlib
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of, text_blocks
from squall.llm.encoder import word_encoder

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def difference(sizes: list[int], k: int) -> np.ndarray:
    """Window of each item when ``sizes`` are split into ``k`` windows by differencing.

    A partial partition is a vector of window sums in ascending order with the items and
    windows behind it. The two with the largest spread are merged, the fullest window of
    one with the emptiest of the other, so their imbalances cancel.
    """
    order = itertools.count()
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(k, np.int64)
        sums[-1] = size
        heap.append((-size, next(order), sums, np.array([i]), np.array([k - 1])))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a, a_items, a_at), (_, _, b, b_items, b_at) = heapq.heappop(heap), heapq.heappop(heap)
        sums = a + b[::-1]
        rank = np.argsort(sums, kind="stable")
        place = np.empty(k, np.int64)
        place[rank] = np.arange(k)
        sums = sums[rank]
        at = place[np.concatenate([a_at, k - 1 - b_at])]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), next(order), sums, np.concatenate([a_items, b_items]), at))
    windows = np.empty(len(sizes), np.int64)
    windows[heap[0][3]] = heap[0][4]
    return windows


def near_equal_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Whole pieces in near-equal windows of at most ``capacity``, as few as differencing allows."""
    sizes = [len(p.ids) for p in pieces]
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        at = difference(sizes, k)
        loads = np.bincount(at, sizes, k)
        if loads.max() <= capacity:
            return [[pieces[i] for i in np.flatnonzero(at == w)] for w in range(k) if loads[w]]
        k += 1


def close_gaps(windows: list[list[Piece]], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and the pieces left over, which fill less than one window.

    The lightest windows are taken apart and cut to fill the others.
    """
    windows = sorted(windows, key=lambda w: sum(len(p.ids) for p in w))
    spare: list[Piece] = []
    full = []
    while windows:
        window = windows.pop()
        gap = capacity - sum(len(p.ids) for p in window)
        while gap and (spare or windows):
            if not spare:
                spare = windows.pop(0)
            piece = spare.pop()
            if len(piece.ids) > gap:
                piece, rest = piece.cut(gap)
                spare.append(rest)
            window.append(piece)
            gap -= len(piece.ids)
        if gap:
            return full, window
        full.append(window)
    return full, spare


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut the last pieces into sequences whose lengths are powers of two, which need no padding."""
    rest, left, out = pieces[::-1], sum(len(p.ids) for p in pieces), []
    while left:
        gap = 1 << (left.bit_length() - 1)
        left -= gap
        out.append([])
        while gap:
            piece = rest.pop()
            if len(piece.ids) > gap:
                piece, more = piece.cut(gap)
                rest.append(more)
            out[-1].append(piece)
            gap -= len(piece.ids)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, group_windows: int = 64) -> DataFrame:
    """Pack every document of ``docs (doc_id, text)`` into sequences of ``capacity`` tokens.

    Each partition is packed where it lies, in groups of about ``group_windows`` windows;
    what a group leaves over goes into the next, so memory is bounded, nothing is
    shuffled and no key can gather rows. Only the last few sequences of a partition are
    shorter, and then as long as a power of two. Null texts are empty, null and repeated
    ids are kept; an empty document still has its ``end_id``.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.
    """
    definition = Path(tokenizer).read_text()

    def pack(batches):
        encoder, end = word_encoder(definition), np.array([end_id], "<u4")
        ids = itertools.count(TaskContext.get().partitionId() << 40)

        def rows(sequences):
            out = []
            for sequence in sequences:
                number, offset = next(ids), 0
                for p in sequence:
                    out.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, number, offset))
                    offset += len(p.ids)
            return batch_of(PIECES, *zip(*out, strict=True))

        waiting: list[Piece] = []
        size = 0
        for block, texts in text_blocks(batches):
            for doc_id, text in zip(block.column(0).to_pylist(), texts, strict=True):
                tokens = np.concatenate([np.frombuffer(encoder.encode(text), "<u4"), end])
                piece, whole = Piece(doc_id, len(tokens), 0, tokens), []
                while len(piece.ids) >= capacity:
                    head, piece = piece.cut(capacity)
                    whole.append([head])
                if whole:
                    yield rows(whole)
                if len(piece.ids):
                    waiting.append(piece)
                    size += len(piece.ids)
                if size >= group_windows * capacity:
                    full, waiting = close_gaps(near_equal_windows(waiting, capacity), capacity)
                    size = sum(len(p.ids) for p in waiting)
                    yield rows(full)
        if waiting:
            full, left = close_gaps(near_equal_windows(waiting, capacity), capacity)
            yield rows([*full, *powers_of_two(left)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
