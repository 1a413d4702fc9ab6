"""Token ids on disk in files from which single documents can be read.

A file is a row of independent zstandard frames, one per document in ascending document
id, followed by a frame that lists the documents and by the seek table of the public
seekable zstandard format (compressed size, size and checksum of every frame). Any
zstandard tool can unpack it; ``read_documents`` unpacks only the documents asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of, text_blocks
from squall.llm.encoder import word_encoder

SEEK_MAGIC = 0x8F92EAB1
SKIPPABLE_SEEK = 0x184D2A5E
SKIPPABLE_INDEX = 0x184D2A50
CHECKSUMS = 0x80
#: Stands for a null document id in a file's list of documents.
NO_ID = -(2**63)

MANIFEST = "file string, first_doc long, n_docs long, n_tokens long"
DIGESTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes frames as they come; only the sizes and ids of the documents stay in memory."""

    def __init__(self, stream, width: int, level: int = 3):
        self.stream, self.width = stream, width
        self.packer = zstandard.ZstdCompressor(level=level)
        self.docs: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype(f"<u{self.width}").tobytes()
        frame = self.packer.compress(data)
        self.stream.write(frame)
        self.docs.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(data), checksum(data)))
        self.n_tokens += len(ids)

    def finish(self) -> None:
        index = struct.pack("<B", self.width) + np.array(self.docs, "<i8").tobytes()
        frame = struct.pack("<II", SKIPPABLE_INDEX, len(index)) + index
        self.stream.write(frame)
        table = b"".join(struct.pack("<III", *e) for e in [*self.entries, (len(frame), 0, checksum(b""))])
        footer = struct.pack("<IBI", len(self.entries) + 1, CHECKSUMS, SEEK_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_SEEK, len(table) + len(footer)) + table + footer)


def read_documents(stream, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``(document id, tokens before it in this file, ids)`` of the wanted documents, or of all.

    ``stream`` is a seekable binary file. Frames of other documents are skipped, not
    unpacked; a frame whose checksum differs raises ``ValueError``.
    """
    size = stream.seek(0, 2)
    stream.seek(size - 9)
    n, flags, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEK_MAGIC or flags != CHECKSUMS:
        raise ValueError("not a token file: the seek table is missing")
    stream.seek(size - 9 - 12 * n)
    entries = np.frombuffer(stream.read(12 * n), "<u4").reshape(n, 3)
    offsets = np.concatenate([[0], np.cumsum(entries[:, 0], dtype=np.int64)])
    stream.seek(int(offsets[n - 1]) + 8)
    index = stream.read(int(entries[n - 1, 0]) - 8)
    width, docs = index[0], np.frombuffer(index, "<i8", offset=1)
    before = np.concatenate([[0], np.cumsum(entries[:, 1] // width, dtype=np.int64)])
    unpacker, at = zstandard.ZstdDecompressor(), None
    for i, doc in enumerate(docs.tolist()):
        doc = None if doc == NO_ID else doc
        if wanted is not None and doc not in wanted:
            continue
        if at != i:
            stream.seek(int(offsets[i]))
        data, at = unpacker.decompress(stream.read(int(entries[i, 0]))), i + 1
        if checksum(data) != entries[i, 2]:
            raise ValueError(f"the frame of document {doc} is damaged")
        yield doc, int(before[i]), np.frombuffer(data, f"<u{width}").astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode every ``text`` of ``docs (doc_id, text)`` into token files below ``path``.

    Documents are dealt out by ranges of ``doc_id``, so the files, taken in order of
    their first document, hold the corpus in ascending order. ``tokenizer`` is the path
    of a tokenizer file; ``end_id`` closes each document. A null text is an empty one, a
    null id comes first, repeated ids are all kept. Returns the manifest (one row per
    file), which is written last and names only files of finished tasks, so a task that
    runs twice does no harm. ``path`` may be any folder that all executors reach.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer).read_text()

    def write(batches):
        encoder, end, writer = word_encoder(definition), np.array([end_id], "<u4"), None
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for rows, texts in text_blocks(batches):
            if writer is None:
                files, folder = fs.FileSystem.from_uri(path)
                name = f"tokens-{uuid.uuid4().hex}.zst"
                files.create_dir(folder)
                writer, first = TokenFileWriter(files.open_output_stream(f"{folder}/{name}", compression=None), width), rows.column(0)[0].as_py()
            for doc_id, text in zip(rows.column(0).to_pylist(), texts, strict=True):
                writer.add(doc_id, np.concatenate([np.frombuffer(encoder.encode(text), "<u4"), end]))
        if writer is not None:
            writer.finish()
            writer.stream.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first_doc": first, "n_docs": len(writer.docs), "n_tokens": writer.n_tokens}],
                                             pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document its start in the corpus, length and checksum.

    Returns ``doc_id, start, n_tokens, ids_crc32``: ``start`` counts the ids of all
    documents before it, ``ids_crc32`` is taken over the ids as little-endian unsigned
    32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for file, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files, folder = fs.FileSystem.from_uri(path)
                with files.open_input_file(f"{folder}/{file}") as stream:
                    rows = []
                    for doc, before, ids in read_documents(stream):
                        rows.append((doc, base + before, len(ids), zlib.crc32(ids.tobytes())))
                        if len(rows) == 4096:
                            yield batch_of(DIGESTS, *zip(*rows, strict=True))
                            rows = []
                    if rows:
                        yield batch_of(DIGESTS, *zip(*rows, strict=True))

    # One row per file: a running sum in one task stays small however large the files are.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = read_manifest(spark, path).select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
