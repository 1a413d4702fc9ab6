"""Small steps shared by the Arrow-batched operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows and bytes of text handled at once inside a task; longer texts go alone.
BLOCK_ROWS = 1024
BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], text: int = 1) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of bounded text size, each with its texts (null as empty)."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        first = size = 0
        for i, t in enumerate(texts):
            if i > first and (size + len(t) > BLOCK_BYTES or i - first >= BLOCK_ROWS):
                yield batch.slice(first, i - first), texts[first:i]
                first, size = i, 0
            size += len(t)
        if texts:
            yield batch.slice(first), texts[first:]


def batch_of(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
