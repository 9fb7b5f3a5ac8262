"""Small helpers for code that works on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Batches are worked on in slices of about this much text, which bounds a task's memory.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices whose ``column`` holds about ``limit`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += size
        if first < batch.num_rows:
            yield batch.slice(first)
