"""Slices of a batch of texts, so that a task's memory follows neither the batch nor the longest text's neighbours."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

#: Characters in one slice; a longer text makes a slice of its own.
SLICE_CHARS = 1 << 20


def slices(texts: Sequence[str | bytes | None], size: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of runs of ``texts`` that hold up to ``size`` characters each; together they cover all."""
    start = held = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if held and held + length > size:
            yield start, i
            start, held = i, 0
        held += length
    if start < len(texts):
        yield start, len(texts)


def column_slices(texts: pa.Array, size: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """The same for a column of texts, by their bytes; none of them is decoded for it."""
    start = held = 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + length > size:
            yield start, i
            start, held = i, 0
        held += length
    if start < len(texts):
        yield start, len(texts)


def text_slices(batch: pa.RecordBatch, column: int, size: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with the texts of one column, nulls as empty; only one slice's texts are decoded at a time."""
    for start, end in column_slices(batch.column(column), size):
        part = batch.slice(start, end - start)
        yield part, [text or "" for text in part.column(column).to_pylist()]
