"""Helpers for slicing and regrouping Arrow batches to keep task memory bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_texts_by_size(
    texts: pa.Array, max_bytes: int, min_row_bytes: int = 0
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each exceeding ``max_bytes`` by at most one text.

    Each text counts as at least ``min_row_bytes``.
    """
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), min_row_bytes)
    for start, stop in pairwise(
        [*find_run_starts((np.cumsum(sizes) - sizes) // max_bytes), len(texts)]
    ):
        yield texts.slice(start, stop - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and their start offsets followed by the total length."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive byte offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def group_batches_by_size(
    batches: Iterable[Batch], min_bytes: int
) -> Iterator[list[Batch]]:
    """Group consecutive batches into lists of about ``min_bytes``."""
    buffer: list[Batch] = []
    buffered_bytes = 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``min_rows`` rows, never splitting a key across tables."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            table = pa.Table.from_batches(buffer)
            last_key_start = int(find_run_starts(table[key].to_numpy())[-1])
            if last_key_start:
                yield table.slice(0, last_key_start)
            buffer = table.slice(last_key_start).to_batches()
            buffered_rows = buffered_rows - last_key_start
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
