"""Content-defined chunking: a rolling hash picks the boundaries, so a passage splits the same way in every text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from closebook.llm.batches import get_text_buffers, slice_texts_by_size

_HASH_WINDOW_BYTES = 16
_SLICE_BYTES = 1 << 17
_BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Split each text into chunks of about ``chunk_bytes`` at character boundaries. An empty text has no chunks."""
    for batch in slice_texts_by_size(texts, _SLICE_BYTES):
        data, offsets = get_text_buffers(batch)
        boundaries = np.union1d(
            offsets, _find_chunk_boundaries(data, offsets, chunk_bytes)
        )
        raw_bytes = data.tobytes()
        chunks = [
            raw_bytes[start:stop] for start, stop in pairwise(boundaries.tolist())
        ]
        for start, stop in pairwise(np.searchsorted(boundaries, offsets).tolist()):
            yield chunks[start:stop]


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return positions with a gear hash below the threshold, at least a quarter chunk past the previous candidate."""
    hashes = _BYTE_HASHES.take(data)
    # The hash at each position is the sum of the hashes of the last 16 bytes, each shifted left by its distance.
    window_size = 1
    while window_size < _HASH_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    candidates = np.flatnonzero(hashes < (1 << 32) // chunk_bytes)
    text_starts = offsets[np.searchsorted(offsets, candidates, "right") - 1]
    is_valid = (candidates - text_starts >= _HASH_WINDOW_BYTES) & (
        data[candidates] & 0xC0 != 0x80
    )
    candidates = candidates[is_valid]
    text_starts = text_starts[is_valid]
    prev_positions = np.maximum(np.concatenate([[0], candidates])[:-1], text_starts)
    return candidates[candidates - prev_positions >= chunk_bytes // 4]
