"""Helpers for processing Arrow batches within Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_TEXT_BYTES = 1 << 21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the bytes of ``text`` in each, since Spark mainly limits batches by row count."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), MAX_BATCH_TEXT_BYTES
        ):
            yield batch[row_slice]


def group_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group the batches from ``split_by_text_size``, flushing each group once it reaches ``target_bytes``."""
    group, n_bytes = [], 0
    for batch in split_by_text_size(batches):
        group.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= target_bytes:
            yield group
            group, n_bytes = [], 0
    if group:
        yield group


def iter_hash_chunks(
    hash_lists: pa.Array, max_hashes: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split lists of 64-bit hashes with ``chunk_slices``, yielding (row slice, flat uint64 hashes, list lengths)."""
    lengths = pc.list_value_length(hash_lists).to_numpy()
    for row_slice in chunk_slices(lengths, max_hashes):
        yield row_slice, hash_lists[row_slice].flatten().to_numpy().view(
            np.uint64
        ), lengths[row_slice]
