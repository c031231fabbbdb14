"""Vectorized matrix conversions between Arrow and NumPy for use inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa

# Buffered output spills from memory to a temporary file above this size.
HELD_BYTES = 32 * 2**20


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def matrix_from_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length double arrays to a matrix; nulls become NaN."""
    values = _combine_chunks(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they have at least ``min_rows`` rows.

    The last batch may be smaller, but no output batch is empty.
    """
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_buffered_rows = 0
            yield combined
    if n_buffered_rows:
        yield pa.concat_batches(buffer)


def buffer_output(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all of a task's output batches before yielding any.

    A worker that writes megabytes while Spark is still sending it input fills the socket buffers
    in both directions, which can cause a deadlock.
    """
    with SpooledTemporaryFile(HELD_BYTES) as buffer:
        n_batches = 0
        for batch in batches:
            pickle.dump(batch, buffer)
            n_batches += 1
        buffer.seek(0)
        for _ in range(n_batches):
            yield pickle.load(buffer)
