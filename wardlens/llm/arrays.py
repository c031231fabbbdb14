"""Many texts at once as flat NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Array code needs some tens of bytes per byte of text, so tasks work through slices of this size.
SLICE_BYTES = 2**19


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values lie between the ``offsets`` of ``data``, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin if laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of every run along the first axis; zero for an empty run."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = offsets[:-1] < offsets[1:]
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open ranges."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce every ``width`` consecutive values, in about log2(width) passes.

    ``combine`` joins the results for two adjacent or overlapping windows.
    """
    done = 1
    while done < width:
        step = min(done, width - done)
        values = combine(values[:-step], values[step:])
        done += step
    return values


def chunk_by_size(offsets: np.ndarray, size: int) -> list[slice]:
    """Cut values with these offsets into runs that exceed ``size`` by less than their last."""
    cuts = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *cuts.tolist(), len(offsets) - 1])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into slices with about ``max_bytes`` in ``column``."""
    for batch in filter(len, batches):
        for run in chunk_by_size(unpack_binary(batch[column])[1], max_bytes):
            yield batch[run]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``column`` anew, so that equal values stay together."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        values = rows[column].to_numpy()
        last_run = int(np.searchsorted(values, values[-1]))
        if last_run:
            yield rows[:last_run]
        held = [rows[last_run:]]
    yield from held
