"""Moving between Arrow batches and flat NumPy arrays inside tasks.

A ragged table is kept as one flat array and `bounds`: row `i` is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `max_bytes` of `text`, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            [*find_run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column without nulls as a flat array of `dtype` and its bounds."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def as_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap a ragged table as a binary column."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def as_lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Wrap a ragged table as a list column."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), flat)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Unwrap a list column as a flat array and its bounds; a null list is empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), sizes_to_offsets(sizes)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Turn row sizes into bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_ids(bounds: np.ndarray) -> np.ndarray:
    """Give each element of a ragged table the number of its row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of the given starts and sizes."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Find where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    starts = find_run_starts(ordered)
    return ordered[starts], np.diff(starts, append=len(ordered))


def find_positions(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Find each value's first position in `known`, or -1."""
    return pc.index_in(values, value_set=pa.array(known)).fill_null(-1).to_numpy()


def row_sums(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Add up each row of a ragged table of integers; an empty row gives 0."""
    return np.diff(sizes_to_offsets(flat)[bounds])
