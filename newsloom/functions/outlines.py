"""Sketches of sparse unit vectors that give an upper bound on cosine similarity, using about one byte per term.

Terms are hashed into bins, and the vector's L2 norm within each bin is quantized by rounding up. By the
Cauchy-Schwarz inequality, the dot product of two sketches is never less than that of their vectors.

The header byte stores the maximum bin norm in units of 1/255. Each following byte uses five bits for
the delta-encoded bin index and three for that bin's norm relative to the maximum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUM_BINS = 1024

_QUANTIZATION_LEVELS = np.r_[0, 2 ** (np.arange(-6, 1) / 2)]
_MAX_STEP = 32


def encode_sketches(vectors: pa.ListArray) -> pa.Array:
    """Encode non-empty sparse vectors as sketches. Each entry must have a hashed `term` and a positive `weight`."""
    entries = vectors.flatten()
    row_ids = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy()
    )
    flat_indices, inverse = np.unique(
        row_ids * NUM_BINS + entries.field("term").to_numpy() % NUM_BINS,
        return_inverse=True,
    )
    norms = (
        np.sqrt(np.bincount(inverse, entries.field("weight").to_numpy() ** 2)).clip(
            max=1
        )
        * 255
    )
    row_ids, bins = np.divmod(flat_indices, NUM_BINS)
    row_starts = np.searchsorted(row_ids, np.arange(len(vectors)))
    max_norms = np.ceil(np.maximum.reduceat(norms, row_starts)).clip(min=1)

    gaps = np.diff(bins, prepend=0) - 1
    gaps[row_starts] = bins[row_starts]
    padding_bytes, gaps = np.divmod(gaps, _MAX_STEP)
    positions = np.cumsum(padding_bytes + 1) + row_ids
    header_offsets = positions[row_starts] - padding_bytes[row_starts] - 1
    codes = np.full(positions.max(initial=-1) + 1, (_MAX_STEP - 1) << 3, np.uint8)
    codes[header_offsets], codes[positions] = max_norms, gaps << 3 | np.searchsorted(
        _QUANTIZATION_LEVELS, norms / max_norms[row_ids]
    )
    offsets = np.r_[header_offsets, len(codes)].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(vectors), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
    )


def decode_sketches(sketches: pa.Array) -> np.ndarray:
    """Decode sketches into a dense matrix of quantized norms, with one row per sketch and one column per bin."""
    sizes = pc.binary_length(sketches).to_numpy()
    codes = np.frombuffer(b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8)
    header_offsets = np.cumsum(sizes) - sizes
    cumulative_steps = np.cumsum((codes >> 3) + 1, dtype=np.int64)
    # Header bytes map to an extra leading column, which is dropped from the result.
    dense = np.zeros((len(sketches), NUM_BINS + 1), np.float32)
    flat_indices = cumulative_steps + np.repeat(
        np.arange(len(sketches)) * (NUM_BINS + 1) - cumulative_steps[header_offsets],
        sizes,
    )
    dense.ravel()[flat_indices] = _QUANTIZATION_LEVELS[codes & 7] * np.repeat(
        codes[header_offsets] / 255, sizes
    )
    return dense[:, 1:]
