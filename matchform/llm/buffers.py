"""Conversions between Arrow binary arrays and flat NumPy buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Vectorized text processing uses about 30 bytes of memory per byte of text.
SLICE_BYTES = 2 << 20


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a binary array, which must not contain nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offset_buffer, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and value ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return the offsets of each list within ``list_array.flatten()``."""
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def gather_and_concat(
    lookup_table: pa.Array, indices: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather ``indices`` from ``lookup_table`` and concatenate the entries between consecutive ``offsets``.

    The result has the same format as that of ``flatten_binary_array``.
    """
    data, entry_offsets = flatten_binary_array(lookup_table.take(indices))
    return data, entry_offsets[offsets]


def iter_row_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of a binary or list array, each about ``SLICE_BYTES`` elements. Values are never split."""
    offsets = (
        get_list_offsets(values)
        if pa.types.is_list(values.type)
        else flatten_binary_array(values)[1]
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + SLICE_BYTES, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end
