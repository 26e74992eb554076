"""Varint encoding of integer lists as binary columns, so small values shuffle as 1-2 bytes.

Each integer is written seven bits at a time, low bits first; the high bit is the continuation bit.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clientlens.llm.vectors import lengths_to_bounds


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list of non-negative integers as one binary value."""
    values = values.astype(np.int64, copy=False)
    byte_widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >= 1 << shift
    offsets = lengths_to_bounds(byte_widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        pending = np.flatnonzero(values > 0x7F)
        data[positions] = values
        values = values[pending] >> 7
        positions = positions[pending]
        data[positions] |= 0x80
        positions += 1
    buffers = [None, pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat integer array and the number of values per row."""
    data = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8)
    end_positions = np.flatnonzero(data < 0x80)
    values = data[end_positions].astype(np.int64)
    pending = np.flatnonzero(data[end_positions - 1] > 0x7F)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        has_more = data[positions - 1] > 0x7F
        pending = pending[has_more]
        positions = positions[has_more] - 1
    row_offsets = lengths_to_bounds(pc.binary_length(column).to_numpy())
    return values, np.diff(np.searchsorted(end_positions, row_offsets))
