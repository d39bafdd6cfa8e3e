"""Varint (unsigned LEB128) encoding for lists of small non-negative integers, used to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from closeline.llm.arrays import lengths_to_offsets
from closeline.llm.texts import Texts


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as one binary value. The high bit of each byte is the continuation bit."""
    byte_lengths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >> shift > 0
    value_offsets = lengths_to_offsets(byte_lengths)
    data = np.zeros(value_offsets[-1], np.uint8)
    positions = value_offsets[:-1]
    while len(values):
        data[positions] = values & 0x7F
        pending = np.flatnonzero(values > 0x7F)
        values = values[pending] >> 7
        positions = positions[pending] + 1
        data[positions - 1] |= 0x80
    return Texts(data, value_offsets[offsets]).column().cast(pa.binary())


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the original values and list offsets."""
    data, byte_offsets = Texts.of(column)
    value_offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    values = (data[value_offsets[:-1]] & 0x7F).astype(np.int64)
    pending = np.flatnonzero(np.diff(value_offsets) > 1)
    bytes_read = 1
    while len(pending):
        next_bytes = data[value_offsets[pending] + bytes_read]
        values[pending] |= (next_bytes & 0x7F).astype(np.int64) << 7 * bytes_read
        pending = pending[next_bytes > 0x7F]
        bytes_read = bytes_read + 1
    return values, np.searchsorted(value_offsets, byte_offsets)
