"""Flat NumPy representations of a batch of texts and their words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closeline.llm.arrays import lengths_to_offsets
from closeline.llm.hashing import xxh64

# Lookup table by byte value: False for space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])


class Texts(NamedTuple):
    """A batch of texts stored as a contiguous byte buffer and an offsets array."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def column(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's index into them."""
        encoded = self.column().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text that is stable across batches."""
        return xxh64(self.data, self.offsets[:-1], self.offsets[1:])


class Words(NamedTuple):
    """The words in a batch: their bytes, start and end byte offsets, and the index of each text's first word."""

    spelled: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, is_word_byte: np.ndarray = NOT_SPACE) -> "Words":
        """Split each text into words, defined as maximal runs of bytes flagged in `is_word_byte`."""
        in_word = is_word_byte[texts.data]
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_texts = Texts(texts.data[in_word], lengths_to_offsets(ends - starts))
        return cls(word_texts, starts, ends, np.searchsorted(starts, texts.offsets))
