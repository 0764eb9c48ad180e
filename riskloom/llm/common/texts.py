"""Represent Arrow text columns as one byte buffer to vectorise operations on rows and words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.common.arrays import sliding_8byte_view, offsets_of, splitmix64_hash


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        array = to_contiguous_array(column.cast(pa.large_binary())).fill_null(b"")
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each string."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the strings as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each string."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def without(self, mask: np.ndarray) -> "Texts":
        """Return the strings with the bytes selected by ``mask`` removed."""
        return Texts(self.data[~mask], self.offsets - offsets_of(self.count(mask)))

    def hashes(self) -> np.ndarray:
        """Return a non-negative hash of each string's full contents."""
        words = sliding_8byte_view(np.concatenate([self.data, np.zeros(8, np.uint8)]))
        lengths = self.lengths
        word_counts = lengths // 8 + 1
        word_offsets = offsets_of(word_counts)
        positions = 8 * (
            np.arange(word_offsets[-1]) - np.repeat(word_offsets[:-1], word_counts)
        )
        values = words[np.repeat(self.offsets[:-1], word_counts) + positions]
        values[word_offsets[1:] - 1] &= ((1 << 8 * (lengths % 8)) - 1).view(np.uint64)
        word_hashes = splitmix64_hash(
            values.view(np.int64) ^ splitmix64_hash(positions)
        )
        return splitmix64_hash(np.add.reduceat(word_hashes, word_offsets[:-1]))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single array, combining its chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def as_strings(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert a string or binary column for Arrow's string kernels. Nulls become empty strings."""
    return Texts.of(column).to_arrow().view(pa.large_string())


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and offsets, treating null lists as empty."""
    lists = to_contiguous_array(lists)
    return lists.flatten(), offsets_of(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened tokens and each text's token offset."""
    tokens, offsets = flatten(pc.ascii_split_whitespace(as_strings(texts)))
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of appearance and each value's dictionary index."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))
