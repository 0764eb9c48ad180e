"""Tokenise each distinct word once per executor instead of once per occurrence."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.common.texts import (
    Texts,
    byte_lookup_table,
    flatten,
    dictionary_encode,
)

# Byte-level pre-tokenisation pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible lead bytes of UTF-8 whitespace. With the pattern above, a space followed by any other
# byte always starts a new piece, so the text on each side can be tokenised independently.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
ALL_BYTES = bytes(range(256))

ID_BYTES = 4
# The cache is probed once per slice, so use larger slices than usual to amortise the cost.
ENCODING_SLICE_BYTES = 6 * 1024 * 1024

_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_LENGTH = 32
_CHUNKS_PER_CALL = 10_000
_ID_LISTS = pa.large_list(pa.uint32())


class ChunkEncoder:
    """Encoder that splits texts into chunks and keeps their token IDs in a bounded cache.

    Texts are split before each space that is not followed by one of ``no_split_bytes``.
    ``encode_chunks`` is called only on cache misses.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[bytes]], Sequence[Sequence[int]]],
        no_split_bytes: bytes,
    ) -> None:
        self._encode_chunks = encode_chunks
        self._joining = byte_lookup_table(no_split_bytes)
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LISTS)
        self._uses = np.zeros(0, np.int64)

    def encode(self, column: pa.Array) -> Texts:
        """Return each text's token IDs, packed as little-endian unsigned 32-bit integers."""
        texts = Texts.of(column)
        spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[spaces[~self._joining[texts.data[spaces + 1]]]] = True
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = flatten(self._look_up(Texts(texts.data, boundaries).to_arrow()))
        pa.default_memory_pool().release_unused()
        packed = ids.to_numpy().astype("<u4", copy=False).view(np.uint8)
        return Texts(
            packed, ID_BYTES * offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        unique_chunks, codes = dictionary_encode(chunks)
        # Build the hash table on the slice and probe it with the cache to keep the table small.
        matches = pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._add(unique_chunks.take(misses))
        self._uses[cache_indices] += np.bincount(codes)
        ids = self._ids.take(cache_indices).take(codes)
        self._evict()
        return ids

    def _add(self, chunks: pa.Array) -> None:
        id_arrays = [self._ids]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            id_arrays.append(pa.array(self._encode_chunks(batch.tolist()), _ID_LISTS))
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, chunks]
        ), pa.concat_arrays(id_arrays)
        self._uses = np.r_[self._uses, np.zeros(len(chunks), np.int64)]

    def _evict(self) -> None:
        keep_indices = np.flatnonzero(
            Texts.of(self._chunks).lengths <= _MAX_CACHED_CHUNK_LENGTH
        )
        if len(keep_indices) > _CACHED_CHUNKS:
            most_used = np.argpartition(-self._uses[keep_indices], _CACHED_CHUNKS)[
                :_CACHED_CHUNKS
            ]
            keep_indices = np.sort(keep_indices[most_used])
        self._chunks, self._ids = self._chunks.take(keep_indices), self._ids.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]
