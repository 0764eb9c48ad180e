"""Shuffle large numbers of small integer records by packing them into one row per destination.

A Spark row costs about 30 bytes and a microsecond, which is too much for one record per token.
A payload row stores each field's values for one destination as variable-length integers (varints).
"""

import numpy as np
import pyarrow as pa

from riskloom.llm.common.arrays import (
    offsets_of,
    run_offsets,
    run_sums,
    sort_with_order,
)
from riskloom.llm.common.texts import Texts

DESTINATION = "destination"


def payload_schema(*fields: str) -> str:
    """Return the DDL schema for shuffle payloads with the given fields."""
    return ", ".join([f"{DESTINATION} long", *(f"{name} binary" for name in fields)])


def to_shuffle_payloads(
    destinations: np.ndarray, **fields: np.ndarray
) -> dict[str, pa.Array]:
    """Build columns with one payload per destination, preserving record order within each."""
    destinations, order = sort_with_order(destinations)
    offsets = run_offsets(destinations)
    encoded = {
        name: encode_varints(values[order], offsets) for name, values in fields.items()
    }
    return {DESTINATION: pa.array(destinations[offsets[:-1]]), **encoded}


def encode_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode ``values`` as base-128 varints in one byte string, or one per run in ``offsets``."""
    remaining = values.astype(np.uint64)
    max_bytes = max(1, -(-int(remaining.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(remaining), max_bytes), np.uint8)
    is_used = np.empty((len(remaining), max_bytes), bool)
    lengths = np.zeros(len(remaining), np.uint8)
    has_more = np.ones(len(remaining), bool)
    for byte_index in range(max_bytes):
        is_used[:, byte_index] = has_more
        lengths += has_more
        low_bits = remaining.astype(np.uint8) & 127
        remaining >>= 7
        has_more = remaining != 0
        encoded[:, byte_index] = low_bits | has_more.view(np.uint8) << 7
    offsets = np.array([0, len(remaining)]) if offsets is None else offsets
    data = encoded.ravel().compress(is_used.ravel())
    return Texts(data, offsets_of(run_sums(lengths, offsets))).to_arrow()


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all varints in a binary column into a flat array, preserving order."""
    data = Texts.of(column).data
    ends = np.flatnonzero(data < 128)
    lengths = np.diff(ends, prepend=-1).astype(np.uint8)
    starts = ends + 1 - lengths
    values = np.zeros(len(ends), np.int64)
    for byte_index in range(lengths.max(initial=0)):
        low_bits = (data[byte_index:].take(starts, mode="clip") & 127) * (
            lengths > byte_index
        )
        values |= low_bits.astype(np.int64) << 7 * byte_index
    return values


def count_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Count the varints in each row of a binary column."""
    encoded = Texts.of(column)
    return encoded.count(encoded.data < 128)
