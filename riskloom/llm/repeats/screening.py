"""Find candidate positions whose byte window may also occur in another document.

A window's signature is its minimizer: the minimum hash of its half-length substrings. Equal windows
have equal signatures, so a window whose signature appears in no other document can be discarded
without false negatives. Adjacent windows usually share a signature, so only one record per run of
windows is shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from riskloom.llm.common import arrays
from riskloom.llm.common.parcels import (
    DESTINATION,
    payload_schema,
    to_shuffle_payloads,
    decode_varints,
)
from riskloom.llm.common.tasks import Columns, map_groups, map_slices, materialize
from riskloom.llm.common.texts import Texts

# An odd multiplier that mixes every input bit into the high bits: 2**64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RUNS_PER_BUCKET = 1_000_000
_SIGNATURE_BITS = 34
# A signature with more runs than this in one slice is kept as a candidate without comparison.
_FREQUENT_RUN_THRESHOLD = 16
# Number of windows hashed per batch, sized so that the arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 32_768


def find_candidate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of candidate window runs per ``doc_id`` that has any."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    windows_per_run = (window - _gram_bytes(window)) // 2 + 1
    buckets = 1 + total_bytes // windows_per_run // _RUNS_PER_BUCKET
    runs = map_slices(
        docs.select("doc_id", "text"),
        partial(_partition_runs, window=window, buckets=buckets),
        payload_schema("signature", "doc_id", "start", "count"),
        sized_by="text",
    )
    shared_runs = map_groups(
        runs,
        DESTINATION,
        partial(_filter_shared_runs, buckets=buckets),
        payload_schema("doc_id", "start", "count"),
    )
    schema = "doc_id long, starts array<long>, ends array<long>"
    return materialize(map_groups(shared_runs, DESTINATION, _merge_runs, schema))


def gram_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Hash every byte n-gram of half the window length (at least 8 bytes)."""
    gram_bytes = _gram_bytes(window)
    words = arrays.sliding_8byte_view(data).copy()
    hashes = np.zeros(max(len(data) - gram_bytes + 1, 0), np.uint64)
    for offset in (*range(0, gram_bytes - 8, 8), gram_bytes - 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _partition_runs(docs: pa.RecordBatch, window: int, buckets: int) -> Columns:
    """Hash-partition runs by signature. The lowest bit flags a frequent signature."""
    texts = Texts.of(docs["text"])
    rows, starts, counts, minimizers = _signature_runs(texts, window)
    keys = arrays.splitmix64_hash(minimizers) % (buckets << _SIGNATURE_BITS)
    sorted_keys, order = arrays.sort_with_order(keys)
    offsets = arrays.run_offsets(sorted_keys)
    is_frequent = np.empty(len(keys), bool)
    is_frequent[order] = np.repeat(
        np.diff(offsets) > _FREQUENT_RUN_THRESHOLD, np.diff(offsets)
    )
    # One run of a frequent signature flags it in its bucket; the rest are salted over all buckets.
    is_salted = is_frequent.copy()
    is_salted[order[offsets[:-1]]] = False
    return to_shuffle_payloads(
        ((keys >> _SIGNATURE_BITS) + is_salted * np.arange(len(keys))) % buckets,
        signature=keys % 2**_SIGNATURE_BITS << 1 | is_frequent,
        doc_id=docs["doc_id"].to_numpy()[rows],
        start=starts - texts.offsets[rows],
        count=counts,
    )


def _signature_runs(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Return the row index, start position, window count and signature of each run in a text."""
    run_starts = [np.zeros(0, np.int64)]
    run_values = [np.zeros(0, np.uint64)]
    for offset in range(0, len(texts.data) - window + 1, _WINDOW_BATCH_SIZE):
        minimizers = _window_minima(
            texts.data[offset : offset + _WINDOW_BATCH_SIZE + window - 1], window
        )
        local_starts = arrays.run_offsets(minimizers)[:-1]
        run_starts.append(offset + local_starts)
        run_values.append(minimizers[local_starts])
    run_starts = np.concatenate(run_starts)
    run_values = np.concatenate(run_values)

    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    boundaries = arrays.sorted_union(run_starts, texts.offsets, start_limits)
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    starts = boundaries[:-1][in_bounds]
    signatures = run_values[np.searchsorted(run_starts, starts, "right") - 1]
    return rows[in_bounds], starts, np.diff(boundaries)[in_bounds], signatures


def _window_minima(data: np.ndarray, window: int) -> np.ndarray:
    hashes = gram_hashes(data, window)
    for _, step in arrays.doubling_steps(1, window - _gram_bytes(window) + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _gram_bytes(window: int) -> int:
    return max(8, window // 2)


def _filter_shared_runs(bucket: pa.Table, buckets: int) -> Columns:
    """Keep runs whose signature is frequent or in multiple documents; repartition by ``doc_id``."""
    signatures, order = arrays.sort_with_order(decode_varints(bucket["signature"]))
    doc_ids = decode_varints(bucket["doc_id"])[order]
    offsets = arrays.run_offsets(signatures >> 1)
    is_other_doc = doc_ids != np.repeat(doc_ids[offsets[:-1]], np.diff(offsets))
    is_shared = np.repeat(
        arrays.run_sums(signatures & 1 | is_other_doc, offsets) > 0, np.diff(offsets)
    )
    return to_shuffle_payloads(
        arrays.splitmix64_hash(doc_ids[is_shared]) % buckets,
        doc_id=doc_ids[is_shared],
        start=decode_varints(bucket["start"])[order[is_shared]],
        count=decode_varints(bucket["count"])[order[is_shared]],
    )


def _merge_runs(bucket: pa.Table) -> Columns:
    doc_ids, doc_indexes = np.unique(
        decode_varints(bucket["doc_id"]), return_inverse=True
    )
    starts = doc_indexes << 32 | decode_varints(bucket["start"])
    starts, ends = np.sort(starts), np.sort(starts + decode_varints(bucket["count"]))
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.r_[True, has_gap]]
    ends = ends[np.r_[has_gap, True]]
    offsets = arrays.run_offsets(starts >> 32)
    return {
        "doc_id": doc_ids,
        "starts": pa.LargeListArray.from_arrays(offsets, starts % 2**32),
        "ends": pa.LargeListArray.from_arrays(offsets, ends % 2**32),
    }
