"""Split runs of candidate windows into short segments using content-defined chunking.

Duplicate passages produce identical segments, so each distinct segment is ranked only once.
Segments overlap by ``window - 1`` bytes, so exactly one fully contains each candidate window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.common import arrays
from riskloom.llm.common.rows import TEXT_HASH
from riskloom.llm.common.tasks import Columns, map_slices
from riskloom.llm.common.texts import Texts, flatten
from riskloom.llm.repeats.screening import HASH_MULTIPLIER, gram_hashes

MAX_WINDOWS = 1024

_MEAN_WINDOWS = 128
_MIN_WINDOWS = 32


def split_into_segments(
    docs: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the document, ``start`` and ``content`` of each segment of the candidate windows.

    ``likeness`` is a MinHash, so segments with mostly the same content are likely to share it.
    """
    return map_slices(
        docs.join(candidates, "doc_id"),
        partial(_segment_batch, window=window),
        f"doc_id long, {TEXT_HASH} long, start long, content binary, likeness long",
        sized_by="text",
        slice_bytes=1 << 20,
    )


def _segment_batch(docs: pa.RecordBatch, window: int) -> Columns:
    texts = Texts.of(docs["text"])
    (starts, offsets), (ends, _) = flatten(docs["starts"]), flatten(docs["ends"])
    rows = arrays.offsets_to_run_ids(offsets)
    # Rows with the same id share candidates, which may extend past the end of a shorter text.
    ends = np.minimum(
        texts.offsets[rows] + ends.to_numpy(), texts.offsets[rows + 1] - window + 1
    )
    starts = texts.offsets[rows] + starts.to_numpy()
    starts, ends = starts[starts < ends], ends[starts < ends]

    boundaries = arrays.sorted_union(starts, ends, _find_chunk_boundaries(texts.data))
    n_started, n_ended = (
        np.searchsorted(endpoints, boundaries[:-1], "right")
        for endpoints in (starts, ends)
    )
    starts, ends = (
        boundaries[:-1][n_started > n_ended],
        boundaries[1:][n_started > n_ended],
    )
    n_parts = -((starts - ends) // MAX_WINDOWS)
    starts = np.repeat(starts, n_parts) + MAX_WINDOWS * arrays.concat_ranges(0, n_parts)
    lengths = np.minimum(np.repeat(ends, n_parts) - starts, MAX_WINDOWS) + window - 1

    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    contents = Texts(
        texts.data[arrays.concat_ranges(starts, lengths)], arrays.offsets_of(lengths)
    )
    min_hashes = np.minimum.reduceat(
        gram_hashes(contents.data, window), contents.offsets[:-1]
    )
    return {
        "doc_id": docs["doc_id"].take(rows),
        TEXT_HASH: docs[TEXT_HASH].take(rows),
        "start": starts - texts.offsets[rows],
        "content": contents.to_arrow(),
        "likeness": min_hashes.view(np.int64),
    }


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    boundaries = np.flatnonzero(
        arrays.sliding_8byte_view(data) * HASH_MULTIPLIER < 2**64 // _MEAN_WINDOWS
    )
    return boundaries[np.diff(boundaries, prepend=-_MIN_WINDOWS) >= _MIN_WINDOWS]
