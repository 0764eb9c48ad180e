"""Rank suffixes by prefix doubling with discarding (Dementiev et al., JEA 2008).

A suffix's initial rank is its first seven bytes. Each pass pairs every position's rank with the
rank at an offset, sorts the pairs across the cluster and reranks them, which doubles the prefix
length that the ranks represent. Positions with a unique rank are discarded. Iteration stops when no
positions remain or the prefix covers the window.

Positions stay in their block of segments. Each block sends its sorted, distinct pairs to their
range partitions and receives the responses in the same order. Positions are therefore never
shuffled, and a hot pair costs only one record per block.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.common import arrays, tasks
from riskloom.llm.common.key_ranges import sample_range_bounds, partition_by_range
from riskloom.llm.common.parcels import (
    DESTINATION,
    encode_varints,
    count_varints,
    payload_schema,
    decode_varints,
)
from riskloom.llm.common.tasks import BLOCK, Columns
from riskloom.llm.common.texts import Texts

INITIAL_RANK_BYTES = 7

_BLOCK_BYTES = 512 * 1024
_PAIRS_PER_RANGE = 1_000_000

# Per segment: its id, owner and length. Per run of positions that are still tied: its start and
# count. Blocks also store those positions' ranks, or the segment content before the first pass.
_SEGMENT_COLUMNS = (BLOCK, "segments", "owners", "lengths")
_BLOCK_SCHEMA = f"""
    {BLOCK} long, segments binary, owners binary, lengths binary,
    starts binary, counts binary, ranks binary, content binary
"""
# Left ranks are sorted, so they are delta-encoded for the shuffle.
_PAIR_SCHEMA = f"{payload_schema('rises', 'right', 'notes')}, {BLOCK} long"
_RESPONSE_SCHEMA = f"{payload_schema('answers')}, {BLOCK} long, largest long"

Block = pa.RecordBatch | pa.Table


@dataclass(frozen=True)
class _SortedPairs:
    """Sorted distinct pairs. Pair ``i`` occurs at indexes ``order[offsets[i]:offsets[i + 1]]``."""

    left: np.ndarray
    right: np.ndarray
    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray) -> "_SortedPairs":
        order = arrays.lexicographic_argsort(left, right)
        left, right = left[order], right[order]
        offsets = arrays.run_offsets(left, right)
        return cls(left[offsets[:-1]], right[offsets[:-1]], order, offsets)

    def lowest(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum value over the occurrences of each distinct pair."""
        return np.minimum.reduceat(values[self.order], self.offsets[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter each distinct pair's value back to all of its occurrences."""
        scattered = np.empty(len(self.order), np.int64)
        scattered[self.order] = np.repeat(values, np.diff(self.offsets))
        return scattered


def find_duplicate_windows(segments: DataFrame, window: int) -> DataFrame:
    """Find the windows of each segment that also occur in a segment with a smaller ``owner``.

    ``segments`` has the columns ``segment`` (a numeric id), ``content`` and ``owner``; similar
    segments should be adjacent. Returns one row per ``segment`` with duplicate windows, holding the
    ``starts`` and ``ends`` of the byte spans they cover.
    """
    spark = segments.sparkSession
    packed = tasks.map_blocks(
        segments, _build_initial_block, _BLOCK_SCHEMA, "content", _BLOCK_BYTES
    )
    blocks = tasks.materialize(packed, tasks.BLOCK_WRITE_OPTIONS)
    *steps, (_, last_step) = arrays.doubling_steps(INITIAL_RANK_BYTES, window)
    for prefix_length, step in steps:
        if blocks.isEmpty():
            break
        shortest_run = window - (prefix_length + step) + 1
        rerank = partial(_rerank, blocks, step, shortest_run)
        blocks = tasks.materialize_and_clean_up(
            spark, rerank, tasks.BLOCK_WRITE_OPTIONS
        )
    return tasks.map_cogroups(
        blocks,
        _sort_pairs(blocks, last_step, _min_owner_in_block, _global_min_owners),
        BLOCK,
        partial(_build_duplicate_spans, step=last_step, window=window),
        "segment long, starts array<long>, ends array<long>",
    )


def _rerank(blocks: DataFrame, step: int, shortest_run: int) -> DataFrame:
    responses = _sort_pairs(blocks, step, _unique_in_block_mask, _rank_duplicate_pairs)
    sizes = dict(responses.groupBy(DESTINATION).max("largest").collect())
    bases = arrays.offsets_of(
        [sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))]
    )
    update = partial(_update_ranks, step=step, bases=bases, shortest_run=shortest_run)
    return tasks.map_cogroups(blocks, responses, BLOCK, update, _BLOCK_SCHEMA).where(
        "length(starts) > 0"
    )


def _sort_pairs(
    blocks: DataFrame,
    step: int,
    note: Callable[[Block, int, _SortedPairs], np.ndarray],
    reduce_fn: Callable[[_SortedPairs, np.ndarray], np.ndarray],
) -> DataFrame:
    """Sort rank pairs across all blocks and materialize a response for each.

    ``note`` computes a block-local value per pair; ``reduce_fn`` combines them into the response.
    """
    bounds = sample_range_bounds(
        blocks, partial(_get_rank_pairs, step=step), 2, _PAIRS_PER_RANGE
    )

    def partition_pairs(block: pa.RecordBatch) -> Columns:
        pairs = _SortedPairs.of(*_get_rank_pairs(block, step))
        destinations, offsets = partition_by_range([pairs.left, pairs.right], bounds)
        deltas = np.diff(pairs.left, prepend=0)
        deltas[offsets[:-1]] = pairs.left[offsets[:-1]]
        return {
            DESTINATION: destinations,
            BLOCK: pa.repeat(block[BLOCK][0], len(destinations)),
            "rises": encode_varints(deltas, offsets),
            "right": encode_varints(pairs.right, offsets),
            "notes": encode_varints(note(block, step, pairs), offsets),
        }

    def reduce_partition(parcels: pa.Table) -> Columns:
        counts = count_varints(parcels["notes"])
        offsets, prefix_sums = map(
            arrays.offsets_of, (counts, decode_varints(parcels["rises"]))
        )
        left = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], counts)
        pairs = _SortedPairs.of(left, decode_varints(parcels["right"]))
        responses = reduce_fn(pairs, decode_varints(parcels["notes"]))
        return {
            DESTINATION: parcels[DESTINATION],
            BLOCK: parcels[BLOCK],
            "answers": encode_varints(pairs.spread(responses), offsets),
            "largest": np.full(len(parcels), responses.max()),
        }

    requests = tasks.map_rows(blocks, partition_pairs, _PAIR_SCHEMA)
    return tasks.materialize(
        tasks.map_groups(requests, DESTINATION, reduce_partition, _RESPONSE_SCHEMA)
    )


def _unique_in_block_mask(block: Block, step: int, pairs: _SortedPairs) -> np.ndarray:
    return np.diff(pairs.offsets) == 1


def _rank_duplicate_pairs(pairs: _SortedPairs, alone: np.ndarray) -> np.ndarray:
    """Assign dense ranks from 1 to a range partition's duplicate pairs, and 0 to unique pairs."""
    is_tied = (np.diff(pairs.offsets) > 1) | (
        alone[pairs.order[pairs.offsets[:-1]]] == 0
    )
    return np.cumsum(is_tied) * is_tied


def _min_owner_in_block(block: Block, step: int, pairs: _SortedPairs) -> np.ndarray:
    return pairs.lowest(decode_varints(block["owners"])[_places(block, step)[1]])


def _global_min_owners(pairs: _SortedPairs, owners: np.ndarray) -> np.ndarray:
    return pairs.lowest(owners)


def _build_initial_block(segments: pa.RecordBatch) -> Columns:
    contents = Texts.of(segments["content"])
    return {
        "segments": encode_varints(segments["segment"].to_numpy()),
        "owners": encode_varints(segments["owner"].to_numpy()),
        "lengths": encode_varints(contents.lengths),
        "starts": encode_varints(contents.offsets[:-1]),
        "counts": encode_varints(contents.lengths - INITIAL_RANK_BYTES + 1),
        "content": [contents.data.tobytes() + bytes(8 - INITIAL_RANK_BYTES)],
    }


def _get_rank_pairs(block: Block, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks at positions ``i`` and ``i + step`` wherever both are in the same run."""
    starts = decode_varints(block["starts"])
    counts = decode_varints(block["counts"])
    if block["ranks"][0].is_valid:
        ranks = decode_varints(block["ranks"])
        starts = arrays.offsets_of(counts)[:-1]
    else:
        words = arrays.sliding_8byte_view(Texts.of(block["content"]).data, ">u8")
        ranks = (words >> 8 * (8 - INITIAL_RANK_BYTES)).view(np.int64)
    indexes = arrays.concat_ranges(starts, counts - step)
    return ranks[indexes], ranks[step:][indexes]


def _places(block: Block, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and segment index of each pair from ``_get_rank_pairs``."""
    starts = decode_varints(block["starts"])
    counts = decode_varints(block["counts"]) - step
    ends = np.cumsum(decode_varints(block["lengths"]))
    return arrays.concat_ranges(starts, counts), np.repeat(
        np.searchsorted(ends, starts, "right"), counts
    )


def _consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = arrays.run_offsets(positions - np.arange(len(positions)))
    return positions[offsets[:-1]], np.diff(offsets)


def _update_ranks(
    block: pa.Table, parcels: pa.Table, step: int, bases: np.ndarray, shortest_run: int
) -> Columns:
    """Update a block's ranks, keeping only runs of tied positions long enough to hold a window."""
    parcels = parcels.sort_by(DESTINATION)
    local_ranks = decode_varints(parcels["answers"])
    rank_offsets = np.repeat(
        bases[parcels[DESTINATION].to_numpy()], count_varints(parcels["answers"])
    )
    ranks = _SortedPairs.of(*_get_rank_pairs(block, step)).spread(
        (rank_offsets + local_ranks) * (local_ranks > 0)
    )
    tied_indexes = np.flatnonzero(ranks)
    starts, counts = _consecutive_runs(_places(block, step)[0][tied_indexes])
    long_enough = counts >= shortest_run
    return {
        **{name: block[name] for name in _SEGMENT_COLUMNS},
        "starts": encode_varints(starts[long_enough]),
        "counts": encode_varints(counts[long_enough]),
        "ranks": encode_varints(ranks[tied_indexes[np.repeat(long_enough, counts)]]),
    }


def _build_duplicate_spans(
    block: pa.Table, parcels: pa.Table, step: int, window: int
) -> Columns:
    responses = decode_varints(parcels.sort_by(DESTINATION)["answers"])
    min_owners = _SortedPairs.of(*_get_rank_pairs(block, step)).spread(responses)
    positions, indexes = _places(block, step)
    starts, counts = _consecutive_runs(
        positions[min_owners < decode_varints(block["owners"])[indexes]]
    )

    segment_offsets = arrays.offsets_of(decode_varints(block["lengths"]))
    indexes = np.searchsorted(segment_offsets, starts, "right") - 1
    offsets = arrays.run_offsets(indexes)
    starts = starts - segment_offsets[indexes]
    return {
        "segment": decode_varints(block["segments"])[indexes[offsets[:-1]]],
        "starts": pa.LargeListArray.from_arrays(offsets, starts),
        "ends": pa.LargeListArray.from_arrays(offsets, starts + counts + window - 1),
    }
