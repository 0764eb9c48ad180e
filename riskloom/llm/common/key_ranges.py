"""Range-partition tuples of non-negative integers into evenly sized ranges, as in a sample sort."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.common.tasks import BLOCK, Columns, lean_execution, map_rows
from riskloom.llm.common.texts import flatten

_SAMPLES_PER_RANGE = 32


def sample_range_bounds(
    blocks: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    key_width: int,
    keys_per_range: int,
) -> np.ndarray:
    """Estimate the lower bound of each range but the first, using a fixed sample size per range."""

    def sample_block(block: pa.RecordBatch) -> Columns:
        columns = extract_keys(block)
        random_values = np.random.default_rng(block[BLOCK][0].as_py()).random(
            len(columns[0])
        )
        is_sampled = random_values < _SAMPLES_PER_RANGE / keys_per_range
        return {
            "tuple": np.column_stack(
                [column[is_sampled] for column in columns]
            ).tolist()
        }

    with lean_execution(blocks.sparkSession):
        samples = map_rows(blocks, sample_block, "tuple array<long>").toArrow()
    keys = flatten(samples["tuple"])[0].to_numpy().reshape(-1, key_width)
    bounds = keys[np.lexsort(keys.T[::-1])][_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    return np.unique(bounds, axis=0)


def partition_by_range(
    columns: Sequence[np.ndarray], bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted tuples at ``bounds`` and return the ids and offsets of the non-empty ranges."""
    split_points = np.searchsorted(_sort_keys(columns), _sort_keys(bounds.T))
    offsets = np.r_[0, split_points, len(columns[0])]
    range_ids = np.flatnonzero(np.diff(offsets))
    return range_ids, np.r_[0, offsets[range_ids + 1]]


def _sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode tuples as byte strings that preserve their sort order."""
    return np.stack(columns, axis=1, dtype=">i8").view(f"S{8 * len(columns)}").ravel()
