"""Exact medians for groups of any size.

Spark's ``median`` keeps all distinct values of a group in one task's heap, so it is used directly
only for small groups. Large groups are compacted first: a histogram identifies the narrow buckets
that contain the middle ranks, and every other bucket is replaced by a single value with the
bucket's total weight. This preserves the median, and only bucket counts are shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode

from riskloom.functions.aggregates import aggregate, null_unless
from riskloom.functions.scalar import log_bucket, number
from riskloom.functions.sql import to_aliased_columns
from riskloom.operators.joins import Lookup, matching, not_matching
from riskloom.runtime.scratch import materialise, materialise_result

# Maximum number of values a single task holds for one group, across all requested medians.
MAX_VALUES_PER_GROUP = 500_000
# Once any group needs compaction, it is also faster to compact every group above this size.
_MIN_ROWS_TO_COMPACT = 10_000

# Each pass makes the remaining buckets 4,096 times narrower. At the final resolution a bucket
# spans only a few thousand distinct doubles, so no distribution needs more passes.
_HISTOGRAM_RESOLUTIONS = (2**7, 2**19, 2**31, 2**43)

GROUP_SIZE_COL = "_rows"
_INDEX = "_index"
_VALUE = "_value"
_CELL = "_cell"


class Median(NamedTuple):
    """A median of the SQL expression ``value``, optionally filtered by the predicate ``where``."""

    value: str
    where: str | None = None


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    median_specs: Mapping[str, Median],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute each named median per group, averaging the two middle values for even counts.

    Null and NaN values are ignored, and rows with a null key are dropped. To save a pass, provide
    precomputed row counts per group as ``sizes``, in the ``GROUP_SIZE_COL`` column.
    """
    rows = df.dropna(subset=list(keys))
    max_rows = max(MAX_VALUES_PER_GROUP // len(median_specs), 1)
    builtin_aggs = to_aliased_columns(
        {
            name: aggregate("median", number(value), where)
            for name, (value, where) in median_specs.items()
        }
    )
    sizes = materialise(_count_rows_per_group(rows, keys)) if sizes is None else sizes
    if sizes.where(col(GROUP_SIZE_COL) > max_rows).isEmpty():
        return rows.groupBy(*keys).agg(*builtin_aggs)

    large_group_sizes_df = sizes.where(
        col(GROUP_SIZE_COL) > min(max_rows, _MIN_ROWS_TO_COMPACT)
    )
    large_groups = Lookup.compute(large_group_sizes_df.select(*keys), keys)
    small_group_medians_df = (
        not_matching(rows, large_groups).groupBy(*keys).agg(*builtin_aggs)
    )
    large_group_medians_df = materialise_result(
        df.sparkSession,
        lambda: _compute_large_group_medians(
            matching(rows, large_groups), keys, median_specs, max_rows
        ),
    )
    all_large_groups_df = large_groups.table.join(
        large_group_medians_df, list(keys), "left"
    )
    return small_group_medians_df.unionByName(all_large_groups_df)


def _count_rows_per_group(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias(GROUP_SIZE_COL))


def _compute_large_group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    median_specs: Mapping[str, Median],
    max_rows: int,
) -> DataFrame:
    """Compute medians for large groups by iteratively compacting their values.

    Each value becomes a row with one weight per filter, so all filters share the same passes.
    """
    value_exprs = list(dict.fromkeys(spec.value for spec in median_specs.values()))
    filters = dict.fromkeys(spec.where for spec in median_specs.values())
    weights = {where: f"_weight_{index}" for index, where in enumerate(filters)}
    weighted_df = rows.select(
        *keys,
        posexplode(expr(f"array({', '.join(map(number, value_exprs))})")).alias(
            _INDEX, _VALUE
        ),
        *to_aliased_columns(
            {
                weight: f"if({where or 'true'}, 1L, 0L)"
                for where, weight in weights.items()
            }
        ),
    ).where(col(_VALUE).isNotNull())

    group_cols = [*keys, _INDEX]
    for resolution in _HISTOGRAM_RESOLUTIONS:
        weighted_df = materialise(
            _compact_weighted_values(
                weighted_df, group_cols, list(weights.values()), resolution
            )
        )
        if (
            _count_rows_per_group(weighted_df, group_cols)
            .where(col(GROUP_SIZE_COL) > max_rows)
            .isEmpty()
        ):
            break

    median_exprs = {}
    for name, (value, where) in median_specs.items():
        masked_value = null_unless(_VALUE, f"{_INDEX} = {value_exprs.index(value)}")
        median_exprs[name] = number(
            f"percentile({masked_value}, 0.5, {weights[where]})"
        )
    return weighted_df.groupBy(*keys).agg(*to_aliased_columns(median_exprs))


def _compact_weighted_values(
    weighted_df: DataFrame,
    group_cols: Sequence[str],
    weights: Sequence[str],
    resolution: int,
) -> DataFrame:
    """Reduce the number of weighted values without changing their medians."""
    bucketed_df = weighted_df.withColumn(_CELL, expr(log_bucket(_VALUE, resolution)))
    histogram_df = materialise(_build_histogram(bucketed_df, group_cols, weights))
    undecided_buckets = Lookup.compute(
        histogram_df.where("undecided").select(*group_cols, _CELL), [*group_cols, _CELL]
    )
    compacted_df = histogram_df.where("NOT undecided").select(
        *group_cols, col("low").alias(_VALUE), *weights
    )
    return (
        matching(bucketed_df, undecided_buckets).drop(_CELL).unionByName(compacted_df)
    )


def _build_histogram(
    bucketed_df: DataFrame, group_cols: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute the value range and total weights of each bucket.

    A bucket is marked ``undecided`` if it contains a middle rank and multiple distinct values.
    """
    histogram_df = bucketed_df.groupBy(*group_cols, _CELL).agg(
        F.min(_VALUE).alias("low"),
        F.max(_VALUE).alias("high"),
        *(F.sum(weight).alias(weight) for weight in weights),
    )
    group_window = Window.partitionBy(*group_cols)

    def contains_middle_rank(weight: str) -> Column:
        running_total = F.sum(weight).over(group_window.orderBy(_CELL))
        return (
            F.sum(weight)
            .over(group_window)
            .between(2 * (running_total - col(weight)), 2 * running_total)
        )

    has_multiple_values = col("low") < col("high")
    return histogram_df.withColumn(
        "undecided",
        has_multiple_values & reduce(or_, map(contains_middle_rank, weights)),
    )
