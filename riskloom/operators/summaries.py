"""Aggregate a table to one row per key from a declarative list of statistics."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from riskloom.functions.aggregates import STATISTICS, aggregate, mean_of_non_nullable
from riskloom.functions.sql import to_aliased_columns, quote, struct, text
from riskloom.operators.columns import (
    with_sql_columns,
    join_name,
    nan_to_null,
    numeric_columns,
    string_columns,
)
from riskloom.operators.joins import Lookup, attach
from riskloom.operators.medians import GROUP_SIZE_COL, Median, compute_exact_medians
from riskloom.operators.one_hot import Vocabulary, find_levels, fit_vocabulary
from riskloom.operators.ordering import with_row_number
from riskloom.operators.rows import (
    CATEGORY_COL,
    COLUMN_NAME_COL,
    explode_rows,
    melt_categories,
)
from riskloom.runtime.scratch import materialise

AggregationSpec = Mapping[str, Sequence[str]]
"""Maps each column to the statistics to compute, such as ``{"amount": ["max", "mean"]}``."""


class OutputColumn(NamedTuple):
    """An output column of an aggregation. ``column`` is None for the row count."""

    name: str
    column: str | None
    statistic: str


@dataclass(frozen=True)
class Measures:
    """A set of aggregate columns, named ``{prefix}_{column}_{statistic}``.

    ``where`` is a SQL predicate that restricts the measures to a segment of the rows; a key with no
    matching rows gets null for all of them. ``count`` adds the row count as ``{prefix}_count``.
    """

    spec: AggregationSpec
    prefix: str = ""
    where: str | None = None
    count: bool = False

    def __post_init__(self) -> None:
        unknown = {
            statistic for statistics in self.spec.values() for statistic in statistics
        } - STATISTICS
        if unknown:
            raise ValueError(
                f"unknown statistics {sorted(unknown)}; use {sorted(STATISTICS)}"
            )

    def outputs(self) -> Iterator[OutputColumn]:
        """Yield the output columns in order."""
        for column, statistics in self.spec.items():
            for statistic in statistics:
                yield OutputColumn(
                    join_name(self.prefix, column, statistic), column, statistic
                )
        if self.count:
            yield OutputColumn(join_name(self.prefix, "count"), None, "size")

    @property
    def names(self) -> list[str]:
        """The output column names, in order."""
        return [output.name for output in self.outputs()]


def mean_measures(columns: Sequence[str], prefix: str = "") -> Measures:
    """Build a mean measure for each column. For a 0/1 column, this is the share of ones."""
    return Measures(dict.fromkeys(columns, ("mean",)), prefix)


def row_count_measure(prefix: str, where: str | None = None) -> Measures:
    """Build a measure for the row count only, named ``{prefix}_count``."""
    return Measures({}, prefix, where, count=True)


def build_numeric_spec(
    df: DataFrame, statistics: Sequence[str], exclude: Collection[str]
) -> AggregationSpec:
    """Build a spec that applies ``statistics`` to every numeric column not in ``exclude``."""
    return dict.fromkeys(numeric_columns(df, exclude), statistics)


def exclude_statistics(
    spec: AggregationSpec, statistics: Collection[str], spare: Collection[str] = ()
) -> AggregationSpec:
    """Return ``spec`` with ``statistics`` removed from all columns except those in ``spare``."""
    return {
        column: [
            name for name in column_stats if name not in statistics or column in spare
        ]
        for column, column_stats in spec.items()
    }


def summarise(df: DataFrame, keys: Sequence[str], *measure_sets: Measures) -> DataFrame:
    """Aggregate all measures to one row per key, treating NaN as null and dropping null keys.

    All segments share one scan and one shuffle of partial aggregates, so a skewed key shuffles only
    one row per input task. Medians and exact distinct counts cannot be partially aggregated that
    way. They run in separate narrow passes, which keeps the wide aggregate out of their shuffles.
    """
    segment_flags = {
        measures.where: f"_segment_{i}"
        for i, measures in enumerate(measure_sets)
        if measures.where
    }
    input_df = nan_to_null(df).where(
        " AND ".join(f"{quote(key)} IS NOT NULL" for key in keys)
    )
    input_df = with_sql_columns(
        input_df, {flag: condition for condition, flag in segment_flags.items()}
    )
    non_nullable_columns = {
        column.name for column in input_df.schema if not column.nullable
    }

    mergeable_aggs = {}
    distinct_aggs = {}
    medians = {}
    for measures in measure_sets:
        segment_flag = segment_flags.get(measures.where)
        for name, column, statistic in measures.outputs():
            value_expr = "1" if column is None else quote(column)
            if statistic == "median":
                medians[name] = Median(value_expr, segment_flag)
            elif statistic == "nunique":
                distinct_aggs[name] = aggregate(statistic, value_expr, segment_flag)
            elif (
                statistic == "mean"
                and column in non_nullable_columns
                and not segment_flag
            ):
                mergeable_aggs[name] = mean_of_non_nullable(value_expr)
            else:
                mergeable_aggs[name] = aggregate(statistic, value_expr, segment_flag)

    if medians:
        mergeable_aggs[GROUP_SIZE_COL] = "count(1)"
    agg_dfs = [
        input_df.groupBy(*keys).agg(*to_aliased_columns(aggs))
        for aggs in (mergeable_aggs, distinct_aggs)
        if aggs
    ]
    if medians:
        agg_dfs[0] = materialise(agg_dfs[0])
        agg_dfs.append(compute_exact_medians(input_df, keys, medians, sizes=agg_dfs[0]))
    summary_df, *other_dfs = agg_dfs or [input_df.select(*keys).distinct()]
    if not other_dfs:
        return summary_df
    for other_df in other_dfs:
        summary_df = summary_df.join(other_df, list(keys), "left")
    output_columns = [name for measures in measure_sets for name in measures.names]
    return summary_df.selectExpr(*map(quote, [*keys, *output_columns]))


def summarise_with_shares(
    df: DataFrame,
    keys: Sequence[str],
    overall: Measures,
    *segments: Measures,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Aggregate like ``summarise``, adding each category level's share under ``overall.prefix``.

    If no ``vocabulary`` is given, one is fitted on all non-key string columns.
    """
    vocabulary = vocabulary or fit_vocabulary(df, string_columns(df, exclude=keys))
    encoded_df = vocabulary.encode(df, keep_sources=True)
    return summarise(
        encoded_df,
        keys,
        overall,
        mean_measures(vocabulary.names, overall.prefix),
        *segments,
    )


def with_child_summary(
    parent_df: DataFrame, child_df: DataFrame, key: str, *measure_sets: Measures
) -> DataFrame:
    """Left join aggregated child rows to each parent. Parents without children get nulls.

    This is the first stage of a two-level rollup: children are aggregated before the join, so
    aggregating the result weights every parent equally, regardless of its number of children.
    """
    return parent_df.join(summarise(child_df, [key], *measure_sets), key, "left")


def unpivot_segments(
    spine_df: DataFrame, summary_df: DataFrame, key: str, *measure_sets: Measures
) -> DataFrame:
    """Unpivot to a row per spine row and measure set. Sets may differ only in segment and prefix."""
    field_names = replace(measure_sets[0], prefix="").names
    structs = {
        measures.prefix: struct(
            dict(zip(field_names, map(quote, measures.names), strict=True))
        )
        for measures in measure_sets
    }
    joined_df = spine_df.join(
        summary_df.select(key, *to_aliased_columns(structs)), key, "left"
    )
    row_exprs = ({"prefix": text(prefix), "block": quote(prefix)} for prefix in structs)
    return (
        explode_rows(joined_df, spine_df.columns, row_exprs)
        .select("*", "block.*")
        .drop("block")
    )


def expand_to_all_levels(
    groups_df: DataFrame,
    key: str,
    values_df: DataFrame,
    source_df: DataFrame,
    column: str,
) -> DataFrame:
    """Expand ``groups_df`` to a row per key and level of ``column`` in ``source_df``, plus null.

    ``values_df`` is left joined on key and level, so its columns are null for unmatched pairs.
    Levels are stored as rows rather than columns, so there is no limit on cardinality.
    """
    indexed_levels_df = with_row_number(
        find_levels(source_df, [column]), [], "order", "_level"
    )
    level_lookup = Lookup.compute(
        indexed_levels_df.select("_level", col(CATEGORY_COL).alias(column)), ["_level"]
    )
    level_index = explode(
        sequence(lit(0).cast("long"), lit(level_lookup.table.count() - 1))
    )
    # Wrap the level in a struct to make the join null-safe.
    dense_df, sparse_df = (
        df.withColumn("_level", F.struct(quote(column)))
        for df in (
            attach(groups_df.withColumn("_level", level_index), level_lookup),
            values_df,
        )
    )
    return dense_df.join(sparse_df.drop(column), [key, "_level"], "left").drop("_level")


def compute_category_shares(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the ``share`` of each key's rows in every observed ``category``, including null.

    The long format needs no vocabulary. The window runs over per-category counts, not raw rows.
    """
    melted_df = melt_categories(df.dropna(subset=key), columns, [key])
    counts_df = melted_df.groupBy(key, COLUMN_NAME_COL, CATEGORY_COL).count()
    total = F.sum("count").over(Window.partitionBy(key, COLUMN_NAME_COL))
    return counts_df.select(
        key, COLUMN_NAME_COL, CATEGORY_COL, (col("count") / total).alias("share")
    )
