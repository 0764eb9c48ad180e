"""Check referential integrity between child tables and their parent table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.sql import to_aliased_columns, quote, text
from riskloom.operators.rows import explode_rows, union_with_tag

_SOURCE_COL = "_source"
_PARENT_SOURCE_ID = -1

# Aggregates over one row per key, where {rows} is a child table's row count for that key.
_COVERAGE_METRICS = {
    "row_count": "sum({rows})",
    "null_key_rows": "sum({rows}) FILTER (WHERE {key} IS NULL)",
    "orphan_rows": "sum({rows}) FILTER (WHERE {key} IS NOT NULL AND NOT is_parent)",
    "key_count": "count_if({key} IS NOT NULL AND {rows} > 0)",
    "parents_without_rows": "count_if(is_parent AND {rows} = 0)",
    "largest_key_rows": "max({rows}) FILTER (WHERE {key} IS NOT NULL)",
}


def compute_join_coverage(
    parent_df: DataFrame, child_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Return join key coverage metrics for each child table.

    The metrics count total rows, null-key rows, orphan rows, distinct keys, parents without
    children and rows of the most frequent key. All tables are counted per key in a single shuffle,
    without a join.
    """
    sources = {
        _PARENT_SOURCE_ID: parent_df.dropna(subset=key),
        **dict(enumerate(child_dfs.values())),
    }
    keys_df = union_with_tag(
        {index: df.select(key) for index, df in sources.items()}, _SOURCE_COL
    )
    child_indexes = range(len(child_dfs))
    key_counts_df = keys_df.groupBy(key).agg(
        *to_aliased_columns(
            {"is_parent": f"bool_or({_SOURCE_COL} = {_PARENT_SOURCE_ID})"}
        ),
        *to_aliased_columns(
            {
                f"rows_{index}": f"count_if({_SOURCE_COL} = {index})"
                for index in child_indexes
            }
        ),
    )
    metric_exprs = {
        f"{metric}_{index}": f"coalesce({sql.format(rows=f'rows_{index}', key=quote(key))}, 0)"
        for index in child_indexes
        for metric, sql in _COVERAGE_METRICS.items()
    }
    report_rows = (
        {
            "table_name": text(name),
            **{metric: f"{metric}_{index}" for metric in _COVERAGE_METRICS},
        }
        for index, name in enumerate(child_dfs)
    )
    return explode_rows(
        key_counts_df.agg(*to_aliased_columns(metric_exprs)), [], report_rows
    )
