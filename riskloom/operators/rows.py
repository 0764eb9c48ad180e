"""Filter, union, reshape and rank rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, avg, broadcast, desc, lit, row_number

from riskloom.functions.scalar import equals, number
from riskloom.functions.sql import quote, struct
from riskloom.operators.columns import with_sql_columns, nan_to_null

COLUMN_NAME_COL = "column_name"
CATEGORY_COL = "category"

# Maximum number of keys in a top-k result, which is ranked in a single task and broadcast.
MAX_TOP_K = 100_000


def exclude_value(df: DataFrame, column: str, value: str | float) -> DataFrame:
    """Drop the rows where ``column`` equals ``value``. Rows where it is null are kept."""
    return df.where(f"NOT {equals(quote(column), value)}")


def keep_value(df: DataFrame, column: str, value: str | float) -> DataFrame:
    """Keep the rows where ``column`` equals ``value``."""
    return df.where(equals(quote(column), value))


def split_by_missing(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-missing, missing) by whether the numeric ``column`` is null or NaN."""
    value_expr = number(quote(column))
    return df.where(f"{value_expr} IS NOT NULL"), df.where(f"{value_expr} IS NULL")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_tag(
    dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame], tag_col: str
) -> DataFrame:
    """Union DataFrames, adding a leading ``tag_col`` column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def explode_rows(
    df: DataFrame, id_cols: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per ``name: SQL`` map in ``row_exprs``, keeping ``id_cols``."""
    return df.selectExpr(
        *map(quote, id_cols), f"inline(array({', '.join(map(struct, row_exprs))}))"
    )


def melt_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``category`` pairs, keeping ``id_cols``.

    Grouping the result by these two columns aggregates all categorical columns in one shuffle.
    """
    string_df = with_sql_columns(
        df, {name: f"string({quote(name)})" for name in columns}
    )
    return string_df.unpivot(
        [*map(quote, id_cols)], [*map(quote, columns)], COLUMN_NAME_COL, CATEGORY_COL
    )


def top_k_rows(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task keeps its top k, avoiding a full sort."""
    return df.orderBy(*map(quote, order)).limit(k)


def top_keys_by_mean(
    df: DataFrame, key: str, value_col: str, k: int, mean: str
) -> DataFrame:
    """Return ``rank``, ``key`` and ``mean`` for the top ``k`` keys by mean, breaking ties by key."""
    if not 0 < k <= MAX_TOP_K:
        raise ValueError(f"k must be from 1 to {MAX_TOP_K:,}, not {k}")
    valid_df = nan_to_null(df.select(key, value_col)).dropna()
    means_df = valid_df.groupBy(key).agg(avg(value_col).alias(mean)).dropna()
    order = [desc(mean), asc(key)]
    rank = row_number().over(Window.orderBy(*order))
    return means_df.orderBy(*order).limit(k).select(rank.alias("rank"), key, mean)


def filter_to_top_keys(
    df: DataFrame, key: str, value_col: str, k: int, mean: str
) -> DataFrame:
    """Keep the rows whose key is in ``top_keys_by_mean``, adding the key's rank and mean."""
    return df.join(broadcast(top_keys_by_mean(df, key, value_col, k, mean)), key)
