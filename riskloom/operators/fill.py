"""Impute missing numeric values with constants or with means fitted on another table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import aggregate
from riskloom.functions.scalar import number
from riskloom.functions.sql import literal, to_aliased_columns, quote
from riskloom.operators.columns import with_sql_columns


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute column means in one pass, ignoring missing values. Undefined means are None."""
    mean_exprs = {name: aggregate("mean", number(quote(name))) for name in columns}
    return df.agg(*to_aliased_columns(mean_exprs)).first().asDict()


def fill_missing_numeric(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Replace null and NaN with each column's fill value. The filled columns become doubles."""
    fill_exprs = {
        name: f"coalesce({number(quote(name))}, {literal(fill_value)})"
        for name, fill_value in fill_values.items()
    }
    return with_sql_columns(df, fill_exprs)
