"""Row-wise statistics across multiple columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions import rowwise
from riskloom.functions.scalar import number
from riskloom.functions.sql import quote
from riskloom.operators.columns import with_sql_columns, nan_to_null

_COUNT, _MEAN = "_row_count", "_row_mean"


def with_row_statistics(
    df: DataFrame,
    columns: Sequence[str],
    outputs: Mapping[str, str],
    shift: float = 0.0,
) -> DataFrame:
    """Add row-wise statistics over ``columns``. NaN values are converted to null and ignored.

    ``outputs`` maps each new column name to count, sum, mean, std, kurtosis or product. The product
    adds ``shift`` to each value before multiplying. Count and mean are projected first, so the
    expressions grow linearly with the number of columns and run entirely in generated code.
    """
    value_exprs = [quote(name) for name in columns] or ["bigint(NULL)"]
    has_floats = any(
        data_type in ("double", "float")
        for name, data_type in df.dtypes
        if name in columns
    )
    sum_expr = rowwise.row_sum(value_exprs)
    statistics = {
        "count": _COUNT,
        "sum": number(sum_expr) if has_floats else sum_expr,
        "mean": _MEAN,
        "std": rowwise.row_std(value_exprs, _COUNT, _MEAN),
        "kurtosis": rowwise.row_kurtosis(value_exprs, _COUNT, _MEAN),
        "product": rowwise.row_product(value_exprs, shift),
    }
    unknown = set(outputs.values()) - set(statistics)
    if unknown:
        raise ValueError(
            f"unknown row statistics {sorted(unknown)}; use {sorted(statistics)}"
        )
    staged_df = with_sql_columns(
        nan_to_null(df, columns),
        {_COUNT: rowwise.row_count(value_exprs), _MEAN: rowwise.row_mean(value_exprs)},
    )
    output_exprs = {name: statistics[statistic] for name, statistic in outputs.items()}
    return with_sql_columns(staged_df, output_exprs).drop(_COUNT, _MEAN)
