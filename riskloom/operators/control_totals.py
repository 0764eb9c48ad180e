"""Control totals for reconciling a loaded table with its source."""

from pyspark.sql import DataFrame

from riskloom.functions.scalar import number
from riskloom.functions.sql import to_aliased_columns, quote, struct, text
from riskloom.operators.columns import numeric_columns, string_columns
from riskloom.operators.rows import COLUMN_NAME_COL


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and type-specific metrics in one scan.

    Numeric columns report min, max and sum, which are null if there are no values or the result is
    undefined. String columns report their distinct count and total size in bytes.
    """
    numeric_cols = numeric_columns(df)
    string_cols = string_columns(df)

    def build_metrics_sql(name: str, data_type: str) -> str:
        column = quote(name)
        numeric_metrics = {
            f"{statistic}_value": number(f"{statistic}({number(f'double({column})')})")
            for statistic in ("min", "max", "sum")
        }
        string_metrics = {
            "level_count": f"count(DISTINCT {column})",
            "text_bytes": f"coalesce(sum(octet_length({column})), 0)",
        }
        return struct(
            {
                COLUMN_NAME_COL: text(name),
                "data_type": text(data_type),
                "row_count": "count(1)",
                "null_count": f"count(1) - count({column})",
                **(
                    numeric_metrics
                    if name in numeric_cols
                    else dict.fromkeys(numeric_metrics, "double(NULL)")
                ),
                **(
                    string_metrics
                    if name in string_cols
                    else dict.fromkeys(string_metrics, "bigint(NULL)")
                ),
            }
        )

    metrics_sql = ", ".join(
        build_metrics_sql(name, data_type) for name, data_type in df.dtypes
    )
    return df.agg(*to_aliased_columns({"columns": f"array({metrics_sql})"})).selectExpr(
        "inline(columns)"
    )
