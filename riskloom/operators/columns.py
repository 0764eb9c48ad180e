"""Select, clean, derive and rename columns."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.functions.scalar import number, sentinel_to_null
from riskloom.functions.sql import quote


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order. Excluded names need not exist."""
    return _columns_of_type(df, NumericType, exclude)


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order. Excluded names need not exist."""
    return _columns_of_type(df, StringType, exclude)


def filter_names(
    names: Sequence[str], substring: str, lacks: Collection[str] = ()
) -> list[str]:
    """Return the names that contain ``substring`` and none of the substrings in ``lacks``."""
    return [
        name
        for name in names
        if substring in name and not any(part in name for part in lacks)
    ]


def join_name(*parts: str) -> str:
    """Join the non-empty parts of a column name with underscores."""
    return "_".join(filter(None, parts))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    if not expressions:
        return df
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def nan_to_null(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace NaN with null in ``columns`` (default: all), as Spark treats NaN as a large value."""
    float_cols = _columns_of_type(df, (DoubleType, FloatType))
    selected_cols = [name for name in float_cols if columns is None or name in columns]
    return with_sql_columns(df, {name: number(quote(name)) for name in selected_cols})


def sentinels_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: float
) -> DataFrame:
    """Replace ``sentinel`` with null in ``columns``."""
    return with_sql_columns(
        df, {name: sentinel_to_null(quote(name), sentinel) for name in columns}
    )


def move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reorder the columns so that ``keys`` come first."""
    quoted_keys = [quote(key) for key in keys]
    return df.selectExpr(*quoted_keys, f"* EXCEPT ({', '.join(quoted_keys)})")


def affix_columns(
    df: DataFrame, prefix: str = "", suffix: str = "", spare: Collection[str] = ()
) -> DataFrame:
    """Rename every column not in ``spare`` to ``{prefix}_{name}_{suffix}``."""
    if not prefix and not suffix:
        return df
    return df.toDF(
        *(
            name if name in spare else join_name(prefix, name, suffix)
            for name in df.columns
        )
    )


def _columns_of_type(
    df: DataFrame, dtype: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, dtype) and field.name not in exclude
    ]
