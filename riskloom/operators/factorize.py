"""Encode categories as integers in order of first appearance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quote
from riskloom.operators.category_table import CategoryTable
from riskloom.operators.columns import with_sql_columns, join_name
from riskloom.operators.ordering import with_row_number
from riskloom.operators.rows import CATEGORY_COL, COLUMN_NAME_COL, melt_categories

UNKNOWN_CODE = -1

_FIRST, _CODE = "_first", "_code"


def fit_codes(frame: DataFrame, columns: Sequence[str], order: str) -> CategoryTable:
    """Assign zero-based codes to each column's values, sorted by their minimum ``order``.

    DataFrames have no inherent row order, so ``order`` must be a SQL expression unique to each row.
    """
    melted_df = melt_categories(
        with_sql_columns(frame, {_FIRST: order}), columns, [_FIRST]
    )
    by_category = melted_df.dropna(subset=CATEGORY_COL).groupBy(
        COLUMN_NAME_COL, CATEGORY_COL
    )
    first_seen_df = by_category.agg(F.min(_FIRST).alias(_FIRST))
    codes_df = with_row_number(first_seen_df, [COLUMN_NAME_COL], _FIRST, _CODE)
    return CategoryTable.compute(codes_df.drop(_FIRST), columns)


def apply_codes(frame: DataFrame, codes: CategoryTable, suffix: str = "") -> DataFrame:
    """Replace each column with its code, or add ``{column}_{suffix}`` if a suffix is given.

    Null and unseen values are encoded as -1.
    """
    code_cols = {column: join_name(column, _CODE) for column in codes.columns}
    code_exprs = {
        join_name(column, suffix): f"int(coalesce({quote(code_col)}, {UNKNOWN_CODE}))"
        for column, code_col in code_cols.items()
    }
    return with_sql_columns(codes.attach_to(frame), code_exprs).drop(
        *code_cols.values()
    )
