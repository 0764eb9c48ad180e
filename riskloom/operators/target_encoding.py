"""Target encoding for categorical columns, fitted on separate rows from those being encoded.

Both functions return a ``CategoryTable`` whose ``attach_to`` adds the columns
``{category}_{column}_{statistic}``. A statistic that is undefined for a category seen in fitting
is set to ``UNDEFINED_ENCODING``, so a model can tell it from an unseen category, which stays null.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.scalar import equals
from riskloom.functions.sql import literal, quote
from riskloom.operators.category_table import CategoryTable
from riskloom.operators.rows import (
    CATEGORY_COL,
    COLUMN_NAME_COL,
    explode_rows,
    melt_categories,
)
from riskloom.operators.summaries import Measures, AggregationSpec, summarise

UNDEFINED_ENCODING = -999


def fit_target_encoding(
    train_df: DataFrame, category_columns: Sequence[str], spec: AggregationSpec
) -> CategoryTable:
    """Compute the ``spec`` statistics per category on ``train_df``, for encoding another table."""
    melted_df = melt_categories(train_df, category_columns, list(spec))
    stats_df = summarise(melted_df, [COLUMN_NAME_COL, CATEGORY_COL], Measures(spec))
    return CategoryTable.compute(stats_df.fillna(UNDEFINED_ENCODING), category_columns)


def fit_out_of_fold_encoding(
    train_df: DataFrame,
    category_columns: Sequence[str],
    spec: AggregationSpec,
    fold_column: str,
    folds: Iterable[int],
) -> CategoryTable:
    """Compute the out-of-fold ``spec`` statistics per category for each of ``folds``.

    No row's encoding depends on its own fold. A fold ID absent from the training data gets the
    statistics of all rows, which is useful for scoring. Each fold is a segment of the same
    aggregation, so the data is scanned and shuffled once rather than once per fold.
    """
    measures_by_fold = {
        fold: Measures(
            spec, f"fold_{index}", f"NOT {equals(quote(fold_column), fold)}", count=True
        )
        for index, fold in enumerate(folds)
    }
    melted_df = melt_categories(train_df, category_columns, [fold_column, *spec])
    wide_stats_df = summarise(
        melted_df, [COLUMN_NAME_COL, CATEGORY_COL], *measures_by_fold.values()
    )

    output_columns = Measures(spec, count=True).names
    row_exprs = (
        {
            fold_column: literal(fold),
            **dict(zip(output_columns, map(quote, measures.names), strict=True)),
        }
        for fold, measures in measures_by_fold.items()
    )
    fold_stats_df = explode_rows(
        wide_stats_df, [COLUMN_NAME_COL, CATEGORY_COL], row_exprs
    )
    non_empty_df = fold_stats_df.dropna(subset="count").drop("count")
    return CategoryTable.compute(
        non_empty_df.fillna(UNDEFINED_ENCODING), category_columns, within=[fold_column]
    )
