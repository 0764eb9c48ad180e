"""Target encode application categories using statistics of the amount columns or the label."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import text
from riskloom.operators.category_table import CategoryTable
from riskloom.operators.columns import with_sql_columns
from riskloom.operators.rows import (
    CATEGORY_COL,
    COLUMN_NAME_COL,
    explode_rows,
    keep_value,
    melt_categories,
)
from riskloom.operators.splits import FOLD_COL, with_folds
from riskloom.operators.summaries import Measures, summarise
from riskloom.operators.target_encoding import (
    fit_out_of_fold_encoding,
    fit_target_encoding,
)
from riskloom.plans.encodings.categories import EMPLOYMENT_CATEGORIES
from riskloom.plans.evaluation.splits import FOLD_BY_ID_SQL, FOLDS
from riskloom.plans.lender import (
    AMOUNT_COLUMNS,
    APPLICANT_ID,
    LABEL_COL,
    PEER_CATEGORIES,
    ROW_KEY,
    union_applications,
    lender_tables,
)
from riskloom.runtime.scratch import materialise
from riskloom.sources.feature_store import SPLIT, TRAIN
from riskloom.sources.tables import Tables

# Per-category statistics for the amount columns and for the default label.
AMOUNT_SPEC = dict.fromkeys(
    AMOUNT_COLUMNS, ("mean", "sum", "count", "std", "var", "max", "min", "median")
)
DEFAULT_RATE_SPEC = {LABEL_COL: ("mean", "sum", "count", "std")}

# No training row has this fold ID, so rows assigned to it are encoded from the full training set.
_SCORING_FOLD = 0


def target_encoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test applications with 224 ``{category}_{amount}_{statistic}`` columns fitted on train."""
    encoding, test_df = _fit_encoding_on_train(lender_tables(spark, data_dir))
    return encoding.attach_to(test_df).drop(*PEER_CATEGORIES)


def target_stats_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``target_encoded_table`` in long format, one row per application and category column."""
    encoding, test_df = _fit_encoding_on_train(lender_tables(spark, data_dir))
    return encoding.melted_for(test_df, [APPLICANT_ID])


def oof_encoded_table(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Assign each training application a random ``fold`` and add the 224 out-of-fold columns."""
    encoding, train_df = _fit_encoding_out_of_fold(
        lender_tables(spark, data_dir), folds
    )
    return encoding.attach_to(train_df).drop(*PEER_CATEGORIES)


def oof_target_encode(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Return ``oof_encoded_table`` in long format, one row per application and category column."""
    encoding, train_df = _fit_encoding_out_of_fold(
        lender_tables(spark, data_dir), folds
    )
    melted_df = encoding.melted_for(train_df, [APPLICANT_ID])
    return melted_df.select(
        APPLICANT_ID, COLUMN_NAME_COL, CATEGORY_COL, FOLD_COL, *encoding.fitted
    )


def oof_default_rate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode employment categories by default rate: out-of-fold for train, all folds for test."""
    applications_df = with_sql_columns(
        union_applications(lender_tables(spark, data_dir)).select(
            *ROW_KEY, LABEL_COL, *EMPLOYMENT_CATEGORIES
        ),
        {FOLD_COL: f"if({SPLIT} = '{TRAIN}', {FOLD_BY_ID_SQL}, {_SCORING_FOLD})"},
    )
    train_df = keep_value(applications_df, SPLIT, TRAIN)
    fold_ids = [_SCORING_FOLD, *range(1, FOLDS + 1)]
    encoding = fit_out_of_fold_encoding(
        train_df, EMPLOYMENT_CATEGORIES, DEFAULT_RATE_SPEC, FOLD_COL, fold_ids
    )
    encoded_df = encoding.attach_to(applications_df).drop(
        LABEL_COL, *EMPLOYMENT_CATEGORIES
    )
    return with_sql_columns(
        encoded_df, {FOLD_COL: f"nullif({FOLD_COL}, {_SCORING_FOLD})"}
    )


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median amounts per category over all applications in a single pass."""
    applications_df = union_applications(lender_tables(spark, data_dir))
    melted_df = melt_categories(
        applications_df, [*EMPLOYMENT_CATEGORIES, "code_gender"], AMOUNT_COLUMNS
    )
    spec = dict.fromkeys(AMOUNT_COLUMNS, ("count", "approx_median"))
    row_exprs = (
        {
            "amount_name": text(amount_column),
            "value_count": f"{amount_column}_count",
            "median_estimate": f"{amount_column}_approx_median",
        }
        for amount_column in AMOUNT_COLUMNS
    )
    group_keys = [COLUMN_NAME_COL, CATEGORY_COL]
    return explode_rows(
        summarise(melted_df, group_keys, Measures(spec)), group_keys, row_exprs
    )


def _fit_encoding_on_train(tables: Tables) -> tuple[CategoryTable, DataFrame]:
    encoding = fit_target_encoding(
        tables["application_train"], PEER_CATEGORIES, AMOUNT_SPEC
    )
    return encoding, tables["application_test"].select(APPLICANT_ID, *PEER_CATEGORIES)


def _fit_encoding_out_of_fold(
    tables: Tables, folds: int
) -> tuple[CategoryTable, DataFrame]:
    projected_df = tables["application_train"].select(
        APPLICANT_ID, *PEER_CATEGORIES, *AMOUNT_COLUMNS
    )
    train_df = materialise(with_folds(projected_df, APPLICANT_ID, folds))
    fold_ids = range(1, folds + 1)
    encoding = fit_out_of_fold_encoding(
        train_df, PEER_CATEGORIES, AMOUNT_SPEC, FOLD_COL, fold_ids
    )
    return encoding, train_df.select(APPLICANT_ID, FOLD_COL, *PEER_CATEGORIES)
