"""Impute missing application values, either cheaply with means and constants or with a model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.rowwise import row_count
from riskloom.functions.sql import text
from riskloom.models.imputation import impute
from riskloom.models.settings import FULL_TRAINING, Training
from riskloom.operators.columns import with_sql_columns, nan_to_null
from riskloom.operators.fill import compute_column_means, fill_missing_numeric
from riskloom.operators.rows import COLUMN_NAME_COL, explode_rows, keep_value
from riskloom.plans.lender import (
    APPLICANT_ID,
    EXTERNAL_SCORES,
    ROW_KEY,
    union_applications,
    lender_tables,
    get_predictor_columns,
    with_unknowns_as_null,
)
from riskloom.sources.feature_store import SPLIT, TRAIN

MEAN_FILL_COLUMNS = (
    *EXTERNAL_SCORES,
    "amt_annuity",
    "amt_goods_price",
    "days_employed",
)
# A missing car age means the applicant has no car; mean imputation would lose that signal.
CONSTANT_FILL_VALUES = {"own_car_age": -999.0}
# Mask the known scores of one in N applicants to evaluate the imputer.
MASK_ONE_IN_N = 5


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with training means or a constant, and count them per application."""
    applications_df = with_unknowns_as_null(
        union_applications(lender_tables(spark, data_dir))
    )
    train_means = compute_column_means(
        keep_value(applications_df, SPLIT, TRAIN), MEAN_FILL_COLUMNS
    )
    fill_values = train_means | CONSTANT_FILL_VALUES
    with_count_df = with_sql_columns(
        applications_df,
        {"missing_count": f"{len(fill_values)} - {row_count([*fill_values])}"},
    )
    return fill_missing_numeric(with_count_df, fill_values).select(
        *ROW_KEY, *fill_values, "missing_count"
    )


def model_impute(
    spark: SparkSession, data_dir: str, *, training: Training = FULL_TRAINING
) -> DataFrame:
    """Impute external scores; return ``original``, ``filled`` and ``state`` per application and score.

    The state is "known", "missing", or "hidden" for a known value that was masked before imputation.
    Compare the two values on the "hidden" rows to measure the imputation error.
    """
    applications_df = nan_to_null(
        union_applications(lender_tables(spark, data_dir)), EXTERNAL_SCORES
    )
    predictors = [
        name
        for name in get_predictor_columns(applications_df)
        if name not in EXTERNAL_SCORES
    ]
    mask_condition = f"{APPLICANT_ID} % {MASK_ONE_IN_N} = 0"
    masked_df = applications_df.selectExpr(
        *ROW_KEY,
        *predictors,
        *(f"{score} AS original_{score}" for score in EXTERNAL_SCORES),
        *(
            f"if({mask_condition}, NULL, {score}) AS {score}"
            for score in EXTERNAL_SCORES
        ),
    )
    imputed_df = impute(
        masked_df, APPLICANT_ID, EXTERNAL_SCORES, predictors, training.imputer
    )
    row_exprs = (
        {
            COLUMN_NAME_COL: text(score),
            "state": f"if(original_{score} IS NULL, 'missing', if({mask_condition}, 'hidden', 'known'))",
            "original": f"original_{score}",
            "filled": score,
        }
        for score in EXTERNAL_SCORES
    )
    return explode_rows(imputed_df, ROW_KEY, row_exprs)
