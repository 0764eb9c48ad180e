"""Holdouts, folds, samples and trial subsets of the applications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from riskloom.functions.sql import to_aliased_columns
from riskloom.operators.rows import top_k_rows, keep_value, union_by_name
from riskloom.operators.splits import (
    FOLD_COL,
    HOLDOUT_FRACTION,
    HOLDOUT_SEED,
    SAMPLE_SEED,
    exact_sample_sql,
    hash_fold_sql,
    hash_sample_sql,
    with_folds,
    with_holdout,
)
from riskloom.plans.lender import (
    APPLICANT_ID,
    LABEL_COL,
    ROW_KEY,
    get_valid_applications,
    lender_tables,
)
from riskloom.sources.feature_store import SPLIT, TEST, TRAIN

FOLDS = 5
# Derive folds from the applicant ID alone, so other systems can reproduce and verify results.
FOLD_BY_ID_SQL = f"int(pmod({APPLICANT_ID}, {FOLDS}) + 1)"
SAMPLE_FRACTION = 0.1
TRIAL_ROWS = {TRAIN: 5001, TEST: 1001}


def select_trial_subset(applications_df: DataFrame) -> DataFrame:
    """Select the ``TRIAL_ROWS`` applications with the lowest IDs in each split."""
    return union_by_name(
        top_k_rows(keep_value(applications_df, SPLIT, split), [APPLICANT_ID], row_limit)
        for split, row_limit in TRIAL_ROWS.items()
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a ``role`` to each labelled application, holding out exactly 25%."""
    return with_holdout(_load_labels(spark, data_dir), APPLICANT_ID)


def kfold_assign(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Assign a ``fold`` to each labelled application, with folds of equal size."""
    return with_folds(_load_labels(spark, data_dir), APPLICANT_ID, folds)


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Assign a ``fold`` to each labelled application, with equal fold sizes and default rates."""
    return with_folds(
        _load_labels(spark, data_dir), APPLICANT_ID, folds, stratify_by=LABEL_COL
    )


def sample_rows(
    spark: SparkSession, data_dir: str, *, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly 10% of the labelled applications, for quick experiments."""
    train_df = lender_tables(spark, data_dir)["application_train"]
    return train_df.where(
        exact_sample_sql(train_df, APPLICANT_ID, SAMPLE_FRACTION, seed)
    )


def stable_split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign holdout, fold and sample membership by hash, so it is stable as applicants are added."""
    assignment_exprs = {
        "in_holdout": hash_sample_sql(APPLICANT_ID, HOLDOUT_FRACTION, HOLDOUT_SEED),
        FOLD_COL: hash_fold_sql(APPLICANT_ID, FOLDS),
        "in_sample": hash_sample_sql(APPLICANT_ID, SAMPLE_FRACTION, SAMPLE_SEED),
    }
    return _load_labels(spark, data_dir).select(
        APPLICANT_ID, *to_aliased_columns(assignment_exprs)
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial applications with their zero-based ``position`` within each split."""
    trial_df = select_trial_subset(
        get_valid_applications(lender_tables(spark, data_dir))
    )
    position = row_number().over(Window.partitionBy(SPLIT).orderBy(APPLICANT_ID)) - 1
    return trial_df.select(*ROW_KEY, position.alias("position"), LABEL_COL)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lender_tables(spark, data_dir)["application_train"].select(
        APPLICANT_ID, LABEL_COL
    )
