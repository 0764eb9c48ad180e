"""One-hot and label encoding for the string columns of applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.alignment import encode_and_align
from riskloom.operators.columns import string_columns
from riskloom.operators.factorize import apply_codes, fit_codes
from riskloom.operators.one_hot import find_levels, fit_vocabulary
from riskloom.operators.ordering import with_row_number
from riskloom.plans.lender import (
    APPLICANT_ID,
    LABEL_COL,
    ROW_KEY,
    union_applications,
    lender_tables,
)

# Categorical columns that describe an applicant's employment. These have the highest cardinality.
EMPLOYMENT_CATEGORIES = ("name_income_type", "occupation_type", "organization_type")


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each level of the training string columns with its position, row count and column name."""
    train_df = lender_tables(spark, data_dir)["application_train"]
    levels_df = find_levels(train_df, string_columns(train_df))
    indexed_levels_df = with_row_number(levels_df, [], "order", "position")
    return indexed_levels_df.selectExpr(
        "int(position) AS position", *levels_df.drop("order").columns
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode applications with the training vocabulary; ``ones`` holds the non-zero indices."""
    tables = lender_tables(spark, data_dir)
    vocabulary = fit_vocabulary(tables["application_train"])
    index_exprs = (
        f"if({name} = 1, {index}, NULL)" for index, name in enumerate(vocabulary.names)
    )
    return vocabulary.encode(union_applications(tables)).selectExpr(
        *ROW_KEY,
        f"{len(vocabulary.levels)} AS width",
        f"array_compact(array({', '.join(index_exprs)})) AS ones",
    )


def align_train_test_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns of separately encoded train and test sets, and which remain after alignment."""
    tables = lender_tables(spark, data_dir)
    return encode_and_align(
        tables["application_train"], tables["application_test"], LABEL_COL
    ).report


def factorize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label encode employment categories, in order of first appearance in the training set."""
    tables = lender_tables(spark, data_dir)
    codes = fit_codes(
        tables["application_train"], EMPLOYMENT_CATEGORIES, order=APPLICANT_ID
    )
    applications_df = union_applications(tables).select(
        *ROW_KEY, *EMPLOYMENT_CATEGORIES
    )
    return apply_codes(applications_df, codes, suffix="code").drop(
        *EMPLOYMENT_CATEGORIES
    )
