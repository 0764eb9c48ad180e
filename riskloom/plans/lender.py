"""Table loading, constants and helpers shared by all lender jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.operators.columns import (
    move_keys_first,
    nan_to_null,
    numeric_columns,
    sentinels_to_null,
)
from riskloom.operators.rows import exclude_value, union_with_tag
from riskloom.plans.schemas import SCHEMAS
from riskloom.runtime.capacity import partitions_if_large, compute_task_count
from riskloom.sources.feature_store import SPLIT, TEST, TRAIN
from riskloom.sources.tables import Tables

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
LABEL_COL = "target"
ROW_KEY = (SPLIT, APPLICANT_ID)

TRIAL_ROWS_PER_INPUT = 10_000

# Sentinel values that the source systems use for an unknown day and an unknown gender.
UNKNOWN_DAY_SENTINEL = 365243
UNKNOWN_GENDER = "XNA"

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
# Application amount columns, and the categorical columns that define peer groups.
AMOUNT_COLUMNS = ("amt_credit", "amt_annuity", "amt_income_total", "amt_goods_price")
PEER_CATEGORIES = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "occupation_type",
)


def lender_tables(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> Tables:
    """Return the tables in ``data_dir``, read from Parquet or CSV with a header row."""
    return Tables(spark, data_dir, SCHEMAS, max_rows=max_rows)


def union_applications(tables: Tables) -> DataFrame:
    """Union the raw train and test applications with a ``split`` column. Test labels are null."""
    splits = {TRAIN: tables["application_train"], TEST: tables["application_test"]}
    return union_with_tag(splits, SPLIT)


def drop_unknown_gender(applications: DataFrame) -> DataFrame:
    """Drop applications with the unknown-gender sentinel; no features are built for them."""
    return exclude_value(applications, "code_gender", UNKNOWN_GENDER)


def get_valid_applications(tables: Tables) -> DataFrame:
    """Return train and test applications, excluding those with the unknown-gender sentinel."""
    return drop_unknown_gender(union_applications(tables))


def get_valid_application_keys(tables: Tables) -> DataFrame:
    """Return the split and applicant ID of each valid application."""
    return get_valid_applications(tables).select(*ROW_KEY)


def with_unknowns_as_null(applications: DataFrame) -> DataFrame:
    """Replace NaN and the ``days_employed`` sentinel with null."""
    return sentinels_to_null(
        nan_to_null(applications), ["days_employed"], UNKNOWN_DAY_SENTINEL
    )


def repartition_by_applicant(
    tables: Tables, table_name: str, df: DataFrame
) -> DataFrame:
    """Repartition ``df`` by applicant ahead of a wide aggregation, when beneficial.

    ``df`` has one row per row of the history table ``table_name``. With few rows per applicant,
    partial aggregates are many times larger than the input, so a large table is hash-partitioned
    first, into as many partitions as the applications. Repartitioning is skipped for skewed data,
    where one applicant has more than one core's share of the rows.
    """
    history = tables[table_name]
    spark = history.sparkSession
    row_count = history.count()
    if not partitions_if_large(spark, row_count):
        return df
    group_sizes = history.groupBy(APPLICANT_ID).count()
    applicant_count, max_group_size = group_sizes.agg(
        count("*"), F.max("count")
    ).first()
    if max_group_size * spark.sparkContext.defaultParallelism > row_count:
        return df
    num_partitions = compute_task_count(
        spark, max(applicant_count, get_valid_application_keys(tables).count())
    )
    return df.repartition(num_partitions, APPLICANT_ID)


def join_to_applications(tables: Tables, summary: DataFrame) -> DataFrame:
    """Left-join a per-applicant summary onto the valid application keys.

    Summary columns are null for applicants with no history.
    """
    return move_keys_first(
        get_valid_application_keys(tables).join(summary, APPLICANT_ID, "left"), ROW_KEY
    )


def get_predictor_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns except the IDs and the label."""
    return numeric_columns(df, exclude=[APPLICANT_ID, CREDIT_ID, LOAN_ID, LABEL_COL])
