"""Add statistics per applicant or credit to history rows. Both keys are high-cardinality and skewed."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalar import ratio
from riskloom.operators.columns import with_sql_columns, nan_to_null
from riskloom.operators.group_encoding import with_group_statistic
from riskloom.plans.lender import APPLICANT_ID, CREDIT_ID, LOAN_ID, lender_tables


def group_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the applicant's mean instalment, and the instalment-to-mean ratio, to each payment."""
    payments_df = _load_payments(spark, data_dir, "amt_instalment")
    encoded_df = with_group_statistic(
        payments_df, [APPLICANT_ID], "amt_instalment", "mean", "group_mean"
    )
    return with_sql_columns(
        encoded_df, {"ratio_to_mean": ratio("amt_instalment", "group_mean")}
    )


def group_median_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the applicant's exact median payment amount to each payment."""
    payments_df = _load_payments(spark, data_dir, "amt_payment")
    return with_group_statistic(
        payments_df, [APPLICANT_ID], "amt_payment", "median", "group_median"
    )


def group_count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the credit's count of non-null months to each monthly bureau record."""
    bureau_balance_df = lender_tables(spark, data_dir)["bureau_balance"]
    return with_group_statistic(
        bureau_balance_df, [CREDIT_ID], "months_balance", "count", "buro_count"
    )


def _load_payments(spark: SparkSession, data_dir: str, amount_column: str) -> DataFrame:
    payments_df = lender_tables(spark, data_dir)["installments_payments"]
    return nan_to_null(
        payments_df.select(
            LOAN_ID, APPLICANT_ID, "num_instalment_number", amount_column
        )
    )
