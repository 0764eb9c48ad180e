"""Reports that span several history tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.coverage import compute_join_coverage
from riskloom.operators.rows import CATEGORY_COL, COLUMN_NAME_COL, union_with_tag
from riskloom.operators.summaries import compute_category_shares
from riskloom.plans.lender import (
    APPLICANT_ID,
    CREDIT_ID,
    union_applications,
    lender_tables,
)

APPLICANT_HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
HISTORY_CATEGORIES = {
    "bureau": ("credit_active", "credit_type"),
    "previous_application": (
        "name_contract_type",
        "name_contract_status",
        "name_loan_purpose",
    ),
    "pos_cash_balance": ("name_contract_status",),
}


def history_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-borrower category shares for the columns in ``HISTORY_CATEGORIES``."""
    tables = lender_tables(spark, data_dir).several(list(HISTORY_CATEGORIES))
    shares = {
        name: compute_category_shares(tables[name], APPLICANT_ID, columns)
        for name, columns in HISTORY_CATEGORIES.items()
    }
    combined = union_with_tag(shares, "table_name")
    return combined.select(
        APPLICANT_ID, "table_name", COLUMN_NAME_COL, CATEGORY_COL, "share"
    )


def history_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history table's join coverage with its parent. Run before building features."""
    tables = lender_tables(spark, data_dir)
    histories = tables.several([*APPLICANT_HISTORY_TABLES, "bureau_balance"])
    credit_histories = {"bureau_balance": histories.pop("bureau_balance")}
    applicant_coverage = compute_join_coverage(
        union_applications(tables), histories, APPLICANT_ID
    )
    return applicant_coverage.unionByName(
        compute_join_coverage(tables["bureau"], credit_histories, CREDIT_ID)
    )
