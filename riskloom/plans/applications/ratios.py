"""Affordability and age ratio features for applications."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalar import ratio
from riskloom.operators.columns import with_sql_columns
from riskloom.plans.lender import (
    ROW_KEY,
    get_valid_applications,
    lender_tables,
    with_unknowns_as_null,
)

Ratios = Mapping[str, tuple[str, str]]

# Maps each feature name to (numerator, denominator).
STANDARD_RATIOS: Ratios = {
    "new_days_employed_perc": ("days_employed", "days_birth"),
    "new_payment_rate": ("amt_annuity", "amt_credit"),
    "new_credit_to_annuity_ratio": ("amt_credit", "amt_annuity"),
    "new_credit_to_goods_ratio": ("amt_credit", "amt_goods_price"),
    "new_credit_to_income_ratio": ("amt_credit", "amt_income_total"),
    "new_car_to_birth_ratio": ("own_car_age", "days_birth"),
    "new_car_to_employ_ratio": ("own_car_age", "days_employed"),
    "new_phone_to_birth_ratio": ("days_last_phone_change", "days_birth"),
    "new_phone_to_birth_ratio_employer": ("days_last_phone_change", "days_employed"),
    "new_income_credit_perc": ("amt_income_total", "amt_credit"),
    "new_inc_per_chld": ("amt_income_total", "1D + cnt_children"),
    "new_income_per_person": ("amt_income_total", "cnt_fam_members"),
    "new_annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "new_annuity_to_income_ratio": ("amt_annuity", "1D + amt_income_total"),
}
# The pooled tables use an alias for the employment ratio, and the lean variants omit five ratios.
ALL_RATIOS: Ratios = {
    **STANDARD_RATIOS,
    "new_employ_to_birth_ratio": STANDARD_RATIOS["new_days_employed_perc"],
}
_LEAN_EXCLUDED_RATIOS = (
    "new_days_employed_perc",
    "new_payment_rate",
    "new_income_credit_perc",
    "new_income_per_person",
    "new_annuity_income_perc",
)
LEAN_RATIOS: Ratios = {
    name: operands
    for name, operands in ALL_RATIOS.items()
    if name not in _LEAN_EXCLUDED_RATIOS
}


def with_ratios(applications_df: DataFrame, ratios: Ratios) -> DataFrame:
    """Add ratio columns. Division by zero gives infinity, which tree models can still split on."""
    return with_sql_columns(
        applications_df, {name: ratio(*operands) for name, operands in ratios.items()}
    )


def application_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fourteen standard ratios for each valid application."""
    applications_df = with_unknowns_as_null(
        get_valid_applications(lender_tables(spark, data_dir))
    )
    return with_ratios(applications_df, STANDARD_RATIOS).select(
        *ROW_KEY, *STANDARD_RATIOS
    )
