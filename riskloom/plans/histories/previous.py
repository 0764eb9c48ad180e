"""Per-applicant aggregates of previous applications to this lender."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalar import equals, ratio
from riskloom.operators.columns import with_sql_columns, nan_to_null, sentinels_to_null
from riskloom.operators.fitted_parts import (
    IN_MEMORY_ARTIFACTS,
    ARTIFACTS_WITHOUT_LEVELS,
    ArtifactStore,
)
from riskloom.operators.summaries import (
    Measures,
    AggregationSpec,
    unpivot_segments,
    exclude_statistics,
    summarise_with_shares,
)
from riskloom.plans.lender import (
    APPLICANT_ID,
    UNKNOWN_DAY_SENTINEL,
    repartition_by_applicant,
    get_valid_application_keys,
    lender_tables,
)
from riskloom.sources.tables import Tables

# Date columns of the resulting loan, which may contain the unknown-day sentinel.
LOAN_DATE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Per-applicant aggregations over previous applications.
FULL_SPEC: AggregationSpec = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
}
LEAN_SPEC = exclude_statistics(FULL_SPEC, ["min", "var"])


def clean_previous(previous: DataFrame) -> DataFrame:
    """Set NaN and sentinel dates to null and add ``app_credit_perc`` (requested / granted)."""
    cleaned = sentinels_to_null(
        nan_to_null(previous), LOAN_DATE_COLUMNS, UNKNOWN_DAY_SENTINEL
    )
    return with_sql_columns(
        cleaned, {"app_credit_perc": ratio("amt_application", "amt_credit")}
    )


def summarise_previous(
    tables: Tables,
    spec: AggregationSpec = FULL_SPEC,
    parts: ArtifactStore = IN_MEMORY_ARTIFACTS,
) -> DataFrame:
    """Aggregate previous applications per applicant, with category shares.

    ``spec`` is applied separately to all, approved and refused applications.
    """
    previous = clean_previous(tables["previous_application"])
    vocabulary = parts.vocabulary("previous_application", previous)
    previous = repartition_by_applicant(tables, "previous_application", previous)
    return summarise_with_shares(
        previous, [APPLICANT_ID], *_blocks(spec), vocabulary=vocabulary
    )


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous-application aggregates for each valid application.

    Each application has one row per segment: all, approved and refused.
    """
    tables = lender_tables(spark, data_dir)
    summary = summarise_previous(tables, parts=ARTIFACTS_WITHOUT_LEVELS)
    return unpivot_segments(
        get_valid_application_keys(tables), summary, APPLICANT_ID, *_blocks(FULL_SPEC)
    )


def _blocks(spec: AggregationSpec) -> list[Measures]:
    return [
        Measures(spec, "prev"),
        Measures(spec, "approved", equals("name_contract_status", "Approved")),
        Measures(spec, "refused", equals("name_contract_status", "Refused")),
    ]
