"""Per-applicant aggregates of credit bureau records and their monthly balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from riskloom.functions.scalar import equals, indicator
from riskloom.operators.columns import with_sql_columns, filter_names
from riskloom.operators.fitted_parts import (
    IN_MEMORY_ARTIFACTS,
    ARTIFACTS_WITHOUT_LEVELS,
    ArtifactStore,
)
from riskloom.operators.row_statistics import with_row_statistics
from riskloom.operators.rows import CATEGORY_COL
from riskloom.operators.summaries import (
    Measures,
    AggregationSpec,
    compute_category_shares,
    expand_to_all_levels,
    mean_measures,
    unpivot_segments,
    exclude_statistics,
    summarise,
    with_child_summary,
)
from riskloom.plans.lender import (
    APPLICANT_ID,
    CREDIT_ID,
    repartition_by_applicant,
    get_valid_application_keys,
    lender_tables,
)
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import materialise
from riskloom.sources.tables import Tables

IS_ACTIVE = equals("credit_active", "Active")
IS_CLOSED = equals("credit_active", "Closed")

# Per-credit aggregations over monthly balances.
CREDIT_MONTH_MEASURES = Measures({"months_balance": ("min", "max", "size")})
# Per-applicant aggregations over credits.
FULL_SPEC: AggregationSpec = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
    "credit_active_int": ("mean",),
}
LEAN_SPEC = exclude_statistics(
    {**FULL_SPEC, "credit_active_int": ()},
    ["min", "max"],
    spare=["amt_annuity", "months_balance_min", "months_balance_max"],
)


def summarise_bureau(
    tables: Tables,
    spec: AggregationSpec = FULL_SPEC,
    parts: ArtifactStore = IN_MEMORY_ARTIFACTS,
) -> DataFrame:
    """Aggregate all, active and closed credits per applicant using ``spec``, with category shares.

    Monthly balances are aggregated per credit first, so credits are weighted equally regardless
    of history length.
    """
    balances = tables["bureau_balance"]
    credits = with_sql_columns(
        tables["bureau"], {"credit_active_int": indicator("credit_active", "Active")}
    )
    status_vocab, credit_vocab = run_concurrently(
        balances.sparkSession,
        lambda: parts.vocabulary("bureau_balance", balances),
        lambda: parts.vocabulary("bureau", credits),
    )
    status_shares = mean_measures(status_vocab.names)
    credits = with_child_summary(
        credit_vocab.encode(credits, keep_sources=True),
        status_vocab.encode(balances),
        CREDIT_ID,
        CREDIT_MONTH_MEASURES,
        status_shares,
    )
    credits = repartition_by_applicant(tables, "bureau", credits)
    overall, *segments = _blocks(spec)
    shares = mean_measures([*credit_vocab.names, *status_shares.names], overall.prefix)
    return summarise(credits, [APPLICANT_ID], overall, shares, *segments)


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bureau aggregates per valid application and segment (all, active, closed)."""
    tables = lender_tables(spark, data_dir)
    summary = summarise_bureau(tables, parts=ARTIFACTS_WITHOUT_LEVELS)
    return unpivot_segments(
        get_valid_application_keys(tables), summary, APPLICANT_ID, *_blocks(FULL_SPEC)
    )


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status's mean share per borrower, over credits that have monthly balances."""
    tables = lender_tables(spark, data_dir)
    balances = tables["bureau_balance"]
    per_credit = compute_category_shares(
        balances, CREDIT_ID, ["status"]
    ).withColumnRenamed(CATEGORY_COL, "status")
    shares = materialise(
        tables["bureau"].select(CREDIT_ID, APPLICANT_ID).join(per_credit, CREDIT_ID)
    )
    credit_counts = shares.groupBy(APPLICANT_ID).agg(
        count_distinct(CREDIT_ID).alias("credit_count")
    )
    totals = shares.groupBy(APPLICANT_ID, "status").agg(F.sum("share").alias("total"))
    return expand_to_all_levels(
        credit_counts, APPLICANT_ID, totals, balances, "status"
    ).selectExpr(
        APPLICANT_ID,
        "status",
        "credit_count",
        "coalesce(total, 0) / credit_count AS share",
    )


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics over each credit's amounts, excluding the current overdue sum."""
    credits = lender_tables(spark, data_dir)["bureau"]
    amount_columns = filter_names(credits.columns, "amt_", lacks=["sum_overdue"])
    outputs = {
        "present_count": "count",
        "row_sum": "sum",
        "row_mean": "mean",
        "row_std": "std",
        "row_kurtosis": "kurtosis",
        "row_product": "product",
    }
    return with_row_statistics(credits, amount_columns, outputs, shift=0.1).select(
        CREDIT_ID, *outputs
    )


def _blocks(spec: AggregationSpec) -> list[Measures]:
    return [
        Measures(spec, "buro"),
        Measures(spec, "active", IS_ACTIVE),
        Measures(spec, "closed", IS_CLOSED),
    ]
