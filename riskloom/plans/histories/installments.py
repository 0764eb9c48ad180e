"""Payment behaviour on previous instalments: timeliness, underpayment and overpayment."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalar import difference, equals, positive_part, ratio
from riskloom.operators.columns import with_sql_columns
from riskloom.operators.fitted_parts import (
    IN_MEMORY_ARTIFACTS,
    ARTIFACTS_WITHOUT_LEVELS,
    ArtifactStore,
)
from riskloom.operators.summaries import (
    Measures,
    AggregationSpec,
    row_count_measure,
    exclude_statistics,
    summarise,
    summarise_with_shares,
    with_child_summary,
)
from riskloom.plans.lender import (
    APPLICANT_ID,
    LOAN_ID,
    ROW_KEY,
    lender_tables,
    join_to_applications,
)
from riskloom.sources.tables import Tables

DAYS_PAST_DUE = positive_part(difference("days_entry_payment", "days_instalment"))
DAYS_BEFORE_DUE = positive_part(difference("days_instalment", "days_entry_payment"))

# Per-applicant aggregations over payments.
FULL_SPEC: AggregationSpec = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum", "min", "std"),
    "dbd": ("max", "mean", "sum", "min", "std"),
    "payment_perc": ("max", "mean", "var", "min", "std", "sum"),
    "payment_diff": ("max", "mean", "var", "min", "std", "sum"),
    "amt_instalment": ("max", "mean", "sum", "min", "std"),
    "amt_payment": ("min", "max", "mean", "sum", "std"),
    "days_entry_payment": ("max", "mean", "sum", "std"),
}

# Subsets of the 37 aggregations above, with 35, 25 and 21 of them respectively.
_NON_SHORTFALL_COLUMNS = set(FULL_SPEC) - {"payment_perc", "payment_diff"}
WIDE_SPEC = exclude_statistics(FULL_SPEC, ["sum"], spare=_NON_SHORTFALL_COLUMNS)
MEDIUM_SPEC = exclude_statistics(
    exclude_statistics(FULL_SPEC, ["std"]), ["min"], spare=["amt_payment"]
)
LEAN_SPEC = exclude_statistics(
    MEDIUM_SPEC, ["max", "sum"], spare=_NON_SHORTFALL_COLUMNS
)


def with_payment_behaviour(payments: DataFrame) -> DataFrame:
    """Add the paid-to-due ratio, payment shortfall, days past due and days before due."""
    return with_sql_columns(
        payments,
        {
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": difference("amt_instalment", "amt_payment"),
            "dpd": DAYS_PAST_DUE,
            "dbd": DAYS_BEFORE_DUE,
        },
    )


def payment_measures(spec: AggregationSpec = FULL_SPEC) -> Measures:
    """Return measures for ``spec`` and the payment count, using the instalment feature prefix."""
    return Measures(spec, "instal", count=True)


def summarise_installments(
    tables: Tables,
    spec: AggregationSpec = FULL_SPEC,
    parts: ArtifactStore = IN_MEMORY_ARTIFACTS,
) -> DataFrame:
    """Aggregate payments per applicant using ``spec``, with a count and any category shares."""
    payments = with_payment_behaviour(tables["installments_payments"])
    vocabulary = parts.vocabulary("installments_payments", payments)
    return summarise_with_shares(
        payments, [APPLICANT_ID], payment_measures(spec), vocabulary=vocabulary
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment aggregates for each valid application."""
    tables = lender_tables(spark, data_dir)
    features = join_to_applications(
        tables, summarise_installments(tables, parts=ARTIFACTS_WITHOUT_LEVELS)
    )
    return features.select(*ROW_KEY, *payment_measures().names)


def aggregate_by_spec(
    spark: SparkSession, data_dir: str, *, spec: AggregationSpec | None = None
) -> DataFrame:
    """Aggregate payments per loan using ``spec``.

    Defaults to all exact statistics of the payment amount and payment day.
    """
    if spec is None:
        exact_stats = (
            "min",
            "max",
            "mean",
            "sum",
            "var",
            "std",
            "size",
            "count",
            "median",
            "nunique",
        )
        spec = {"amt_payment": exact_stats, "days_entry_payment": exact_stats}
    payments = lender_tables(spark, data_dir)["installments_payments"]
    return summarise(
        with_payment_behaviour(payments), [LOAN_ID], Measures(spec, "loan")
    )


def loan_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments per borrower, for all loans and for cards only.

    Payments are aggregated per loan first, so that long loans do not dominate.
    """
    tables = lender_tables(spark, data_dir)
    loans = with_child_summary(
        tables["previous_application"],
        with_payment_behaviour(tables["installments_payments"]),
        LOAN_ID,
        Measures({"dpd": ["mean"], "amt_payment": ["size", "sum"]}),
    ).withColumnsRenamed(
        {"amt_payment_size": "payment_size", "amt_payment_sum": "paid_sum"}
    )
    spec = {
        "payment_size": ("mean", "sum"),
        "dpd_mean": ("mean", "max"),
        "paid_sum": ("mean", "sum"),
    }
    measures = []
    for prefix, condition in {
        "loan": None,
        "card": equals("name_contract_type", "Card"),
    }.items():
        measures += [
            row_count_measure(prefix, condition),
            Measures(spec, prefix, condition),
        ]
    return summarise(loans, [APPLICANT_ID], *measures)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loans, plan versions, days and amounts per applicant in one shuffle."""
    columns = (LOAN_ID, "num_instalment_version", "days_entry_payment", "amt_payment")
    estimates = summarise(
        lender_tables(spark, data_dir)["installments_payments"],
        [APPLICANT_ID],
        row_count_measure("instal"),
        Measures(dict.fromkeys(columns, ("approx_nunique",))),
    )
    return estimates.withColumnsRenamed(
        {f"{column}_approx_nunique": f"{column}_distinct" for column in columns}
    )
