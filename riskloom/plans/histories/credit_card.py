"""Per-applicant aggregates of monthly balances on previous credit cards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from riskloom.functions.sql import quote
from riskloom.operators.fitted_parts import (
    IN_MEMORY_ARTIFACTS,
    ARTIFACTS_WITHOUT_LEVELS,
    ArtifactStore,
)
from riskloom.operators.summaries import (
    Measures,
    expand_to_all_levels,
    build_numeric_spec,
    summarise,
)
from riskloom.plans.lender import (
    APPLICANT_ID,
    LOAN_ID,
    ROW_KEY,
    lender_tables,
    join_to_applications,
)
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import materialise
from riskloom.sources.feature_store import FeatureGroup, FeatureStore
from riskloom.sources.tables import Tables

# Statistics computed for every credit card column.
FULL_STATISTICS = ("min", "max", "mean", "sum", "var")
LEAN_STATISTICS = ("max", "mean", "sum", "var")
EXPOSURE_MEASURES = Measures({"amt_balance": ["max"]}, "cc", count=True)


def summarise_cards(
    tables: Tables,
    statistics: Sequence[str] = FULL_STATISTICS,
    parts: ArtifactStore = IN_MEMORY_ARTIFACTS,
) -> DataFrame:
    """Return the row count and ``statistics`` of the numeric and one-hot columns per applicant."""
    balances = tables["credit_card_balance"]
    encoded = parts.vocabulary("credit_card_balance", balances).encode(balances)
    return summarise(encoded, [APPLICANT_ID], _numeric_measures(encoded, statistics))


def store_card_exposure(
    root: Location, balances: DataFrame, force: bool = False
) -> DataFrame:
    """Compute and store ``EXPOSURE_MEASURES`` per cardholder if missing or ``force`` is set.

    Returns the stored rows with this call's build ``status``, either "built" or "skipped".
    """
    group = FeatureGroup("card_exposure", APPLICANT_ID, _summarise_exposure)
    store = FeatureStore(root, {"credit_card_balance": balances}, [group])
    status = lit(store.build(force=force)[group.name]).alias("status")
    return store.load(group.name).select(
        APPLICANT_ID, status, "cc_count", "cc_amt_balance_max"
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregates of the numeric credit card columns for each valid application."""
    tables = lender_tables(spark, data_dir)
    measures = _numeric_measures(tables["credit_card_balance"], FULL_STATISTICS)
    features = join_to_applications(
        tables, summarise_cards(tables, parts=ARTIFACTS_WITHOUT_LEVELS)
    )
    return features.selectExpr(*ROW_KEY, *map(quote, measures.names))


def credit_card_status_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics of the one-hot status indicator per cardholder and contract status."""
    balances = lender_tables(spark, data_dir)["credit_card_balance"]
    status = col("name_contract_status").alias("status")
    status_counts = materialise(
        balances.groupBy(APPLICANT_ID, status).agg(count("*").alias("ones"))
    )
    month_counts = (
        status_counts.dropna(subset=APPLICANT_ID)
        .groupBy(APPLICANT_ID)
        .agg(F.sum("ones").alias("months"))
    )
    return (
        expand_to_all_levels(
            month_counts, APPLICANT_ID, status_counts, status_counts, "status"
        )
        .fillna({"ones": 0})
        .selectExpr(
            APPLICANT_ID,
            "status",
            "int(ones = months) AS status_min",
            "int(ones > 0) AS status_max",
            "ones / months AS status_mean",
            "ones AS status_sum",
            "try_divide(ones / months * (months - ones), months - 1) AS status_var",
        )
    )


def _summarise_exposure(tables: Mapping[str, DataFrame]) -> DataFrame:
    return summarise(tables["credit_card_balance"], [APPLICANT_ID], EXPOSURE_MEASURES)


def _numeric_measures(balances: DataFrame, statistics: Sequence[str]) -> Measures:
    return Measures(
        build_numeric_spec(balances, statistics, exclude=[APPLICANT_ID, LOAN_ID]),
        "cc",
        count=True,
    )
