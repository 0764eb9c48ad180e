"""Per-applicant aggregates of monthly arrears on previous point-of-sale (POS) and cash loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.operators.fitted_parts import (
    IN_MEMORY_ARTIFACTS,
    ARTIFACTS_WITHOUT_LEVELS,
    ArtifactStore,
)
from riskloom.operators.rows import filter_to_top_keys
from riskloom.operators.summaries import Measures, summarise_with_shares
from riskloom.plans.lender import (
    APPLICANT_ID,
    LOAN_ID,
    ROW_KEY,
    lender_tables,
    join_to_applications,
)
from riskloom.runtime.files import Location
from riskloom.sources.running_summary import DELIVERIES, LAST_DELIVERY, RunningSummary
from riskloom.sources.tables import Tables

# Per-applicant aggregations over monthly loan balances.
ARREARS_MEASURES = Measures(
    {
        "months_balance": ("max", "mean", "size"),
        "sk_dpd": ("max", "mean"),
        "sk_dpd_def": ("max", "mean"),
    },
    prefix="pos",
    count=True,
)
TOP_K_BORROWERS = 40


def summarise_pos_cash(
    tables: Tables, parts: ArtifactStore = IN_MEMORY_ARTIFACTS
) -> DataFrame:
    """Compute ``ARREARS_MEASURES`` and contract status shares per applicant."""
    balances = tables["pos_cash_balance"]
    vocabulary = parts.vocabulary("pos_cash_balance", balances)
    return summarise_with_shares(
        balances, [APPLICANT_ID], ARREARS_MEASURES, vocabulary=vocabulary
    )


def refresh_arrears(
    location: Location, batch_df: DataFrame, delivery_id: str
) -> DataFrame:
    """Merge a batch of monthly balances into the ``ARREARS_MEASURES`` stored at ``location``.

    The merge is idempotent per ``delivery_id``. Returns all stored rows with a ``change_kind`` of
    "inserted", "updated" or "unchanged", which reflects this batch only if it is the latest.
    """
    arrears = RunningSummary(location, APPLICANT_ID, ARREARS_MEASURES)
    arrears.absorb(batch_df, delivery_id)
    change_kind = (
        when(col(LAST_DELIVERY) != delivery_id, "unchanged")
        .when(col(DELIVERIES) == 1, "inserted")
        .otherwise("updated")
    )
    return arrears.read().select(
        APPLICANT_ID, change_kind.alias("change_kind"), *ARREARS_MEASURES.names
    )


def merge_delivered_months(
    spark: SparkSession, data_dir: str, work_dir: str, *, delivery_id: str
) -> DataFrame:
    """Merge the monthly balances in ``data_dir`` into the arrears summary in ``work_dir``."""
    batch_df = lender_tables(spark, data_dir)["pos_cash_balance"]
    return refresh_arrears(Location(spark, work_dir) / "arrears", batch_df, delivery_id)


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrears aggregates for each valid application."""
    tables = lender_tables(spark, data_dir)
    summary = summarise_pos_cash(tables, ARTIFACTS_WITHOUT_LEVELS)
    return join_to_applications(tables, summary).select(
        *ROW_KEY, *ARREARS_MEASURES.names
    )


def top_k_by_mean(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K_BORROWERS
) -> DataFrame:
    """Return all monthly balances of the ``k`` borrowers with the highest mean days past due."""
    balances = lender_tables(spark, data_dir)["pos_cash_balance"]
    top_k_df = filter_to_top_keys(balances, APPLICANT_ID, "sk_dpd", k, mean="mean_dpd")
    return top_k_df.select(
        "rank", APPLICANT_ID, "mean_dpd", LOAN_ID, "months_balance", "sk_dpd"
    )
