"""Per-credit aggregates of monthly credit bureau balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from riskloom.functions.sql import quote, text
from riskloom.operators.one_hot import fit_vocabulary
from riskloom.operators.rows import explode_rows
from riskloom.plans.lender import CREDIT_ID, lender_tables
from riskloom.runtime.scratch import resolve_work_folder
from riskloom.sources.feature_store import FeatureGroup, FeatureStore
from riskloom.sources.tables import Tables

_PREFIX = "avg_buro"
_STATUS_PREFIX = "buro_bal_status"
# Metadata key for a share column's display name, which preserves the original status spelling.
_TITLE_COL = "title"


def average_months(tables: Tables) -> DataFrame:
    """Return the mean and non-null count of ``months_balance`` and the status shares per credit."""
    balances = tables["bureau_balance"]
    status_vocab = fit_vocabulary(
        balances, ["status"], missing_level=False, prefixes={"status": _STATUS_PREFIX}
    )
    share_exprs = (
        avg(level.name).alias(
            level.name,
            metadata={_TITLE_COL: f"{_PREFIX}_{_STATUS_PREFIX}_{level.category}"},
        )
        for level in status_vocab.levels
    )
    return (
        status_vocab.encode(balances)
        .groupBy(CREDIT_ID)
        .agg(
            avg("months_balance").alias("months_balance"),
            count("months_balance").alias("buro_count"),
            *share_exprs,
        )
    )


BUREAU_BALANCE_AVERAGES = FeatureGroup(
    "bureau_balance_averages", CREDIT_ID, average_months, prefix=_PREFIX
)


def bureau_balance_averages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Build and store ``BUREAU_BALANCE_AVERAGES`` if it is missing or ``force`` is set.

    The stored table has one row per credit; the result is unpivoted by credit and ``feature``.
    """
    root = resolve_work_folder(spark, work_dir) / "features"
    store = FeatureStore(
        root, lender_tables(spark, data_dir), [BUREAU_BALANCE_AVERAGES]
    )
    store.build(force=force)
    averages = store.load(BUREAU_BALANCE_AVERAGES.name)
    row_exprs = (
        {
            "feature": text(field.metadata.get(_TITLE_COL, field.name)),
            "value": f"double({quote(field.name)})",
        }
        for field in averages.schema
        if field.name != CREDIT_ID
    )
    return explode_rows(averages, [CREDIT_ID], row_exprs)
