"""Compute the area under the ROC curve (AUC) for many groups at once.

AUC is the probability that a positive row scores higher than a negative one, with ties counting
half. Each run of consecutive scores is summarised by its positives, negatives and concordant pairs
(``wins``). Adjacent runs can be merged, so each task needs only a slice of the score range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from riskloom.functions.scalar import log_bucket, number
from riskloom.functions.sql import to_aliased_columns, quote
from riskloom.operators.joins import Lookup, matching
from riskloom.operators.ordering import SLICE_COL, assign_slices_by_value
from riskloom.runtime.scratch import materialise, materialise_result

AUC = "auc"
ALL_FOLDS = 0
MAX_UNSLICED_ROWS = 200_000

_SCORE = "_score"
_LABEL = "_label"
_CELL = "_cell"
_CLASS_COUNTS = {
    "positives": f"count_if({_LABEL} = 1)",
    "negatives": f"count_if({_LABEL} = 0)",
}
_PAIR_COUNT_SQL = "(double(positives) * negatives)"
_GRID_RESOLUTION = 2048


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute the exact ``auc`` and the ``positives`` and ``negatives`` counts, grouped by ``by``.

    Rows with a null or NaN score are excluded. The AUC is null if only one class is present.
    ``max_group_rows`` is an optional upper bound on group size; groups known to fit in a single
    task are not sliced by score range.
    """
    counts_df = (
        _select_scored_rows(df, label, score, by)
        .groupBy(*by, _SCORE)
        .agg(*to_aliased_columns(_CLASS_COUNTS))
    )
    if max_group_rows is not None and max_group_rows <= MAX_UNSLICED_ROWS:
        return _with_auc(_merge_ties(counts_df, by))

    def merge_in_slices() -> DataFrame:
        slices_df = _merge_ties(
            assign_slices_by_value(materialise(counts_df), _SCORE), [*by, SLICE_COL]
        )
        return _merge_runs(slices_df, by, SLICE_COL)

    return _with_auc(materialise_result(df.sparkSession, merge_in_slices))


def with_pooled_fold(df: DataFrame, fold_col: str) -> DataFrame:
    """Duplicate each row into fold ``ALL_FOLDS``, so that grouping also gives a pooled result."""
    return df.withColumn(fold_col, explode(array(fold_col, lit(ALL_FOLDS))))


def estimate_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Approximate ``roc_auc`` within ``tolerance``, shuffling a histogram instead of the scores.

    Pairs in the same bucket count as ties, which bounds the error. Groups whose error bound
    exceeds the tolerance fall back to the exact computation. Rows with a null in any ``by``
    column are dropped.
    """
    scored_df = _select_scored_rows(df, label, score, by).dropna(subset=list(by))
    estimates = Lookup.compute(
        _merge_buckets(scored_df, by, log_bucket(_SCORE, _GRID_RESOLUTION)), by
    )

    exceeds_tolerance = expr(f"doubt > {tolerance} * {_PAIR_COUNT_SQL}")
    accepted_df = _with_auc(estimates.table.where(~exceeds_tolerance).drop("doubt"))
    fallback_groups = Lookup(
        estimates.table.where(exceeds_tolerance).select(*by), by, estimates.size_bytes
    )
    if fallback_groups.table.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        roc_auc(matching(df, fallback_groups), label, score, by)
    )


def roc_auc_bounds(
    df: DataFrame, label: str, score: str, by: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Compute ``low`` and ``high`` bounds on each group's AUC from a histogram of its scores.

    ``bucket_sql`` assigns each row to a bucket and must be non-decreasing in the score.
    """
    scored_df = _select_scored_rows(
        df.withColumn(_CELL, expr(bucket_sql)), label, score, [*by, _CELL]
    )
    win_bounds = {"low": "wins - doubt", "high": "wins + doubt"}
    auc_bounds = {
        name: f"try_divide({wins}, {_PAIR_COUNT_SQL})"
        for name, wins in win_bounds.items()
    }
    return _merge_buckets(scored_df, by, _CELL).select(
        *by, *to_aliased_columns(auc_bounds)
    )


def _merge_ties(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _merge_runs(
        counts_df.withColumn("wins", expr(f"{_PAIR_COUNT_SQL} / 2")), keys, _SCORE
    )


def _merge_buckets(
    scored_df: DataFrame, by: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Merge buckets, counting same-bucket pairs as ties. ``doubt`` bounds the error in ``wins``."""
    buckets_df = scored_df.groupBy(*by, expr(bucket_sql).alias(_CELL)).agg(
        *to_aliased_columns(
            {**_CLASS_COUNTS, "mixed": f"min({_SCORE}) < max({_SCORE})"}
        )
    )
    runs_df = buckets_df.selectExpr(
        "*",
        f"{_PAIR_COUNT_SQL} / 2 AS wins",
        f"if(mixed, {_PAIR_COUNT_SQL} / 2, 0) AS doubt",
    )
    return _merge_runs(runs_df, by, _CELL, also_sum=["doubt"])


def _select_scored_rows(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    columns = to_aliased_columns({_LABEL: quote(label), _SCORE: number(quote(score))})
    return df.select(*by, *columns).where(col(_SCORE).isNotNull())


def _merge_runs(
    runs_df: DataFrame, keys: Sequence[str], order: str, also_sum: Sequence[str] = ()
) -> DataFrame:
    """Merge runs per key, adding the concordant pairs that each run forms with all lower runs."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(window), lit(0)).cast("double")
    return (
        runs_df.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in [*_CLASS_COUNTS, "wins", *also_sum]))
    )


def _with_auc(merged_df: DataFrame) -> DataFrame:
    return merged_df.withColumn(AUC, expr(f"try_divide(wins, {_PAIR_COUNT_SQL})")).drop(
        "wins"
    )
