"""Univariate ROC AUC: how well individual columns rank defaults before any model is fitted."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalar import indicator
from riskloom.functions.sql import to_aliased_columns, quote
from riskloom.operators.auc import (
    ALL_FOLDS,
    AUC,
    estimate_roc_auc,
    roc_auc,
    with_pooled_fold,
)
from riskloom.operators.splits import FOLD_COL
from riskloom.operators.summaries import Measures, summarise
from riskloom.plans.evaluation.splits import FOLD_BY_ID_SQL, FOLDS
from riskloom.plans.histories.installments import DAYS_PAST_DUE
from riskloom.plans.lender import (
    APPLICANT_ID,
    LABEL_COL,
    EXTERNAL_SCORES,
    lender_tables,
    get_predictor_columns,
    with_unknowns_as_null,
)
from riskloom.runtime.local import local_frame

# One informative aggregate per history table, as (table, value expression, statistic).
SCREENED_HISTORY_FEATURES = {
    "buro_active_share": ("bureau", indicator("credit_active", "Active"), "mean"),
    "prev_refused_share": (
        "previous_application",
        indicator("name_contract_status", "Refused"),
        "mean",
    ),
    "pos_sk_dpd_max": ("pos_cash_balance", "sk_dpd", "max"),
    "instal_dpd_max": ("installments_payments", DAYS_PAST_DUE, "max"),
    "cc_amt_balance_max": ("credit_card_balance", "amt_balance", "max"),
}

_INDEX, _SCORE = "score_index", "score"


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's exact AUC in five folds, and over all rows as fold 0."""
    risk_scores_df = with_pooled_fold(
        _load_external_risk_scores(spark, data_dir), FOLD_COL
    )
    auc_df = roc_auc(risk_scores_df, LABEL_COL, _SCORE, by=[_INDEX, FOLD_COL])
    fold_ids = [ALL_FOLDS, *range(1, FOLDS + 1)]
    expected_groups = [
        (*indexed_score, fold)
        for indexed_score in enumerate(EXTERNAL_SCORES)
        for fold in fold_ids
    ]
    return _fill_missing_groups(
        auc_df, expected_groups, f"score_name string, {FOLD_COL} int"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each external score's AUC to within 0.002, without shuffling the scores."""
    auc_df = estimate_roc_auc(
        _load_external_risk_scores(spark, data_dir), LABEL_COL, _SCORE, by=[_INDEX]
    )
    return _fill_missing_groups(auc_df, enumerate(EXTERNAL_SCORES), "score_name string")


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric application column and five history aggregates."""
    table_names = [
        "application_train",
        *(table for table, _, _ in SCREENED_HISTORY_FEATURES.values()),
    ]
    tables = lender_tables(spark, data_dir).several(table_names)
    train_df = with_unknowns_as_null(tables["application_train"])
    # Join only the labels to the history aggregates, to avoid shuffling the wide table.
    history_features_df = train_df.select(APPLICANT_ID, LABEL_COL)
    for name, (table, value_expr, statistic) in SCREENED_HISTORY_FEATURES.items():
        values_df = tables[table].select(
            APPLICANT_ID, *to_aliased_columns({name: value_expr})
        )
        summary_df = summarise(values_df, [APPLICANT_ID], Measures({name: [statistic]}))
        history_features_df = history_features_df.join(
            summary_df.toDF(APPLICANT_ID, name), APPLICANT_ID, "left"
        )

    application_columns = get_predictor_columns(train_df)
    scores_df = _unpivot_scores(train_df, map(quote, application_columns)).unionByName(
        _unpivot_scores(
            history_features_df,
            SCREENED_HISTORY_FEATURES,
            first_index=len(application_columns),
        )
    )
    auc_df = roc_auc(scores_df, LABEL_COL, _SCORE, by=[_INDEX])
    return _fill_missing_groups(
        auc_df,
        enumerate([*application_columns, *SCREENED_HISTORY_FEATURES]),
        "feature string",
    )


def _load_external_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external scores, negated because a higher raw score means lower risk."""
    train_df = lender_tables(spark, data_dir)["application_train"]
    return _unpivot_scores(train_df, (f"-{score}" for score in EXTERNAL_SCORES))


def _unpivot_scores(
    train_df: DataFrame, score_exprs: Iterable[str], first_index: int = 0
) -> DataFrame:
    """Unpivot scores to rows keyed by index, which is much cheaper to group and sort by than a name."""
    scores_sql = ", ".join(f"double({score_expr})" for score_expr in score_exprs)
    exploded_df = train_df.selectExpr(
        LABEL_COL, f"{FOLD_BY_ID_SQL} AS {FOLD_COL}", f"posexplode(array({scores_sql}))"
    )
    return exploded_df.select(
        LABEL_COL,
        FOLD_COL,
        *to_aliased_columns({_INDEX: f"pos + {first_index}", _SCORE: "col"}),
    )


def _fill_missing_groups(
    auc_df: DataFrame, expected_groups: Iterable[Sequence], schema: str
) -> DataFrame:
    """Map score indices to names. Groups with no scored rows get zero counts and a null AUC."""
    expected_df = local_frame(
        auc_df.sparkSession, expected_groups, f"{_INDEX} int, {schema}"
    )
    join_keys = [name for name in expected_df.columns if name in auc_df.columns]
    all_groups_df = expected_df.join(auc_df, join_keys, "left").fillna(
        0, ["positives", "negatives"]
    )
    return all_groups_df.select(*expected_df.columns[1:], "positives", "negatives", AUC)
