"""Data preparation and scoring steps shared by the modelling pipelines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.models.boosting import SCORE
from riskloom.models.training_table import TrainingTable
from riskloom.models.validation import FOLD_AUC, CrossValidation
from riskloom.operators.auc import AUC
from riskloom.operators.rows import union_by_name
from riskloom.operators.splits import FOLD_COL
from riskloom.plans.lender import (
    APPLICANT_ID,
    LABEL_COL,
    ROW_KEY,
    get_predictor_columns,
)
from riskloom.plans.modelling.exports import export_scores
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import materialise
from riskloom.sources.feature_store import FeatureStore


def prepare_matrix(
    matrix: DataFrame, num_partitions: int | None = None
) -> TrainingTable:
    """Materialise a matrix, using all numeric columns except the IDs and label as predictors."""
    passthrough_columns = [
        name for name in (*ROW_KEY, LABEL_COL) if name in matrix.columns
    ]
    return TrainingTable.prepare(
        matrix,
        APPLICANT_ID,
        get_predictor_columns(matrix),
        passthrough_columns,
        num_partitions,
    )


def prepare_stored(
    store: FeatureStore, groups: Sequence[str], split: str | None = None
) -> TrainingTable:
    """Prepare a training table from stored feature groups.

    A large matrix keeps one partition per bucket, which avoids a shuffle for a single split.
    """
    matrix = store.matrix(groups, split)
    num_buckets = store.buckets(groups[0]) or 0
    is_large = num_buckets > matrix.sparkSession.sparkContext.defaultParallelism
    return prepare_matrix(matrix, num_buckets if is_large else None)


def labelled(table: TrainingTable) -> TrainingTable:
    """Return the labelled rows, for training."""
    return table.where(f"{LABEL_COL} IS NOT NULL")


def filter_unlabelled(table: TrainingTable) -> TrainingTable:
    """Return the unlabelled rows, for scoring."""
    return table.where(f"{LABEL_COL} IS NULL")


def score_all(
    validation: CrossValidation, test: TrainingTable, export_location: Location | None
) -> DataFrame:
    """Return out-of-fold train scores and mean ensemble test scores, with the AUCs.

    The test scores are also exported to ``export_location``, if provided.
    """

    def score_test() -> DataFrame:
        scores = materialise(validation.ensemble_scores(test.rows))
        if export_location is not None:
            export_scores(scores, export_location)
        return scores

    cv_result, test_scores = run_concurrently(
        test.rows.sparkSession, validation.evaluate, score_test
    )
    scores = cv_result.with_aucs(union_by_name([cv_result.scores, test_scores]))
    return scores.select(*ROW_KEY, LABEL_COL, FOLD_COL, SCORE, FOLD_AUC, AUC)
