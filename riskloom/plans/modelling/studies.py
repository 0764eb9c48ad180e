"""Quick baseline models that use only numeric application columns and no history tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.boosting import SCORE, Classifier, fit_classifier
from riskloom.models.early_stopping import measure_progress
from riskloom.models.importance import fold_importances, mark_top_features, prune
from riskloom.models.settings import FULL_TRAINING, Training
from riskloom.models.training_table import (
    FEATURES_COL,
    TrainingTable,
    assemble_features,
)
from riskloom.models.validation import FOLD_AUC, cross_validate, fit_on_holdout
from riskloom.operators.auc import AUC
from riskloom.operators.one_hot import fit_vocabulary
from riskloom.operators.splits import FIT, FOLD_COL, HOLDOUT
from riskloom.plans.applications.ratios import STANDARD_RATIOS, with_ratios
from riskloom.plans.evaluation.splits import FOLDS
from riskloom.plans.lender import (
    APPLICANT_ID,
    LABEL_COL,
    ROW_KEY,
    union_applications,
    lender_tables,
)
from riskloom.plans.modelling.exports import export_scores
from riskloom.plans.modelling.scoring import prepare_matrix
from riskloom.runtime.local import local_frame
from riskloom.runtime.scratch import materialise, resolve_work_folder

_CAR_TO_EMPLOYMENT_RATIO = {
    "new_car_to_employ_ratio": STANDARD_RATIOS["new_car_to_employ_ratio"]
}


def fit_and_score(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    training: Training = FULL_TRAINING,
) -> DataFrame:
    """Fit a model on all training data, save it to ``model``, reload it and score both splits."""
    tables = lender_tables(spark, data_dir)
    model_folder = resolve_work_folder(spark, work_dir) / "model"
    train = with_ratios(tables["application_train"], _CAR_TO_EMPLOYMENT_RATIO)
    fit_classifier(prepare_matrix(train), LABEL_COL, training.classifier).save(
        model_folder
    )
    applications = with_ratios(union_applications(tables), _CAR_TO_EMPLOYMENT_RATIO)
    return (
        Classifier.load(model_folder)
        .score(applications)
        .select(*ROW_KEY, LABEL_COL, SCORE)
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    training: Training = FULL_TRAINING,
) -> DataFrame:
    """Return the training and holdout AUC for each boosting round until training stops.

    If ``work_dir`` is provided, the model at its best round is saved to ``best_round_model``.
    """
    boosting_config = training.classifier
    holdout_fit = fit_on_holdout(
        _load_train_table(spark, data_dir), LABEL_COL, boosting_config
    )
    stopping_result = holdout_fit.stopped
    if work_dir is not None:
        stopping_result.model.save(
            resolve_work_folder(spark, work_dir) / "best_round_model"
        )
    splits = map(holdout_fit.table.in_role, (FIT, HOLDOUT))
    rounds = range(1, stopping_result.all_rounds.rounds + 1)
    curve = measure_progress(
        stopping_result.all_rounds, *splits, LABEL_COL, rounds, "holdout"
    )
    rows = (
        (
            round_no,
            *aucs,
            round_no == stopping_result.best_round,
            boosting_config.rounds,
        )
        for round_no, aucs in curve.items()
    )
    schema = "round_no int, train_auc double, valid_auc double, is_best boolean, round_limit int"
    return local_frame(spark, rows, schema)


def stratified_cross_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Training = FULL_TRAINING,
    folds: int = FOLDS,
) -> DataFrame:
    """Return out-of-fold scores from label-stratified folds, with per-fold and overall AUC."""
    table = _load_train_table(spark, data_dir)
    cv_result = cross_validate(
        table, LABEL_COL, training.classifier, folds, stratified=True
    ).evaluate()
    return cv_result.with_aucs(cv_result.scores).select(
        APPLICANT_ID, LABEL_COL, FOLD_COL, SCORE, FOLD_AUC, AUC
    )


def fold_ensemble(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    training: Training = FULL_TRAINING,
    folds: int = 3,
) -> DataFrame:
    """Compute per-fold and mean scores for each test application, and export to ``scores``."""
    tables = lender_tables(spark, data_dir)
    table = prepare_matrix(tables["application_train"])
    validation = cross_validate(
        table, LABEL_COL, training.classifier, folds, stop_early=False
    )
    test = assemble_features(tables["application_test"], table.predictors).select(
        APPLICANT_ID, FEATURES_COL
    )
    scores = materialise(validation.ensemble_scores(test))
    export_scores(scores, resolve_work_folder(spark, work_dir) / "scores")
    return scores


def fold_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Training = FULL_TRAINING,
    folds: int = FOLDS,
) -> DataFrame:
    """Return per-fold split counts for numeric and one-hot features, flagging the top 40."""
    train = lender_tables(spark, data_dir)["application_train"]
    vocabulary = fit_vocabulary(train, missing_level=False)
    table = prepare_matrix(vocabulary.encode(train))
    validation = cross_validate(
        table, LABEL_COL, training.classifier, folds, stop_early=False
    )
    display_names = {
        level.name: f"{level.column}_{level.category}" for level in vocabulary.levels
    }
    return mark_top_features(fold_importances(spark, validation.models, display_names))


def prune_unused_features(
    spark: SparkSession, data_dir: str, *, training: Training = FULL_TRAINING
) -> DataFrame:
    """Return each predictor's split count in a holdout fit, and whether pruning ``dropped`` it."""
    tables = lender_tables(spark, data_dir)
    train = tables["application_train"]
    test = tables["application_test"]
    pruned = prune(train, test, APPLICANT_ID, LABEL_COL, training.classifier)
    rows = (
        (name, split_count, name not in pruned.train.columns)
        for name, split_count in pruned.screening.model.split_counts().items()
    )
    return local_frame(
        spark, rows, "feature string, importance bigint, dropped boolean"
    )


def _load_train_table(spark: SparkSession, data_dir: str) -> TrainingTable:
    return prepare_matrix(lender_tables(spark, data_dir)["application_train"])
