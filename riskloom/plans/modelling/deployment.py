"""Fit the scoring pipeline once on training data, and score new applications from raw tables."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.boosting import SCORE, Classifier, fit_classifier
from riskloom.models.settings import FULL_TRAINING, Training
from riskloom.operators.columns import with_sql_columns
from riskloom.operators.fitted_parts import ArtifactStore
from riskloom.operators.joins import Lookup, matching, left_join_all
from riskloom.plans.applications.features import STANDARD_CONFIG, build_applications
from riskloom.plans.applications.peers import build_peer_ratios
from riskloom.plans.lender import (
    APPLICANT_ID,
    CREDIT_ID,
    LABEL_COL,
    get_valid_application_keys,
    lender_tables,
)
from riskloom.plans.matrices.store import HISTORY_SUMMARIES
from riskloom.plans.modelling.exports import export_scores
from riskloom.plans.modelling.scoring import prepare_matrix
from riskloom.runtime.concurrency import map_concurrently, run_concurrently
from riskloom.runtime.files import Location
from riskloom.runtime.local import local_frame
from riskloom.runtime.scratch import materialise, resolve_work_folder
from riskloom.sources.feature_store import SPLIT
from riskloom.sources.tables import Tables
from riskloom.sources.versions import VersionStore

# Predictors returned with each score as a quick sanity check.
REPORTED_PREDICTORS = (
    "new_inc_by_org",
    "name_income_type_amt_credit_ratio",
    "instal_count",
)

_SCORER, _MODEL = "scorer", "model"
# For these tables, aggregating a row costs more than the shuffle needed to filter it by key.
_EXPENSIVE_HISTORY_TABLES = ("bureau", "previous_application")
_APPLICANT_HISTORY_TABLES = (
    *_EXPENSIVE_HISTORY_TABLES,
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def fit_scorer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    *,
    training: Training = FULL_TRAINING
) -> DataFrame:
    """Fit the encoders, imputers and classifier, and return the feature importances.

    The fitted artifacts and their settings are saved as one version of ``scorer``. Fitting uses
    only the valid training applicants and their histories.
    """
    tables = lender_tables(spark, data_dir)
    tables["application_test"] = tables["application_train"].drop(LABEL_COL).limit(0)
    deferred_filters = _prefilter_histories(tables)

    with VersionStore(Location(spark, work_dir) / _SCORER).publish() as version:
        version.write_settings(asdict(training))
        matrix = _build_matrix(
            tables, ArtifactStore(version.data, learn_from=deferred_filters), training
        )
        model = fit_classifier(prepare_matrix(matrix), LABEL_COL, training.classifier)
        model.save(version.data / _MODEL)
    return local_frame(
        spark, model.split_counts().items(), "feature string, importance bigint"
    )


def apply_scorer(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Score the test applications with the saved ``scorer``, and export them to ``scores``.

    Nothing is fitted and no training data is read, so applications are scored independently.
    Categories unseen in training set no one-hot column and have no statistics.
    """
    work_folder = Location(spark, work_dir)
    scorer_folder = VersionStore(work_folder / _SCORER).current("scorer").data
    tables = lender_tables(spark, data_dir)
    tables["application_train"] = with_sql_columns(
        tables["application_test"].limit(0), {LABEL_COL: "int(NULL)"}
    )
    _prefilter_histories(tables)
    matrix = _build_matrix(tables, ArtifactStore(scorer_folder, frozen=True))
    scored = Classifier.load(scorer_folder / _MODEL).score(matrix)
    scores = materialise(scored.select(APPLICANT_ID, SCORE, *REPORTED_PREDICTORS))
    export_scores(scores, work_folder / "scores")
    return scores


def score_new_applications(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    training: Training = FULL_TRAINING
) -> DataFrame:
    """Run ``fit_scorer`` followed by ``apply_scorer``."""
    work_path = resolve_work_folder(spark, work_dir).path
    fit_scorer(spark, data_dir, work_path, training=training)
    return apply_scorer(spark, data_dir, work_path)


def _prefilter_histories(tables: Tables) -> dict[str, Lookup]:
    """Filter the history tables in place to valid applicants, where doing so saves work.

    Returns the filter keys for each table left unfiltered. Unrelated rows in those tables can
    affect the matrix only through category levels, since their aggregates have no join match.
    """
    deferred_filters = {}

    def filter_or_defer(table_name: str, keys: Lookup) -> None:
        if keys.is_small:
            tables[table_name] = matching(tables[table_name], keys)
        elif table_name in _EXPENSIVE_HISTORY_TABLES:
            tables[table_name] = materialise(matching(tables[table_name], keys))
        else:
            deferred_filters[table_name] = keys

    applicant_keys = Lookup.compute(
        get_valid_application_keys(tables).drop(SPLIT), [APPLICANT_ID]
    )
    map_concurrently(
        tables.spark,
        partial(filter_or_defer, keys=applicant_keys),
        _APPLICANT_HISTORY_TABLES,
    )
    filter_or_defer(
        "bureau_balance",
        Lookup.compute(tables["bureau"].select(CREDIT_ID), [CREDIT_ID]),
    )
    return deferred_filters


def _build_matrix(
    tables: Tables, parts: ArtifactStore, training: Training = FULL_TRAINING
) -> DataFrame:
    """Build and join the seven feature groups, using statistics that do not depend on the split."""
    config = replace(STANDARD_CONFIG, income_median_within=())
    groups = run_concurrently(
        tables.spark,
        lambda: build_applications(tables, config, training, parts),
        lambda: build_peer_ratios(tables, parts, within=()).drop(SPLIT),
        *(
            partial(summarise, tables, parts=parts)
            for summarise in HISTORY_SUMMARIES.values()
        ),
    )
    return left_join_all(groups, [APPLICANT_ID])
