"""Tests for model jobs, covering held-out accuracy and the consistency of reported results."""

from math import ceil
from pathlib import Path

import pandas as pd
import pytest

from riskloom.models.boosting import Classifier
from riskloom.plans.modelling import studies
from tests.support.comparison import pairwise_auc
from tests.support.exports import read_export
from tests.support.training import FAST_TRAINING_CONFIG

MIN_EXPECTED_AUC = 0.75


@pytest.fixture(scope="module")
def applications(small_dir):
    paths = {
        split: Path(small_dir) / f"application_{split}.parquet"
        for split in ("train", "test")
    }
    return {split: pd.read_parquet(path) for split, path in paths.items()}


@pytest.fixture(scope="module")
def kept(applications):
    return {
        split: pdf.query("code_gender != 'XNA'") for split, pdf in applications.items()
    }


@pytest.fixture(scope="module")
def shared_work(tmp_path_factory):
    """Return a shared working directory so the feature store is built only once across runs."""
    return tmp_path_factory.mktemp("work")


@pytest.fixture(scope="module")
def run(spark, small_dir):
    """Return a job runner that uses the small dataset and fast config, with classifier overrides."""
    return lambda job, *dirs, **overrides: job(
        spark,
        small_dir,
        *dirs,
        training=FAST_TRAINING_CONFIG.with_classifier(**overrides),
    )


def expected_auc(scores):
    return pytest.approx(pairwise_auc(zip(scores.target, scores.score)), abs=1e-12)


def assert_exported(export_path, scores):
    exported = read_export(export_path)
    assert list(exported.columns) == ["sk_id_curr", "target"]
    assert sorted(exported.itertuples(False)) == sorted(
        zip(scores.sk_id_curr, scores.score)
    )


def assert_cross_validated(train, num_folds):
    assert train.score.between(0, 1).all()
    assert (
        list(train.auc.unique()) == [expected_auc(train)]
        and train.auc.iloc[0] > MIN_EXPECTED_AUC
    )
    fold_sizes = train.fold.value_counts()
    assert (
        sorted(fold_sizes.index) == list(range(1, num_folds + 1))
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    if "fold_auc" in train:
        for _, fold_pdf in train.groupby("fold"):
            assert list(fold_pdf.fold_auc.unique()) == [expected_auc(fold_pdf)]


def assert_run(result_df, valid_applications, num_folds, work_dir):
    splits = dict(iter(result_df.toPandas().groupby("split")))
    for split, split_pdf in splits.items():
        assert sorted(split_pdf.sk_id_curr) == sorted(
            valid_applications[split].sk_id_curr
        )
    assert_cross_validated(splits["train"], num_folds)
    assert splits["test"].filter(["target", "fold", "fold_auc"]).isna().all(axis=None)
    assert_exported(work_dir / "scores", splits["test"])


def assert_safer_applicants_score_lower(scores, test):
    joined = scores.merge(test, on="sk_id_curr")
    assert len(joined) == len(test) and joined.score.corr(joined.ext_source_2) < -0.2


def test_fit_and_score(run, applications):
    splits = dict(iter(run(studies.fit_and_score).toPandas().groupby("split")))
    assert (
        pairwise_auc(zip(splits["train"].target, splits["train"].score))
        > MIN_EXPECTED_AUC
    )
    assert_safer_applicants_score_lower(splits["test"], applications["test"])


def test_scores_are_calibrated_per_decile(spark, medium_dir):
    scored_df = studies.fit_and_score(
        spark, medium_dir, training=FAST_TRAINING_CONFIG
    ).where("split = 'train'")
    scores = scored_df.toPandas().sort_values(
        ["score", "sk_id_curr"], ignore_index=True
    )
    deciles = scores.groupby(10 * scores.index // len(scores))[
        ["score", "target"]
    ].mean()
    assert list(deciles.score) == pytest.approx(list(deciles.target), abs=0.03)


def test_early_stopping_curve(run, folder):
    curve = run(
        studies.early_stopping_curve, folder.path, rounds=20, patience=3
    ).toPandas()
    (best_round,) = curve.round_no[curve.is_best]
    assert list(curve.round_no) == list(range(1, min(best_round + 3, 20) + 1))
    assert curve.round_no[curve.valid_auc.idxmax()] == best_round
    assert Classifier.load(folder / "best_round_model").rounds == best_round
    assert MIN_EXPECTED_AUC < curve.valid_auc.max() < curve.train_auc.max()


def test_stratified_cross_validate(run):
    scores = run(studies.stratified_cross_validate).toPandas()
    assert_cross_validated(scores, 5)
    defaults_per_fold = scores.groupby("fold").target.sum()
    assert defaults_per_fold.max() - defaults_per_fold.min() <= 1


def test_fold_ensemble(run, applications, tmp_path):
    scores = run(studies.fold_ensemble, str(tmp_path)).toPandas()
    model_scores = scores.filter(like="score_")
    assert model_scores.T.drop_duplicates().shape[0] == 3
    assert list(scores.score) == pytest.approx(list(model_scores.mean(axis=1)))
    assert_exported(tmp_path / "scores", scores)
    assert_safer_applicants_score_lower(scores, applications["test"])


def test_fold_feature_importance(run):
    importances = run(studies.fold_feature_importance).toPandas()
    by_feature = importances.groupby("feature")
    assert set(by_feature.size()) == {5} and importances.in_top.sum() == 40 * 5
    assert (
        by_feature.in_top.all()["ext_source_2"]
        and by_feature.importance.sum()["flag_mobile"] == 0
    )
    assert "name_family_status_Single / other" in by_feature.groups


def test_prune_unused_features(run):
    pruned = run(studies.prune_unused_features).toPandas().set_index("feature")
    assert pruned.dropped.equals(pruned.importance == 0)
    assert pruned.dropped["flag_document_12"] and not pruned.dropped["ext_source_2"]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (studies.fit_and_score, 280),
        (studies.stratified_cross_validate, 240),
        (studies.fold_ensemble, 40),
    ],
)
def test_every_edge_case_application_gets_valid_probability(spark, odd_dir, job, rows):
    scores = (
        job(spark, odd_dir, training=FAST_TRAINING_CONFIG.with_classifier(rounds=2))
        .toPandas()
        .score
    )
    assert len(scores) == rows and scores.between(0, 1).all()
