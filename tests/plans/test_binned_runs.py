"""End-to-end job tests with binned training forced on and fallback to Spark ML GBTs disallowed."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from riskloom.models import training_table
from riskloom.models.settings import FULL_TRAINING, Training
from riskloom.plans.applications import features
from riskloom.plans.lender import (
    EXTERNAL_SCORES,
    get_valid_application_keys,
    lender_tables,
)
from riskloom.plans.modelling import deployment, studies

make_shallow = partial(replace, rounds=2, max_depth=2, min_leaf_rows=3)
SHALLOW_TRAINING = Training(
    make_shallow(FULL_TRAINING.classifier), make_shallow(FULL_TRAINING.imputer)
)


@pytest.fixture
def run(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(training_table, "_MIN_VALUES_TO_BIN", 0)
    for estimator in (GBTClassifier, GBTRegressor):
        monkeypatch.setattr(
            estimator, "_fit", lambda *_: pytest.fail("fitted row by row")
        )
    return lambda job, *args, **kwargs: job(
        spark, tiny_dir, *args, training=SHALLOW_TRAINING, **kwargs
    )


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return str(tmp_path_factory.mktemp("work"))


@pytest.fixture(scope="module")
def keys(spark, tiny_dir):
    return collect_sorted_keys(
        get_valid_application_keys(lender_tables(spark, tiny_dir))
    )


def collect_sorted_keys(df):
    return sorted(df.select("split", "sk_id_curr").collect())


def test_new_applications_are_scored_by_saved_binned_models(run, keys):
    scored = (
        run(deployment.score_new_applications)
        .where("score > 0 AND score < 1")
        .collect()
    )
    assert sorted(row.sk_id_curr for row in scored) == [
        key for split, key in keys if split == "test"
    ]


def test_every_application_has_non_null_external_scores(run, keys):
    assert (
        collect_sorted_keys(
            run(features.application_features).dropna(subset=EXTERNAL_SCORES)
        )
        == keys
    )


def test_reports_split_count_feature_importance_per_fold(run):
    report = run(studies.fold_feature_importance, folds=2).toPandas()
    per_fold = report.groupby("fold")[["importance", "in_top"]].sum()
    assert list(per_fold.in_top) == [40, 40] and per_fold.importance.between(2, 6).all()
