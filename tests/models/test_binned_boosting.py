"""Training on binned blocks, used for large tables, produces the same trees as Spark ML."""

import random
from dataclasses import replace

import pytest

from riskloom.models import bins, residuals, training_table
from riskloom.models.boosting import (
    Classifier,
    fit_classifier,
    fit_regressor,
    fit_uncalibrated_classifier,
)
from riskloom.models.training_table import TrainingTable

PREDICTORS = ["a", "b", "mostly_zero", "level", "flag", "constant"]


@pytest.fixture(scope="module")
def mixed(frame):
    rng, rows = random.Random(1), []
    for row_id in range(900):
        a = rng.gauss(0, 1)
        b = rng.random()
        level = row_id % 5
        flag = rng.randrange(2)
        sparse_value = rng.random() if row_id % 3 == 0 else 0.0
        amount = a * b + 2 * sparse_value + level % 2 - flag + rng.gauss(0, 0.5)
        nullable_b = b if row_id % 7 else None
        rows.append(
            (
                row_id,
                int(amount > 0.5),
                amount,
                a,
                nullable_b,
                sparse_value,
                level,
                flag,
                1,
            )
        )
    columns = ", ".join(f"{name} double" for name in ["amount", *PREDICTORS])
    examples = frame(rows, f"id int, y int, {columns}")
    return TrainingTable.prepare(
        examples, "id", PREDICTORS, ["y", "amount"], partitions=3
    )


def treat_as_large(monkeypatch):
    monkeypatch.setattr(training_table, "_MIN_VALUES_TO_BIN", 0)
    monkeypatch.setattr(training_table, "_MIN_VALUES_PER_TASK", 1)
    monkeypatch.setattr(bins, "_MIN_TASK_BYTES", 6_000)


def collect_predictions(table, boosting):
    model = fit_regressor(table, "amount", boosting)
    return dict(
        model.predict_packed(table.rows, "guess").select("id", "guess").collect()
    )


def scores(model, table):
    return dict(model.score_packed(table.rows).select("id", "score").collect())


def test_binned_models_match_spark_ml_without_subsampling(
    mixed, boosting, folder, monkeypatch
):
    params = replace(
        boosting, row_fraction=1, feature_fraction=1, max_depth=4, rounds=3
    )
    expected = collect_predictions(mixed, params)
    reference = fit_classifier(mixed, "y", params)
    treat_as_large(monkeypatch)
    assert collect_predictions(mixed, params) == pytest.approx(expected, abs=1e-9)
    monkeypatch.setattr(residuals, "_MAX_HISTOGRAMS_TO_COLLECT", 1)
    fit_classifier(mixed, "y", params).save(folder)
    binned = Classifier.load(folder)
    assert scores(binned, mixed) == pytest.approx(scores(reference, mixed), abs=1e-9)
    assert binned.split_counts() == reference.split_counts()
    assert binned.gains() == pytest.approx(reference.gains())
    assert binned.leaf_margins() == [
        pytest.approx(tree) for tree in reference.leaf_margins()
    ]


def test_cache_loss_during_fit_does_not_change_model(
    spark, mixed, boosting, monkeypatch
):
    treat_as_large(monkeypatch)
    monkeypatch.setattr(residuals, "_ROUNDS_PER_CHECKPOINT", 2)
    params = replace(boosting, row_fraction=0.5, feature_fraction=0.5, rounds=4)
    expected = collect_predictions(mixed, params)
    add_tree = residuals.ScoredBlocks.add_tree

    def unpersist_and_add_tree(scored_blocks, *tree):
        scored_blocks.close()
        add_tree(scored_blocks, *tree)

    monkeypatch.setattr(residuals.ScoredBlocks, "add_tree", unpersist_and_add_tree)
    assert collect_predictions(mixed, params) == expected


def test_single_class_or_constant_predictors_produce_no_splits(
    mixed, boosting, monkeypatch
):
    treat_as_large(monkeypatch)
    for table in (mixed.where("y = 0"), mixed.narrowed_to(["constant"])):
        model = fit_uncalibrated_classifier(table, "y", replace(boosting, rounds=2))
        assert model.rounds == 2 and not any(model.split_counts().values())
    with pytest.raises(ValueError, match="at least one row"):
        fit_uncalibrated_classifier(mixed.where("y = 2"), "y", boosting)
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        fit_uncalibrated_classifier(mixed, "amount", boosting)
