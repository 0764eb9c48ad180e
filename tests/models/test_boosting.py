from dataclasses import replace

import pytest
from pyspark.sql.functions import udf

from riskloom.models.boosting import Classifier, fit_classifier
from riskloom.models.calibration import Calibration
from riskloom.models.training_table import TrainingTable
from riskloom.runtime.scratch import materialise, scratch_scope
from tests.support.comparison import pairwise_auc


@pytest.fixture(scope="module")
def model(table, boosting):
    return fit_classifier(table, "y", boosting)


def scores(model, df):
    return dict(model.score(df).select("id", "score").collect())


def test_learns_from_missing_and_infinite_values(model, examples):
    scored = model.score(examples).select("y", "score").collect()
    assert len(scored) == 600 and all(0 < score < 1 for _, score in scored)
    assert (
        pairwise_auc(scored)
        > pairwise_auc(examples.select("y", "signal").collect()) + 0.03
    )
    assert model.score(examples).columns == [*examples.columns, "score"]


def test_single_tree_mean_score_matches_base_rate(table, examples, boosting):
    imbalance_filter = "y = 0 OR id % 4 = 0"
    model = fit_classifier(
        table.where(imbalance_filter), "y", replace(boosting, rounds=1)
    )
    scored = (
        model.score(examples.where(imbalance_filter)).select("y", "score").toPandas()
    )
    assert scored.score.mean() == pytest.approx(scored.y.mean(), abs=0.01)


def test_calibrated_scores_match_observed_rates_and_preserve_ranking(model, examples):
    scored = model.score(examples).select("y", "score").toPandas()
    tertile_means = scored.groupby(scored.score.rank(method="first") // 201).mean()
    assert list(tertile_means.score) == pytest.approx(list(tertile_means.y), abs=0.04)
    uncalibrated = (
        replace(model, calibration=Calibration()).score(examples).select("y", "score")
    )
    assert pairwise_auc(uncalibrated.collect()) == pairwise_auc(
        scored.itertuples(False)
    )


def test_calibration_never_inverts_ranking_and_handles_single_class(model, table):
    flipped_table = replace(table, rows=table.rows.withColumn("y", 1 - table.rows.y))
    miscalibrated = model.calibrated_on(flipped_table, "y")
    scores_by_model = (
        m.score_packed(table.rows)["y", "score"].collect()
        for m in (model, miscalibrated)
    )
    assert len(set(map(pairwise_auc, scores_by_model))) == 1
    single_class_scores = model.calibrated_on(table.where("y = 0"), "y").score_packed(
        table.rows
    )
    assert 0 < single_class_scores.groupBy().max("score").first()[0] < 0.01


def test_calibration_reads_each_row_once(spark, model, table):
    reads = spark.sparkContext.accumulator(0)

    def count_read(label):
        reads.add(1)
        return label

    instrumented = replace(
        table, rows=table.rows.withColumn("y", udf(count_read, "int")("y"))
    )
    assert model.calibrated_on(instrumented, "y").calibration == model.calibration
    assert reads.value == table.stored_rows


def test_splits_respect_min_split_gain(model, table, boosting):
    min_gain = 1.5 * model.smallest_gain()
    pruned = fit_classifier(table, "y", replace(boosting, min_split_gain=min_gain))
    assert pruned.smallest_gain() >= min_gain
    single_leaf = fit_classifier(
        table, "y", replace(boosting, rounds=1, min_split_gain=9.0)
    )
    assert single_leaf.smallest_gain() is None


def test_split_counts_raises_on_unknown_debug_string_format(model, monkeypatch):
    monkeypatch.setattr(type(model.trees), "toDebugString", "reworded")
    with pytest.raises(RuntimeError, match="unknown way"):
        model.split_counts()


def test_importances_count_every_split_and_include_unused_features(model):
    splits = model.split_counts()
    assert splits["constant"] == model.gains()["constant"] == 0
    assert sum(splits.values()) == (model.trees.totalNumNodes - model.rounds) // 2
    assert sum(model.gains().values()) == pytest.approx(1)


def test_truncated_model_scores_match_after_save_and_load(model, examples, folder):
    with pytest.raises(FileNotFoundError):
        Classifier.load(folder)
    truncated = model.first_rounds(3)
    truncated.save(folder)
    reloaded = Classifier.load(folder)
    reordered = examples.select(*reversed(examples.columns))
    assert reloaded.rounds == 3
    assert (
        scores(reloaded, reordered)
        == scores(truncated, examples)
        != scores(model, examples)
    )


def test_model_is_independent_of_row_order_and_partitioning(model, examples, boosting):
    shuffled = examples.orderBy("signal").repartition(5)
    table = TrainingTable.prepare(shuffled, "id", model.predictors, ["y"])
    refitted = fit_classifier(table, "y", boosting)
    assert scores(refitted, examples) == pytest.approx(scores(model, examples))


def test_training_rows_are_checkpointed_and_survive_source_cleanup(examples, boosting):
    with scratch_scope():
        table = TrainingTable.prepare(materialise(examples), "id", ["signal"], ["y"])
    assert b"ReliableCheckpointRDD" in table.rows.rdd.toDebugString()
    assert (
        fit_classifier(table, "y", replace(boosting, rounds=1)).split_counts()["signal"]
        > 0
    )


def test_scoring_error_lists_missing_predictors(model, examples):
    with pytest.raises(ValueError, match="lacks the predictors gappy"):
        model.score(examples.drop("gappy"))
