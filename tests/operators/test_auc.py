import random
from math import inf, nan

import pytest

from riskloom.operators.auc import estimate_roc_auc, roc_auc, with_pooled_fold
from tests.support.comparison import assert_rows, pairwise_auc
from tests.support.plans import disable_partition_coalescing

SCHEMA = "g string, y int, s double"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(11)
    labels = [int(rng.random() < 0.3) for _ in range(600)]
    scorers = {
        "smooth": lambda y: rng.gauss(y, 1),
        "tied": lambda y: float(round(rng.gauss(y, 1))),
        "packed": lambda y: 0.5 + rng.gauss(y, 1) * 1e-9,
        "extreme": lambda y: rng.choice([inf, -inf, 0.0, -0.0, float(y)]),
        "constant": lambda y: 3.0,
    }
    return {name: [(y, scorer(y)) for y in labels] for name, scorer in scorers.items()}


@pytest.fixture(scope="module")
def scored(frame, groups):
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    return frame([*rows, ("smooth", 1, None), ("smooth", 0, nan)], SCHEMA)


def test_tied_scores_get_half_credit(frame):
    df = frame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert_rows(roc_auc(df, "y", "s"), [(2, 2, 0.875)])


def test_omits_group_with_only_null_scores(frame):
    assert roc_auc(frame([("a", 1, None)], SCHEMA), "y", "s", ["g"]).count() == 0


@pytest.mark.parametrize("group_rows", [None, 602], ids=["sliced", "whole"])
def test_exact_auc_matches_pairwise_auc(spark, scored, groups, group_rows):
    with disable_partition_coalescing(spark):
        actual = {
            row.g: row.auc
            for row in roc_auc(scored, "y", "s", ["g"], group_rows).collect()
        }
    assert actual == pytest.approx(
        {g: pairwise_auc(rows) for g, rows in groups.items()}, abs=1e-12
    )


def test_estimated_auc_is_within_tolerance_even_for_clustered_scores(scored, groups):
    actual = {
        row.g: row.auc for row in estimate_roc_auc(scored, "y", "s", by=["g"]).collect()
    }
    assert actual == pytest.approx(
        {g: pairwise_auc(rows) for g, rows in groups.items()}, abs=0.002
    )


def test_pooled_auc_differs_from_mean_fold_auc(frame):
    rows = [(1, 0, 1), (1, 1, 2), (2, 0, 3), (2, 1, 4), (3, 1, 9)]
    pooled_df = with_pooled_fold(frame(rows, "fold int, y int, s int"), "fold")
    auc_df = roc_auc(pooled_df, "y", "s", by=["fold"])
    assert_rows(
        auc_df, [(1, 1, 1, 1.0), (2, 1, 1, 1.0), (3, 1, 0, None), (0, 3, 2, 5 / 6)]
    )
