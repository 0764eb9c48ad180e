from collections import Counter
from math import ceil, sqrt

import pytest

from riskloom.operators.splits import (
    exact_sample_sql,
    hash_fold_sql,
    hash_sample_sql,
    with_folds,
    with_holdout,
)
from tests.support.plans import shuffles


def counts(df, *columns):
    return {
        tuple(group): count for *group, count in df.groupBy(*columns).count().collect()
    }


@pytest.mark.parametrize("size", [0, 1, 3, 30, 70_001])
def test_split_sizes_are_exact(spark, size):
    df = spark.range(size)
    assert with_holdout(df, "id").where("role = 'holdout'").count() == ceil(size / 4)
    assert df.where(exact_sample_sql(df, "id", 0.1)).count() == size // 10
    assert counts(with_folds(df, "id", 5), "fold") == Counter(
        (n % 5 + 1,) for n in range(size)
    )


def test_sample_fraction_accepts_zero_and_one_but_rejects_above_one(spark):
    df = spark.range(50)
    assert [
        df.where(exact_sample_sql(df, "id", fraction)).count() for fraction in (0, 1)
    ] == [0, 50]
    with pytest.raises(ValueError, match="fraction"):
        exact_sample_sql(df, "id", 1.5)


def test_stratified_folds_are_balanced_per_stratum_and_overall(spark):
    label_expr = (
        "CASE WHEN id < 3 THEN 'rare' WHEN id < 110 THEN NULL ELSE 'common' END"
    )
    df = spark.range(1004).selectExpr("string(id) AS id", f"{label_expr} AS y")
    actual = counts(with_folds(df, "id", 5, stratify_by="y"), "y", "fold")
    per_stratum = [
        [actual.get((y, k), 0) for k in range(1, 6)] for y in ("rare", None, "common")
    ]
    for sizes in [*per_stratum, list(map(sum, zip(*per_stratum)))]:
        assert max(sizes) - min(sizes) <= 1


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(spark):
    def assign_folds(df, seed):
        return dict(with_folds(df, "id", 3, seed).collect())

    df = spark.range(500)
    assert (
        assign_folds(df, 1)
        == assign_folds(df.orderBy(-df.id).repartition(7), 1)
        != assign_folds(df, 2)
    )


def test_fold_assignment_does_not_shuffle(spark):
    assert shuffles(with_folds(spark.range(100), "id", 4)) == 0


def test_hash_splits_are_independent_of_each_other_and_of_id_order(spark):
    size = 40_000
    assignments_df = spark.range(size).selectExpr(
        f"{hash_sample_sql('id', 0.25, seed=0)} AS held_out",
        f"{hash_sample_sql('id', 0.1, seed=1)} AS sampled",
        f"{hash_fold_sql('id', 5)} AS fold",
        f"id < {size // 2} AS low",
    )
    group_counts = counts(assignments_df, *assignments_df.columns)
    assert len(group_counts) == 2 * 2 * 5 * 2
    for (held_out, sampled, _, _), count in group_counts.items():
        probability = (0.25 if held_out else 0.75) * (0.1 if sampled else 0.9) / 5 / 2
        assert abs(count - size * probability) < 4 * sqrt(size * probability)
