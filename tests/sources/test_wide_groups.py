"""Tests that wide feature groups use small aggregation buffers and JIT-compilable methods."""

from riskloom.operators.summaries import mean_measures, summarise_with_shares
from riskloom.sources.feature_store import FeatureGroup, FeatureStore
from tests.support.compilation import method_limit
from tests.support.plans import get_physical_plan


def test_group_is_built_with_codegen_method_limit(spark, folder):
    df = spark.range(0, 1, 1, 1).select("id", method_limit())
    store = FeatureStore(
        folder, {}, [FeatureGroup("limits", "id", lambda _: df)], buckets=2
    )
    assert store.matrix(["limits"]).collect() == [(0, 8_000)]


def test_category_shares_reuse_one_count_and_nullable_means_use_avg(frame):
    rows = [(1, "a", 1.0), (1, "a", None), (1, None, 4.0), (2, "b", None)]
    df = frame(rows, "id int, kind string, x double")
    summary_df = summarise_with_shares(df, ["id"], mean_measures(["x"]))
    plan = get_physical_plan(summary_df)
    assert (plan.count("partial_avg("), plan.count("partial_count(")) == (1, 1)
    assert sorted(summary_df.collect()) == [
        (1, 2.5, 2 / 3, 0, 1 / 3),
        (2, None, 0, 1, 0),
    ]
