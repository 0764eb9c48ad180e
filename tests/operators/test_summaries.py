from math import inf, nan, sqrt

import pytest

from riskloom.operators.summaries import (
    Measures,
    compute_category_shares,
    build_numeric_spec,
    summarise,
    summarise_with_shares,
    with_child_summary,
)
from tests.support.comparison import assert_rows
from tests.support.plans import get_physical_plan, shuffles

EXACT_STATISTICS = (
    "min",
    "max",
    "mean",
    "sum",
    "var",
    "std",
    "size",
    "count",
    "median",
    "nunique",
)


def test_exact_statistics_on_edge_case_groups(frame):
    groups = {
        "plain": [1, nan, 4, None],
        "single": [5],
        "nulls": [None, nan],
        "zeros": [0.0, -0.0],
        "infinite": [1, inf, 2],
        "both_signs": [inf, -inf],
        None: [7],
    }
    df = frame(
        [(k, v) for k, values in groups.items() for v in values], "k string, v double"
    )
    assert_rows(
        summarise(df.repartition(3), ["k"], Measures({"v": EXACT_STATISTICS})),
        [
            ("plain", 1, 4, 2.5, 5, 4.5, sqrt(4.5), 4, 2, 2.5, 2),
            ("single", 5, 5, 5, 5, None, None, 1, 1, 5, 1),
            ("nulls", None, None, None, 0, None, None, 2, 0, None, 0),
            ("zeros", 0, 0, 0, 0, 0, 0, 2, 2, 0, 1),
            ("infinite", 1, inf, inf, inf, None, None, 3, 3, 2, 3),
            ("both_signs", -inf, inf, None, None, None, None, 2, 2, None, 2),
        ],
    )


def test_sum_is_zero_for_all_null_segment_and_null_for_empty_segment(frame):
    df = frame(
        [(1, "a", None), (2, "b", 3.0), (2, None, 4.0)], "k int, s string, v double"
    )
    spec = {"v": ["sum", "count", "nunique", "median"]}
    summary = summarise(df, ["k"], Measures(spec, "a", "s = 'a'", count=True))
    assert summary.columns == [
        "k",
        "a_v_sum",
        "a_v_count",
        "a_v_nunique",
        "a_v_median",
        "a_count",
    ]
    assert_rows(summary, [(1, 0, 0, 0, None, 1), (2, None, None, None, None, None)])


def test_segments_share_one_shuffle_of_partial_aggregates(spark):
    df = spark.range(100).selectExpr("id % 7 AS k", "id % 3 AS s", "id AS v")
    segment_measures = [
        Measures({"v": ["sum", "var"]}, f"s{n}", f"s = {n}") for n in range(3)
    ]
    summary = summarise(df, ["k"], *segment_measures)
    assert shuffles(summary) == 1
    assert "partial_sum" in get_physical_plan(summary)


def test_integer_sums_do_not_overflow(frame):
    df = frame([(1, 2**62)] * 4, "k int, v bigint")
    assert_rows(summarise(df, ["k"], Measures({"v": ["sum"]})), [(1, 2.0**64)])


def test_two_level_aggregation_weights_parents_equally(frame):
    parent_df = frame([(1, 10), (2, 10), (3, 10)], "credit int, owner int")
    monthly_df = frame(
        [(1, 1), (2, 1), (2, 0), (2, 0), (2, 0), (9, 1)], "credit int, closed int"
    )
    credits_df = with_child_summary(
        parent_df, monthly_df, "credit", Measures({"closed": ["mean"]})
    )
    owners_df = summarise(
        credits_df, ["owner"], Measures({"closed_mean": ["mean"]}, count=True)
    )
    assert_rows(owners_df, [(10, 0.625, 3)])


def test_category_shares_include_missing_level(frame):
    df = frame(
        [(1, "a"), (1, "a"), (1, None), (1, "b"), (None, "c")], "k int, c string"
    )
    wide_df = summarise_with_shares(df, ["k"], Measures({}, "p"))
    assert wide_df.columns == [
        "k",
        "p_c_a_mean",
        "p_c_b_mean",
        "p_c_c_mean",
        "p_c_nan_mean",
    ]
    assert_rows(wide_df, [(1, 0.5, 0.25, 0, 0.25)])
    expected_long_rows = [(1, "c", "a", 0.5), (1, "c", "b", 0.25), (1, "c", None, 0.25)]
    assert_rows(compute_category_shares(df, "k", ["c"]), expected_long_rows)


def test_approximate_statistics_are_within_tolerance_and_exact_for_all_null_groups(
    spark,
):
    df = spark.range(90_000).selectExpr(
        "id % 3 AS k", "if(id % 3 = 0, NULL, id / 7) AS v"
    )
    summary = summarise(df, ["k"], Measures({"v": ["approx_nunique", "approx_median"]}))
    actual = {key: estimates for key, *estimates in summary.collect()}
    assert actual[0] == [0, None]
    assert actual[1] == [
        pytest.approx(30_000, rel=0.03),
        pytest.approx(45_000 / 7, rel=0.002),
    ]


def test_numeric_spec_covers_all_non_excluded_numeric_columns(frame):
    df = frame([], "k int, a int, t string, b double")
    assert build_numeric_spec(df, ["max"], exclude=["k"]) == {
        "a": ["max"],
        "b": ["max"],
    }


def test_rejects_unknown_statistics():
    with pytest.raises(ValueError, match="mode"):
        Measures({"v": ["mode"]})
