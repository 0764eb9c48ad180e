from math import nan

import pytest

from riskloom.operators import columns, rows
from riskloom.operators.coverage import compute_join_coverage
from riskloom.operators.fill import compute_column_means, fill_missing_numeric
from tests.support.comparison import assert_rows


def test_selects_columns_by_type_and_pattern(frame):
    df = frame(
        [], "id bigint, flag_doc_2 int, flag_a int, x_flag_b double, flag_car string"
    )
    numeric_cols = columns.numeric_columns(df, exclude=["id", "absent"])
    assert numeric_cols == ["flag_doc_2", "flag_a", "x_flag_b"]
    assert columns.string_columns(df) == ["flag_car"]
    assert columns.filter_names(
        numeric_cols, "flag_", lacks=["flag_doc", "_flag_"]
    ) == ["flag_a"]


@pytest.mark.parametrize(
    ("prefix", "suffix", "name"),
    [("p", "s", "p_x_s"), ("p", "", "p_x"), ("", "s", "x_s")],
)
def test_affix_columns_skips_key_column(frame, prefix, suffix, name):
    df = frame([], "id int, x int")
    assert columns.affix_columns(df, prefix, suffix, spare=["id"]).columns == [
        "id",
        name,
    ]


def test_exclude_value_keeps_nulls_and_is_case_sensitive(frame):
    df = frame([("F",), ("XNA",), ("xna",), (None,)], "g string")
    assert_rows(rows.exclude_value(df, "g", "XNA"), [("F",), ("xna",), (None,)])
    assert_rows(rows.keep_value(df, "g", "XNA"), [("XNA",)])


def test_split_by_missing_treats_nan_as_missing(frame):
    present_df, missing_df = rows.split_by_missing(
        frame([(1.0,), (nan,), (None,)], "x double"), "x"
    )
    assert_rows(present_df, [(1.0,)])
    assert_rows(missing_df, [(nan,), (None,)])


def test_union_tags_rows_and_fills_missing_columns_with_null(frame):
    splits = {
        "train": frame([(1, 0)], "id int, y int"),
        "test": frame([(2,)], "id int"),
    }
    assert_rows(
        rows.union_with_tag(splits, "split"), [("train", 1, 0), ("test", 2, None)]
    )


def test_top_keys_filter_breaks_ties_by_key_and_keeps_all_matching_rows(frame):
    data = [
        (3, 5.0),
        (2, 5.0),
        (2, None),
        (2, nan),
        (1, 1.0),
        (None, 99.0),
        (4, None),
        (5, 9.0),
    ]
    top_df = rows.filter_to_top_keys(
        frame(data, "k int, v double"), "k", "v", 2, mean="m"
    )
    assert_rows(
        top_df,
        [(5, 9.0, 1, 9.0), (2, 5.0, 2, 5.0), (2, None, 2, 5.0), (2, nan, 2, 5.0)],
    )


def test_rejects_top_k_above_limit(frame):
    with pytest.raises(ValueError, match="k must be"):
        rows.top_keys_by_mean(
            frame([], "k int, v int"), "k", "v", rows.MAX_TOP_K + 1, "m"
        )


def test_fills_missing_values_with_mean_when_defined(frame):
    df = frame([(1, None), (None, nan), (4, None)], "a int, b double")
    means = compute_column_means(df, ["a", "b"])
    assert means == {"a": 2.5, "b": None}
    assert_rows(
        fill_missing_numeric(df, means), [(1.0, None), (2.5, None), (4.0, None)]
    )


def test_join_coverage_counts_null_keys_orphans_and_unmatched_parents(frame):
    parent_df = frame([(1,), (1,), (2,), (3,)], "k int")
    child_dfs = {
        "busy": frame([(1,), (1,), (9,), (None,), (None,), (None,)], "k int"),
        "empty": frame([], "k int"),
    }
    report = compute_join_coverage(parent_df, child_dfs, "k")
    assert_rows(report, [("busy", 6, 3, 1, 2, 2, 2), ("empty", 0, 0, 0, 0, 3, 0)])
