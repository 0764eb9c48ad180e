import random
from math import inf, nan

import pytest

from riskloom.operators import category_table, joins, ordering
from riskloom.operators.category_table import CategoryTable
from riskloom.operators.factorize import apply_codes, fit_codes
from riskloom.operators.group_encoding import (
    compute_peer_statistics,
    with_group_statistic,
    with_peer_ratios,
)
from riskloom.operators.target_encoding import (
    fit_out_of_fold_encoding,
    fit_target_encoding,
)
from tests.support.comparison import assert_rows
from tests.support.odd_tables import EDGE_CASE_STRINGS
from tests.support.plans import broadcasts, disable_partition_coalescing


@pytest.fixture(autouse=True, params=["inlined", "broadcast", "shuffled"])
def lookup_strategy(request, spark, monkeypatch):
    """Run every test with each lookup strategy, normally chosen by the fitted table's size."""
    if request.param != "inlined":
        monkeypatch.setattr(category_table, "MAX_INLINED_ROWS", 0)
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 1)
        monkeypatch.setattr(ordering, "MAX_UNSLICED_BYTES", 0)
    with disable_partition_coalescing(spark), broadcasts(
        spark, allowed=request.param != "shuffled"
    ):
        yield


def test_codes_follow_order_column_regardless_of_row_order(frame):
    rng = random.Random(5)
    choices = [None, *EDGE_CASE_STRINGS, *map(str, range(60))]
    rows = [(row_id, rng.choice(choices), rng.choice("xy")) for row_id in range(300)]
    ordered_levels = [
        dict.fromkeys(row[n] for row in rows if row[n] is not None) for n in (1, 2)
    ]
    codes = [
        {value: code for code, value in enumerate(values)} for values in ordered_levels
    ]
    rng.shuffle(rows)
    schema = "id int, a string, b string"
    fitted_codes = fit_codes(frame(rows, schema), ["a", "b"], order="id")
    rows.append((999, "unseen", None))
    expected = [
        (row_id, codes[0].get(a, -1), codes[1].get(b, -1)) for row_id, a, b in rows
    ]
    assert_rows(apply_codes(frame(rows, schema), fitted_codes), expected)


def test_null_key_rows_are_kept_with_null_group_statistic(frame):
    df = frame(
        [(1, 1.0), (1, 4.0), (1, nan), (None, 5.0), (2, None)], "k int, v double"
    )
    encoded_df = with_group_statistic(df, ["k"], "v", "median", "m").drop("v")
    assert_rows(encoded_df, [(1, 2.5)] * 3 + [(None, None), (2, None)])


def test_peer_ratios_with_zero_and_infinite_means(frame):
    rows = [
        ("a", 10),
        ("a", 30),
        (None, 5),
        ("zero", 2),
        ("zero", -2),
        ("", inf),
        ("", 1),
    ]
    df = frame(rows, "c string, v double")
    means = CategoryTable.compute(compute_peer_statistics(df, ["c"], ["v"]), ["c"])
    ratios = [0.5, 1.5, None, inf, -inf, None, 0.0]
    assert_rows(
        with_peer_ratios(df, means), [(*row, ratio) for row, ratio in zip(rows, ratios)]
    )


def test_undefined_statistics_differ_from_unseen_categories(frame):
    train_df = frame([("a", 7.0), ("b", nan), (None, 1.0)], "c string, v double")
    encoding = fit_target_encoding(
        train_df, ["c"], {"v": ["mean", "std", "sum", "count"]}
    )
    test_df = frame([("a",), ("b",), ("z",), (None,)], "c string")
    expected = [
        ("a", 7, -999, 7, 1),
        ("b", -999, -999, 0, 0),
        ("z", None, None, None, None),
        (None, None, None, None, None),
    ]
    assert encoding.attach_to(test_df).columns == [
        "c",
        "c_v_mean",
        "c_v_std",
        "c_v_sum",
        "c_v_count",
    ]
    assert_rows(encoding.attach_to(test_df), expected)
    assert_rows(encoding.melted_for(test_df, []), [("c", *row) for row in expected])


def test_out_of_fold_encoding_uses_only_other_folds(frame):
    rows = [
        (1, "a", 10.0),
        (2, "a", 20.0),
        (2, "a", 40.0),
        (1, "alone", 1.0),
        (2, None, 1.0),
    ]
    schema = "fold int, c string, v double"
    spec = {"v": ["mean", "median", "count"]}
    encoding = fit_out_of_fold_encoding(
        frame(rows, schema), ["c"], spec, "fold", [0, 1, 2]
    )
    assert_rows(
        encoding.attach_to(frame([*rows, (0, "a", 1e9)], schema)).drop("v"),
        [
            (1, "a", 30, 30, 2),
            (2, "a", 10, 10, 1),
            (2, "a", 10, 10, 1),
            (1, "alone", None, None, None),
            (2, None, None, None, None),
            (0, "a", 70 / 3, 20, 3),
        ],
    )
