from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions import scalar
from riskloom.functions.sql import literal, to_aliased_columns, quote
from tests.support.odd_tables import EDGE_CASE_STRINGS
from tests.support.plans import configured


@pytest.fixture(scope="module")
def evaluate(frame):
    def evaluate_sql(sql, rows, schema="a double"):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [row[0] for row in frame(rows, schema).selectExpr(sql).collect()]

    return evaluate_sql


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_returns_signed_infinity_on_division_by_zero(spark, evaluate, ansi):
    rows = [
        (1, 4),
        (1, 0),
        (-1, 0),
        (1, -0.0),
        (0, 0),
        (None, 2),
        (2, None),
        (nan, 1),
        (inf, inf),
    ]
    with configured(spark, "spark.sql.ansi.enabled", ansi):
        actual = evaluate(scalar.ratio("a", "b"), rows, "a double, b double")
    assert actual == [0.25, inf, -inf, inf, None, None, None, None, None]


def test_ratio_can_return_null_on_division_by_zero(evaluate):
    sql = scalar.ratio("a", "b", on_zero="null")
    assert evaluate(sql, [(1, 0), (3, 2)], "a int, b int") == [None, 1.5]
    with pytest.raises(ValueError, match="on_zero"):
        scalar.ratio("a", "b", on_zero="zero")


def test_positive_part_treats_missing_as_zero(evaluate):
    assert evaluate(scalar.positive_part("a"), [3, -2, None, nan, inf]) == [
        3,
        0,
        0,
        0,
        inf,
    ]


def test_difference_avoids_overflow_and_nan(evaluate):
    sql = scalar.difference("a", "b")
    assert evaluate(sql, [(2**31 - 1, -1)], "a int, b int") == [2**31]
    assert evaluate(sql, [(inf, inf), (None, 1)], "a double, b double") == [None, None]


def test_sentinel_and_non_finite_values_become_null(evaluate):
    assert evaluate(scalar.sentinel_to_null("a", 9), [9, 8, None], "a int") == [
        None,
        8,
        None,
    ]
    assert evaluate(scalar.finite("a"), [1, inf, -inf, nan]) == [1, None, None, None]


def test_indicator_matches_exactly_and_is_never_null(evaluate):
    rows = ["Active", "active", "Active ", None]
    assert evaluate(scalar.indicator("a", "Active"), rows, "a string") == [1, 0, 0, 0]
    assert evaluate(scalar.indicator("a", None), rows, "a string") == [0, 0, 0, 1]


def test_literals_round_trip_through_sql_parser(spark):
    values = [*EDGE_CASE_STRINGS, "運送業", 0.1, -inf, 5e-324, -3, 2**40, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_aliasing_and_quoting_handle_special_characters(spark):
    name = "a.b `c`"
    assert (
        spark.range(1)
        .select(*to_aliased_columns({name: "7"}))
        .selectExpr(quote(name))
        .first()[name]
        == 7
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.floats(allow_nan=False), min_size=2), power=st.integers(1, 43)
)
def test_log_bucket_is_non_decreasing(evaluate, values, power):
    buckets = evaluate(scalar.log_bucket("a", 2**power), sorted(values))
    assert buckets == sorted(buckets)
