import re

import pytest

from riskloom.operators import one_hot
from riskloom.operators.alignment import align_columns, encode_and_align
from riskloom.operators.one_hot import Vocabulary, fit_vocabulary
from tests.support.comparison import assert_rows
from tests.support.odd_tables import EDGE_CASE_STRINGS


def test_encodes_unseen_values_as_zeros_and_null_as_missing_level(frame):
    vocabulary = fit_vocabulary(frame([("b",), ("a",), ("b",)], "c string"))
    assert [(level.name, level.row_count) for level in vocabulary.levels] == [
        ("c_a", 1),
        ("c_b", 2),
        ("c_nan", 0),
    ]
    encoded_df = vocabulary.encode(
        frame([(1, "a"), (2, "z"), (3, None)], "id int, c string")
    )
    assert_rows(encoded_df, [(1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 0, 1)])


def test_edge_case_values_get_unique_valid_column_names(frame):
    unicode_values = ["\u00e9", "e\u0301", "\U0001f600", "\uff5e"]
    values = [
        *EDGE_CASE_STRINGS,
        *unicode_values,
        "A_b",
        "a_b",
        "a_b_2",
        "x " * 150,
        "x " * 151,
    ]
    df = frame([(value, 0) for value in [*values, None]], "c string, c_int int")
    vocabulary = fit_vocabulary(df)
    assert [level.category for level in vocabulary.levels] == [*sorted(values), None]
    assert all(re.fullmatch(r"[0-9A-Za-z_]{1,113}", name) for name in vocabulary.names)
    assert (
        len({name.lower() for name in [*vocabulary.names, "c_int"]}) == len(values) + 2
    )

    for row in vocabulary.encode(df, keep_sources=True).collect():
        assert [level.category for level in vocabulary.levels if row[level.name]] == [
            row.c
        ]


def test_name_to_category_mapping_is_stable_when_counts_or_levels_change(frame):
    def fit_mapping(*values):
        levels = fit_vocabulary(frame(zip(values), "c string")).levels
        return {level.name: level.category for level in levels}

    mapping = fit_mapping("a b", "a b", "a.b", "ON", "On", "On", "nan")
    assert mapping == fit_mapping("a b", "a.b", "a.b", "ON", "ON", "On", "nan")
    assert mapping["c_nan"] is None and fit_mapping("a.b").items() < mapping.items()
    colliding_values = [name.removeprefix("c_") for name in mapping]
    assert set(fit_mapping(*colliding_values)) & set(mapping) <= set(fit_mapping("nan"))


def test_vocabulary_round_trips_through_save_and_load(frame, folder):
    vocabulary = fit_vocabulary(frame(zip(EDGE_CASE_STRINGS), "c string"))
    vocabulary.save(folder)
    assert Vocabulary.load(folder) == vocabulary


def test_long_valid_name_is_not_truncated(frame):
    value = "x" * 300
    assert fit_vocabulary(frame([(value,)], "c string")).names[0] == f"c_{value}"


def test_prefix_and_missing_level_are_optional(frame):
    df = frame([("a", 1), (None, 2)], "c string, n int")
    vocabulary = fit_vocabulary(
        df, ["c", "n"], missing_level=False, prefixes={"c": "p"}
    )
    assert vocabulary.names == ["p_a", "n_1", "n_2"]
    assert_rows(vocabulary.encode(df), [(1, 1, 0), (0, 0, 1)])


def test_exceeding_max_levels_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(one_hot, "MAX_LEVELS", 10)
    with pytest.raises(ValueError, match="more than 10 levels"):
        fit_vocabulary(spark.range(11).selectExpr("string(id) AS c"))


def test_alignment_keeps_only_shared_columns_and_label(frame):
    train_df = frame([], "a int, y int, b int, c int")
    test_df = frame([], "d int, b int, a int")
    aligned = align_columns(train_df, test_df, label="y")
    assert [df.columns for df in aligned] == [["a", "y", "b"], ["a", "b"]]


def test_separately_encoded_tables_are_aligned_by_value_not_by_name(frame):
    train_df = frame([(1, 0, "a b"), (2, 1, "a-b")], "id int, y int, c string")
    test_df = frame([(3, "a-b"), (4, "a.b")], "id int, c string")
    aligned = encode_and_align(train_df, test_df, label="y")
    assert_rows(aligned.train, [(1, 0, 0, 0), (2, 1, 1, 0)])
    assert_rows(aligned.test, [(3, 1, 0), (4, 0, 0)])
    category_report = aligned.report.where("kind = 'value'").select("category", "kept")
    assert_rows(category_report, [("a b", False), ("a-b", True), ("a.b", False)])
