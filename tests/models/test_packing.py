"""Predictors become finite doubles in generated code."""

from math import inf, nan

from riskloom.models.training_table import FEATURES_COL, assemble_features
from tests.support.plans import get_physical_plan


def test_odd_values_are_packed_without_an_interpreted_lambda(frame):
    given = [None, nan, -inf, -1e308, -2.5, 0.0, 9e299, 1e308, inf]
    finite = [-1e305, -1e305, -1e300, -1e300, -2.5, 0.0, 9e299, 1e300, 1e300]
    rows = frame(
        [(n, x, n or None) for n, x in enumerate(given)], "id int, `{x}` double, n long"
    )
    packed = assemble_features(rows.repartition(1), ["{x}", "n"])
    assert "lambda" not in get_physical_plan(packed)
    expected = {n: [x, n or -1e305] for n, x in enumerate(finite)}
    assert {row.id: list(row[FEATURES_COL]) for row in packed.collect()} == expected
