from dataclasses import replace
from math import inf, isfinite, nan

import pytest

from riskloom.models.imputation import impute
from riskloom.models.settings import FULL_TRAINING


def test_imputes_only_missing_values_and_beats_mean_imputation(frame):
    missing_values = {0: None, 1: nan}
    rows = [
        (n, n % 100, missing_values.get(n % 7, n % 100), None, 1.0) for n in range(700)
    ]
    rows += [
        (700, None, None, None, 1.0),
        (701, 5, inf, None, 1.0),
        (702, 6, -1e308, None, 1.0),
    ]
    df = frame(
        rows, "id int, age int, follows_age double, unknown double, complete double"
    )
    columns = ["follows_age", "unknown", "complete"]
    result = impute(
        df, "id", columns, ["age"], replace(FULL_TRAINING.imputer, rounds=8)
    )
    imputed = {row.id: row for row in result.collect()}

    assert result.columns == df.columns and len(imputed) == len(rows)
    assert all(row.unknown is None and row.complete == 1 for row in imputed.values())
    assert all(imputed[n].follows_age == n % 100 for n in range(700) if n % 7 > 1)
    assert isfinite(imputed[700].follows_age) and imputed[701].follows_age == inf
    assert max(abs(imputed[n].follows_age - n % 100) for n in range(700)) < 15


def test_rejects_imputed_column_as_predictor(frame):
    with pytest.raises(ValueError, match="cannot be predictors: a"):
        impute(frame([], "id int, a double"), "id", ["a"], ["a"], FULL_TRAINING.imputer)
