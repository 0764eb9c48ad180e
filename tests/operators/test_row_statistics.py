from math import inf, nan, sqrt

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.row_statistics import with_row_statistics
from tests.support.comparison import assert_rows

ALL_STATISTICS = {
    name: name for name in ("count", "sum", "mean", "std", "kurtosis", "product")
}


def compute_row_statistics(frame, rows, kind="double", shift=0.0):
    columns = [f"c{index}" for index in range(len(rows[0]))]
    df = frame(rows, ", ".join(f"{name} {kind}" for name in columns))
    return with_row_statistics(df, columns, ALL_STATISTICS, shift).select(
        *ALL_STATISTICS
    )


def test_handles_missing_constant_and_infinite_values(frame):
    rows = [
        (1, None, 3, nan),
        (None,) * 4,
        (5, None, None, None),
        (0.1,) * 4,
        (inf, -inf, 1, 2),
    ]
    assert_rows(
        compute_row_statistics(frame, rows),
        [
            (2, 4.0, 2.0, sqrt(2), None, None),
            (0, 0.0, None, None, None, None),
            (1, 5.0, 5.0, None, None, None),
            (4, 0.4, 0.1, 0.0, 0.0, 0.0001),
            (4, None, None, None, None, -inf),
        ],
    )


def test_one_flag_among_twenty_has_kurtosis_twenty(frame):
    result = compute_row_statistics(frame, [(1,) + (0,) * 19], kind="int", shift=1)
    assert dict(result.dtypes)["sum"] == "bigint"
    assert_rows(result, [(20, 1, 0.05, sqrt(0.05), 20.0, 2.0)])


def test_moments_match_pandas_with_large_offset(frame):
    rng = np.random.default_rng(1)
    input_pdf = pd.DataFrame(1e7 + rng.normal(size=(40, 7))).mask(
        rng.random((40, 7)) < 0.3
    )
    actual = compute_row_statistics(frame, input_pdf.to_numpy().tolist()).toPandas()
    np.testing.assert_allclose(actual["std"], input_pdf.std(axis=1), atol=1e-6)
    np.testing.assert_allclose(
        actual["kurtosis"], input_pdf.kurtosis(axis=1), atol=1e-5
    )


def test_empty_column_list_behaves_like_all_null_row(frame):
    result = with_row_statistics(frame([(1,)], "id int"), [], ALL_STATISTICS)
    assert_rows(result, [(1, 0, 0, None, None, None, None)])


def test_rejects_unknown_statistics(frame):
    with pytest.raises(ValueError, match="mode"):
        with_row_statistics(frame([], "a int"), ["a"], {"x": "mode"})
