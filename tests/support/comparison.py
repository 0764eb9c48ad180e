"""Compare Spark results with expected rows or with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-6


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of ``sql``."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows. Null, NaN, inf and -inf are distinct."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    columns = df.columns
    for row, expected_row in zip(actual_rows, expected_rows):
        for column, value, expected_value in zip(
            columns, row, expected_row, strict=True
        ):
            assert _is_close(
                value, expected_value
            ), f"{column}: {value!r} != {expected_value!r}, {row[:4]}"


def pairwise_auc(pairs: Iterable[tuple[int, float]]) -> float | None:
    """Compute the AUC of ``(label, score)`` pairs by comparing each positive with each negative."""
    labels, scores = map(np.array, zip(*pairs))
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        if math.isnan(actual):
            return math.isnan(expected)
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return actual == expected


def _row_sort_key(row: tuple) -> list[str]:
    """Return a sort key that tolerates small floating-point rounding differences."""
    return [_format_sort_value(value) for value in row]


def _format_sort_value(value: object) -> str:
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else f"{value:.8g}"
    return repr(value)
