"""Tests that CSV inputs are ingested once into tables that downstream jobs can read."""

from pathlib import Path

import pandas as pd
import pytest

from riskloom.operators.control_totals import compute_control_totals
from riskloom.plans.deliveries import raw_inputs
from riskloom.plans.lender import lender_tables
from riskloom.plans.schemas import SCHEMAS
from riskloom.sources.versions import COMPLETE_MARKER
from tests.support.comparison import assert_rows


@pytest.fixture
def delivered(tiny_dir, tmp_path):
    (tmp_path / "csv").mkdir()
    for name in SCHEMAS:
        pdf = pd.read_parquet(
            Path(tiny_dir) / f"{name}.parquet", dtype_backend="numpy_nullable"
        )
        pdf.to_csv(tmp_path / "csv" / f"{name}.csv", index=False)
    return tmp_path / "csv"


def test_restart_reloads_only_incomplete_tables(
    spark, tiny_dir, delivered, tmp_path, monkeypatch, caplog
):
    source_tables = lender_tables(spark, tiny_dir)
    totals = raw_inputs.load_inputs(spark, str(delivered), str(tmp_path)).toPandas()
    assert len(totals) == sum(len(source_tables[name].columns) for name in SCHEMAS)

    (tmp_path / "tables" / "bureau" / "000001" / COMPLETE_MARKER).unlink()
    monkeypatch.setattr(raw_inputs, "TRIAL_ROWS_PER_INPUT", 7)
    raw_inputs.load_inputs(spark, str(delivered), str(tmp_path), trial=True)
    loaded_tables = lender_tables(spark, str(tmp_path / "tables"))
    assert (loaded_tables["bureau"].count(), loaded_tables["bureau"].dtypes) == (
        7,
        source_tables["bureau"].dtypes,
    )
    payments_df = source_tables["installments_payments"].replace(float("nan"), None)
    assert_rows(loaded_tables["installments_payments"], payments_df.collect())
    assert caplog.text.count("reusing") == len(SCHEMAS) - 1


def test_control_totals_by_column_type(frame):
    inf = float("inf")
    schema = "n int, x double, s string"
    rows = [(1, inf, "é"), (1, -inf, "é"), (None, None, "E"), (5, 2.0, None)]
    expected = [
        ("n", "int", 4, 1, 1.0, 5.0, 7.0, None, None),
        ("x", "double", 4, 1, -inf, inf, None, None, None),
        ("s", "string", 4, 1, None, None, None, 2, 5),
    ]
    assert_rows(compute_control_totals(frame(rows, schema)), expected)
    assert compute_control_totals(frame([], schema)).collect()[2][2:] == (
        0,
        0,
        None,
        None,
        None,
        0,
        0,
    )
