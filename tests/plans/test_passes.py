"""Tests for how often jobs scan their largest input and shuffle, including materialised tables."""

import pytest
from pyspark.sql import DataFrameWriter

from riskloom.plans.encodings.targets import oof_target_encode
from riskloom.plans.evaluation.ranking import roc_auc_by_fold
from riskloom.plans.histories.installments import aggregate_by_spec
from riskloom.plans.histories.pos_cash import pos_cash_features
from tests.support.plans import broadcasts, configured, get_physical_plan, shuffles


@pytest.mark.parametrize(
    ("job", "table", "scans", "most_shuffles"),
    [
        (aggregate_by_spec, "installments_payments", 3, 5),
        (oof_target_encode, "application_train", 1, 3),
        (pos_cash_features, "pos_cash_balance", 1, 2),
        (roc_auc_by_fold, "application_train", 1, 5),
    ],
)
def test_scan_and_shuffle_counts(
    spark, tiny_dir, monkeypatch, job, table, scans, most_shuffles
):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args):
        captured_dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    untruncated_paths = configured(spark, "spark.sql.maxMetadataStringLength", "2000")
    with untruncated_paths, broadcasts(spark, allowed=False):
        captured_dfs.append(job(spark, tiny_dir))
        assert (
            sum(get_physical_plan(df).count(f"/{table}.parquet") for df in captured_dfs)
            == scans
        )
        assert sum(map(shuffles, captured_dfs)) <= most_shuffles
