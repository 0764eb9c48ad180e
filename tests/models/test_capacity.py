"""Training jobs are sized to the cluster's cores and memory."""

from dataclasses import replace

import pytest

from riskloom.models import training_table
from riskloom.models.training_table import TrainingTable
from riskloom.runtime import capacity
from tests.support.plans import disable_partition_coalescing


def test_fit_uses_one_task_per_core_until_row_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(training_table, "_MIN_VALUES_PER_TASK", 1)
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4 * cores)
    with disable_partition_coalescing(session):
        table = TrainingTable.prepare(session.range(600), "id", ["id"], [])
    assert table.examples().rdd.getNumPartitions() == cores
    assert table.examples().count() == 600
    large_table = replace(table, stored_rows=cores * capacity.MAX_ROWS_PER_TASK + 1)
    assert large_table.examples().rdd.getNumPartitions() == 2 * cores


def test_failed_fit_releases_cache_reservation(spark):
    capacity_bytes = capacity.get_cache_capacity_bytes(spark)
    with pytest.raises(ZeroDivisionError), capacity.room_to_cache(
        spark, capacity_bytes
    ):
        raise ZeroDivisionError
    assert capacity_bytes > 0 and not capacity._reservations


def test_highly_compressible_rows_are_spread_across_enough_partitions(
    examples, monkeypatch
):
    monkeypatch.setattr(capacity, "MAX_ROWS_PER_TASK", 8)
    table = TrainingTable.prepare(examples, "id", ["constant"], ["y"])
    sizes = (
        table.rows.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toPandas()
    )
    assert (
        sizes["count"].sum() == table.stored_rows == 600 and sizes["count"].max() <= 24
    )
