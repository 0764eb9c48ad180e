"""Helpers for inspecting and controlling Spark execution plans."""

import contextlib
import io
import re
from collections.abc import Iterator
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import joins


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue()


def shuffles(frame: DataFrame) -> int:
    """Count the shuffles in the plan of a DataFrame that has not been executed yet."""
    return len(re.findall(r"\bExchange\b", get_physical_plan(frame)))


def count_scanned_rows(frame: DataFrame) -> int:
    """Execute a DataFrame and count the rows scanned. It must not have been planned yet."""
    with configured(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if "Scan" in node.nodeName()
    )


@contextlib.contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Set a session config value for the duration of the block, then unset it."""
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def disable_partition_coalescing(
    spark: SparkSession,
) -> contextlib.AbstractContextManager:
    """Disable AQE coalescing so small shuffles use all partitions, as large ones would."""
    return configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


@contextlib.contextmanager
def broadcasts(spark: SparkSession, allowed: bool) -> Iterator[None]:
    """Allow broadcast joins of test tables, or treat them all as too large to broadcast."""
    threshold_override = configured(
        spark, joins.BROADCAST_THRESHOLD_CONF, "10MB" if allowed else "-1"
    )
    with threshold_override, mock.patch.object(joins, "ALWAYS_BROADCAST_BYTES", 0):
        yield
