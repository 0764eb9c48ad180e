from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from riskloom.operators import joins
from riskloom.operators.joins import (
    Lookup,
    attach,
    matching,
    not_matching,
    left_join_all,
)
from tests.support.comparison import assert_rows
from tests.support.plans import (
    broadcasts,
    configured,
    disable_partition_coalescing,
    get_physical_plan,
)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 100)
    with disable_partition_coalescing(spark), broadcasts(spark, allowed=False):
        yield


@pytest.fixture
def skewed(spark):
    """Return rows with skewed join keys: one third 0, one third null and one third unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    return spark.range(0, 9000, 1, 64).selectExpr(f"{key_expr} AS k")


@pytest.fixture
def doubles(spark):
    return Lookup.compute(
        spark.range(10).selectExpr("int(id) AS k", "id * 2 AS twice"), ["k"]
    )


@pytest.mark.parametrize(
    ("megabytes", "limit", "broadcast"),
    [(1, "-1", True), (2, "-1", False), (9, "10485760b", True), (11, "10MB", False)],
)
def test_broadcasts_only_small_lookups(
    spark, skewed, doubles, megabytes, limit, broadcast
):
    lookup = replace(doubles, size_bytes=megabytes * 2**20)
    with configured(spark, joins.BROADCAST_THRESHOLD_CONF, limit):
        plan = get_physical_plan(attach(skewed, lookup))
    assert "BroadcastHashJoin" in plan if broadcast else "_salt" in plan


def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(spark, skewed):
    notes_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS k", "repeat('x', 10000) AS note"
    )
    lookup = Lookup.compute(notes_df, ["k"])
    assert lookup.size_bytes < joins.ALWAYS_BROADCAST_BYTES
    with configured(spark, joins.BROADCAST_THRESHOLD_CONF, "-1"):
        assert "Broadcast" not in get_physical_plan(attach(skewed, lookup))
    with configured(spark, joins.BROADCAST_THRESHOLD_CONF, "1MB"):
        assert "BuildRight" not in get_physical_plan(attach(skewed, lookup))


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_joins_match_unsalted_joins(skewed, doubles):
    assert "Broadcast" not in get_physical_plan(attach(skewed, doubles))
    for join_fn, how in [
        (attach, "left"),
        (matching, "left_semi"),
        (not_matching, "left_anti"),
    ]:
        assert_rows(
            join_fn(skewed, doubles), skewed.join(doubles.table, "k", how).collect()
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_and_null_keys_are_spread_across_partitions(skewed, doubles):
    joined_df = attach(skewed, doubles).withColumn("task", spark_partition_id())
    max_key_rows_per_task = (
        joined_df.groupBy("k", "task").count().agg(F.max("count")).first()[0]
    )
    assert max_key_rows_per_task < 3000 / 3


def test_left_join_all_keeps_rows_of_first_table(frame):
    dfs = [
        frame([("x", 1), ("y", 2)], "a string, k int"),
        frame([(2, 0.5), (3, 9.0)], "k int, b double"),
        frame([(1, 7)], "k int, c int"),
    ]
    assert_rows(left_join_all(dfs, ["k"]), [("x", 1, None, 7), ("y", 2, 0.5, None)])
    assert_rows(left_join_all(dfs, ["k"], columns=["c", "k"]), [(7, 1), (None, 2)])


def test_duplicate_column_check_is_case_insensitive(frame):
    with pytest.raises(ValueError, match="repeated feature names: b"):
        left_join_all([frame([], "k int, b int"), frame([], "k int, B int")], ["k"])
