from pathlib import Path

import pytest

from riskloom.operators.joins import Lookup
from riskloom.sources.change_tables import AppendTable, UpsertTable
from riskloom.sources.versions import VersionStore
from tests.support.comparison import assert_rows
from tests.support.plans import count_scanned_rows, shuffles


def test_incomplete_version_is_not_read_or_reused(spark, folder):
    store = VersionStore(folder)
    assert store.latest() is None
    with store.publish("good") as version:
        version.write_parquet(spark.range(1))
    with pytest.raises(InterruptedError), store.publish() as version:
        version.write_parquet(spark.range(2))
        raise InterruptedError
    assert store.latest().read_parquet().count() == 1

    with store.publish() as version:
        version.write_parquet(spark.range(3))
    assert [version.number for version in store.newest_first()] == [3, 1]
    assert store.latest("good").number == 1


def test_publish_rejects_path_traversal_in_label(folder):
    with pytest.raises(ValueError, match="label"), VersionStore(folder).publish(
        "../elsewhere"
    ):
        pass


def test_append_is_idempotent(spark, folder):
    table = AppendTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    for change_id in ["a", "b", "a"]:
        table.append(spark.range(2), change_id)
    assert_rows(table.read(), [(0,), (1,)] * 2)


def test_upserts_are_preserved_and_idempotent_after_compaction(frame, folder):
    table = UpsertTable(folder, ["k"], max_changes=2)
    changes = {
        "a": [(1, "a"), (2, "a")],
        "b": [(2, None)],
        "c": [(3, "c")],
        "d": [(1, "d")],
    }
    for change_id in "abcda":
        table.upsert(frame(changes[change_id], "k int, v string"), change_id)
    expected = [(1, "d"), (2, None), (3, "c")]
    assert_rows(table.read(), expected)

    superseded = {Path(path).parent.name for path in table.superseded()}
    assert superseded == {"000001-change-a", "000002-change-b", "000003-change-c"}
    assert not any(
        name in path for path in table.read().inputFiles() for name in superseded
    )


def test_small_upserts_avoid_full_table_scan_shuffle_and_rewrite(spark, frame, folder):
    table = UpsertTable(folder, ["id"], max_changes=2)
    table.upsert(
        spark.range(1_000_000).selectExpr("id", "hash(id) AS v").repartition(2), "all"
    )
    for value in range(3):
        table.upsert(
            frame([(7, value), (-value, value)], "id long, v int"), f"small{value}"
        )
    assert len(table.superseded()) > 2 and not any(
        "change-all" in path for path in table.superseded()
    )

    key_lookup = Lookup.compute(frame([(7,), (-2,)], "id long"), ["id"])
    assert_rows(table.read(only=key_lookup), [(7, 2), (-2, 2)])
    assert count_scanned_rows(table.read(only=key_lookup)) < 50_000
    assert (shuffles(table.read()), table.read().count()) == (1, 1_000_002)


def test_late_arriving_record_does_not_overwrite_newer_record(frame, folder):
    table = UpsertTable(folder, ["k"], newest_by=["day"])
    table.upsert(frame([(1, 5), (2, None)], "k int, day int"), "first")
    table.upsert(frame([(1, 4), (2, 1)], "k int, day int"), "late")
    assert_rows(table.read(), [(1, 5), (2, 1)])
