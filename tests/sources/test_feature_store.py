from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.sources.feature_store import FeatureGroup, FeatureStore
from riskloom.sources.versions import COMPLETE_MARKER
from tests.support.comparison import assert_rows
from tests.support.plans import broadcasts, shuffles

LABELED_GROUP = FeatureGroup(
    "own", "id", lambda tables: tables["own"], halves=True, label="y"
)
EXTRA_GROUP = FeatureGroup(
    "extra", "id", lambda tables: tables["extra"], "p", "v1", halves=True
)


@pytest.fixture
def tables(frame):
    labeled_rows = [("train", 1, 0, 0.5), ("train", 2, 1, None), ("test", 1, None, 2.0)]
    return {
        "own": frame(labeled_rows, "split string, id int, y int, x double"),
        "extra": frame(
            [("test", 1, 7), ("train", 1, 8)], "split string, id int, x int"
        ),
    }


@pytest.fixture(params=[None, 3], ids=["plain", "bucketed"])
def store(request, folder, tables):
    return FeatureStore(
        folder,
        tables,
        [LABELED_GROUP, EXTRA_GROUP, replace(LABELED_GROUP, name="twin")],
        request.param,
    )


def test_matrix_builds_missing_groups_and_joins_on_split_and_key(store):
    matrix_df = store.matrix(["own", "extra"]).select("split", "id", "y", "x", "p_x_v1")
    expected = [
        ("train", 1, 0, 0.5, 8),
        ("train", 2, 1, None, None),
        ("test", 1, None, 2.0, 7),
    ]
    assert_rows(matrix_df, expected)
    assert store.build() == {"own": "skipped", "extra": "skipped", "twin": "built"}


def test_bucketed_groups_are_joined_without_shuffle(spark, folder, tables):
    unsplit_group = FeatureGroup(
        "whole", "id", lambda tables: spark.range(9).selectExpr("id", "1 AS x")
    )
    groups = [
        LABELED_GROUP,
        EXTRA_GROUP,
        unsplit_group,
        replace(unsplit_group, name="again", prefix="p"),
    ]
    root = folder / "it's here"
    FeatureStore(root, tables, groups, buckets=3).build()
    with broadcasts(spark, allowed=False):
        for group_names, expected_count in [
            (["own", "extra"], 3),
            (["whole", "again"], 9),
        ]:
            matrix_df = FeatureStore(root, {}, groups).matrix(group_names)
            assert (shuffles(matrix_df), matrix_df.count()) == (0, expected_count)
    assert not spark.catalog.listTables()


def test_train_and_test_columns_differ_only_by_label(store):
    train_df, test_df = (
        store.matrix(["own", "extra"], split) for split in ("train", "test")
    )
    assert [name for name in train_df.columns if name != "y"] == test_df.columns
    assert (train_df.count(), test_df.count()) == (2, 1)


def test_stored_group_is_rebuilt_only_when_forced(store, tables):
    store.build(["own"])
    updated_df = tables.pop("own").where("id = 2")
    assert store.build(["own"]) == {"own": "skipped"}
    assert store.load("own").count() == 3

    tables["own"] = updated_df
    assert store.build(["own"], force=True) == {"own": "built"}
    assert (store.load("own").count(), store.load("own", "test").count()) == (1, 0)
    assert store.build(["own"]) == {"own": "skipped"}


def test_group_with_incomplete_split_is_rebuilt(store):
    store.build(["own", "extra"])
    (
        Path(store.versions("own").latest().data.path) / "split=test" / COMPLETE_MARKER
    ).unlink()
    assert store.build(["own", "extra"]) == {"own": "built", "extra": "skipped"}
    assert store.load("own").count() == 3


def test_invalid_requests_raise(store, folder, tables):
    with pytest.raises(ValueError, match="unknown feature group 'nope'"):
        store.matrix(["own", "nope"])
    with pytest.raises(FileNotFoundError):
        store.load("own")
    with pytest.raises(ValueError, match="repeated feature names: x, y"):
        store.matrix(["own", "twin"])
    with pytest.raises(ValueError, match="two feature groups"):
        FeatureStore(folder, tables, [LABELED_GROUP, replace(EXTRA_GROUP, name="own")])
    with pytest.raises(ValueError, match="share one key"):
        FeatureStore(
            folder, tables, [LABELED_GROUP, replace(EXTRA_GROUP, key="x")]
        ).matrix(["own", "extra"])
