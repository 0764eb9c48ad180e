from types import SimpleNamespace

import pytest

from riskloom.runtime.scratch import (
    CHECKPOINT_DIR_CONF,
    materialise,
    create_scratch_folder,
    scratch_scope,
)
from tests.support.plans import shuffles


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialised_df = materialise(spark.range(3).distinct())
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )
    assert shuffles(materialised_df) == 0


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before = create_scratch_folder(spark, "test")
    with scratch_scope():
        inside = create_scratch_folder(spark, "test")
    after = create_scratch_folder(spark, "test")
    assert [folder.exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_create_temporary_folder_rejects_existing_folder(folder):
    with pytest.raises(FileExistsError):
        folder.create_temporary_folder()


def test_cluster_without_checkpoint_dir_raises():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_sc), "test")
