"""Materialise intermediate tables to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime.files import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty folder, deleted on application exit or when its ``scratch_scope`` ends."""
    folder = _get_shared_folder(spark) / f"riskloom-{purpose}-{uuid.uuid4().hex}"
    delete_folder = folder.create_temporary_folder()
    scope = _scope.get()
    if scope is not None:
        scope.callback(delete_folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Needed for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def resolve_work_folder(spark: SparkSession, path: str | None) -> Location:
    """Return a job's output location: ``path`` if given, otherwise a new scratch folder."""
    return (
        create_scratch_folder(spark, "work") if path is None else Location(spark, path)
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage."""
    return materialise_with_size(df)[0]


def materialise_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialise``, but also return the size on disk in bytes."""
    spark = df.sparkSession
    location = create_scratch_folder(spark, "table") / "rows"
    df.write.parquet(location.path)
    return spark.read.schema(df.schema).parquet(location.path), location.size()


def materialise_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build`` and delete the intermediate tables it created."""
    location = create_scratch_folder(spark, "table") / "rows"
    with scratch_scope():
        df = build()
        df.write.parquet(location.path)
    return spark.read.schema(df.schema).parquet(location.path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialise``, but in Spark's row format, which is cheaper for repeated full scans.

    Preserves partitioning and row order within each partition.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_scratch_folder(df.sparkSession, "checkpoints").path)
    return df.checkpoint()


def _get_shared_folder(spark: SparkSession) -> Location:
    path = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Location(spark, path)
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return Location(spark, tempfile.gettempdir())
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
    )
