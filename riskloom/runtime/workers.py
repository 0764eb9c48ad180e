"""Prepare the executors' Python workers for this library's tasks."""

import gc
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import riskloom

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()
_supplying, _batching = Lock(), Lock()


def ship_library_to_executors(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(riskloom.__file__).parent
    with _supplying:
        if sc in _contexts_with_library or not package_dir.is_dir():
            return
        # Spark serves added files to current and future executors, and cleans up this folder.
        zip_path = Path(
            SparkFiles.getRootDirectory(), uuid.uuid4().hex, "riskloom-tasks.zip"
        )
        zip_path.parent.mkdir()
        with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        sc.addPyFile(str(zip_path))
        _contexts_with_library.add(sc)


@contextmanager
def batches_of(spark: SparkSession, size_bytes: int) -> Iterator[None]:
    """Temporarily set the approximate Arrow batch size, holding a lock as threads share it."""
    with _batching:
        previous_size = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(size_bytes))
        try:
            yield
        finally:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_size)


@cache
def expect_short_tasks() -> None:
    """Freeze existing objects so the worker's per-task garbage collection skips loaded modules."""
    gc.freeze()
