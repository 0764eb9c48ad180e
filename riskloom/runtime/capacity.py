"""Size tasks and cache usage for wide tables based on cluster capacity."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from statistics import median_low
from threading import Condition

from pyspark.sql import DataFrame, SparkSession

MAX_ROWS_PER_TASK = 150_000
MAX_VALUES_PER_TASK = 80_000_000

_reservations: list[int] = []
_capacity_released = Condition()


def compute_task_count(spark: SparkSession, rows: int, columns: int = 1) -> int:
    """Return the smallest multiple of the core count that keeps tasks within the size limits."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(1, rows / MAX_ROWS_PER_TASK, rows * columns / MAX_VALUES_PER_TASK)
    return cores * math.ceil(min_tasks / cores)


def partitions_if_large(spark: SparkSession, rows: int, columns: int = 1) -> int | None:
    """Return the result of ``compute_task_count`` if it exceeds the core count, otherwise None."""
    num_tasks = compute_task_count(spark, rows, columns)
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def repartition_by_key(df: DataFrame, key: str, partitions: int | None) -> DataFrame:
    """Repartition by ``key``, letting Spark choose the partition count if none is given."""
    return df.repartition(partitions, key) if partitions else df.repartition(key)


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory across all executors."""
    # PySpark's status tracker does not expose executor info. The JVM list includes the driver.
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [executor.totalOnHeapStorageMemory() for executor in executors]
    return median_low(sizes or [0]) * max(1, len(sizes) - 1)


@contextmanager
def room_to_cache(spark: SparkSession, size_bytes: int) -> Iterator[None]:
    """Reserve ``size_bytes`` of cache, blocking until it fits or no other reservations remain."""
    capacity = get_cache_capacity_bytes(spark)
    with _capacity_released:
        _capacity_released.wait_for(
            lambda: not _reservations or sum(_reservations) + size_bytes <= capacity
        )
        _reservations.append(size_bytes)
    try:
        yield
    finally:
        with _capacity_released:
            _reservations.remove(size_bytes)
            _capacity_released.notify_all()
