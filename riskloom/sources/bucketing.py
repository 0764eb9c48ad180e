"""Read and write Parquet datasets bucketed and sorted by key for shuffle-free joins.

Spark keeps bucketing metadata only in its catalog, so these functions temporarily register an
external table to write the data or plan its scan. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.sql import quote
from riskloom.runtime.files import Location


def write_bucketed(
    df: DataFrame,
    target: Location,
    key: str,
    buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write one sorted file per bucket and partition."""
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temporary_table(target.spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", partitionBy=list(partition_by), path=target.uri()
        )


def read_bucketed(
    source: Location, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read a dataset written by ``write_bucketed``, or one of its partitions."""
    escaped_path = source.uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(source.spark) as table_name:
        source.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({quote(key)}) SORTED BY ({quote(key)}) INTO {buckets} BUCKETS"
            f" LOCATION '{escaped_path}'"
        )
        return source.spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"riskloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
