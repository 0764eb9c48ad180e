"""Inspect the codegen method size limit in effect during task execution."""

from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql.functions import udf

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def method_limit() -> Column:
    """Return a column with the ``hugeMethodLimit`` of the task that evaluates it."""
    limit_udf = udf(
        lambda: int(TaskContext.get().getLocalProperty(METHOD_LIMIT) or 65_535), "int"
    )
    return limit_udf().alias("method_limit")
