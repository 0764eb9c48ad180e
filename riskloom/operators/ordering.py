"""Process rows in global sort order without shuffling an entire group into one task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from riskloom.runtime.scratch import materialise, materialise_with_size

SLICE_COL = "_slice"

# Tables up to this measured Parquet size fit in one task, regardless of group sizes.
MAX_UNSLICED_BYTES = 16 * 1024 * 1024

# Slices are hash-partitioned across tasks, which is balanced only if each task gets several.
_SLICES_PER_TASK = 4


def assign_slices_by_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition ID as ``_slice``.

    A window over a slice is bounded by the partition size, regardless of group size. The range
    boundaries are sampled, so use the result only once or materialise it.
    """
    return df.repartitionByRange(*order).withColumn(SLICE_COL, spark_partition_id())


def assign_slices_by_value(materialised_df: DataFrame, column: str) -> DataFrame:
    """Add the quantile bucket of ``column`` as ``_slice``. The column must have no null or NaN.

    The boundaries are fitted in one pass over the column. Unlike ``assign_slices_by_order``, this
    does not shuffle rows.
    """
    num_slices = _SLICES_PER_TASK * int(
        materialised_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = materialised_df.approxQuantile(
        column, [i / num_slices for i in range(1, num_slices)], 0.5 / num_slices
    )
    splits = sorted({-math.inf, *quantiles, 0.0, math.inf})
    sliced_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=SLICE_COL
    ).transform(materialised_df)
    return sliced_df.withColumn(SLICE_COL, col(SLICE_COL).cast("int"))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add a zero-based row number per non-null key, sorted by ``order``, which must have no ties."""
    materialised_df, size_bytes = materialise_with_size(df)
    if size_bytes <= MAX_UNSLICED_BYTES:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        return materialised_df.withColumn(name, row_number.cast("long") - 1)

    sliced_df = materialise(assign_slices_by_order(materialised_df, [*keys, order]))
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(SLICE_COL))
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COL)
        .count()
        .select(*keys, SLICE_COL, (cumulative_count - col("count")).alias(name))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, SLICE_COL).orderBy(order)
    )
    numbered_df = sliced_df.join(offsets_df, [*keys, SLICE_COL]).withColumn(
        name, col(name) + row_number - 1
    )
    return numbered_df.drop(SLICE_COL)
