"""Run Arrow functions on executors in bounded slices and materialize results to durable storage."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.common.arrays import slice_by_size
from riskloom.llm.common.texts import to_contiguous_array
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import create_scratch_folder, scratch_scope
from riskloom.runtime.workers import ship_library_to_executors

# Amount of text a task processes at a time; its working arrays use tens of times more memory.
SLICE_BYTES = 4 * 1024 * 1024
# Size of the batches sent to Python. Several copies of each batch are held off-heap, where Spark
# does not track them. With the default limit they grow with a task's input, up to 64 MB each.
BATCH_BYTES = SLICE_BYTES
BLOCK = "block"
# Parquet sizes row groups by compressed bytes and Spark decodes thousands of a group's rows at
# once. When each row is a multi-megabyte block, only a row count limit bounds task memory.
# With statistics enabled, the writer would retain two blocks per row group until the file closes.
BLOCK_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "4",
    "parquet.column.statistics.enabled": "false",
}

# Arrays or lists keyed by column name. Columns that a step omits are filled with nulls.
Columns = Mapping[str, Any]

_LOW_FOOTPRINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    # Without this, Spark keeps a query's shuffle files until garbage collection happens to run.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def make_arrow_udf(
    spark: SparkSession,
    compute: Callable[..., Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns the output of ``compute`` as one struct per row.

    ``compute`` receives Arrow arrays, sliced so the first holds about ``slice_bytes`` or one row.
    """
    ship_library_to_executors(spark)
    return_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(return_type)

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            _to_record_batch(
                compute(*(column[rows] for column in columns)), arrow_schema
            ).to_struct_array()
            for rows in slice_by_size(_row_bytes(columns[0]), slice_bytes)
        )
        return pa.concat_arrays([pa.array([], pa.struct(arrow_schema)), *results])

    return arrow_udf(compute_in_slices, return_type)


def map_partitions(
    frame: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``step`` to each partition's record batches and return the rows it yields."""
    arrow_schema = _prepare_arrow_task(frame, schema)
    return frame.mapInArrow(
        lambda batches: (_to_record_batch(out, arrow_schema) for out in step(batches)),
        schema,
    )


def map_slices(
    frame: DataFrame,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``step`` to slices holding about ``slice_bytes`` in the ``sized_by`` column."""
    return map_partitions(
        frame,
        lambda batches: map(step, slice_batches(batches, sized_by, slice_bytes)),
        schema,
    )


def map_blocks(
    frame: DataFrame,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str,
    block_bytes: int,
) -> DataFrame:
    """Like ``map_slices``, but ``step`` packs each slice into one row, given a ``block`` id."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            slice_batches(batches, sized_by, block_bytes), start=first_id
        ):
            yield {BLOCK: [block_id], **step(batch)}

    return map_partitions(frame, pack_blocks, schema)


def map_rows(
    frame: DataFrame, step: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``step`` to one row at a time, for tables where each row is a large block of data."""
    return map_partitions(
        frame,
        lambda batches: (
            step(batch[i : i + 1]) for batch in batches for i in range(len(batch))
        ),
        schema,
    )


def map_groups(
    frame: DataFrame, key: str, step: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``step`` to each group. The caller must keep groups small."""
    arrow_schema = _prepare_arrow_task(frame, schema)
    return frame.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(step(group), arrow_schema)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    step: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup each group of ``left`` with its matches in ``right``."""
    arrow_schema = _prepare_arrow_task(left, schema)

    def apply_step(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            pa.table(_to_record_batch(step(left_rows, right_rows), arrow_schema))
            if len(left_rows)
            else arrow_schema.empty_table()
        )

    return (
        left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply_step, schema)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the ``sized_by`` column holds about ``slice_bytes`` or one row."""
    for batch in batches:
        for rows in slice_by_size(_row_bytes(batch[sized_by]), slice_bytes):
            yield batch[rows]


def materialize(frame: DataFrame, layout: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``frame`` to shared scratch storage, release its shuffle files and read it back.

    ``layout`` holds Parquet writer options; a table of blocks needs ``BLOCK_WRITE_OPTIONS``.
    """
    return store_at(
        frame, create_scratch_folder(frame.sparkSession, "corpus") / "rows", layout
    )


def materialize_and_clean_up(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    layout: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    target = create_scratch_folder(spark, "corpus") / "rows"
    with scratch_scope():
        return store_at(build(), target, layout)


def store_at(
    frame: DataFrame, target: Location, layout: Mapping[str, str] | None = None
) -> DataFrame:
    """Like ``materialize``, but write to ``target``, which must be a new directory."""
    spark = frame.sparkSession
    with lean_execution(spark):
        frame.write.options(**(layout or {})).parquet(target.path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(target.path)


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to send small batches to Python and clean up shuffle files."""
    previous_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def _prepare_arrow_task(frame: DataFrame, schema: str) -> pa.Schema:
    ship_library_to_executors(frame.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _row_bytes(column: pa.Array) -> Any:
    if pa.types.is_list(column.type):
        list_lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return list_lengths.astype("int64") * column.type.value_type.byte_width
    return pc.binary_length(column).fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    arrays = [
        _to_arrow_array(columns.get(field.name, nulls), field.type) for field in layout
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array | pa.ChunkedArray):
        return to_contiguous_array(values).cast(kind)
    return pa.array(values, kind)
