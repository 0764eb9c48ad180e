"""Split large CSV files into records in parallel, allowing line breaks in quoted fields.

A line ends a record if and only if the file's cumulative quote count is even. This assumes quotes
only enclose whole fields and are escaped by doubling, which is validated on every line.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_replace,
    repeat,
    sort_array,
    struct,
)

from riskloom.operators.sizes import parse_byte_size
from riskloom.runtime.scratch import materialise

RECORD_COL = "record"

# Spark's single-record CSV parser treats U+FFFF as a line terminator.
_FIELD_PATTERN = r'(?:"[^"￿]*+(?:""[^"￿]*+)*+"|[^",\r￿]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_BLOCK_KEYS = ["file", "block"]


def needs_splitting(spark: SparkSession, path: str) -> bool:
    """Return whether any file at ``path`` exceeds ``spark.sql.files.maxPartitionBytes``."""
    max_file_size = (
        spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    )
    return (max_file_size or 0) > parse_byte_size(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )


def has_one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Return whether Spark's line reader, which skips whitespace-only lines, finds all records."""
    line = col("value")
    is_whitespace = line.rlike(r"\A[\x00-\x20]++\z") & (line != "\r")
    return (
        spark.read.text(path, lineSep="\n")
        .where(~line.rlike(_RECORD_PATTERN) | is_whitespace)
        .isEmpty()
    )


def assemble_multiline_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the full text of each record in a ``record`` column, excluding headers.

    Returns None if any file has malformed quoting or does not start with its header.
    """
    lines_df = _read_numbered_lines(spark, path)
    line = col("value")
    record_number = col("number")
    balanced_line = concat(
        repeat(lit('"'), "begins_open"), line, repeat(lit('"'), "ends_open")
    )
    missing_header = (record_number == 0) & line.isin("", "\r")
    if not lines_df.where(
        ~balanced_line.rlike(_RECORD_PATTERN) | col("unclosed") | missing_header
    ).isEmpty():
        return None
    lines_df = lines_df.where(record_number > 0)
    is_multiline = expr("begins_open + ends_open > 0")
    sorted_lines = sort_array(collect_list(struct("block", "place", "value")))["value"]
    multiline_df = (
        lines_df.where(is_multiline)
        .groupBy("file", "number")
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        lines_df.where(~is_multiline)
        .select(line)
        .union(multiline_df.drop("file", "number"))
        .select(regexp_replace(line, r"\r\z", "").alias(RECORD_COL))
        .where(col(RECORD_COL) != "")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their record ``number`` and 0/1 flags for starting or ending inside quotes.

    Quote parity is computed within each file block. The block totals then determine which blocks
    start inside quotes, and therefore whether odd or even parity marks a record boundary.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("place")
    raw_df = spark.read.text(path, lineSep="\n")
    lines_df = materialise(
        raw_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value",
            """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 AS flips""",
        )
        .repartitionByRange(raw_df.rdd.getNumPartitions(), *_BLOCK_KEYS)
        .withColumn(
            "odd", (_exclusive_prefix_sum("flips", block_window) + col("flips")) % 2
        )
        .withColumn("even", 1 - col("odd"))
        .withColumns(
            {
                f"{parity}_before": _exclusive_prefix_sum(parity, block_window)
                for parity in ("odd", "even")
            }
        )
    )
    file_window = Window.partitionBy("file")
    ordered_file_window = file_window.orderBy("block")
    blocks_df = (
        lines_df.groupBy(*_BLOCK_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("flips", "odd", "even")))
        .withColumn("open", _exclusive_prefix_sum("flips", ordered_file_window) % 2)
        .withColumn(
            "first",
            _exclusive_prefix_sum(expr("if(open = 1, odd, even)"), ordered_file_window),
        )
        .withColumn("unclosed", F.sum("flips").over(file_window) % 2 == 1)
        .drop("flips", "odd", "even")
    )
    return lines_df.join(broadcast(blocks_df), _BLOCK_KEYS).selectExpr(
        "*",
        "first + if(open = 1, odd_before, even_before) AS number",
        "int((open + odd + flips) % 2) AS begins_open",
        "int((open + odd) % 2) AS ends_open",
    )


def _exclusive_prefix_sum(column: Column | str, order: WindowSpec) -> Column:
    preceding_rows = order.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))
