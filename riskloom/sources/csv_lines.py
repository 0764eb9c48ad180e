"""Line-based CSV ingestion: type casting, quarantine and schema inference.

A lines DataFrame has ``file_id``, ``line_id`` (increasing within each file) and ``line_text``.
Each line is parsed independently, so files of any size can be split across tasks and a malformed
line, even one with an unclosed quote, never affects another.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    posexplode,
    split,
    xxhash64,
)

from riskloom.functions.parsing import (
    missing_to_null,
    infer_narrowest_type,
    parse_as,
    split_fields,
)
from riskloom.functions.rowwise import row_count
from riskloom.functions.sql import quote
from riskloom.operators.columns import with_sql_columns
from riskloom.operators.joins import Lookup, attach
from riskloom.operators.rows import explode_rows
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import materialise
from riskloom.sources.tables import parse_column_types
from riskloom.sources.versions import VersionStore

FILE_ID = "file_id"
LINE_ID = "line_id"
LINE_TEXT = "line_text"
EXTRACTED_AT = "extracted_at"
LINES_SCHEMA = (
    f"{LINE_ID} bigint, {FILE_ID} bigint, {EXTRACTED_AT} timestamp, {LINE_TEXT} string"
)
REASON_COL = "reason"


@dataclass(frozen=True)
class RecordLayout:
    """A record's DDL schema, in field order, and its required columns."""

    schema: str
    required: Sequence[str] = ()


@dataclass(frozen=True)
class IngestResult:
    """Stored ingestion output: valid typed records, and quarantined lines with their reason."""

    records: DataFrame
    quarantine: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of CSV files as one row per line, with file path and modification time.

    ``line_no`` is the 1-based line number within a file, and ``line_id`` numbers lines across all
    files in path order. Neither depends on how the files are split across tasks.
    """
    block_keys = ["file_path", "file_block_start"]
    lines_df = materialise(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in (*block_keys, "file_modification_time")),
            monotonically_increasing_id().alias("counter"),
            col("value").alias(LINE_TEXT),
        )
    )
    blocks_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("counter").alias("last")
    )
    # These windows process only one row per block, computing its counter-to-line-number offsets.
    windows = {
        "in_folder": Window.partitionBy(),
        "in_file": Window.partitionBy("file_path"),
    }
    offsets = (
        (F.sum("lines").over(window.orderBy(*block_keys)) - col("last")).alias(name)
        for name, window in windows.items()
    )
    return attach(
        lines_df, Lookup.compute(blocks_df.select(*block_keys, *offsets), block_keys)
    ).select(
        (col("counter") + col("in_folder")).alias(LINE_ID),
        xxhash64("file_path").alias(FILE_ID),
        "file_path",
        (col("counter") + col("in_file")).alias("line_no"),
        col("file_modification_time").alias(EXTRACTED_AT),
        LINE_TEXT,
    )


def parse_records(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add typed columns and a rejection ``reason`` to each line, dropping empty lines and headers.

    Valid records have a null reason. Invalid ones have null values and the first matching reason:
    "shape" for a wrong field count or bad quoting, "type" for an invalid number, "id" for a missing
    required column.
    """
    column_types = parse_column_types(layout.schema)
    line = col(LINE_TEXT)
    records_df = lines_df.where(
        (line != "") & ~line.startswith(f"{next(iter(column_types))},")
    )
    # Each step is a generator, not a projection, so that a later filter on the reason cannot make
    # the optimiser inline it and parse the line once per column.
    split_df = explode_rows(
        records_df, lines_df.columns, [{"_fields": split_fields(LINE_TEXT)}]
    )
    field_exprs = {
        name: missing_to_null(f"get(_fields, {index})")
        for index, name in enumerate(column_types)
    }
    fields_df = explode_rows(
        split_df, lines_df.columns, [{"_width": "size(_fields)", **field_exprs}]
    )
    non_null_count = row_count([*map(quote, column_types)])
    cast_exprs = {
        name: parse_as(quote(name), dtype) for name, dtype in column_types.items()
    }
    parsed_df = explode_rows(
        fields_df,
        [*lines_df.columns, "_width"],
        [{"_filled": non_null_count, **cast_exprs}],
    )

    null_checks = [f"{quote(name)} IS NULL" for name in layout.required]
    reason_expr = (
        f"CASE WHEN NOT _width <=> {len(column_types)} THEN 'shape'"
        f" WHEN {non_null_count} < _filled THEN 'type'"
        f" WHEN {' OR '.join(null_checks) or 'false'} THEN 'id' END"
    )
    validated_df = with_sql_columns(parsed_df, {REASON_COL: reason_expr}).drop(
        "_width", "_filled"
    )
    return with_sql_columns(
        validated_df,
        {
            name: f"if({REASON_COL} IS NULL, {quote(name)}, NULL)"
            for name in column_types
        },
    )


def ingest(lines_df: DataFrame, layout: RecordLayout, target: Location) -> IngestResult:
    """Parse ``lines_df`` once and write valid and quarantined rows together, as two partitions."""
    parsed_df = with_sql_columns(
        parse_records(lines_df, layout),
        {
            LINE_TEXT: f"if({REASON_COL} IS NULL, NULL, {LINE_TEXT})",
            "outcome": f"if({REASON_COL} IS NULL, 'records', 'quarantine')",
        },
    )
    with VersionStore(target).publish() as version:
        version.write_parquet(parsed_df, partition_by=["outcome"])
    stored_df = version.read_parquet()
    return IngestResult(
        records=stored_df.where("outcome = 'records'").drop(
            "outcome", REASON_COL, LINE_TEXT
        ),
        quarantine=stored_df.where("outcome = 'quarantine'").select(
            *lines_df.columns, REASON_COL
        ),
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the column name, narrowest type, record and missing counts per file and ``position``.

    A file's first line is its header. Lines that are malformed or do not match the header's field
    count are ignored.
    """
    first_lines_df = lines_df.groupBy(FILE_ID).agg(
        F.min(LINE_ID).alias("header_id"),
        split(min_by(LINE_TEXT, LINE_ID), ",", -1).alias("names"),
    )
    headers = Lookup.compute(first_lines_df, [FILE_ID])
    body_df = attach(lines_df, headers).where(
        f"{LINE_ID} > header_id AND {LINE_TEXT} != ''"
    )
    split_df = explode_rows(
        body_df, [FILE_ID, "names"], [{"fields": split_fields(LINE_TEXT)}]
    )
    records_df = split_df.where("size(fields) = size(names)")
    values_df = records_df.select(FILE_ID, posexplode("fields").alias("index", "field"))
    values_df = with_sql_columns(values_df, {"value": missing_to_null("field")})
    profiles_df = values_df.groupBy(FILE_ID, "index").agg(
        expr(infer_narrowest_type("value")).alias("inferred_type"),
        count("*").alias("record_count"),
        count_if(isnull("value")).alias("missing_count"),
    )
    columns_df = headers.table.select(
        FILE_ID, posexplode("names").alias("index", "column_name")
    )
    return columns_df.join(profiles_df, [FILE_ID, "index"], "left").selectExpr(
        FILE_ID,
        "index + 1 AS position",
        "column_name",
        "coalesce(inferred_type, 'double') AS inferred_type",
        "coalesce(record_count, 0) AS record_count",
        "coalesce(missing_count, 0) AS missing_count",
    )
