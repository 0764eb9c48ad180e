"""Ingest the credit bureau's CSV deliveries.

Jobs read the ``bureau_csv_lines`` table, or the CSV files in ``data_dir`` if ``raw_files`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.rows import union_by_name
from riskloom.plans.lender import APPLICANT_ID, CREDIT_ID, lender_tables
from riskloom.plans.schemas import SCHEMAS
from riskloom.runtime.scratch import resolve_work_folder
from riskloom.sources.csv_lines import (
    FILE_ID,
    LINE_ID,
    REASON_COL,
    RecordLayout,
    infer_schemas,
    ingest,
    read_lines,
)
from riskloom.sources.tables import parse_column_types

BUREAU_RECORD_LAYOUT = RecordLayout(
    SCHEMAS["bureau"], required=(CREDIT_ID, APPLICANT_ID)
)


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    raw_files: bool = False
) -> DataFrame:
    """Write valid records to a typed table and quarantine the rest; return both with reject reasons."""
    output_dir = resolve_work_folder(spark, work_dir) / "bureau_deliveries"
    ingest_result = ingest(
        _load_raw_lines(spark, data_dir, raw_files), BUREAU_RECORD_LAYOUT, output_dir
    )
    combined_df = union_by_name([ingest_result.records, ingest_result.quarantine])
    return combined_df.select(
        LINE_ID, FILE_ID, REASON_COL, *parse_column_types(BUREAU_RECORD_LAYOUT.schema)
    )


def csv_schema_inference(
    spark: SparkSession, data_dir: str, *, raw_files: bool = False
) -> DataFrame:
    """Infer the column types of each file from all of its records."""
    return infer_schemas(_load_raw_lines(spark, data_dir, raw_files))


def _load_raw_lines(spark: SparkSession, data_dir: str, raw_files: bool) -> DataFrame:
    if raw_files:
        return read_lines(spark, data_dir)
    return lender_tables(spark, data_dir)["bureau_csv_lines"]
