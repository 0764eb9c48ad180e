"""Convert the eight CSV inputs to Parquet once, so downstream jobs do not have to parse them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.parsing import NULL_MARKERS
from riskloom.operators.control_totals import compute_control_totals
from riskloom.operators.rows import union_with_tag
from riskloom.plans.lender import TRIAL_ROWS_PER_INPUT
from riskloom.plans.schemas import SCHEMAS
from riskloom.runtime.concurrency import map_concurrently
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import resolve_work_folder
from riskloom.sources.tables import find_csv_file, read_csv
from riskloom.sources.versions import VersionStore


def load_inputs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    missing_text: Sequence[str] = NULL_MARKERS,
    trial: bool = False,
) -> DataFrame:
    """Load the eight CSV files (with headers) into typed tables and return per-column control totals.

    Tables are written to ``tables``, which every other job accepts as its input directory. Tables
    already published there are reused. ``missing_text`` lists the null markers for string columns,
    and ``trial`` limits each file to 10,000 records.
    """
    tables_dir = resolve_work_folder(spark, work_dir) / "tables"
    read_options = {
        "missing_text": sorted(missing_text),
        "max_rows": TRIAL_ROWS_PER_INPUT if trial else None,
    }

    def load_table(table_name: str) -> DataFrame:
        version_store = VersionStore(tables_dir / table_name)
        if version_store.latest() is None:
            csv_file = find_csv_file(Location(spark, data_dir), table_name)
            with version_store.publish() as version:
                version.write_settings(read_options)
                version.write_parquet(
                    read_csv(spark, csv_file.path, SCHEMAS[table_name], **read_options)
                )
        current_version = version_store.current(table_name)
        current_version.warn_unless_made_with(read_options)
        return compute_control_totals(current_version.read_parquet())

    return union_with_tag(
        dict(zip(SCHEMAS, map_concurrently(spark, load_table, SCHEMAS))), "table_name"
    )
