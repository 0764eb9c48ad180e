"""CSV checkpoint of the cleaned previous applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.histories.previous import clean_previous
from riskloom.plans.lender import lender_tables
from riskloom.runtime.scratch import resolve_work_folder
from riskloom.sources.csv_outputs import resume


def csv_checkpoint(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False
) -> DataFrame:
    """Read cleaned previous applications from a CSV checkpoint, writing it if missing or forced."""
    tables = lender_tables(spark, data_dir)
    checkpoint_dir = (
        resolve_work_folder(spark, work_dir)
        / "checkpoints"
        / "clean_previous_application"
    )
    return resume(
        checkpoint_dir, lambda: clean_previous(tables["previous_application"]), force
    )
