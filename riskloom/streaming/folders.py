"""Run the streaming jobs on a landing folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.settings import FULL_TRAINING, Training
from riskloom.plans.lender import lender_tables
from riskloom.plans.schemas import SCHEMAS
from riskloom.runtime.files import Location
from riskloom.sources.csv_lines import LINES_SCHEMA
from riskloom.streaming.applications import append_peer_ratios, append_scores
from riskloom.streaming.bureau import maintain_bureau_months, maintain_bureau_table
from riskloom.streaming.installments import maintain_installment_features

# The input schema of each stream.
STREAM_SCHEMAS = {
    "bureau-table": LINES_SCHEMA,
    "bureau-months": SCHEMAS["bureau_balance"],
    "installments": SCHEMAS["installments_payments"],
    "peer-ratios": SCHEMAS["application_test"],
    "scores": SCHEMAS["application_test"],
}


def run_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    *,
    name: str,
    inbox: str,
    interval: str | None = None,
    training: Training = FULL_TRAINING,
) -> DataFrame:
    """Process the files that have arrived in ``inbox`` since the last run.

    ``data_dir`` holds the static tables. With a trigger ``interval``, the job runs until stopped.
    """
    stream_df = spark.readStream.schema(STREAM_SCHEMAS[name]).parquet(inbox)
    tables = lender_tables(spark, data_dir)
    folder = Location(spark, work_dir) / "streams" / name
    job_factories = {
        "bureau-table": lambda: maintain_bureau_table(
            stream_df, tables["bureau"], folder
        ),
        "bureau-months": lambda: maintain_bureau_months(
            stream_df, tables["bureau"], folder
        ),
        "installments": lambda: maintain_installment_features(stream_df, folder),
        "peer-ratios": lambda: append_peer_ratios(stream_df, tables, folder),
        "scores": lambda: append_scores(stream_df, tables, folder, training),
    }
    job = job_factories[name]()
    if interval is None:
        job.catch_up()
    else:
        job.start(interval).awaitTermination()
    return job.read()
