"""Test stream recovery from a failure after output is written but before Spark commits the batch."""

from contextlib import contextmanager
from math import inf

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.models.boosting import Classifier
from riskloom.plans.histories.installments import summarise_installments
from riskloom.plans.lender import lender_tables
from riskloom.sources.change_tables import UpsertTable
from riskloom.sources.versions import VersionStore
from riskloom.streaming.folders import STREAM_SCHEMAS, run_stream
from riskloom.streaming.installments import maintain_installment_features
from riskloom.streaming.job import StreamingJob, foreach_batch
from tests.support.comparison import assert_rows
from tests.support.training import FAST_TRAINING_CONFIG


@pytest.fixture
def replay(spark, tiny_dir, tmp_path, monkeypatch):
    """Feed batches to a stream, fail right after the last batch's first write, then restart."""
    publish = VersionStore.publish

    @contextmanager
    def publish_then_fail(store, label=""):
        with publish(store, label) as version:
            yield version
        raise InterruptedError

    def run(name, batches, data_dir=tiny_dir, restart_data_dir=None):
        def process_available(tables_dir):
            return run_stream(
                spark,
                tables_dir,
                str(tmp_path),
                name=name,
                inbox=input_dir,
                training=FAST_TRAINING_CONFIG,
            )

        input_dir = str(tmp_path / "inbox")
        for batch_df in batches[:-1]:
            batch_df.write.mode("append").parquet(input_dir)
            process_available(data_dir)
        batches[-1].write.mode("append").parquet(input_dir)
        with monkeypatch.context() as patch:
            patch.setattr(VersionStore, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                process_available(restart_data_dir or data_dir)
        return process_available(restart_data_dir or data_dir)

    return run


def test_installment_features_match_batch_job(spark, odd_dir, replay):
    tables = lender_tables(spark, odd_dir)
    result_df = replay(
        "installments", tables["installments_payments"].randomSplit([1.0] * 3, seed=1)
    )
    assert_rows(result_df, summarise_installments(tables).collect())


def test_bureau_months_aggregates_credits_across_batches(frame, replay, tmp_path):
    credits = [
        (1, 10, "Active"),
        (2, 10, "Closed"),
        (3, 20, "active"),
        (4, 30, "Active"),
    ]
    bureau_df = frame(
        credits, "sk_id_bureau bigint, sk_id_curr bigint, credit_active string"
    )
    bureau_df.write.parquet(str(tmp_path / "tables" / "bureau.parquet"))
    batch_rows = [
        [(1, -5, "OK"), (3, None, None), (99, -1, "OK")],
        [(2, -9, "OK"), (1, -5, "OK")],
        [(1, -1, "OK"), (3, None, "U")],
    ]
    batches = [frame(rows, STREAM_SCHEMAS["bureau-months"]) for rows in batch_rows]
    assert_rows(
        replay("bureau-months", batches, str(tmp_path / "tables")),
        [
            (10, -9, -1, 2, 4, -5, -1, 3, 3),
            (20, None, None, 2, 2, None, None, None, None),
        ],
    )


def test_late_and_malformed_lines_do_not_overwrite_newer_records(
    spark, frame, tiny_dir, replay
):
    bureau_df = lender_tables(spark, tiny_dir)["bureau"]
    existing_id = bureau_df.first().sk_id_bureau

    def make_lines_df(*records):
        rows = [
            (line_id, 1, day, f"{key},5,{status}" + "," * 12)
            for line_id, day, key, status in records
        ]
        df = frame(
            rows, "line_id bigint, file_id bigint, extracted_at int, line_text string"
        )
        return df.withColumn("extracted_at", df.extracted_at.cast("timestamp"))

    # Synthetic test data, including the line with an unclosed quote.
    batches = [
        make_lines_df((1, 20, existing_id, "Newest"), (5, 10, 1, "Second")),
        make_lines_df(
            (9, 15, existing_id, "Late"),
            (4, 10, 1, "First"),
            (10, 30, existing_id, '"Broken'),
        ),
    ]
    result_df = replay("bureau-table", batches)
    assert result_df.count() == bureau_df.count() + 1
    upserted_df = result_df.dropna(subset="line_id").select(
        "sk_id_bureau", "credit_active", "days_credit"
    )
    assert_rows(upserted_df, [(existing_id, "Newest", None), (1, "Second", None)])


def test_peer_ratios_reuse_initial_means_after_restart(
    spark, tiny_dir, replay, tmp_path
):
    template_df = lender_tables(spark, tiny_dir)["application_test"].limit(1)

    def make_applications_df(*rows):
        values = ", ".join(
            f"({key}L AS sk_id_curr, '{gender}' AS code_gender, {credit}D AS amt_credit)"
            for key, gender, credit in rows
        )
        defaults_df = template_df.drop("sk_id_curr", "code_gender", "amt_credit")
        return defaults_df.selectExpr("*", f"inline(array({values}))")

    train_df = make_applications_df(
        (1, "F", 10), (2, "F", 30), (3, "M", 0), (4, "XNA", 999)
    )
    train_df.write.parquet(str(tmp_path / "tables" / "application_train.parquet"))
    batches = [
        make_applications_df((5, "F", 40), (6, "XNA", 1)),
        make_applications_df((7, "M", 1), (8, "X", 1)),
    ]
    ratios_df = replay("peer-ratios", batches, str(tmp_path / "tables"), "/no/inputs")
    actual_df = ratios_df.select("sk_id_curr", "code_gender_amt_credit_ratio")
    assert_rows(actual_df, [(5, 2.0), (7, inf), (8, None)])


def test_streaming_scores_match_saved_model_batch_scores(
    spark, tiny_dir, replay, folder
):
    test_df = lender_tables(spark, tiny_dir)["application_test"]
    scores_df = replay(
        "scores", test_df.randomSplit([1.0] * 2, seed=1), restart_data_dir="/no/inputs"
    )
    history_df = summarise_installments(lender_tables(spark, tiny_dir))
    model = Classifier.load(folder / "streams" / "scores" / "model")
    expected_df = model.score(test_df.join(history_df, "sk_id_curr", "left")).select(
        *scores_df.columns
    )
    assert_rows(scores_df, expected_df.collect())


def test_upsert_stream_recovers_from_failure_during_compaction(
    spark, folder, monkeypatch
):
    input_dir = (folder / "inbox").path
    publish = VersionStore.publish
    updates_df = spark.range(0, 300, numPartitions=30).selectExpr(
        "id % 47 AS key", "id AS day"
    )
    updates_df.write.parquet(input_dir)
    stream_df = (
        spark.readStream.schema(updates_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    table = UpsertTable(folder / "table", ["key"], newest_by=["day"])
    job = StreamingJob(foreach_batch(stream_df, table.upsert), folder, table.read)

    @contextmanager
    def fail_before_compaction_commit(store, label=""):
        with publish(store, label) as version:
            yield version
            if label.startswith("merged"):
                raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(VersionStore, "publish", fail_before_compaction_commit)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.catch_up()
    job.catch_up()
    assert len(table.superseded()) > 20
    assert_rows(job.read(), updates_df.groupBy("key").max("day").collect())


def test_stream_runs_with_processing_time_trigger(spark, tiny_dir, folder):
    payments_df = lender_tables(spark, tiny_dir)["installments_payments"]
    input_dir = (folder / "inbox").path
    payments_df.repartition(2).write.parquet(input_dir)
    stream_df = (
        spark.readStream.schema(payments_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    job = maintain_installment_features(stream_df, folder / "job")
    query = job.start("0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    total_count = sum(row.instal_count for row in job.read().collect())
    assert total_count == payments_df.dropna(subset="sk_id_curr").count()
