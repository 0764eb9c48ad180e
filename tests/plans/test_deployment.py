"""A saved scorer applies the same transformations at inference time as during training."""

import shutil
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.plans.modelling.deployment import apply_scorer, score_new_applications
from riskloom.plans.schemas import SCHEMAS
from tests.support.exports import read_export
from tests.support.training import FAST_TRAINING_CONFIG


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return tmp_path_factory.mktemp("scorer")


@pytest.fixture(scope="module")
def scores(spark, small_dir, work):
    scored_df = score_new_applications(
        spark, small_dir, str(work), training=FAST_TRAINING_CONFIG
    )
    return scored_df.toPandas().set_index("sk_id_curr").sort_index()


def kept(data_dir, split):
    applications = pd.read_parquet(Path(data_dir) / f"application_{split}.parquet")
    return (
        applications.query("code_gender != 'XNA'").set_index("sk_id_curr").sort_index()
    )


def test_statistics_are_fitted_on_training_data_only(small_dir, work, scores):
    train = kept(small_dir, "train")
    test = kept(small_dir, "test")
    payments = pd.read_parquet(Path(small_dir) / "installments_payments.parquet")
    medians = train.groupby("organization_type").amt_income_total.median()
    means = train.groupby("name_income_type").amt_credit.mean()
    expected = {
        "new_inc_by_org": test.organization_type.map(medians),
        "name_income_type_amt_credit_ratio": test.amt_credit
        / test.name_income_type.map(means),
        "instal_count": payments.groupby("sk_id_curr").size().reindex(test.index),
    }
    pd.testing.assert_frame_equal(
        scores[[*expected]], pd.DataFrame(expected), check_dtype=False
    )
    assert scores.score.corr(test.ext_source_2) < -0.2
    assert len(read_export(work / "scores")) == len(test)


def test_scores_rows_independently_without_training_data(
    spark, small_dir, work, scores, tmp_path
):
    for name in SCHEMAS:
        if not name.startswith("application"):
            shutil.copy(Path(small_dir) / f"{name}.parquet", tmp_path)
    table = pq.read_table(Path(small_dir) / "application_test.parquet")
    rows = [row for row in table.to_pylist() if row["code_gender"] != "XNA"][:20]
    # Add a synthetic applicant with categories not seen during training.
    unseen = {name: "new" for name, value in rows[0].items() if isinstance(value, str)}
    new_batch = pa.Table.from_pylist(
        [*rows, {**rows[0], **unseen, "sk_id_curr": -1}], table.schema
    )
    pq.write_table(new_batch, tmp_path / "application_test.parquet")

    new_scores = (
        apply_scorer(spark, str(tmp_path), str(work)).toPandas().set_index("sk_id_curr")
    )
    assert (
        0 < new_scores.score[-1] < 1 and new_scores.loc[-1].drop("score").isna().all()
    )
    rescored = new_scores.drop(-1)
    pd.testing.assert_frame_equal(
        rescored, scores.loc[rescored.index], check_dtype=False
    )
