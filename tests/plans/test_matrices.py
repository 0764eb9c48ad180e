"""Tests for the full feature tables behind job outputs and reuse of saved results on restart."""

import re
from itertools import compress
from pathlib import Path

import pandas as pd
import pytest

from riskloom.operators.columns import string_columns
from riskloom.operators.summaries import Measures
from riskloom.plans.applications import features, ratios
from riskloom.plans.histories import bureau, installments, previous
from riskloom.plans.histories.bureau_months import bureau_balance_averages
from riskloom.plans.histories.credit_card import summarise_cards
from riskloom.plans.lender import lender_tables
from riskloom.plans.matrices import shop
from riskloom.plans.schemas import SCHEMAS
from tests.support.comparison import assert_rows

SHARE_PREFIXES = {
    "bureau": "buro",
    "previous_application": "prev",
    "pos_cash_balance": "pos",
    "credit_card_balance": "cc",
}


@pytest.mark.parametrize(
    ("spec", "size"),
    [
        (bureau.FULL_SPEC, 28),
        (bureau.LEAN_SPEC, 20),
        (previous.FULL_SPEC, 30),
        (previous.LEAN_SPEC, 20),
        (installments.FULL_SPEC, 37),
        (installments.WIDE_SPEC, 35),
        (installments.MEDIUM_SPEC, 25),
        (installments.LEAN_SPEC, 21),
    ],
)
def test_spec_has_expected_number_of_statistics(spec, size):
    assert len(Measures(spec).names) == size


def test_pooled_applications_have_ten_ratios_and_no_missing_level(spark, tiny_dir):
    columns = features.build_applications(
        lender_tables(spark, tiny_dir), features.POOLED_CONFIG
    ).columns
    assert len(set(columns) & set(ratios.ALL_RATIOS)) == 10
    assert {"new_doc_ind_kurt", "new_live_ind_sum"} < set(columns)
    assert any(name.startswith("name_contract_type_Term_loan_") for name in columns)
    assert not {"occupation_type_nan", "new_doc_ind_sum", "sources_count_na"} & set(
        columns
    )


@pytest.mark.parametrize("job", [bureau_balance_averages, shop.custom_feature_group])
def test_reuses_saved_summary_without_reading_inputs(spark, odd_dir, folder, job):
    expected = job(spark, odd_dir, folder.path).collect()
    assert_rows(job(spark, "/no/inputs", folder.path), expected)
    with pytest.raises(FileNotFoundError):
        job(spark, "/no/inputs", folder.path, force=True)


def test_aggregates_extra_credit_card_columns(frame):
    cards_df = frame(
        [(1, 2, 3.0, "x")], "sk_id_prev int, sk_id_curr int, fee double, brand string"
    )
    summary = summarise_cards({"credit_card_balance": cards_df}).first()
    assert (summary.cc_fee_sum, summary.cc_brand_x_mean, len(summary)) == (
        3,
        1,
        1 + 3 * 5 + 1,
    )


@pytest.mark.parametrize("name", SCHEMAS)
def test_csv_inputs_match_parquet_inputs(spark, tiny_dir, tmp_path, name):
    input_pdf = pd.read_parquet(
        Path(tiny_dir) / f"{name}.parquet", dtype_backend="numpy_nullable"
    )
    input_pdf.rename(columns=str.upper).to_csv(
        tmp_path / f"{name.upper()}.csv", index=False
    )
    csv_df, parquet_df = (
        lender_tables(spark, path)[name] for path in (str(tmp_path), tiny_dir)
    )
    assert csv_df.dtypes == parquet_df.dtypes
    expected = parquet_df.replace(float("nan"), None).replace(["", "NA", "nan"], None)
    assert_rows(csv_df, expected.collect())
