"""Tests for the status reported on each run by jobs that maintain a persisted summary."""

from riskloom.plans.histories.credit_card import store_card_exposure
from riskloom.plans.histories.pos_cash import refresh_arrears
from tests.support.comparison import assert_rows


def test_card_exposure_is_overwritten_only_when_forced(frame, folder):
    schema = "sk_id_curr long, amt_balance double"
    old_df = frame([(1, 5.0), (1, 7.0), (None, 9.0)], schema)
    new_df = frame([(2, None)], schema)
    assert_rows(store_card_exposure(folder, old_df), [(1, "built", 2, 7.0)])
    assert_rows(store_card_exposure(folder, new_df), [(1, "skipped", 2, 7.0)])
    assert_rows(
        store_card_exposure(folder, new_df, force=True), [(2, "built", 1, None)]
    )


def test_refresh_arrears_reports_row_changes_from_latest_batch(frame, folder):
    schema = "sk_id_curr long, months_balance int, sk_dpd int, sk_dpd_def int"
    refresh_arrears(folder, frame([(1, -3, 0, 0), (2, -3, 4, 0)], schema), "may")
    arrears_df = refresh_arrears(
        folder, frame([(2, -2, 8, 0), (3, -2, None, 0)], schema), "june"
    )
    assert_rows(
        arrears_df.select("sk_id_curr", "change_kind", "pos_sk_dpd_mean", "pos_count"),
        [(1, "unchanged", 0.0, 1), (2, "updated", 6.0, 2), (3, "inserted", None, 1)],
    )
