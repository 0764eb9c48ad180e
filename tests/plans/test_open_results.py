"""Tests for randomised and approximate jobs against brute-force pandas calculations."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.plans.applications.features import application_features
from riskloom.plans.applications.missing_values import model_impute
from riskloom.plans.encodings import categories, targets
from riskloom.plans.evaluation import ranking, splits
from riskloom.plans.histories.installments import approx_distinct_counts
from riskloom.plans.lender import AMOUNT_COLUMNS, EXTERNAL_SCORES, PEER_CATEGORIES
from tests.support.comparison import assert_rows, pairwise_auc
from tests.support.odd_tables import read_rows
from tests.support.training import FAST_TRAINING_CONFIG


def load(data_dir, table_name):
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def pooled(data_dir):
    split_pdfs = {
        split: load(data_dir, f"application_{split}") for split in ("train", "test")
    }
    return (
        pd.concat(split_pdfs, names=["split"])
        .reset_index(level=0)
        .reset_index(drop=True)
    )


def test_standard_application_features(spark, odd_dir):
    key_cols = ["split", "sk_id_curr"]
    features_df = application_features(spark, odd_dir, training=FAST_TRAINING_CONFIG)
    actual = features_df.toPandas().set_index(key_cols).sort_index()
    source = (
        pooled(odd_dir).query("code_gender != 'XNA'").set_index(key_cols).sort_index()
    )
    document_flags = source.filter(like="flag_doc")
    score_cols = list(EXTERNAL_SCORES)
    income_by_org = source.groupby(["split", "organization_type"]).amt_income_total
    expected = {
        "days_employed": source.days_employed.replace(365243, np.nan),
        "new_doc_ind_sum": document_flags.sum(axis=1),
        "new_doc_ind_kurt": document_flags.kurtosis(axis=1),
        "new_live_ind_sum": source[["flag_mobile", "flag_phone", "flag_email"]].sum(
            axis=1
        ),
        "new_inc_by_org": income_by_org.transform("median"),
        "sources_count_na": source[score_cols].count(axis=1),
        **{column: source[column].fillna(actual[column]) for column in score_cols},
        "sources_prod_product": (actual[score_cols] + 0.1).prod(axis=1),
        "ext_sources_mean": actual[score_cols].mean(axis=1),
        "scores_std": actual[score_cols].std(axis=1),
    }
    assert np.isfinite(actual[score_cols]).all(axis=None)
    pd.testing.assert_frame_equal(
        actual[[*expected]], pd.DataFrame(expected), check_dtype=False
    )


def test_model_imputation_beats_mean_imputation_on_held_out_rows(spark, medium_dir):
    result = model_impute(spark, medium_dir, training=FAST_TRAINING_CONFIG).toPandas()
    assert (
        len(result) == 3 * len(pooled(medium_dir)) and np.isfinite(result.filled).all()
    )
    assert (result.original.isna() == (result.state == "missing")).all()
    for _, group in result.groupby("column_name"):
        observed, held_out = (
            group[group.state == state] for state in ("known", "hidden")
        )
        assert observed.filled.equals(observed.original)
        mse = ((held_out.filled - held_out.original) ** 2).mean()
        assert 0 < mse < ((observed.original.mean() - held_out.original) ** 2).mean()


def test_out_of_fold_statistics_match_fold_assignments(spark, odd_dir):
    encoded_df = targets.oof_target_encode(spark, odd_dir)
    fold_by_id = dict(encoded_df.select("sk_id_curr", "fold").collect())
    train = load(odd_dir, "application_train").assign(
        fold=lambda pdf: pdf.sk_id_curr.map(fold_by_id)
    )
    assert train.fold.value_counts().to_dict() == dict.fromkeys(
        range(1, 6), len(train) // 5
    )
    expected = []
    for column in PEER_CATEGORIES:
        for fold, fold_pdf in train.groupby("fold"):
            oof_stats = (
                train[train.fold != fold]
                .groupby(column)
                .agg(targets.AMOUNT_SPEC)
                .fillna(-999)
            )
            stats_by_category = dict(
                zip(oof_stats.index, oof_stats.to_numpy().tolist())
            )
            for key, category in zip(fold_pdf.sk_id_curr, fold_pdf[column]):
                expected.append(
                    (
                        key,
                        column,
                        category,
                        fold,
                        *stats_by_category.get(category, [None] * 32),
                    )
                )
    assert_rows(encoded_df, expected)


@pytest.mark.parametrize(
    ("wide", "long"),
    [
        (targets.oof_encoded_table, targets.oof_target_encode),
        (targets.target_encoded_table, targets.target_stats_encode),
    ],
)
def test_wide_encoded_tables_match_long_format(spark, odd_dir, wide, long):
    actual = {
        row.sk_id_curr: row.asDict()
        for row in wide(spark, odd_dir).drop("fold").collect()
    }
    expected = {key: {"sk_id_curr": key} for key in actual}
    for row in long(spark, odd_dir).collect():
        values = {
            name: value
            for name, value in row.asDict().items()
            if name.startswith("amt_")
        }
        expected[row.sk_id_curr] |= {
            f"{row.column_name}_{name}": values[name] for name in values
        }
    assert {len(row) for row in actual.values()} == {1 + 224}
    for key, row in actual.items():
        assert row == pytest.approx(expected[key])


def test_vocabulary_lists_every_level_in_order(spark, odd_dir):
    train = load(odd_dir, "application_train").select_dtypes(object)
    expected = []
    for column in train:
        expected += [
            (column, *level) for level in sorted(train[column].value_counts().items())
        ]
        expected.append((column, None, train[column].isna().sum()))
    actual = categories.one_hot_vocabulary(spark, odd_dir).orderBy("position").collect()
    assert [row[:4] for row in actual] == [
        (i, *level) for i, level in enumerate(expected)
    ]
    assert len({row.dummy_name.lower() for row in actual}) == len(actual)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    applications = pooled(data_dir)
    actual = {
        row[:3]: row[3:]
        for row in targets.approx_group_median(spark, data_dir).collect()
    }
    for column in [*categories.EMPLOYMENT_CATEGORIES, "code_gender"]:
        for category, group in applications.groupby(column):
            for amount_col in AMOUNT_COLUMNS:
                values = group[amount_col].dropna()
                count, estimate = actual.pop((column, category, amount_col))
                assert count == len(values) and (estimate is None) == values.empty
                assert (
                    max((values < estimate).sum(), (values > estimate).sum())
                    <= 0.505 * count
                )
    assert not actual


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = (
        approx_distinct_counts(spark, data_dir)
        .toPandas()
        .set_index("sk_id_curr")
        .sort_index()
    )
    by_applicant = load(data_dir, "installments_payments").groupby("sk_id_curr")
    assert list(actual.pop("instal_count")) == list(by_applicant.size())
    for name, estimates in actual.items():
        exact = by_applicant[name.removesuffix("_distinct")].nunique().to_numpy()
        assert (abs(estimates - exact) <= np.maximum(exact > 0, 0.05 * exact)).all()


def test_approx_roc_auc_is_within_tolerance(spark, small_dir):
    train = load(small_dir, "application_train")
    actual = {
        name: metrics
        for name, *metrics in ranking.approx_roc_auc(spark, small_dir).collect()
    }
    for score_col in EXTERNAL_SCORES:
        scored = train.dropna(subset=score_col)
        auc = pytest.approx(
            pairwise_auc(zip(scored.target, -scored[score_col])), abs=0.002
        )
        assert actual[score_col] == [
            scored.target.sum(),
            (scored.target == 0).sum(),
            auc,
        ]


def test_splits_cover_every_application_with_exact_sizes(spark, odd_dir):
    labels = list(
        load(odd_dir, "application_train")[["sk_id_curr", "target"]].itertuples(False)
    )
    jobs = [splits.holdout_split, splits.kfold_assign, splits.stratified_kfold_assign]
    for job, expected_sizes in zip(jobs, [[60, 180], [48] * 5, [48] * 5]):
        assigned_df = job(spark, odd_dir)
        assert_rows(assigned_df.select("sk_id_curr", "target"), labels)
        assert (
            sorted(assigned_df.toPandas().iloc[:, 2].value_counts()) == expected_sizes
        )


def test_sample_returns_ten_percent_of_rows_unchanged(spark, odd_dir):
    rows_by_id = {
        row["sk_id_curr"]: row.values()
        for row in read_rows(odd_dir, "application_train")
    }
    sample_df = splits.sample_rows(spark, odd_dir)
    sampled_ids = {row.sk_id_curr for row in sample_df.collect()}
    assert len(sampled_ids) == len(rows_by_id) // 10
    assert_rows(sample_df, [rows_by_id[key] for key in sampled_ids])
    assert sampled_ids != {
        row.sk_id_curr for row in splits.sample_rows(spark, odd_dir, seed=1).collect()
    }


def test_stable_assignments_are_unchanged_when_other_rows_are_removed(
    spark, tiny_dir, tmp_path
):
    load(tiny_dir, "application_train")[::-3].to_parquet(
        tmp_path / "application_train.parquet"
    )
    subset_df, full_df = (
        splits.stable_split_assign(spark, path) for path in (str(tmp_path), tiny_dir)
    )
    assert set() < set(subset_df.collect()) < set(full_df.collect())
