"""Tests that the scorer filters out unrelated histories only for correctness or performance."""

import pytest

from riskloom.operators.fitted_parts import ArtifactStore
from riskloom.operators.joins import Lookup
from riskloom.plans.lender import (
    APPLICANT_ID,
    get_valid_application_keys,
    lender_tables,
)
from riskloom.plans.modelling import deployment
from tests.support.plans import broadcasts, shuffles


def test_vocabulary_is_fitted_only_on_selected_keys(frame):
    df = frame(
        [(1, "own"), (1, "own"), (2, "other"), (None, "nobody")], "id int, kind string"
    )
    artifacts = ArtifactStore(
        learn_from={"loans": Lookup.compute(frame([(1,)], "id int"), ["id"])}
    )
    levels = artifacts.vocabulary("loans", df).levels
    assert [(level.category, level.row_count) for level in levels] == [
        ("own", 2),
        (None, 0),
    ]
    assert len(artifacts.vocabulary("cards", df).levels) == 4


def test_fit_scorer_avoids_payments_shuffle_and_ignores_unmatched_categories(
    spark, tiny_dir, folder, monkeypatch
):
    source_tables = lender_tables(spark, tiny_dir)
    history_names = (*deployment._APPLICANT_HISTORY_TABLES, "bureau_balance")
    unmatched_df = spark.sql(
        "SELECT -1L AS sk_id_curr, -1L AS sk_id_bureau, 'new' AS kind"
    )
    for name in history_names:
        source_tables[name] = source_tables[name].unionByName(
            unmatched_df, allowMissingColumns=True
        )
    monkeypatch.setattr(deployment, "lender_tables", lambda *_: source_tables)

    def check_inputs_and_abort(tables, artifacts, training):
        assert shuffles(tables["installments_payments"]) == 0
        for name in history_names:
            assert artifacts.vocabulary(name, tables[name], ["kind"]).names == [
                "kind_nan"
            ]
        raise InterruptedError

    monkeypatch.setattr(deployment, "_build_matrix", check_inputs_and_abort)
    with broadcasts(spark, allowed=False), pytest.raises(InterruptedError):
        deployment.fit_scorer(spark, tiny_dir, folder.path)


@pytest.mark.parametrize("few", [True, False])
def test_prefilter_keeps_exactly_the_credits_of_scored_applicants(spark, tiny_dir, few):
    tables = lender_tables(spark, tiny_dir)
    tables["application_train"] = tables["application_train"].limit(0)
    applicant_ids = {
        row[APPLICANT_ID] for row in get_valid_application_keys(tables).collect()
    }
    bureau_df = tables["bureau"]
    expected = sorted(
        row.sk_id_bureau
        for row in bureau_df.collect()
        if row[APPLICANT_ID] in applicant_ids
    )
    with broadcasts(spark, allowed=few):
        deployment._prefilter_histories(tables)
    assert sorted(row.sk_id_bureau for row in tables["bureau"].collect()) == expected
    assert 0 < len(expected) < bureau_df.count()
