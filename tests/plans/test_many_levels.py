"""Jobs that do not output a column per category level support high-cardinality inputs."""

import pytest

from riskloom.operators.one_hot import MAX_LEVELS
from riskloom.plans.encodings.categories import one_hot_vocabulary
from riskloom.plans.histories.bureau import bureau_status_shares
from riskloom.plans.histories.credit_card import credit_card_status_stats
from riskloom.plans.histories.pos_cash import pos_cash_features

LEVEL_COUNT = MAX_LEVELS + 1000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write synthetic tables in which one applicant has a distinct status on every balance row."""
    output_dir = tmp_path_factory.mktemp("levels")
    applicant_expr = "1L AS sk_id_curr"
    status_expr = "string(id) AS name_contract_status"
    arrears_exprs = "0 AS months_balance", "0 AS sk_dpd", "0 AS sk_dpd_def"
    table_specs = {
        "application_train": (
            LEVEL_COUNT,
            "id AS sk_id_curr",
            "string(id) AS code_gender",
        ),
        "application_test": (0, applicant_expr),
        "bureau": (1, "1L AS sk_id_bureau", applicant_expr),
        "bureau_balance": (LEVEL_COUNT, "1L AS sk_id_bureau", "string(id) AS status"),
        "credit_card_balance": (LEVEL_COUNT, applicant_expr, status_expr),
        "pos_cash_balance": (LEVEL_COUNT, applicant_expr, status_expr, *arrears_exprs),
    }
    for name, (row_count, *exprs) in table_specs.items():
        spark.range(row_count).selectExpr(*exprs).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_vocabulary_indexes_every_level(spark, data_dir):
    levels = one_hot_vocabulary(spark, data_dir).toPandas().sort_values("position")
    assert list(levels.position) == list(range(LEVEL_COUNT + 1))
    assert list(levels.category) == [*sorted(map(str, range(LEVEL_COUNT))), None]


@pytest.mark.parametrize(
    ("job", "share"),
    [(bureau_status_shares, "share"), (credit_card_status_stats, "status_mean")],
)
def test_computes_share_for_every_status(spark, data_dir, job, share):
    shares = job(spark, data_dir).toPandas()[share]
    assert sorted(shares) == pytest.approx([0, *[1 / LEVEL_COUNT] * LEVEL_COUNT])


def test_fixed_statistics_do_not_require_vocabulary(spark, data_dir):
    assert (
        pos_cash_features(spark, data_dir).groupBy().sum("pos_count").first()[0]
        == LEVEL_COUNT
    )
