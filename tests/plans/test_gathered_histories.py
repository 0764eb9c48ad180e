"""Large history tables with few rows per applicant are repartitioned before wide aggregations."""

import re

import pytest
from pyspark.sql.functions import lit, nullif, pmod, xxhash64

from riskloom.plans.histories.bureau import summarise_bureau
from riskloom.plans.histories.previous import summarise_previous
from riskloom.plans.lender import APPLICANT_ID, repartition_by_applicant, lender_tables
from riskloom.runtime import capacity
from tests.support.comparison import assert_rows
from tests.support.plans import get_physical_plan, shuffles


def treat_as_large(history_df, monkeypatch):
    rows_per_core = (
        history_df.count() / history_df.sparkSession.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(capacity, "MAX_ROWS_PER_TASK", rows_per_core / 1.5)


@pytest.mark.parametrize(
    ("name", "summarise"),
    [("bureau", summarise_bureau), ("previous_application", summarise_previous)],
)
def test_partial_aggregates_are_not_shuffled(
    spark, odd_dir, monkeypatch, name, summarise
):
    tables = lender_tables(spark, odd_dir)
    uniform_key = pmod(xxhash64(*tables[name].columns), lit(200))
    tables[name] = tables[name].withColumn(APPLICANT_ID, nullif(uniform_key, lit(0)))
    expected = summarise(tables)
    treat_as_large(tables[name], monkeypatch)
    summary = summarise(tables)
    final_operators = re.findall(
        r"\b(HashAggregate|Exchange)\b", get_physical_plan(summary)
    )[:3]
    assert final_operators == ["HashAggregate", "HashAggregate", "Exchange"]
    assert summary.columns == expected.columns
    assert_rows(summary, expected.collect())


def test_skips_repartition_when_history_is_skewed_to_one_applicant(
    spark, tiny_dir, monkeypatch
):
    tables = lender_tables(spark, tiny_dir)
    tables["bureau"] = bureau_df = tables["bureau"].withColumn(APPLICANT_ID, lit(1))
    treat_as_large(bureau_df, monkeypatch)
    assert shuffles(repartition_by_applicant(tables, "bureau", bureau_df)) == 0
