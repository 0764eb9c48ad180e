"""Test that the CLI exposes every operator and never overwrites a report."""

import inspect

import pytest
from pyspark.errors import AnalysisException

from riskloom.llm import cli
from tests.support.odd_tables import read_rows


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_options_match_function_signature(name):
    work_dir = ["work"] if name == "archive-pages" else []
    options = vars(cli.build_parser().parse_args([name, "tables", "report", *work_dir]))
    assert (options.pop("job"), options.pop("output")) == (name, "report")
    inspect.signature(cli.JOBS[name]).bind("spark", **options)


def test_existing_report_is_not_overwritten(spark, tiny_dir, tmp_path):
    argv = ["audit-tokens", tiny_dir, report_path := str(tmp_path / "report")]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    assert spark.read.parquet(report_path).count() == len(
        read_rows(tiny_dir, "documents")
    )
