"""Jobs with a SQL equivalent match DuckDB's results on typical, edge-case and empty tables."""

import importlib
from pathlib import Path

import pytest

from riskloom import plans
from riskloom.plans.equivalent_sql import equivalent_sql
from tests.support.comparison import assert_matches_sql
from tests.support.plans import get_physical_plan

SQL_FILES = sorted(Path(plans.__file__).parent.glob("*/*.sql"))
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def find_job_for_sql_file(sql_path):
    package = f"{plans.__name__}.{sql_path.parent.name}"
    module_names = (path.stem for path in sql_path.parent.glob("[a-z]*.py"))
    namespaces = (
        vars(importlib.import_module(f"{package}.{name}")) for name in module_names
    )
    return next(
        namespace[sql_path.stem]
        for namespace in namespaces
        if sql_path.stem in namespace
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir", "no_history_dir"])
@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_equivalent_sql(spark, request, statement, tables):
    job = find_job_for_sql_file(statement)
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result, equivalent_sql(job), data_dir)
