"""Test queries against their reference SQL on data that includes edge cases."""

import re

import pytest

from fleetlens.catalog import JOBS
from tests.compare import assert_same_rows, run_sql
from tests.plans import get_plan_text
from tests.statements import STATEMENTS, run_selected


@pytest.fixture(scope="module")
def results(request, spark, odd_tables):
    def run_job(name):
        df = JOBS[name](spark, odd_tables)
        return df, [tuple(row) for row in df.collect()]

    return run_selected(request, run_job)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, odd_tables, name):
    df, rows = results[name].result()
    expected_dtypes, expected_rows = run_sql(STATEMENTS[name], odd_tables)
    assert df.dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)
    assert rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_has_no_cross_joins_python_udfs_or_unpartitioned_windows(results, name):
    df, _ = results[name].result()
    plan = get_plan_text(df, "simple")
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
