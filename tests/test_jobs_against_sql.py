"""Verify that every job with a SQL spec returns exactly the rows that the spec produces."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.support import assert_same_rows, get_query_plan, run_sql
from wardflow.plans.catalog import JOBS
from wardflow.plans.specs import get_sql_spec

JOBS_WITH_SQL_SPEC = [name for name, job in JOBS.items() if get_sql_spec(job)]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
JOBS_MARKDOWN = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
    encoding="utf-8"
)
# Output schemas specified in the documentation, keyed by job name.
DOCUMENTED_SCHEMAS = dict(
    re.findall(
        r"^\| `(\w+)` \|.*\| (\w+ \w+(?:, \w+ \w+)*) \|$", JOBS_MARKDOWN, re.MULTILINE
    )
)


def check_job_against_sql(spark, job_name: str, extract_dir: str):
    result_df = JOBS[job_name](spark, extract_dir)
    columns, expected = run_sql(extract_dir, get_sql_spec(JOBS[job_name]))
    assert result_df.columns == columns
    if job_name in DOCUMENTED_SCHEMAS:
        assert (
            ", ".join(map(" ".join, result_df.dtypes)) == DOCUMENTED_SCHEMAS[job_name]
        )
    assert_same_rows(result_df, expected)
    return result_df, expected


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_on_realistic_extract(spark, sample_dir, name):
    result_df, expected = check_job_against_sql(spark, name, sample_dir)
    assert expected
    assert not [
        operator for operator in SLOW_OPERATORS if operator in get_query_plan(result_df)
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_on_edge_cases_with_cluster_query_plans(
    spark, awkward_dir, as_on_a_cluster, name
):
    _, expected = check_job_against_sql(spark, name, awkward_dir)
    assert expected
