"""Test that query plans avoid redundant source scans and shuffles on large tables."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, get_query_plan, settings
from wardflow.integrity.rules import validate_rows
from wardflow.plans import audits, patients, stays
from wardflow.schema import ADMISSION, TREATMENT_RESULT
from wardflow.sources.extract import Extract


def count_table_scans(df, table: str) -> int:
    return get_query_plan(df, "formatted").count(f"/{table}.parquet]")


@pytest.mark.parametrize(
    "job", [stays.care_episodes, stays.readmissions_30_day, patients.patient_timeline]
)
def test_slicing_skewed_groups_adds_no_source_scans(spark, awkward_dir, request, job):
    unsliced_scans = count_table_scans(job(spark, awkward_dir), "admission")
    request.getfixturevalue("as_on_a_cluster")
    assert (
        count_table_scans(job(spark, awkward_dir), "admission") <= unsliced_scans == 1
    )


def test_foreign_key_check_scans_table_once(spark, awkward_dir, as_on_a_cluster):
    assert (
        count_table_scans(
            audits.check_foreign_key(spark, awkward_dir), "treatment_result"
        )
        == 1
    )


@pytest.mark.parametrize(
    "table", [ADMISSION, TREATMENT_RESULT], ids=lambda table: table.name
)
def test_bulk_validation_avoids_shuffle_and_matches_direct_validation(
    spark, sample_dir, table
):
    extract = Extract(spark, sample_dir)
    df = extract.read(table.name)
    # The patient table exceeds this broadcast threshold, while the invalid ids fit under it.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        direct_df = validate_rows(df, table, extract)
        bulk_df = validate_rows(df, table, extract, in_bulk=True)
        assert "Exchange hashpartitioning" in get_query_plan(direct_df)
        assert "Exchange hashpartitioning" not in get_query_plan(bulk_df)
        assert not bulk_df.where("verdict = 'unknown_patient'").isEmpty()
        assert_same_rows(bulk_df, direct_df)
