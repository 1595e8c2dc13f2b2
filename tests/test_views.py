from __future__ import annotations

import re
from datetime import date

import pytest

from tests.support import parse_ts, get_query_plan, rows_of, write_extract
from wardflow.plans import treatments, views
from wardflow.reports.views import REPORT_VIEWS

MAY = parse_ts("2021-05-01")
JUNE = parse_ts("2021-06-01")


@pytest.fixture
def small_ward(tmp_path) -> str:
    return write_extract(
        tmp_path,
        patient=[(1, "Ana", "Li", date(1981, 1, 1), "F"), (2,)],
        admission=[(1, 1, MAY, JUNE), (2, 1, JUNE), (3, 2)],
        bed=[(bed_id, 1) for bed_id in range(1, 6)],
        patient_bed=[
            (1, 1, 1, MAY, JUNE),
            (2, 2, 1, MAY, parse_ts("2099-01-01")),
            (3, 3, 2, MAY, JUNE),
            (4, 3, 2, JUNE),
            (5, 4),
            (6, None, 1, MAY),
        ],
        treatment_result=[(1, 1), (2, 2), (3, 2, None, None, MAY, JUNE)],
    )


def test_released_and_unused_beds_are_unoccupied(spark, small_ward):
    views.unoccupied_beds(spark, small_ward)
    assert rows_of(spark.sql("SELECT bed_id FROM unoccupied_beds")) == [
        (1,),
        (2,),
        (5,),
    ]


def test_registers_temp_views_and_sql_functions(spark, small_ward):
    views.sql_over_views(spark, small_ward, clock=parse_ts("2021-06-11"))
    assert all(spark.catalog.getTable(name).isTemporary for name in REPORT_VIEWS)
    result = spark.sql(
        "SELECT id, age_of_patient(id), length_of_admission(id) FROM range(1, 5)"
    )
    assert rows_of(result) == [(1, 40, 31), (2, None, 10), (3, None, 0), (4, None, 0)]
    assert spark.sql("SELECT age_of_patient(1), length_of_admission(NULL)").first() == (
        40,
        0,
    )


def test_worklist_pushes_physician_filter_down_to_scan(spark, small_ward):
    worklist = treatments.physician_worklist(spark, small_ward, physician_id=2)
    assert [row.treatment_result_id for row in worklist.collect()] == [2]
    assert "EqualTo(physician_id,2), IsNull(end_date)" in get_query_plan(
        worklist, "formatted"
    )
    assert treatments.physician_worklist(spark, small_ward, physician_id=9).isEmpty()


def test_defining_views_triggers_no_spark_jobs(spark, sample_dir):
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    views.sql_over_views(spark, sample_dir)
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before


@pytest.mark.parametrize(
    "report", [views.patient_distribution, views.conditions_and_prognosis]
)
def test_hot_patient_keys_are_detected_by_sampling(spark, sample_dir, report):
    plan_lines = get_query_plan(report(spark, sample_dir)).splitlines()
    # The key count reads the projections that tag each join side. Each projection must sit
    # directly above the hash-based sampling filter.
    projection_indices = [
        i for i, line in enumerate(plan_lines) if re.search(r"(true|[01]) AS ", line)
    ]
    assert projection_indices and all(
        "xxhash64" in plan_lines[i + 1] for i in projection_indices
    )


def test_patient_filter_is_pushed_down_to_all_tables(
    spark, small_ward, as_on_a_cluster
):
    report = views.patient_distribution(spark, small_ward)
    plan = get_query_plan(report.where("patient_id = 2"), "formatted")
    filtered_scan_schemas = re.findall(
        r"EqualTo\(patient_id,2\).*\nReadSchema: (.*)", plan
    )
    assert all(
        column in str(filtered_scan_schemas)
        for column in ("admission_date", "birth_date", "city")
    )
