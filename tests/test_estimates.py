"""Validate the approximate reports and the audit sample against exact results."""

from __future__ import annotations

from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import desc, hll_sketch_agg, lit

from tests.support import assert_same_rows, rows_of, fetch_sql_rows
from wardflow.plans import stays as stay_jobs
from wardflow.plans import treatments
from wardflow.reports import estimates, stays
from wardflow.sources.extract import Extract


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_patient_counts_are_within_five_percent(spark, folder):
    monthly_patients = fetch_sql_rows(
        folder,
        """
        SELECT treatment_id, date_trunc('month', start_date)::DATE, list(DISTINCT patient_id)
        FROM treatment_result
        WHERE treatment_id IS NOT NULL AND patient_id IS NOT NULL AND start_date IS NOT NULL
        GROUP BY 1, 2 ORDER BY 1, 2
        """,
    )
    estimated = rows_of(treatments.approx_patients_treated(spark, folder))
    cumulative_patients = defaultdict(set)
    for (treatment_id, month, patient_ids), row in zip(
        monthly_patients, estimated, strict=True
    ):
        cumulative_patients[treatment_id].update(patient_ids)
        assert row[:2] == (treatment_id, month)
        assert row[2:] == pytest.approx(
            (len(patient_ids), len(cumulative_patients[treatment_id])), rel=0.05
        )


def test_sketches_merge_across_overlapping_batches(spark, awkward_dir, warehouse):
    courses_df = Extract(spark, awkward_dir).read("treatment_result")
    estimates.update_patient_sketches(
        warehouse, courses_df.where("start_date < '2021-06-25'")
    )
    second_batch_df = courses_df.where("start_date > '2021-06-15'")
    merged_df = estimates.patients_treated(
        estimates.update_patient_sketches(warehouse, second_batch_df)
    )
    assert_same_rows(merged_df, treatments.approx_patients_treated(spark, awkward_dir))


def test_estimates_do_not_depend_on_row_order_or_duplicates(spark):
    def estimate_patient_count(patients_df):
        sketch_df = patients_df.agg(hll_sketch_agg("id", 14).alias("patients"))
        group_columns = dict.fromkeys(["treatment_id", "month_start"], lit(1))
        return estimates.patients_treated(
            sketch_df.withColumns(group_columns)
        ).collect()

    asc_df = spark.range(0, 20_000, 1, 1)
    desc_df = spark.range(19_999, -1, -1, 1)
    assert (
        estimate_patient_count(asc_df)
        == estimate_patient_count(desc_df)
        == estimate_patient_count(asc_df.union(desc_df))
    )


def test_quantiles_are_observed_durations_within_rank_tolerance(spark, folder):
    treatment_durations = fetch_sql_rows(
        folder,
        """
        SELECT treatment_id, list_sort(list((epoch_us(end_date) - epoch_us(start_date)) / 3.6e9))
        FROM (SELECT DISTINCT * FROM treatment_result)
        WHERE treatment_id IS NOT NULL AND end_date >= start_date
        GROUP BY 1 ORDER BY 1
        """,
    )
    estimated = rows_of(treatments.approx_course_quantiles(spark, folder))
    for (treatment_id, hours), row in zip(treatment_durations, estimated, strict=True):
        count, rank_tolerance = len(hours), len(hours) / 100 + 1
        assert row[:2] == (treatment_id, count)
        assert row[2] <= row[3] <= row[4]
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            acceptable_values = [
                h
                for rank, h in enumerate(hours, 1)
                if abs(rank - quantile * count) <= rank_tolerance
            ]
            assert pytest.approx(value) in acceptable_values


def test_sample_has_exact_stratum_sizes_and_no_id_bias(spark, folder):
    strata = fetch_sql_rows(
        folder,
        """
        SELECT date_trunc('month', admission_date)::DATE,
            CASE lower(rtrim(discharge_type, ' '))
                WHEN 'recover' THEN 'recover' WHEN 'dead' THEN 'dead' ELSE 'other' END,
            list_sort(list(admission_id))
        FROM admission WHERE admission_date IS NOT NULL GROUP BY 1, 2
        """,
    )
    sample = stay_jobs.audit_sample(spark, folder).collect()
    relative_ranks = []
    assert len({row.admission_id for row in sample}) == len(sample)
    for month, outcome, ids in strata:
        stratum_sample = [
            row for row in sample if (row.month_start, row.outcome) == (month, outcome)
        ]
        assert len(stratum_sample) == min(20, len(ids))
        assert {row[3:] for row in stratum_sample} == {
            (len(ids), len(ids) / len(stratum_sample))
        }
        relative_ranks += [
            (ids.index(row.admission_id) + 0.5) / len(ids) for row in stratum_sample
        ]
    assert 0.4 < mean(relative_ranks) < 0.6


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    admissions_df = Extract(spark, sample_dir).read("admission")
    shuffled_df = admissions_df.repartition(5).sortWithinPartitions(
        desc("admission_id")
    )
    sample = rows_of(stays.audit_sample(admissions_df, seed=1))
    assert rows_of(stays.audit_sample(shuffled_df, seed=1)) == sample
    assert rows_of(stays.audit_sample(admissions_df, seed=2)) != sample
