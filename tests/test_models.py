"""Test models for holdout accuracy, data leakage, and recovery of simulated effects."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, to_date

from tests.support import rows_of, fetch_sql_rows, write_extract
from wardflow.models import forecast, outcomes, segments
from wardflow.plans import models
from wardflow.sources.extract import Extract

DAILY_COUNTS_SQL = """
SELECT lower(trim(state_name, ' ')) AS state, admission_date::DATE, count(DISTINCT admission_id)
FROM admission JOIN patient_address USING (patient_id)
WHERE state <> '' AND admission_date IS NOT NULL GROUP BY 1, 2
"""
HOLDOUT_QUERIES = {
    models.predict_mortality: """
        SELECT admission_id, lower(rtrim(discharge_type, ' ')) = 'dead'
        FROM admission JOIN patient USING (patient_id)
        WHERE lower(rtrim(discharge_type, ' ')) IN ('recover', 'dead') AND patient_id % 5 = 0
        """,
    models.predict_stay_length: """
        SELECT admission_id, date_diff('day', admission_date, discharge_date)
        FROM admission JOIN patient USING (patient_id)
        WHERE discharge_date >= admission_date AND patient_id % 5 = 0
        """,
    models.predict_treatment_effect: """
        SELECT DISTINCT treatment_result_id, lower(rtrim(course_result, ' ')) = 'effective'
        FROM treatment_result JOIN patient USING (patient_id)
        WHERE lower(rtrim(course_result, ' ')) IN ('effective', 'ineffective')
            AND patient_id % 5 = 0
        """,
}


def area_under_roc(rows: list[tuple]) -> float:
    labels = np.array([row[1] for row in rows])
    ranks = pd.Series([row[2] for row in rows]).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    ("job", "scale", "least_area"),
    [
        (models.predict_mortality, "sf0.01", 0.60),
        (models.predict_mortality, "sf0.1", 0.68),
        (models.predict_treatment_effect, "sf0.01", 0.63),
        (models.predict_treatment_effect, "sf0.1", 0.63),
    ],
)
def test_classifiers_meet_minimum_auc_and_are_calibrated(
    spark, data_root, job, scale, least_area
):
    rows = rows_of(job(spark, str(data_root / scale)))
    assert area_under_roc(rows) >= least_area
    assert mean(row[2] for row in rows) == pytest.approx(
        mean(row[1] for row in rows), abs=0.05
    )


def test_stay_length_model_outperforms_mean_baseline(spark, sample_dir):
    _, actual, predicted = np.array(
        rows_of(models.predict_stay_length(spark, sample_dir))
    ).T
    assert np.mean((actual - predicted) ** 2) <= 0.9 * actual.var()


@pytest.mark.parametrize("job", HOLDOUT_QUERIES)
def test_job_scores_every_holdout_row_and_saves_model(
    spark, awkward_dir, tmp_path, job
):
    rows = rows_of(job(spark, awkward_dir, str(tmp_path / "model")))
    assert [row[:2] for row in rows] == sorted(
        fetch_sql_rows(awkward_dir, HOLDOUT_QUERIES[job])
    )
    assert all(0 <= row[2] < math.inf for row in rows)
    assert (tmp_path / "model" / "metadata").is_dir()


@pytest.mark.parametrize(
    ("predict", "table", "column", "altered"),
    [
        (outcomes.predict_mortality, "admission", "discharge_type", "'Dead'"),
        (outcomes.predict_stay_length, "admission", "discharge_date", "admission_date"),
        (
            outcomes.predict_treatment_effect,
            "treatment_result",
            "course_result",
            "'Effective'",
        ),
    ],
)
def test_holdout_labels_do_not_leak(
    spark, data_root, tmp_path, predict, table, column, altered
):
    extract = Extract(spark, str(data_root / "sf0.001"))
    read = extract.read
    altered_df = read(table).withColumn(
        column, expr(f"if(patient_id % 5 = 0, {altered}, {column})")
    )

    def get_scores(df, model_name: str) -> dict[int, float]:
        scored_df = predict(df, extract, str(tmp_path / model_name))
        return {row[0]: row[2] for row in scored_df.collect()}

    before = get_scores(read(table), "before")
    after = get_scores(altered_df, "after")
    assert {key: after[key] for key in before} == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    extract_dir = str(data_root / scale)
    counts = Counter(
        {
            (state, day): n
            for state, day, n in fetch_sql_rows(extract_dir, DAILY_COUNTS_SQL)
        }
    )
    days = [date(2021, 5, 6) + timedelta(n) for n in range(56)]
    states = sorted({state for state, day in counts if day < days[0]})
    rows = rows_of(models.forecast_admissions(spark, extract_dir))
    assert [row[:3] for row in rows] == [
        (s, d, counts[s, d]) for s in states for d in days
    ]
    model_sse = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    baseline_sse = sum(
        (actual - counts[s, d - timedelta(7)]) ** 2 for s, d, actual, _ in rows
    )
    assert model_sse <= 0.9 * baseline_sse


def test_forecast_ignores_same_day_and_future_data(spark, sample_dir, tmp_path):
    read = Extract(spark, sample_dir).read
    start = date(2021, 5, 6)
    cutoff = date(2021, 5, 20)

    def get_predictions(admission_df, model_name: str) -> list[float]:
        forecast_df = forecast.forecast_admissions(
            admission_df,
            read("patient_address"),
            start,
            cutoff,
            str(tmp_path / model_name),
        )
        return [row[3] for row in rows_of(forecast_df)]

    history_df = read("admission").where(to_date("admission_date") < cutoff)
    assert get_predictions(history_df, "part") == pytest.approx(
        get_predictions(read("admission"), "whole")
    )


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_segments_reduce_variance_and_report_centroid_distances(
    spark, request, warehouse, extract
):
    extract_dir = request.getfixturevalue(extract)
    conditions_sql = """
        SELECT patient_id, list_sort(list(DISTINCT medical_condition_id)) FROM medical_history
        JOIN care_catalog ON entry_id = medical_condition_id AND entry_kind = 'condition'
        WHERE patient_id IS NOT NULL GROUP BY 1 ORDER BY 1
        """
    patient_ids, itemsets = zip(
        *fetch_sql_rows(extract_dir, conditions_sql), strict=True
    )
    conditions = sorted({condition for itemset in itemsets for condition in itemset})
    vectors = np.array(
        [[condition in itemset for condition in conditions] for itemset in itemsets]
    )
    rows = rows_of(models.patient_segments(spark, extract_dir, warehouse.root))
    ids, sizes, labels, distances = map(np.array, zip(*rows, strict=True))

    assert tuple(ids) == patient_ids and (sizes == vectors.sum(axis=1)).all()
    assert set(labels) <= set(range(6))
    centroids = {label: vectors[labels == label].mean(axis=0) for label in set(labels)}
    assigned_centroids = np.array([centroids[label] for label in labels])
    assert distances == pytest.approx(((vectors - assigned_centroids) ** 2).sum(axis=1))
    assert distances.sum() <= 0.92 * ((vectors - vectors.mean(axis=0)) ** 2).sum()

    segments_by_itemset = defaultdict(set)
    for itemset, label in zip(itemsets, labels, strict=True):
        segments_by_itemset[tuple(itemset)].add(label)
    assert all(len(segment_ids) == 1 for segment_ids in segments_by_itemset.values())
    for row in warehouse.read(segments.SEGMENT_MEANS).collect():
        expected_share = centroids[row.segment][
            conditions.index(row.medical_condition_id)
        ]
        assert row.share == pytest.approx(expected_share)


def test_adjustment_recovers_benefit_confounded_by_case_mix(spark, tmp_path):
    # Synthetic stays: severe cases get treatments 1 and 2 more often, and only 1 reduces mortality.
    rng = random.Random(6)
    tables = defaultdict(list)
    admitted = datetime(2021, 1, 1)
    for n in range(1, 8001):
        severe = rng.random() < 0.4
        treatments = [t for t in (1, 2) if rng.random() < (0.8 if severe else 0.2)]
        died = rng.random() < (0.6 if severe else 0.15) - 0.1 * (1 in treatments)
        outcome = admitted + timedelta(9), "Regular", "Dead" if died else "Recover"
        tables["patient"].append((n, None, None, date(rng.randint(1930, 2000), 1, 1)))
        tables["admission"].append((n, n, admitted, *outcome))
        tables["patient_examination"].append(
            (1, n, admitted, None, "Severe" if severe else "Mild")
        )
        tables["treatment_result"] += [
            (2 * n + t, 1, t, n, admitted + timedelta(2)) for t in treatments
        ]
    result_df = models.adjusted_treatment_benefit(
        spark, write_extract(tmp_path, **tables)
    )
    effective, ineffective = result_df.orderBy("treatment_id").collect()
    assert effective.crude_benefit < -0.1 and ineffective.crude_benefit < -0.1
    assert (
        effective.benefit_low < 0.1 < effective.benefit_high
        and effective.p_value < 0.001
    )
    assert (
        ineffective.benefit_low < 0 < ineffective.benefit_high
        and ineffective.p_value > 0.05
    )


def test_adjustment_removes_immortal_time_bias(spark, tmp_path):
    # Synthetic stays: deaths occur early. Treatment 1 reduces mortality, while 2 and 3 start later
    # and have no effect.
    rng = random.Random(3)
    tables = defaultdict(list)
    admitted = datetime(2021, 1, 1)
    for n in range(1, 12001):
        start_days = {1: 0.1, 2: 8.5, 3: rng.uniform(0, 15)}
        planned = [treatment for treatment in start_days if rng.random() < 0.5]
        died = rng.random() < 0.35 - 0.1 * (1 in planned)
        stay_days = 1 + rng.expovariate(1 / (3 if died else 12))
        outcome = (
            admitted + timedelta(stay_days),
            "Regular",
            "Dead" if died else "Recover",
        )
        tables["patient"].append((n, None, None, date(1950, 1, 1)))
        tables["admission"].append((n, n, admitted, *outcome))
        tables["treatment_result"] += [
            (3 * n + t, 1, t, n, admitted + timedelta(start_days[t]))
            for t in planned
            if start_days[t] < stay_days
        ]
    result_df = models.adjusted_treatment_benefit(
        spark, write_extract(tmp_path, **tables)
    )
    effective, *ineffective = result_df.orderBy("treatment_id").collect()
    assert (
        effective.benefit_low < 0.1 < effective.benefit_high and len(ineffective) == 2
    )
    for row in ineffective:
        assert row.crude_benefit > 0.1 and row.benefit_low < 0 < row.benefit_high


def test_categorical_features_have_no_dropped_or_colliding_values(spark, tmp_path):
    # Synthetic courses. The positive predictors are the least frequent of 600 physicians, a rare
    # treatment, and condition 5.
    rng, courses = random.Random(4), []
    for physician in range(600):
        for _ in range(70 - (physician == 599) * 10):
            is_effective = physician == 599 or rng.random() < 0.3
            courses.append((physician, 1, 1, is_effective))
    courses += [(n, 2, 1, True) for n in range(50)]
    courses += [(n, 1, patient, patient == 2) for n in range(300) for patient in (2, 3)]
    holdout = [(None, 1, 5), (599, 1, 5), (None, 2, 5), (None, 1, 10), (None, 1, 15)]
    rows = [(*course, False) for course in holdout] + courses
    extract_dir = write_extract(
        tmp_path,
        patient=[(n,) for n in range(1, 16)],
        care_catalog=[
            (1, "treatment"),
            (2, "treatment"),
            (5, "condition"),
            (1029, "condition"),
        ],
        medical_history=[(5, 2), (1029, 3), (5, 10), (1029, 15)],
        treatment_result=[
            (n, *row[:3], None, None, "Effective" if row[3] else "Ineffective")
            for n, row in enumerate(rows)
        ],
    )
    scored_rows = rows_of(models.predict_treatment_effect(spark, extract_dir))
    baseline, rare_physician, rare_treatment, condition_5, condition_1029 = (
        row[2] for row in scored_rows
    )
    assert (
        min(rare_physician, rare_treatment) > baseline + 0.2
        and condition_5 > condition_1029 + 0.5
    )


def test_detects_local_outbreak_but_not_global_surge(spark, tmp_path):
    # Synthetic admissions: counts triple in all cities in week 10, and only in city 3 in weeks 20
    # and 21.
    rng, monday, stays = np.random.default_rng(7), datetime(2021, 1, 4), []
    for city in range(12):
        for week in range(30):
            is_surge = week == 10 or (city == 3 and week in (20, 21))
            cases = 3 * (8 + city) if is_surge else rng.poisson(8 + city)
            stays += [(city, monday + timedelta(weeks=week))] * cases
    extract_dir = write_extract(
        tmp_path,
        admission=[(n, *stay) for n, stay in enumerate(stays)],
        patient_address=[
            (n, n, None, f"City {n}", f"State {n % 2}") for n in range(12)
        ],
    )
    clusters_df = models.detect_outbreak_clusters(spark, extract_dir).where(
        "adjusted_p_value < 0.05"
    )
    (cluster,) = clusters_df.collect()
    assert cluster[:4] == ("state 1", "city 3", date(2021, 5, 24), date(2021, 6, 6))
    assert 2 < cluster.relative_risk < 4
