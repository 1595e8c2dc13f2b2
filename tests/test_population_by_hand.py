"""Test patient, finding and geographic reports on synthetic rows with hand-computed results."""

from __future__ import annotations

from datetime import date

from tests.support import assert_same_rows, parse_ts, ts_at_hour, rows_of, write_extract
from wardflow.plans import patients, spread


def test_link_with_null_address_id_counts_as_address(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        patient=[(1,), (2,)],
        patient_address=[(1, None), (3, 5), (3, 6), (None, 5)],
        admission=[(1, 1), (2, 2), (3, 2), (4, None)],
    )
    result_df = patients.patients_missing_from_reports(spark, extract_dir)
    assert rows_of(result_df) == [(2, True, False, True), (3, False, True, False)]


def test_cube_counts_distinct_patients_and_distinguishes_unknown_from_all(
    spark, tmp_path
):
    extract_dir = write_extract(
        tmp_path,
        patient=[(1, None, None, date(2030, 1, 1), "f "), (2, None, None, None, " M")],
        admission=[
            (1, 1, None, None, "Regular"),
            (2, 1, None, None, None, "dead"),
            (3, 2),
            (4, 9),
        ],
    )
    result_df = patients.admission_demographics_cube(spark, extract_dir)
    cube = {row[:3]: row[3:] for row in rows_of(result_df)}
    assert len(cube) == 18
    assert cube["all", "all", "all"] == (3, 2, 1)
    assert cube["f", "under_12", "all"] == (2, 1, 1)
    assert cube["all", "all", "unknown"] == (2, 2, 1)
    assert cube["unknown", "unknown", "unknown"] == (1, 1, 0)


def test_patient_summary_has_no_join_fanout(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        patient=[(7,), (8,)],
        admission=[
            (1, 7, ts_at_hour(23), ts_at_hour(72)),
            (2, 7, ts_at_hour(0), ts_at_hour(-1), None, "DEAD "),
            (3, 7),
        ],
        bed=[(1, 2), (2, None)],
        patient_bed=[(1, 1, 7), (2, 2, 7), (3, 99, 8)],
        medical_history=[(1, 7), (1, 7), (2, 7), (None, 7)],
        patient_examination=[(1, 7, None, "Abnormal")] * 2 + [(2, 7, None, "Normal")],
        treatment_result=[(1, 1, 1, 7, None, None, "Effective")] * 2 + [(2, 1, 1, 7)],
    )
    assert rows_of(patients.patient_summary(spark, extract_dir)) == [
        (7, 3, 2, True, 2, 2, 1, 2, 1),
        (8, 0, 0, False, None, 0, 0, 0, 0),
    ]


def test_serious_findings_preserve_raw_values_and_join_only_examination_names(
    spark, tmp_path
):
    exams = [(1, 7, None, "Abnormal", "Severe")] * 2 + [
        (1, 7, None, "abnormal ", "Severe")
    ]
    exams += [
        (2, None, None, "Abnormal", "moderate"),
        (1, 8, None, " Abnormal", "Severe"),
    ]
    exams += [(1, 8, None, "Abnormal", "Severe\t"), (1, 8, None, "Abnormal", "Mild")]
    catalog = [(1, "examination", None, "Scan"), (2, "symptom", None, "Cough")]
    extract_dir = write_extract(
        tmp_path, patient_examination=exams, care_catalog=catalog
    )
    assert rows_of(patients.serious_findings(spark, extract_dir)) == [
        (1, 7, None, "Abnormal", "Severe", "Scan"),
        (1, 7, None, "abnormal ", "Severe", "Scan"),
        (2, None, None, "Abnormal", "moderate", None),
    ]


def test_weeks_end_on_sunday_and_severity_counts_only_abnormal_results(spark, tmp_path):
    sunday = ts_at_hour(72, -1)
    monday = ts_at_hour(72)
    exams = [(1, 7, sunday, "Abnormal", "mild ")] * 2 + [
        (1, None, sunday, "Normal", "Severe")
    ]
    exams += [
        (1, 7, monday, "Abnormal", "grave"),
        (1, 7, monday, "?"),
        (2, 7, monday, "Normal"),
    ]
    catalog = [(1, "examination", "Blood"), (2, "examination", None)]
    extract_dir = write_extract(
        tmp_path, patient_examination=exams, care_catalog=catalog
    )
    assert rows_of(patients.weekly_abnormal_rate(spark, extract_dir)) == [
        ("Blood", date(2020, 12, 28), 2, 1, 1, 0, 0, 0.5),
        ("Blood", date(2021, 1, 4), 1, 1, 0, 0, 0, 1.0),
    ]


def test_symptom_durations_use_first_well_formed_line_per_key(spark, tmp_path):
    texts = ["7,1,2021-02-30,", "07,1,2021/01/01,2021-01-05", "7,1,2021-01-01,"]
    texts += [
        "8,1,2021-01-05,2021-01-01",
        "9,1,,",
        ",1,,",
        "10,1,2021-01-01,2021-01-01",
    ]
    import_lines = [(n, 1, "patient_symptom", text) for n, text in enumerate(texts)]
    catalog = [(1, "symptom", None, "Cough"), (2, "symptom", None, "Fever")]
    extract_dir = write_extract(
        tmp_path, import_line=import_lines, care_catalog=catalog
    )
    result_df = patients.symptom_durations(spark, extract_dir)
    assert rows_of(result_df) == [(1, "Cough", 4, 1, 2.0), (2, "Fever", 0, 0, None)]


def test_relative_risk_is_null_without_deaths_in_comparison_group(spark, tmp_path):
    discharges = [
        (1, "Recover"),
        (1, "Dead"),
        (2, "Recover"),
        (3, "dead "),
        (4, "Recover"),
        (5, None),
    ]
    extract_dir = write_extract(
        tmp_path,
        admission=[
            (n, patient, None, None, None, outcome)
            for n, (patient, outcome) in enumerate(discharges)
        ],
        medical_history=[(1, 1), (1, 1), (2, 1), (2, 2), (2, 3), (3, 5)],
        care_catalog=[(n, "condition") for n in (1, 2, 3)],
    )
    result_df = patients.mortality_by_condition(spark, extract_dir)
    assert_same_rows(
        result_df, [(1, None, 1, 1, 1.0, 3.0), (2, None, 3, 2, 2 / 3, None)]
    )


def test_condition_combinations_require_three_patients_and_sort_ids_numerically(
    spark, tmp_path
):
    history = [
        (condition, patient) for condition in (2, 9, 10) for patient in (1, 2, 3)
    ]
    history += [(5, 1), (5, 2), (5, 2), (5, 4), (None, 6)]
    deaths = [(n, 1, None, None, None, "Dead") for n in (1, 2)]
    extract_dir = write_extract(tmp_path, medical_history=history, admission=deaths)
    itemsets = [("2,10", 2), ("2,9", 2), ("2,9,10", 3), ("9,10", 2)]
    result_df = patients.condition_combinations(spark, extract_dir)
    assert rows_of(result_df) == [(*itemset, 3, 0.75, 1) for itemset in itemsets]


def test_readmitted_patient_counts_as_new_once_per_zip_code(spark, tmp_path):
    addresses = [(7, 1, 11111), (7, 2, 11111), (7, 3, -4), (8, 1, 11111), (8, 4, None)]
    extract_dir = write_extract(
        tmp_path,
        patient_address=[
            (*link, None, None, None, zip_code) for *link, zip_code in addresses
        ],
        admission=[
            (1, 7, ts_at_hour(0)),
            (2, 7, ts_at_hour(1)),
            (3, 7, ts_at_hour(72)),
            (4, 8, ts_at_hour(72)),
            (5, 8),
        ],
    )
    assert rows_of(spread.weekly_cases_by_zip(spark, extract_dir)) == [
        (-4, date(2020, 12, 28), 2, 1, 1, 1),
        (-4, date(2021, 1, 4), 1, 1, 0, 1),
        (11111, date(2020, 12, 28), 2, 1, 1, 1),
        (11111, date(2021, 1, 4), 2, 2, 1, 2),
    ]


def test_hotspot_threshold_includes_exactly_double_previous_week(spark, tmp_path):
    addresses = [(7, 1, None, " Elm", "North"), (7, 2, None, "ELM ", "north")]
    addresses += [(7, 3, None, " ", "North"), (8, 4, None, "Elm", "South")]
    days = [(7, 0), (7, 1), (7, 1), (7, 8), (7, 8), (7, 8), (7, 8), (8, 8)]
    days += [(7, 15)] * 8
    admissions = [
        (n, patient, ts_at_hour(24 * day)) for n, (patient, day) in enumerate(days)
    ]
    extract_dir = write_extract(
        tmp_path, patient_address=addresses, admission=admissions
    )
    assert rows_of(spread.city_hotspots(spark, extract_dir)) == [
        ("north", "elm", date(2021, 1, 2), 3, 0),
        ("north", "elm", date(2021, 1, 16), 8, 4),
    ]


def test_households_link_transitively_by_address_and_ignore_nulls(spark, tmp_path):
    links = [
        (5, 1),
        (5, 1),
        (4, 1),
        (4, 2),
        (3, 2),
        (3, None),
        (2, 3),
        (2, None),
        (9, None),
    ]
    links += [(None, 1), (None, 3)]
    result_df = spread.household_clusters(
        spark, write_extract(tmp_path, patient_address=links)
    )
    assert rows_of(result_df) == [
        (2, 2, 1, 1),
        (3, 3, 3, 2),
        (4, 3, 3, 2),
        (5, 3, 3, 2),
    ]
