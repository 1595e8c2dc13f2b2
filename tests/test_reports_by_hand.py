"""Report edge cases (ties, nulls, duplicates, reversed intervals) with hand-computed results."""

from __future__ import annotations

from datetime import date

from tests.support import assert_same_rows, parse_ts, ts_at_hour, rows_of, write_extract
from wardflow.plans import beds, stays, treatments


def test_daily_census_includes_days_without_events_and_ignores_reversed_stays(
    spark, tmp_path
):
    admission = [
        (
            1,
            1,
            parse_ts("2021-06-28 23:00"),
            parse_ts("2021-06-30 00:00"),
            None,
            "dead ",
        ),
        (2, None, parse_ts("2021-06-28 08:00"), parse_ts("2021-06-28 08:00")),
        (3, 3, parse_ts("2021-06-30 08:00"), parse_ts("2021-07-09")),
        (4, 4, parse_ts("2021-06-20"), parse_ts("2021-06-19")),
        (5, 5, parse_ts("2021-07-01 18:00"), None, None, "Dead"),
    ]
    assert rows_of(
        stays.daily_census(spark, write_extract(tmp_path, admission=admission))
    ) == [
        (date(2021, 6, 28), 2, 1, 0, 1),
        (date(2021, 6, 29), 0, 0, 0, 1),
        (date(2021, 6, 30), 1, 1, 1, 1),
        (date(2021, 7, 1), 1, 0, 0, 2),
    ]


def test_survival_curve_counts_censored_stay_at_risk_on_last_day(spark, tmp_path):
    discharges = [
        (ts_at_hour(24), "Dead"),
        (ts_at_hour(47), "Recover"),
        (ts_at_hour(72), "DEAD"),
        (ts_at_hour(-1), "Dead"),
    ]
    admission = [
        (n, n, ts_at_hour(0), end, "Regular", outcome)
        for n, (end, outcome) in enumerate(discharges)
    ]
    admission += [
        (8, 8, parse_ts("2021-06-26"), None, "regular ", "Dead"),
        (9, 9, ts_at_hour(0), ts_at_hour(24)),
    ]
    assert_same_rows(
        stays.survival_curve(spark, write_extract(tmp_path, admission=admission)),
        [
            ("regular", 1, 4, 1, 1, 3 / 4),
            ("regular", 3, 2, 1, 0, 3 / 8),
            ("regular", 5, 1, 0, 1, 3 / 8),
        ],
    )


def test_stay_length_percentiles_are_not_interpolated(spark, tmp_path):
    admission = [
        (n, n, ts_at_hour(23), ts_at_hour(24 * n), "walk-in") for n in range(1, 11)
    ]
    admission += [(11, 1, ts_at_hour(23)), (12, 1, ts_at_hour(23), ts_at_hour(22))]
    result = stays.stay_length_percentiles(
        spark, write_extract(tmp_path, admission=admission)
    )
    assert rows_of(result) == [(date(2021, 1, 1), "unknown", 10, 5.5, 5, 9, 10)]


def test_course_after_latest_stay_does_not_match_earlier_open_stay(spark, tmp_path):
    admission = [
        (1, 7, ts_at_hour(0)),
        (2, 7, ts_at_hour(10), ts_at_hour(99)),
        (3, 7, ts_at_hour(10), ts_at_hour(20)),
    ]
    courses = [(1, 5, 1, 7, ts_at_hour(10), None, "effective ")] * 2
    courses += [
        (2, None, 1, 7, ts_at_hour(20)),
        (3, 5, 1, 7, ts_at_hour(20, 1)),
        (4, 6, 1, 7, ts_at_hour(10, -1)),
    ]
    extract_dir = write_extract(tmp_path, admission=admission, treatment_result=courses)
    assert rows_of(stays.courses_per_stay(spark, extract_dir)) == [
        (1, 1, 0, 1, ts_at_hour(10, -1)),
        (2, 0, 0, 0, None),
        (3, 2, 1, 1, ts_at_hour(10)),
    ]


def test_last_exam_includes_admission_time_and_breaks_ties_nulls_last(spark, tmp_path):
    exams = [
        (None, 7, ts_at_hour(5), "z"),
        (2, 7, ts_at_hour(5)),
        (2, 7, ts_at_hour(5), "Z"),
        (2, 7, ts_at_hour(5), "a"),
    ]
    exams += [(9, 7, ts_at_hour(5, 1)), (9, None, ts_at_hour(0))]
    admission = [
        (1, 7, ts_at_hour(5)),
        (2, 7, ts_at_hour(5, -1)),
        (3, None, ts_at_hour(5)),
    ]
    extract_dir = write_extract(
        tmp_path, admission=admission, patient_examination=exams
    )
    assert rows_of(stays.last_exam_before_admission(spark, extract_dir)) == [
        (1, 7, 2, ts_at_hour(5), "a", None),
        (2, 7, None, None, None, None),
        (3, None, None, None, None, None),
    ]


def test_bed_turnover_merges_overlapping_and_adjacent_intervals(spark, tmp_path):
    intervals = [(0, 10), (2, 4), (10, 12.5), (20, 21), (15, 15), (18, 16)]
    assignments = [
        (n, 1, n, ts_at_hour(start), ts_at_hour(end))
        for n, (start, end) in enumerate(intervals)
    ]
    assignments += [(8, 2, 8, parse_ts("2021-07-01 09:00")), (9, 99, 9, ts_at_hour(0))]
    extract_dir = write_extract(
        tmp_path, bed=[(1,), (2,), (3,)], patient_bed=assignments
    )
    assert rows_of(beds.bed_turnover(spark, extract_dir)) == [
        (1, 4, 2, 13.5, 7.5),
        (2, 1, 1, 3.0, None),
        (3, 0, 0, 0.0, None),
    ]


def test_double_booking_requires_overlap_between_different_patients(spark, tmp_path):
    assignments = [
        (4, 1, 7, ts_at_hour(0), ts_at_hour(10)),
        (2, 1, 7, ts_at_hour(1), ts_at_hour(2)),
    ]
    assignments += [
        (3, 1, 8, ts_at_hour(9), ts_at_hour(12)),
        (1, 1, 9, ts_at_hour(12)),
        (5, 1, 6, ts_at_hour(5), ts_at_hour(5)),
    ]
    result = beds.double_booked_assignments(
        spark, write_extract(tmp_path, patient_bed=assignments)
    )
    assert rows_of(result) == [(3, 4, 1, ts_at_hour(9), ts_at_hour(10))]


def test_bed_allocation_prioritizes_emergencies_until_beds_run_out(spark, tmp_path):
    admission = [
        (1, 1),
        (2, 2, ts_at_hour(0)),
        (3, 3, ts_at_hour(9), None, "emergency "),
        (4, 4, ts_at_hour(0)),
    ]
    admission += [
        (5, 2, ts_at_hour(-9), ts_at_hour(-8), "Emergency"),
        (6, None, ts_at_hour(0)),
    ]
    extract_dir = write_extract(
        tmp_path,
        admission=admission,
        bed=[(1, None), (2, 1), (3, 3)],
        patient_bed=[(1, 3, 4)],
    )
    assert rows_of(beds.allocate_free_beds(spark, extract_dir)) == [
        (1, 3, False, None, None),
        (2, 2, False, 1, None),
        (3, 1, True, 2, 1),
    ]


def test_treatment_hours_counts_hour_boundaries_crossed(spark, tmp_path):
    courses = [(1, 1, 1, 7, ts_at_hour(11, -60), ts_at_hour(11, 60))] * 2
    courses += [
        (2, 1, 1, 7, ts_at_hour(10, 60), ts_at_hour(11, -60)),
        (3, 1, 1, 7, ts_at_hour(10), ts_at_hour(5)),
    ]
    courses += [
        (4, 1, 2, 7, parse_ts("2021-07-01 09:59")),
        (5, 1, 2, 7),
        (6, 1, None, 7, ts_at_hour(0)),
    ]
    result = treatments.treatment_hours(
        spark, write_extract(tmp_path, treatment_result=courses)
    )
    assert rows_of(result) == [(1, 3, 0, -4, 1), (2, 1, 1, 3, 3)]


def test_treatment_switches_use_consecutive_courses_and_break_ties_by_id(
    spark, tmp_path
):
    course_specs = [
        (1, "Ineffective"),
        (1, "ineffective "),
        (2, "Effective"),
        (3, None),
    ]
    course_specs += [(1, "Ineffective"), (None, "Effective"), (2, None)]
    courses = [
        (n, 1, treatment_id, 7, ts_at_hour(0), None, outcome)
        for n, (treatment_id, outcome) in enumerate(course_specs)
    ]
    extract_dir = write_extract(tmp_path, treatment_result=courses * 2)
    assert rows_of(treatments.treatment_switches(spark, extract_dir)) == [
        (1, 2, 2, 1, 1)
    ]


def test_adjacent_treatments_are_not_concurrent(spark, tmp_path):
    course_specs = [
        (2, 7, 0, 10),
        (1, 7, 4, 5),
        (1, 7, 8, 10),
        (3, 7, 10, 20),
        (1, 8, 2, 9),
        (2, 8, 3, 4),
    ]
    courses = [
        (n, 1, treatment_id, patient_id, ts_at_hour(start), ts_at_hour(end))
        for n, (treatment_id, patient_id, start, end) in enumerate(course_specs)
    ]
    extract_dir = write_extract(tmp_path, treatment_result=courses)
    assert rows_of(treatments.concurrent_treatments(spark, extract_dir)) == [
        (1, 2, 2, ts_at_hour(3))
    ]


def test_scorecard_baseline_includes_courses_of_unknown_physicians(spark, tmp_path):
    course_specs = [
        (1, 1, "Effective"),
        (None, 1, "Ineffective"),
        (99, 1, "Ineffective"),
    ]
    course_specs += [(99, 1, "ineffective "), (1, 1, None), (2, 2, "Ineffective")]
    courses = [
        (n, physician_id, treatment_id, 7, None, None, outcome)
        for n, (physician_id, treatment_id, outcome) in enumerate(course_specs)
    ]
    extract_dir = write_extract(
        tmp_path, treatment_result=courses, physician=[(1,), (2,), (3,)]
    )
    assert rows_of(treatments.physician_scorecard(spark, extract_dir)) == [
        (1, 1, 1, 0.25, 4.0),
        (2, 1, 0, 0.0, None),
        (3, 0, 0, 0.0, None),
    ]


def test_current_bed_is_ambiguous_with_multiple_open_assignments(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        admission=[
            (1, 7),
            (2, 8),
            (3, 9),
            (4, None),
            (5, 7, ts_at_hour(0), ts_at_hour(1)),
        ],
        bed=[(1, 3)],
        patient_bed=[
            (1, 1, 7),
            (2, 2, 7, None, ts_at_hour(1)),
            (3, 1, 8),
            (4, 1, 8),
            (5, 99, 9),
            (6, 1),
        ],
    )
    assert rows_of(beds.current_bed_lookup(spark, extract_dir)) == [
        (1, 7, 1, "found", 1, 3),
        (2, 8, 2, "ambiguous", None, None),
        (3, 9, 1, "found", 99, None),
        (4, None, 0, "none", None, None),
    ]


def test_noon_occupancy_is_start_inclusive_and_end_exclusive(spark, tmp_path):
    assignments = [
        (n, 1, n, parse_ts("2021-06-30 12:00"), parse_ts("2021-07-01 12:00"))
        for n in (1, 2)
    ]
    assignments += [(3, 3, 3, ts_at_hour(0))]
    extract_dir = write_extract(
        tmp_path, bed=[(1, 2), (2, 2), (3, None)], patient_bed=assignments
    )
    assert rows_of(beds.bed_occupancy_by_level(spark, extract_dir)) == [
        (2, date(2021, 6, 30), 2, 1, 0.5),
        (2, date(2021, 7, 1), 2, 0, 0.0),
    ]


def test_discharge_mismatches_compare_latest_stay_and_assignment_by_date(
    spark, tmp_path
):
    admission = [
        (1, 1, ts_at_hour(0), ts_at_hour(1)),
        (2, 1),
        (3, 2, ts_at_hour(0), ts_at_hour(24, -1)),
    ]
    admission += [
        (4, 3, ts_at_hour(0)),
        (5, 3, ts_at_hour(0), ts_at_hour(5)),
        (6, 4),
        (7, 5),
    ]
    assignments = [
        (1, 1, 1, None, ts_at_hour(23)),
        (2, 1, 2, None, ts_at_hour(24)),
        (3, 1, 3),
    ]
    assignments += [(4, 1, 4, None, ts_at_hour(2)), (5, 1, 6), (6, 1, None)]
    extract_dir = write_extract(tmp_path, admission=admission, patient_bed=assignments)
    assert rows_of(beds.discharge_mismatches(spark, extract_dir)) == [
        (2, "dates_differ", 3, ts_at_hour(24, -1), 2, ts_at_hour(24)),
        (3, "bed_not_released", 5, ts_at_hour(5), 3, None),
        (4, "stay_not_closed", 6, None, 4, ts_at_hour(2)),
        (5, "no_bed", 7, None, None, None),
        (6, "no_admission", None, None, 5, None),
    ]


def test_top_treatments_break_ties_by_fewest_courses(spark, tmp_path):
    course_specs = [
        (1, 1, "Effective"),
        (2, 1, "Ineffective"),
        (2, 6, "effective "),
        (1, 6, None),
    ]
    course_specs += [
        (1, treatment_id, "Ineffective") for treatment_id in (2, 3, 4, 5)
    ] + [(3, 5, "Effective")]
    courses = [
        (n, physician_id, treatment_id, 7, None, None, outcome)
        for n, (physician_id, treatment_id, outcome) in enumerate(course_specs)
    ]
    extract_dir = write_extract(
        tmp_path,
        treatment_result=courses * 2,
        physician=[(1, None, None, "Lungs"), (2, None, None, "LUNGS "), (3,)],
        care_catalog=[
            (treatment_id, "treatment", None, "Rest") for treatment_id in range(1, 7)
        ],
    )
    assert rows_of(treatments.top_treatments_by_specialty(spark, extract_dir)) == [
        ("lungs", 1, 6, "Rest", 1, 1, 1.0),
        ("lungs", 2, 1, "Rest", 2, 1, 0.5),
        *(
            ("lungs", treatment_id + 1, treatment_id, "Rest", 1, 0, 0.0)
            for treatment_id in (2, 3, 4)
        ),
    ]
