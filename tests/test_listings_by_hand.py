"""Test every listing against a small synthetic dataset with hand-computed expected results."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from tests.support import EXTRACT_CLOCK, assert_same_rows, parse_ts, write_extract
from wardflow.plans import listings

# As of EXTRACT_CLOCK, Ada turns 41 the next day, Ben has just turned 20, and Cleo's birth date is
# three years in the future.
PATIENTS = ADA, BEN, CLEO, NAMELESS = [
    (1, "Ada", "Voss", date(1980, 7, 2), "F"),
    (2, "Ben", "Kern  ", date(2001, 7, 1), "m "),
    (3, "Cleo", " Öz", date(2025, 1, 1), "x"),
    (4, None, None, None, None),
]
STAYS = [
    (
        1,
        1,
        parse_ts("2021-01-01 23:59"),
        parse_ts("2021-01-22 00:01"),
        "Regular",
        "recover ",
        0,
    ),
    (
        2,
        1,
        parse_ts("2021-03-01 00:00"),
        parse_ts("2021-03-21 23:59"),
        "Emergency",
        " Recover",
        1,
    ),
    (3, 1, parse_ts("2021-06-01 08:00"), None, "Regular", "null", None),
    (
        4,
        2,
        parse_ts("2021-06-30 08:00"),
        parse_ts("2021-07-01 12:00"),
        "Regular",
        "DEAD",
        1,
    ),
    (5, 9, parse_ts("2021-07-03 08:00"), parse_ts("2021-07-01 12:01"), None, None, 7),
    (6, None, None, None, None, None, None),
]
BEDS = [(101, 1), (102, 1), (203, 2), (402, 4), (403, 4), (500, None)]
# Bed 203 is released and reassigned, 102 has a future release date, and 999 does not exist.
ASSIGNMENTS = [
    (1, 101, 1, parse_ts("2021-06-01 08:00"), None),
    (2, 203, 2, parse_ts("2021-06-10 23:59"), parse_ts("2021-06-11 00:01")),
    (3, 203, 3, parse_ts("2021-06-11 09:00"), None),
    (4, 102, 2, parse_ts("2021-06-30 08:00"), parse_ts("2021-07-09 07:00")),
    (5, 999, 1, parse_ts("2021-01-05 08:00"), parse_ts("2021-01-03 09:00")),
    (6, None, None, None, None),
]
ADDRESSES = [
    (1, 1, "1 Elm Row", "Aston", "North"),
    (1, 1, "1 Elm Row", "Aston", "North"),
    (1, 2, "2 Oak Row", "Aston", " north "),
    (2, 1, "1 Elm Row", "Aston", "North"),
    (2, 3, "3 Ash Row", "Brill", "South"),
    (None, 4, None, None, None),
]
PHYSICIANS = [
    (1, "Dana", "Roth", "Virology"),
    (2, "Eli", "Marsh", None),
    (3, "Fay", "Lund", None),
]
COURSES = [
    (1, 1, 7, 1, parse_ts("2021-06-01 10:59"), parse_ts("2021-06-01 11:01")),
    (1, 1, 7, 1, parse_ts("2021-06-01 10:59"), parse_ts("2021-06-01 11:01")),
    (2, 1, 7, 2, parse_ts("2021-06-01 10:00"), parse_ts("2021-06-01 10:59")),
    (3, None, 7, 2, parse_ts("2021-06-01 23:30"), parse_ts("2021-06-03 00:10")),
    (4, 3, 7, 1, parse_ts("2021-06-01 10:00"), None),
]
# The last two statuses are 251 and 250 bytes long.
HISTORY = [
    (1, 1, date(2001, 1, 1), date(2002, 1, 1), "Cured"),
    (2, 1, date(2010, 5, 5), None, "Cured"),
    (1, 2, None, None, None),
    (2, 2, None, date(2030, 1, 1), "x" + "é" * 125),
    (3, 2, None, date(2020, 1, 1), "é" * 125),
]
IMPORT_LINES = [
    (1, 1, "patient", "7,Gus,Hale,1980/02/29,M"),
    (2, 1, "patient", "8,Gus,Hale,1981-02-29,M"),
    (3, 1, "patient", "9,Gus,Hale,1990-12-31,M"),
    (4, 1, "patient", "10,Gus"),
    (5, 1, "patient", None),
    (6, 2, "patient_symptom", "1,2,1990-01-01,1990-01-02"),
]

TODAY = EXTRACT_CLOCK.date()
OPTIONS = {listings.frequent_patients: {"min_stays": 3}}
EXPECTED = {
    listings.all_admissions: STAYS,
    listings.stays_with_outcome: [STAYS[0], STAYS[3]],
    listings.long_stays: [(1, 1, 21), (3, 1, 30)],
    listings.postdated_discharges: [(5, parse_ts("2021-07-01 12:01"), EXTRACT_CLOCK)],
    listings.stays_by_visits_told: [(0, 3), (1, 2), (7, 1)],
    listings.stay_facts_by_sql: [
        (1, 40, 21),
        (2, 40, 20),
        (3, 40, 30),
        (4, 20, 1),
        (5, None, -2),
        (6, None, 0),
    ],
    listings.patient_roster: [(*ADA, 40), (*BEN, 20), (*CLEO, -3), (*NAMELESS, None)],
    listings.age_pyramid: [
        ("f", 4, 1),
        ("m", 2, 1),
        ("unknown", 0, 1),
        ("unknown", None, 1),
    ],
    listings.patient_cities: [
        (1, "Aston", "North"),
        (1, "Aston", "North"),
        (1, "Aston", " north "),
        (2, "Aston", "North"),
        (2, "Brill", "South"),
        (None, None, None),
    ],
    listings.frequent_patients: [(*ADA, 3)],
    listings.patients_in_care: [(1,), (3,)],
    listings.patients_with_released_bed: [ADA, BEN],
    listings.surname_lengths: [(4, 2), (3, 1), (None, 1)],
    listings.delivered_birth_dates: [
        (1, "1980/02/29", date(1980, 2, 29)),
        (2, "1981-02-29", None),
        (3, "1990-12-31", date(1990, 12, 31)),
        (4, None, None),
        (5, None, None),
    ],
    listings.idle_physicians: [PHYSICIANS[1]],
    listings.beds_of_level: [(402, 4), (403, 4)],
    listings.beds_ever_assigned: [(101,), (102,), (203,), (999,)],
    listings.beds_never_assigned: [(402,), (403,), (500,)],
    listings.free_beds_by_level: [(1, 1), (4, 2), (None, 1)],
    listings.open_bed_assignments: [ASSIGNMENTS[0], ASSIGNMENTS[2], ASSIGNMENTS[5]],
    listings.assignments_with_level: [
        (1, 1, 101, 1),
        (2, 2, 203, 2),
        (3, 3, 203, 2),
        (4, 2, 102, 1),
    ],
    listings.bed_use_by_origin: [
        ("north", "f", 1, 1),
        ("north", "m", 1, 1),
        ("north", "m", 2, 1),
        ("south", "m", 1, 1),
        ("south", "m", 2, 1),
    ],
    listings.nights_per_assignment: [
        (1, None),
        (2, 1),
        (3, None),
        (4, 9),
        (5, -2),
        (6, None),
    ],
    listings.hours_per_course: [(1, 1), (2, 0), (3, 25), (4, None)],
    listings.condition_periods: [
        (1, 1, date(2001, 1, 1), date(2002, 1, 1)),
        (2, 1, date(2010, 5, 5), TODAY),
        (1, 2, None, TODAY),
        (2, 2, None, date(2030, 1, 1)),
        (3, 2, None, date(2020, 1, 1)),
    ],
    listings.status_sizes: [(5, False, 2), (249, True, 1), (250, False, 1)],
    listings.try_encryption_key: [(4, 4, 4)],
}


@pytest.fixture(scope="module")
def ward_dir(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("ward"),
        patient=PATIENTS,
        admission=STAYS,
        bed=BEDS,
        patient_bed=ASSIGNMENTS,
        patient_address=ADDRESSES,
        physician=PHYSICIANS,
        treatment_result=COURSES,
        medical_history=HISTORY,
        import_line=IMPORT_LINES,
    )


@pytest.mark.parametrize("listing", EXPECTED, ids=lambda listing: listing.__name__)
def test_listing_returns_expected_rows(spark, ward_dir, listing):
    assert_same_rows(
        listing(spark, ward_dir, **OPTIONS.get(listing, {})), EXPECTED[listing]
    )


def test_every_listing_has_expected_rows_defined():
    functions = dict(inspect.getmembers(listings, inspect.isfunction)).values()
    assert {func for func in functions if func.__module__ == listings.__name__} == set(
        EXPECTED
    )
