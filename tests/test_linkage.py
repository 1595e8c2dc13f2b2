"""Tests for record linkage. All patient data in this file is synthetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from tests.support import assert_same_rows, create_df, fetch_sql_rows
from wardflow.changes.linkage import link_registrations
from wardflow.plans.sharing import match_desk_registrations
from wardflow.schema import DESK_REGISTRATION, PATIENT, PATIENT_ADDRESS

BIRTH_DATE = date(1970, 3, 4)
CANDIDATE_PAIRS_SQL = """
CREATE MACRO near(a, b) AS levenshtein(nullif(lower(trim(a)), ''), nullif(lower(trim(b)), '')) <= 1;
SELECT d.patient_id, p.patient_id FROM desk_registration d, patient p
WHERE near(d.first_name, p.first_name) AND 2 <= list_sum([
    near(d.last_name, p.last_name)::INT,
    (d.birth_date = p.birth_date)::INT,
    EXISTS (FROM patient_address WHERE patient_id = p.patient_id AND address_id = d.address_id)::INT
])
"""


def run_linkage(spark, registrations, patients, addresses):
    inputs = (
        (DESK_REGISTRATION, registrations),
        (PATIENT, patients),
        (PATIENT_ADDRESS, addresses),
    )
    return link_registrations(
        *(create_df(spark, table, rows) for table, rows in inputs)
    )


def test_linkage_tolerates_field_changes_without_matching_relatives(spark):
    twins = [
        (1, "Maren", "Holt", BIRTH_DATE, "F"),
        (2, "Marek", "Holt", BIRTH_DATE, "M"),
    ]
    patients = [*twins, (3, "Ida", "Voss")]
    addresses = [(1, 50), (1, 50), (1, 51), (2, 50), (3, 60), (3, None)]
    cases = [
        ((" MAREN", "holt ", BIRTH_DATE, "f", 51), 1, 1.0, "all agree"),
        (("Maren", "Berg", BIRTH_DATE, "F", 50), 1, 0.95, "new last name"),
        (("Maren", "Holtz", BIRTH_DATE, None, 99), 1, 0.85 * 0.97, "new home"),
        (("Maren", "Holt", date(1970, 4, 3), "F", 50), 1, 0.9, "day or month mistyped"),
        (("Maren", "Holt", date(1907, 3, 4), "F", 50), 1, 0.9, "year mistyped"),
        (("Maren", "Holt", None, "F", 50), 1, 0.75, "birth date missing"),
        (("Id😀", "Voss", BIRTH_DATE, "F", 60), 3, 0.75 * 0.9, "birth date missing"),
        (("Holt", "Maren", BIRTH_DATE, "F", 51), 1, 0.6, "all agree"),
        (("Mare", "Holt", BIRTH_DATE, "M", 50), 2, 0.9, "all agree"),
        (("Mare", "Holt", BIRTH_DATE, None, 50), 1, 0.45, "all agree"),
        (("Greta", "Holt", BIRTH_DATE, "F", 50), None, None, None),
        (("Maren", "Holt", date(1999, 9, 9), "F", 50), None, None, None),
        (("Ida", "Voss", None, "F", None), None, None, None),
        (("", "Holt", BIRTH_DATE, "F", 50), None, None, None),
        ((None, None, None, None, None), None, None, None),
    ]
    links_df = run_linkage(
        spark, [(n, *case[0]) for n, case in enumerate(cases)], patients, addresses
    )
    assert_same_rows(links_df, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_shared_placeholder_does_not_cause_join_explosion(spark, as_on_a_cluster):
    patients = [(n, "Unknown", "Person", BIRTH_DATE, None) for n in range(30_000)]
    registrations = [(*patient, 50) for patient in patients]
    links_df = run_linkage(
        spark, registrations, patients, [(n, 50) for n in range(30_000)]
    )
    match_counts = links_df.groupBy("patient_id", "match_score").count().collect()
    assert match_counts == [(0, pytest.approx(1 / 30_000), 30_000)]


def test_linkage_precision_and_recall_against_all_pairs_comparison(spark, sample_dir):
    candidates = defaultdict(set)
    for registration_id, patient_id in fetch_sql_rows(sample_dir, CANDIDATE_PAIRS_SQL):
        candidates[registration_id].add(patient_id)
    result = match_desk_registrations(spark, sample_dir).collect()
    registrations = fetch_sql_rows(
        sample_dir, "SELECT patient_id FROM desk_registration"
    )
    assert_same_rows([row[:1] for row in result], registrations)
    assert all(
        score is None if patient_id is None else 0 < score <= 1
        for _, patient_id, score in result
    )

    links = [
        (registration_id, patient_id)
        for registration_id, patient_id, _ in result
        if patient_id is not None
    ]
    true_positives = sum(
        patient_id in candidates.get(registration_id, ())
        for registration_id, patient_id in links
    )
    assert true_positives >= 0.95 * len(candidates) > 0
    assert true_positives >= 0.95 * len(links)
