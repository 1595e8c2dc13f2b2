from __future__ import annotations

import math
import random
from datetime import date

from tests.support import assert_same_rows, ts_at_hour, write_extract
from wardflow.plans.models import study_drug_benefit

YOUNG, OLD = date(1990, 1, 1), date(1940, 1, 1)


def make_admission(patient_id: int, stay_days: int, outcome: str) -> tuple:
    return (
        patient_id,
        patient_id,
        ts_at_hour(20),
        ts_at_hour(24 * stay_days + 21),
        None,
        outcome,
    )


def test_drug_benefit_matches_hand_calculated_ratios(spark, tmp_path):
    # On day 2, patient 1 is exposed and dies, and one of the two unexposed dies: a ratio of 2.
    extract_dir = write_extract(
        tmp_path,
        patient=[(n, None, None, OLD if n == 4 else YOUNG) for n in range(1, 6)]
        + [(6,)],
        admission=[
            *(
                make_admission(1, 2, "Dead"),
                make_admission(2, 2, "DEAD "),
                make_admission(3, 3, "Recover"),
            ),
            *(
                make_admission(4, 2, "Dead"),
                make_admission(5, 2, "Dead"),
                make_admission(6, 2, "Dead"),
            ),
        ],
        patient_examination=[
            (1, 5, ts_at_hour(71), None, "Severe"),
            (1, 3, ts_at_hour(72), None, "Moderate"),
        ],
        study_course=[
            *(
                (1, 7, 1, ts_at_hour(-1)),
                (2, 7, 1, ts_at_hour(47)),
                (2, 7, 1, ts_at_hour(47)),
            ),
            *(
                (3, 8, 3, ts_at_hour(0)),
                (4, 9, 2, ts_at_hour(72)),
                (5, None, 1, ts_at_hour(0)),
            ),
        ],
    )
    error_factor = math.exp(1.959963984540054 * math.sqrt(2))
    expected = [
        (7, 2, 1, 14, 3, 2.0, 2 / error_factor, 2 * error_factor),
        (8, 4, 0, 12, 4, 0.0, None, None),
        (9, 0, 0, 16, 4, None, None, None),
    ]
    assert_same_rows(study_drug_benefit(spark, extract_dir), expected)


def test_recovers_simulated_effect_without_immortal_time_bias_or_age_confounding(
    spark, tmp_path
):
    rng = random.Random(5)
    patients = []
    admissions = []
    courses = []
    for patient_id in range(12_000):
        is_old = rng.random() < 0.5
        # Only drug 1 has an effect (it halves the risk). Drug 2 starts late; drug 3 is given mostly to older patients.
        exposure_params = {1: (0.5, 1), 2: (0.5, 6), 3: (0.8 if is_old else 0.2, 0)}
        start_days = {
            drug: day
            for drug, (probability, day) in exposure_params.items()
            if rng.random() < probability
        }
        daily_risks = [
            (0.06 if is_old else 0.01) / (1 + (day >= start_days.get(1, 99)))
            for day in range(14)
        ]
        death_day = next(
            (day for day, risk in enumerate(daily_risks) if rng.random() < risk), None
        )
        patients.append((patient_id, None, None, OLD if is_old else YOUNG))
        admissions.append(
            make_admission(
                patient_id,
                *((13, "Recover") if death_day is None else (death_day, "Dead")),
            )
        )
        courses += [
            (3 * patient_id + drug, drug, patient_id, ts_at_hour(24 * day))
            for drug, day in start_days.items()
        ]
    extract_dir = write_extract(
        tmp_path, patient=patients, admission=admissions, study_course=courses
    )
    for row in study_drug_benefit(spark, extract_dir).collect():
        assert row.ratio_low < (0.5 if row.treatment_id == 1 else 1) < row.ratio_high
        assert row.ratio_high / row.ratio_low < 1.3
