"""Generate small test extracts with a high rate of edge cases.

All people, places and deliberately malformed lines are synthetic. IDs and timestamps are drawn from
small ranges, so ties, adjacent intervals and boundary values are frequent. ID 1 is a hot key that
accounts for a third of the values of every foreign key.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_extract

_PATIENTS = 60
_PHYSICIANS = 8
_BEDS = 24
_ADDRESSES = 70
_ASSIGNMENTS = 110
_UNREFERENCED_PHYSICIAN_ID = 99
_CATALOG_ID_OFFSETS = {
    "examination": 100,
    "condition": 200,
    "symptom": 300,
    "treatment": 400,
}
_ENTRIES_PER_KIND = 7
_NAMES = [
    "Ana",
    " ana ",
    "Anna",
    "Ann",
    "Äna",
    "ÄNA",
    "An😀",
    "Na",
    "Bo",
    "",
    None,
    "x" * 51,
]
_BIRTH_DATES = [
    *[date(1980, 2, 29)] * 6,
    *(date(1871, 7, 1), date(1871, 6, 30), date(2009, 7, 1), date(2009, 7, 2)),
    *(date(1956, 7, 1), date(1981, 7, 2), date(2022, 1, 1), date(2030, 1, 1), None),
]
_BAD_DATES = [
    "2021-02-30",
    "2021/06-01",
    "0000-01-01",
    "2021-6-1",
    " 2021-06-01",
    "10000-01-01",
]
_BAD_IDS = ["-1", "+2", "1.0", " 3", "٣", "1" * 19]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def id_up_to(self, max_id: int) -> int | None:
        return self.maybe(
            1 if self.random() < 1 / 3 else self.randint(1, max_id + 2), 0.05
        )

    def entry(self, kind: str) -> int | None:
        offset = (
            _CATALOG_ID_OFFSETS[kind]
            if self.random() < 0.95
            else self.choice(list(_CATALOG_ID_OFFSETS.values()))
        )
        return self.maybe(offset + self.randint(0, _ENTRIES_PER_KIND), 0.05)

    def moment(self) -> datetime:
        jitter = self.choice([0] * 8 + [-1, 1, 1_800_000_000])
        return datetime(2021, 6, 8) + timedelta(
            hours=12 * self.randint(0, 50), microseconds=jitter
        )

    def period(
        self, open_ended_rate: float = 0.2
    ) -> tuple[datetime | None, datetime | None]:
        start = self.moment()
        end = start + timedelta(
            hours=self.choice([-48, -12, 0, 12, 12, 24, 36, 48, 120, 504])
        )
        return self.maybe(start), self.maybe(end, open_ended_rate)

    def word(self, *words: str) -> str | None:
        word = self.choice(words)
        valid = [word, word, word.upper(), word.lower() + " ", word + " " * 300]
        return self.choice(
            valid * 4 + [" " + word, word + "\t", word + "\n", "", "null", None]
        )

    def id_text(self, value: int | None) -> str:
        valid_text = "" if value is None else self.choice(["", "", "00"]) + str(value)
        return valid_text if self.random() < 0.96 else self.choice(_BAD_IDS)

    def date_text(self, day: date | None) -> str:
        day = (
            day
            if self.random() < 0.95
            else self.choice([date(1, 1, 1), date(1582, 10, 10)])
        )
        valid_text = (
            "" if day is None else day.isoformat().replace("-", self.choice("-/"))
        )
        return valid_text if self.random() < 0.95 else self.choice(_BAD_DATES)

    def day_text(self) -> str:
        return self.date_text(self.maybe(self.moment().date()))

    def line(self, *fields: str | None) -> str | None:
        text = ",".join(field or "" for field in fields)
        return self.choice(
            [text] * 60 + [None, "", text + ",", text[:5], text + "%0A\r"]
        )


def write_edge_case_extract(output_dir: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)
    tables = _generate_dimension_tables(rng) | _generate_care_tables(rng)
    # Add a patient whose care has a known end, as the many null dates leave none in the random data.
    tables["patient"].append((900,))
    tables["patient_examination"].append((1, 900, datetime(2020, 12, 31)))
    return write_extract(
        output_dir,
        **tables,
        bed_change=_generate_bed_changes(rng),
        import_line=[
            (line_number, *line)
            for line_number, line in enumerate(_generate_import_lines(rng), start=1)
        ],
        **_generate_auxiliary_tables(rng),
    )


def _generate_auxiliary_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_registration(row_id: int) -> tuple:
        demographics = (
            *rng.choices(_NAMES, k=2),
            rng.choice(_BIRTH_DATES),
            rng.word("M", "F"),
        )
        return row_id, *demographics, rng.id_up_to(_ADDRESSES)

    def make_course(row_id: int) -> tuple:
        return row_id, rng.id_up_to(3), rng.id_up_to(_PATIENTS), rng.maybe(rng.moment())

    return {
        "desk_registration": [
            make_registration(row_id) for row_id in range(1000, 1120)
        ],
        "study_course": _add_duplicates(
            rng, [*map(make_course, range(1, 900)), (900, 77, None, None)]
        ),
    }


def _add_duplicates(rng: _RandomDataGenerator, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_dimension_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_name() -> str | None:
        return rng.choice(_NAMES)

    def make_address() -> tuple:
        return (
            rng.choice(["1 Elm", "1 Elm", "1 elm", "é" * 100 + " ", "é" * 101, None]),
            rng.choice(["Oak", " OAK ", "Äsh", "äsh", "Oak\t", " ", None, "c" * 51]),
            rng.choice(["North", "North", " north", "South", "", None]),
            rng.choice([10000, 10000, 10000, 99999, -1234, 2115, 100000, 0, None]),
        )

    links = [(rng.randint(1, _PATIENTS), rng.randint(2, _ADDRESSES)) for _ in range(55)]
    links += [(rng.id_up_to(_PATIENTS), rng.id_up_to(4)) for _ in range(30)]
    return {
        "patient": [
            (
                patient_id,
                make_name(),
                make_name(),
                rng.choice(_BIRTH_DATES),
                rng.word("M", "F"),
            )
            for patient_id in range(2, _PATIENTS + 1)
        ]
        + [(1, "Unidentified", "Person")],
        "physician": [
            (physician_id, "Di", make_name(), rng.word("Lungs", "Heart"))
            for physician_id in (*range(1, _PHYSICIANS + 1), _UNREFERENCED_PHYSICIAN_ID)
        ],
        "bed": [
            (bed_id, rng.maybe(rng.randint(1, 4))) for bed_id in range(1, _BEDS + 1)
        ],
        "care_catalog": [
            (
                offset + index,
                kind,
                rng.choice(["Blood", "Blood", "blood ", None, "t" * 60]),
                rng.choice([f" {kind} {index}", "shared", "shared", None, "n" * 220]),
            )
            for kind, offset in _CATALOG_ID_OFFSETS.items()
            for index in range(_ENTRIES_PER_KIND)
        ]
        + [
            (
                _CATALOG_ID_OFFSETS["treatment"] + _ENTRIES_PER_KIND,
                "Treatment",
                "t" * 300,
                "n" * 300,
            )
        ],
        "patient_address": _add_duplicates(
            rng, [(*link, *make_address()) for link in links]
        ),
    }


def _generate_care_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_patient_id() -> int | None:
        return rng.id_up_to(_PATIENTS)

    def make_admission(row_id: int) -> tuple:
        types = rng.word("Regular", "Emergency"), rng.word("Recover", "Recover", "Dead")
        return (
            row_id,
            make_patient_id(),
            *rng.period(0.08),
            *types,
            rng.maybe(rng.randint(-1, 12)),
        )

    def make_examination() -> tuple:
        findings = rng.word("Normal", "Abnormal"), rng.word(
            "Mild", "Moderate", "Severe"
        )
        return (
            rng.entry("examination"),
            make_patient_id(),
            rng.maybe(rng.moment()),
            *findings,
        )

    def make_history_entry() -> tuple:
        dates = [rng.maybe(date(2000 + rng.randint(0, 1), 1, 1), 0.3) for _ in range(2)]
        note = "x" * rng.randint(0, 3) + "😀" * 70 + rng.choice("ab")
        status = rng.word("Cured", "Continue") if rng.random() < 0.9 else note
        return rng.entry("condition"), rng.id_up_to(20), *dates, status

    def make_treatment(row_id: int) -> tuple:
        foreign_keys = (
            rng.id_up_to(_PHYSICIANS),
            rng.entry("treatment"),
            make_patient_id(),
        )
        return (
            row_id,
            *foreign_keys,
            *rng.period(),
            rng.word("Effective", "Ineffective"),
        )

    return {
        "admission": [
            make_admission(row_id) for row_id in rng.sample(range(1, 999), 160)
        ],
        "patient_bed": [
            (row_id, rng.id_up_to(_BEDS), make_patient_id(), *rng.period(0.4))
            for row_id in range(1, _ASSIGNMENTS + 1)
        ],
        "patient_examination": _add_duplicates(
            rng, [make_examination() for _ in range(140)]
        ),
        "medical_history": _add_duplicates(
            rng, [make_history_entry() for _ in range(170)]
        ),
        "treatment_result": _add_duplicates(
            rng, [make_treatment(row_id) for row_id in range(1, 260)]
        ),
    }


def _generate_bed_changes(rng: _RandomDataGenerator) -> list[tuple]:
    changes = []
    for change_id in rng.sample(range(1, 999), 200):
        statement_id = rng.randint(1, 70)
        committed_at = datetime(2021, 7, 1, 12) + timedelta(minutes=20 * statement_id)
        received_at = committed_at + timedelta(
            seconds=rng.choice([1, 600, 601, 200_000])
        )
        operation = rng.choice(["update"] * 12 + ["insert"] * 7 + ["Update"])
        assignment_id = (
            rng.randint(1, _ASSIGNMENTS) if rng.random() < 0.7 else rng.id_up_to(200)
        )
        row_image = rng.id_up_to(_BEDS), rng.id_up_to(_PATIENTS), *rng.period(0.6)
        changes.append(
            (
                change_id,
                statement_id,
                operation,
                committed_at,
                received_at,
                assignment_id,
                *row_image,
            )
        )
    return _add_duplicates(rng, changes)


def _generate_import_lines(rng: _RandomDataGenerator) -> list[tuple]:
    def make_patient_id(max_id: int = _PATIENTS) -> str:
        return rng.id_text(rng.id_up_to(max_id))

    def make_patient_line() -> str | None:
        names = rng.choices(_NAMES, k=2)
        birth_date = rng.date_text(rng.choice(_BIRTH_DATES))
        return rng.line(
            make_patient_id(2 * _PATIENTS), *names, birth_date, rng.word("M", "F")
        )

    def make_symptom_line() -> str | None:
        symptom_id = rng.id_text(rng.entry("symptom"))
        return rng.line(make_patient_id(), symptom_id, rng.day_text(), rng.day_text())

    def make_examination_line() -> str | None:
        key = rng.id_text(rng.entry("examination")), rng.id_text(rng.randint(2, 9))
        return rng.line(*key, rng.day_text(), rng.word("Normal", "Abnormal"), "Mild")

    def make_admission_line() -> str | None:
        optional_fields = [
            f"admission_date={rng.day_text()}",
            f"discharge_date={rng.day_text()}",
            f"admission_type={rng.word('Regular', 'Emergency') or ''}",
            f"discharge_type={rng.word('Recover', 'Dead') or ''}",
            f"frequency_record={rng.choice(['', '0', '007', '9' * 9, '1' * 10])}",
        ]
        invalid_fields = [
            "admission_id=1",
            "patient_id=2",
            "Patient_id=2",
            "admission_type",
            "x=patient_id=2",
        ]
        fields = [
            f"patient_id={make_patient_id()}",
            *rng.sample(optional_fields, rng.randint(0, 5)),
        ]
        fields += rng.sample(invalid_fields, rng.random() < 0.15)
        return rng.line(*rng.sample(fields, len(fields)))

    lines = [(1, "patient", make_patient_line()) for _ in range(160)]
    lines += [(2, "patient_symptom", make_symptom_line()) for _ in range(160)]
    lines += [(3, "physician", rng.line(*rng.choices(_NAMES, k=3))) for _ in range(50)]
    lines += [(4, "admission", make_admission_line()) for _ in range(160)]
    lines += [
        (rng.randint(10, 130), "patient_examination", make_examination_line())
        for _ in range(170)
    ]
    lines += [(5, "Patient", make_patient_line())]
    rng.shuffle(lines)
    return lines
