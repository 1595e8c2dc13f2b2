"""Joins against change sets too large to broadcast must not shuffle entire target tables."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    ts_at_hour,
    lines,
    rows_of,
    settings,
    collect_stage_metrics,
    write_extract,
)
from wardflow.loading import merges
from wardflow.operators import joins
from wardflow.plans.changes import propagate_discharge
from wardflow.plans.loads import upsert_latest_examinations

NUM_ROWS = 20_000


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_bed_release(change_id: int, patient_bed_id: int | None, end_date) -> tuple:
    return (
        change_id,
        1,
        "update",
        ts_at_hour(0),
        ts_at_hour(0),
        patient_bed_id,
        None,
        None,
        ts_at_hour(0),
        end_date,
    )


@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_left_join_matches_left_join_at_any_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    left = create_df(
        spark, "v int, k bigint", enumerate([*range(-300, 300), 3, 4, None, None])
    )
    right = create_df(
        spark, "w int, k bigint", enumerate([*range(-300, 400, 3), 3, None])
    )
    for right_variant in (right, right.limit(0)):
        assert_same_rows(
            joins.bloom_left_join(left, right_variant, "k"),
            left.join(right_variant, "k", "left"),
        )


def test_discharge_shuffles_unchanged_rows_only_on_write(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        admission=[(n, n) for n in range(NUM_ROWS)],
        patient_bed=[(n, 1, n, ts_at_hour(0), ts_at_hour(1)) for n in range(NUM_ROWS)],
        bed_change=[make_bed_release(n, n, ts_at_hour(2)) for n in range(50)],
    )

    def run_propagation() -> None:
        stay_counts = (
            propagate_discharge(spark, extract_dir)
            .groupBy("rewritten", "discharge_date")
            .count()
        )
        assert rows_of(stay_counts) == [
            (False, None, NUM_ROWS - 50),
            (True, ts_at_hour(2), 50),
        ]

    # Both tables are shuffled twice: for the initial load and for the rewrite.
    shuffle_records = sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, run_propagation)
    )
    assert 0 < shuffle_records < 4.1 * NUM_ROWS


@pytest.mark.parametrize(
    ("updates", "first_stay"),
    [
        ([(2, ts_at_hour(5)), (2, ts_at_hour(6))], (ts_at_hour(6), True)),
        # The propagated date is null, and the patient's other assignment fires the trigger.
        ([(2, None)], (None, True)),
        ([(1, None), (2, None)], (ts_at_hour(9), False)),
        (
            [
                (1, None),
                (2, None),
                (3, ts_at_hour(5)),
                (None, ts_at_hour(5)),
                (8, ts_at_hour(5)),
            ],
            (ts_at_hour(9), False),
        ),
        ([], (ts_at_hour(9), False)),
    ],
)
def test_discharge_handles_null_and_duplicate_ids(spark, tmp_path, updates, first_stay):
    completed_interval = (ts_at_hour(0), ts_at_hour(1))
    extract_dir = write_extract(
        tmp_path,
        admission=[
            (n, patient_id, ts_at_hour(0), ts_at_hour(9))
            for n, patient_id in [(1, 1), (1, 1), (2, None)]
        ],
        patient_bed=[
            (1, 1, 1, *completed_interval),
            (2, 1, 1),
            (2, 1, 1),
            (3, 1, None),
            (None, 1, 2, *completed_interval),
        ],
        bed_change=[make_bed_release(n, *update) for n, update in enumerate(updates)],
    )
    result = propagate_discharge(spark, extract_dir)
    stays = result.select("admission_id", "discharge_date", "rewritten")
    assert rows_of(stays) == [
        (1, *first_stay),
        (1, *first_stay),
        (2, ts_at_hour(9), False),
    ]


def make_examination_lines(*raw_lines: str | None) -> list[tuple]:
    return [(n, 1, "patient_examination", line) for n, line in enumerate(raw_lines)]


def test_upsert_excludes_unchanged_rows_from_joins(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        patient_examination=[(5, n, ts_at_hour(0), "Normal") for n in range(NUM_ROWS)],
        import_line=make_examination_lines(
            *(f"5,{n},2021-01-02,Abnormal," for n in range(50))
        ),
    )

    def run_upsert() -> None:
        exams_by_result = upsert_latest_examinations(spark, extract_dir).groupBy(
            "exam_result"
        )
        assert rows_of(exams_by_result.agg({"line_id": "count"})) == [
            ("Abnormal", 50),
            ("Normal", 0),
        ]

    # The table is shuffled three times: for the initial load, the key count and the rewrite.
    shuffle_records = sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, run_upsert)
    )
    assert 0 < shuffle_records < 3.1 * NUM_ROWS


@pytest.mark.parametrize("words", [1, 1024])
def test_upsert_handles_null_and_duplicate_keys(
    spark, warehouse, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    unchanged_rows = [(6, n, ts_at_hour(0), None, None) for n in range(100)]
    duplicate_rows = [(7, n, None, None, None) for n in range(100)]
    matched_rows = [
        (5, 1, ts_at_hour(0), "Old"),
        (5, 1, ts_at_hour(48), "Late"),
        (5, 2, ts_at_hour(24), "Tied"),
    ]
    null_key_rows = [(None, 1), (None, 1), (5, None)]
    # Synthetic import lines; the invalid ones are intentional.
    valid_lines = [
        "5,1,2021-01-02,A,",
        "5,2,2021-01-02,B,",
        "5,3,,,",
        "5,3,,,",
        "5,4,,C,",
    ]
    invalid_lines = ["5,,2021-01-02,D,", "5,1", None]
    extract_dir = write_extract(
        tmp_path / "extract",
        patient_examination=unchanged_rows
        + duplicate_rows * 2
        + matched_rows
        + null_key_rows,
        import_line=make_examination_lines(*valid_lines, *invalid_lines),
    )
    assert rows_of(upsert_latest_examinations(spark, extract_dir, warehouse.root)) == [
        (5, 1, ts_at_hour(48), "Late", None, None),
        (5, 2, ts_at_hour(24), "B", None, 1),
        (5, 3, None, None, None, 3),
        (5, 4, None, "C", None, 4),
        *((*row, None) for row in unchanged_rows + duplicate_rows),
    ]
    assert warehouse.read(merges.EXAMINATION_MERGE.quarantine).count() == len(
        null_key_rows + invalid_lines
    )


def test_upsert_patients_skips_lines_with_null_key(spark, warehouse):
    changed = merges.upsert_patients(
        warehouse, lines(spark, ",A,,,", "1,B,,,", "1,C,,,")
    )
    assert rows_of(changed) == [(1, "inserted")]
    assert rows_of(warehouse.read("patient").select("patient_id", "first_name")) == [
        (1, "C")
    ]


def test_upsert_with_empty_source_and_target_returns_no_rows(spark, tmp_path):
    assert upsert_latest_examinations(spark, write_extract(tmp_path)).isEmpty()
