from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import count_distinct, lit

from tests.support import (
    ENCRYPTION_KEY,
    OTHER_ENCRYPTION_KEY,
    assert_same_rows,
    create_df,
    get_query_plan,
    rows_of,
    fetch_sql_rows,
)
from wardflow.changes.identity import merge_patients
from wardflow.functions.crypto import Cipher, new_key, decrypt_columns
from wardflow.loading import history
from wardflow.plans import loads, views
from wardflow.schema import MEDICAL_HISTORY, PATIENT
from wardflow.sources.scratch import shared_folder

VALID_HISTORY_SQL = """
SELECT h.* FROM medical_history h
JOIN patient USING (patient_id)
JOIN care_catalog ON entry_id = medical_condition_id AND entry_kind = 'condition'
WHERE coalesce(lower(rtrim(current_condition, ' ')) IN ('cured', 'continue', 'null'), true)
QUALIFY row_number() OVER (
    PARTITION BY medical_condition_id, h.patient_id
    ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST, current_condition DESC NULLS LAST
) = 1
"""


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_history_round_trips_with_unique_ciphertexts(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    loaded_df = loads.load_history_encrypted(spark, extract_dir, key=ENCRYPTION_KEY)
    expected = [
        (*row[:4], row[4] and row[4][:250])
        for row in fetch_sql_rows(extract_dir, VALID_HISTORY_SQL)
    ]
    assert_same_rows(loaded_df.drop("encrypted_condition"), expected)
    distinct_count = loaded_df.agg(count_distinct("encrypted_condition")).first()[0]
    assert distinct_count == sum(row[4] is not None for row in expected)


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (loads.load_history_encrypted, {"key": ENCRYPTION_KEY}),
        (loads.build_hospital_database, {"key": ENCRYPTION_KEY}),
        (
            loads.rotate_history_key,
            {"old_key": OTHER_ENCRYPTION_KEY, "new_key": ENCRYPTION_KEY},
        ),
        (views.conditions_and_prognosis, {"key": ENCRYPTION_KEY}),
    ],
)
def test_files_and_query_plans_do_not_leak_plaintext_or_keys(
    spark, awkward_dir, warehouse, job, keys
):
    scratch_dir = Path(shared_folder(spark))
    scratch_before = set(scratch_dir.iterdir())
    result_df = job(spark, awkward_dir, warehouse.root, **keys)
    result_df.collect()

    output_dirs = [Path(warehouse.root), *(set(scratch_dir.iterdir()) - scratch_before)]
    texts = [
        get_query_plan(result_df, "extended"),
        get_query_plan(result_df, "codegen"),
    ]
    for file in (
        path
        for output_dir in output_dirs
        for path in output_dir.rglob("*")
        if path.is_file()
    ):
        texts.append(str(file.read_bytes()))
        if file.suffix == ".parquet":
            texts.append(str(pq.ParquetFile(file).read().to_pylist()))
    combined_text = " ".join(texts).lower()
    assert "'cured" not in combined_text
    for key in keys.values():
        assert key.hex() not in combined_text and key.decode() not in combined_text


def test_report_returns_ciphertext_without_key(spark, awkward_dir, warehouse):
    views.conditions_and_prognosis(spark, awkward_dir, warehouse.root, ENCRYPTION_KEY)
    report_df = views.conditions_and_prognosis(spark, awkward_dir, warehouse.root)
    statuses = [
        row.current_condition for row in report_df.collect() if row.current_condition
    ]
    assert statuses and not any(b"Cured" in status for status in statuses)


def test_key_rotation_is_atomic_and_idempotent(spark, warehouse):
    old_cipher, new_cipher, wrong_cipher = (
        Cipher(spark, key) for key in (ENCRYPTION_KEY, OTHER_ENCRYPTION_KEY, new_key())
    )
    rows = [(1, n, None, None, status) for n, status in enumerate([None, "", "Cured"])]
    history.overwrite_history(
        warehouse, create_df(spark, MEDICAL_HISTORY, rows), old_cipher
    )

    def read_statuses(cipher: Cipher) -> list[tuple]:
        return rows_of(
            warehouse.read("medical_history").select(history.decrypt_status(cipher))
        )

    with pytest.raises((PySparkException, Py4JJavaError)) as exc_info:
        history.rotate_key(warehouse, wrong_cipher, new_cipher)
    assert OTHER_ENCRYPTION_KEY.hex() not in str(exc_info.value).lower()
    assert read_statuses(old_cipher) == [(None,), ("",), ("Cured",)]

    history.rotate_key(warehouse, old_cipher, new_cipher)
    history.rotate_key(warehouse, old_cipher, new_cipher)
    assert read_statuses(new_cipher) == [(None,), ("",), ("Cured",)]
    assert read_statuses(old_cipher) == [(None,)] * 3


@pytest.mark.parametrize(
    "forged",
    [{"patient_id": 2}, {"medical_condition_id": None}, {"end_date": date(2001, 1, 1)}],
)
def test_decryption_fails_when_associated_data_changes(spark, warehouse, forged):
    cipher = Cipher(spark, ENCRYPTION_KEY)
    row = (7, 1, date(2000, 1, 1), None, "Cured")
    history.overwrite_history(
        warehouse, create_df(spark, MEDICAL_HISTORY, [row]), cipher
    )
    stored_df = warehouse.read("medical_history")
    assert rows_of(decrypt_columns(stored_df, MEDICAL_HISTORY, cipher)) == [row]
    tampered_df = stored_df.withColumns(
        {name: lit(value) for name, value in forged.items()}
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="Tag mismatch"):
        decrypt_columns(tampered_df, MEDICAL_HISTORY, cipher).collect()


def test_merge_reencrypts_statuses_for_surviving_patient(spark, warehouse):
    cipher = Cipher(spark, ENCRYPTION_KEY)
    rows = [(7, 2, None, None, "Cured")] * 2
    history.overwrite_history(
        warehouse, create_df(spark, MEDICAL_HISTORY, rows), cipher
    )
    with warehouse.transaction() as tx:
        tx.append("patient", create_df(spark, PATIENT, [(1,), (2,)]))
    survivors_df = create_df(
        spark, "patient_id bigint, surviving_patient_id bigint", [(2, 1)]
    )
    with pytest.raises(ValueError, match="without its key"):
        merge_patients(warehouse, survivors_df)
    merge_patients(warehouse, survivors_df, cipher)
    stored_df = warehouse.read("medical_history")
    assert (
        rows_of(decrypt_columns(stored_df, MEDICAL_HISTORY, cipher))
        == [(7, 1, None, None, "Cured")] * 2
    )
    assert stored_df.distinct().count() == 1


def test_load_with_different_key_is_rejected(spark, awkward_dir, warehouse):
    loads.load_history_encrypted(spark, awkward_dir, warehouse.root, ENCRYPTION_KEY)
    with pytest.raises(ValueError, match="another key"):
        loads.load_history_encrypted(
            spark, awkward_dir, warehouse.root, OTHER_ENCRYPTION_KEY
        )


def test_key_is_required_and_must_be_128_bits(spark, awkward_dir, warehouse):
    with pytest.raises(ValueError, match="16 bytes"):
        Cipher(spark, ENCRYPTION_KEY * 2)
    with pytest.raises(ValueError, match="key is needed"):
        loads.load_history_encrypted(spark, awkward_dir, warehouse.root)
