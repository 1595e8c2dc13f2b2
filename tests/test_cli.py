from __future__ import annotations

import pytest

from tests.support import ENCRYPTION_KEY, assert_same_rows, fetch_sql_rows
from wardflow.cli import main
from wardflow.plans.catalog import JOBS
from wardflow.plans.statements import create_typed_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_build_then_import_then_query(spark, awkward_dir, tmp_path, capsys):
    key_file = tmp_path / "key"
    roster_file = tmp_path / "roster.txt"
    root = str(tmp_path / "warehouse")
    key_file.write_text(ENCRYPTION_KEY.hex() + "\n")
    roster_file.write_text("Ida,Voss,Skin\nunreadable\n")

    key_args = ["--key-file", str(key_file)]
    main(["build_hospital_database", awkward_dir, "--warehouse-dir", root, *key_args])
    main(["import_files", root, "physician", str(roster_file)])
    assert "malformed" in capsys.readouterr().out
    main(["sql", root, "SELECT last_name FROM physician WHERE specialty = 'Skin'"])
    assert "Voss" in capsys.readouterr().out
    conditions_sql = "SELECT DISTINCT current_condition FROM conditions_and_prognosis"
    main(["sql", root, conditions_sql, *key_args])
    assert "Cured" in capsys.readouterr().out


def test_import_csv_then_query_derived_age(spark, tmp_path, capsys):
    # Synthetic patient record.
    file = tmp_path / "patients.csv"
    root = str(tmp_path / "warehouse")
    header = "patient_id,first_name,last_name,birth_date,sex"
    file.write_text(f'{header}\n7,Ida,"Voss, jr",1944-01-01,F\n')
    main(["import_csv", root, "patient", str(file)])
    main(["sql", root, "SELECT concat(last_name, ' is ', age) FROM patient"])
    assert "Voss, jr is 77" in capsys.readouterr().out


def test_published_views_remain_valid_after_compaction(
    spark, tmp_path, capsys, warehouse
):
    for bed_id in (1, 2):
        (tmp_path / f"{bed_id}.csv").write_text(f"bed_id,care_level\n{bed_id},1\n")
        main(["import_csv", warehouse.root, "bed", str(tmp_path / f"{bed_id}.csv")])
    main(["publish", warehouse.root])
    assert warehouse.database.name in capsys.readouterr().out
    main(["compact", warehouse.root])
    assert len(warehouse.snapshot().locations("bed")) == 1
    assert_same_rows(
        spark.table(f"{warehouse.database.name}.unoccupied_beds"), [(1, 1), (2, 1)]
    )


def test_passes_options_to_job_and_writes_output(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["beds_of_level", awkward_dir, "--care-level", "2", "--output", output])
    expected = fetch_sql_rows(awkward_dir, "SELECT * FROM bed WHERE care_level = 2")
    assert_same_rows(spark.read.parquet(output), expected)


def test_data_dictionary_reports_types_and_row_and_null_counts(spark, awkward_dir):
    column_stats = {
        row[:2]: row[2:] for row in create_typed_tables(spark, awkward_dir).collect()
    }
    (counts,) = fetch_sql_rows(
        awkward_dir,
        "SELECT count(*), count(*) - count(current_condition) FROM medical_history",
    )
    assert column_stats["medical_history", "current_condition"] == ("binary", *counts)
    assert column_stats["patient_symptom", "start_date"] == ("date", 0, 0)
