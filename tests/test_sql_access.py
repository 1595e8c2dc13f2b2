"""Views are defined once and reflect later writes in every session that shares the catalog."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    EXTRACT_TABLES,
    assert_same_rows,
    parse_ts,
    create_df,
    get_query_plan,
    rows_of,
    settings,
)
from tests.test_skew import SKEW_JOIN_CONF
from wardflow.loading import writes
from wardflow.loading.database import copy_tables
from wardflow.plans import loads, sharing
from wardflow.plans.specs import get_sql_spec
from wardflow.reports import sql, views
from wardflow.schema import ADMISSION, BED, PATIENT, PATIENT_BED
from wardflow.session import create_isolated_session
from wardflow.sources.catalog import CatalogDatabase
from wardflow.sources.extract import Extract
from wardflow.sources.warehouse import Warehouse

ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM patient), (SELECT count(*) FROM admission),
    (SELECT count(*) FROM bed), (SELECT count(*) FROM patient_bed),
    (SELECT count(*) FROM bed ANTI JOIN (FROM patient_bed WHERE end_date IS NULL) USING (bed_id)),
    (SELECT count(*) FROM patient JOIN admission USING (patient_id)
        JOIN (SELECT DISTINCT * FROM patient_address) USING (patient_id))
"""
# Equivalent DuckDB statements for each job in ``share_database_between_sessions``.
STATEMENTS = {
    "load": "",
    "import": f"""
        INSERT INTO patient BY NAME SELECT * EXCLUDE (line_id, verdict)
        FROM ({get_sql_spec(loads.import_patients)}) WHERE verdict = 'accepted';
        INSERT INTO admission BY NAME SELECT * EXCLUDE (line_id)
        FROM ({get_sql_spec(loads.insert_admissions_named)})""",
    "add_beds": """
        INSERT INTO bed SELECT DISTINCT bed_id, NULL FROM bed_change ANTI JOIN bed USING (bed_id)
        WHERE change_kind = 'insert' AND bed_id IS NOT NULL""",
    "stream": """
        INSERT INTO patient_bed SELECT DISTINCT -change_id, bed_id, patient_id, start_date, end_date
        FROM bed_change SEMI JOIN bed USING (bed_id) SEMI JOIN patient USING (patient_id)
        WHERE change_kind = 'insert'""",
    "load_again": "",
}


def get_unoccupied_bed_ids(session) -> list[int]:
    return [
        row[0] for row in rows_of(session.sql("SELECT bed_id FROM unoccupied_beds"))
    ]


def test_views_reflect_writes_from_other_sessions_without_redefinition(spark, tmp_path):
    root = str(tmp_path / "St Anne's")
    registered_session, catalog_session, writer_session = (
        create_isolated_session(spark) for _ in range(3)
    )
    sql.register_warehouse(Warehouse(registered_session, root))
    catalog_session.sql(f"USE {sql.publish_views(Warehouse(spark, root))}")
    view_ddl = catalog_session.sql("SHOW CREATE TABLE unoccupied_beds").collect()
    warehouse = Warehouse(writer_session, root)
    observed_bed_ids = []

    def check_and_record_beds() -> None:
        assert get_unoccupied_bed_ids(registered_session) == get_unoccupied_bed_ids(
            catalog_session
        )
        observed_bed_ids.append(get_unoccupied_bed_ids(catalog_session))

    check_and_record_beds()
    for beds in ([(1, 1), (2, 1)], [(3, 1)]):
        writes.insert(warehouse, BED, create_df(writer_session, BED, beds))
    writes.insert(warehouse, PATIENT, create_df(writer_session, PATIENT, [(7,)]))
    for bed_id in (1, 3):
        writes.insert(
            warehouse,
            PATIENT_BED,
            create_df(writer_session, PATIENT_BED, [(bed_id, bed_id, 7)]),
        )
    snapshot_df = warehouse.read("patient_bed")
    check_and_record_beds()
    release_df = writer_session.sql(
        "SELECT 3 AS patient_bed_id, '2021/07/02' AS end_date"
    )
    writes.update_from(warehouse, PATIENT_BED, release_df, ["patient_bed_id"])
    check_and_record_beds()
    writes.recreate(warehouse, PATIENT_BED)
    check_and_record_beds()

    assert observed_bed_ids == [[], [2], [2, 3], [1, 2, 3]]
    assert (
        catalog_session.sql("SHOW CREATE TABLE unoccupied_beds").collect() == view_ddl
    )
    assert snapshot_df.count() == 2


def test_catalog_recovers_after_writer_failure(spark, warehouse, monkeypatch):
    sql.register_warehouse(warehouse)
    original_repoint = CatalogDatabase._repoint

    def fail_after_bed_repoint(database, table, *args):
        original_repoint(database, table, *args)
        if table == "bed":
            raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(CatalogDatabase, "_repoint", fail_after_bed_repoint)
        writes.insert(warehouse, BED, create_df(spark, BED, [(1, 1)]))
    writes.overwrite(warehouse, BED, create_df(spark, BED, [(2, 1)]))
    assert get_unoccupied_bed_ids(spark) == [2]


def test_catalog_tracks_table_creation_schema_change_and_drop(spark, warehouse):
    sql.register_warehouse(warehouse)
    for df in (spark.range(2), spark.sql("SELECT 'text' AS note")):
        with warehouse.transaction() as tx:
            tx.drop("memo")
            tx.append("memo", df)
        assert_same_rows(spark.table("memo"), df)
    with warehouse.transaction() as tx:
        tx.drop("memo")
    assert not spark.catalog.tableExists("memo")


def test_sql_derives_the_same_columns_as_python(spark, awkward_dir, warehouse):
    extract = Extract(spark, awkward_dir)
    as_of = parse_ts("2021-07-01 23:59")
    copy_tables(warehouse, extract, [PATIENT, ADMISSION])
    sql.register_warehouse(warehouse, as_of)
    assert_same_rows(
        spark.table("patient"), views.with_age(extract.read("patient"), as_of)
    )
    stays = views.with_length_of_stay(extract.read("admission"), as_of)
    assert_same_rows(spark.table("admission"), stays)


def test_lookup_fails_only_when_requested_id_is_duplicated(spark, warehouse):
    birth_date = date(1981, 1, 1)
    with warehouse.transaction() as tx:
        patients = [
            (1, None, None, birth_date),
            (2, None, None, birth_date),
            (2,),
            (None,),
            (None,),
        ]
        tx.append("patient", create_df(spark, PATIENT, patients))
        tx.append(
            "admission",
            create_df(spark, ADMISSION, [(1, 1, parse_ts("2021-06-29")), (2,), (2,)]),
        )
    sql.register_warehouse(warehouse)
    query = "SELECT age_of_patient(id), length_of_admission(id) FROM VALUES 1, 3, NULL AS t(id)"
    assert rows_of(spark.sql(query)) == [(None, 0), (None, 0), (40, 2)]
    for function_name in ("age_of_patient", "length_of_admission"):
        with pytest.raises(
            PySparkException, match=f"{sql.MULTIPLE_ROWS_ERROR} with .*_id 2"
        ):
            spark.sql(f"SELECT {function_name}(id) FROM range(4)").collect()


def test_lookup_uses_skew_join_for_hot_key(spark):
    patients = spark.range(100_000).selectExpr(
        "id AS patient_id", "DATE '1981-01-01' AS birth_date"
    )
    sql.register_functions(spark, patients, create_df(spark, ADMISSION, []))
    with settings(spark, SKEW_JOIN_CONF):
        ids = spark.range(0, 150_000, 1, 16).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS wanted"
        )
        ages = ids.selectExpr("id", "age_of_patient(wanted) AS age").agg(
            F.max(F.hash("id", "age"))
        )
        ages.collect()
    assert "skew=true" in get_query_plan(ages)


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_jobs_in_separate_sessions_see_earlier_writes(
    spark, request, warehouse, extract
):
    extract_dir = request.getfixturevalue(extract)
    expected = []
    with duckdb.connect() as conn:
        for table in EXTRACT_TABLES:
            conn.execute(
                f"CREATE TABLE {table.name} AS FROM '{extract_dir}/{table.name}.parquet'"
            )
        for job, statements in STATEMENTS.items():
            expected.append(
                (job, *conn.execute(f"{statements}; {ROW_COUNTS_SQL}").fetchone())
            )
    result = sharing.share_database_between_sessions(spark, extract_dir, warehouse.root)
    assert_same_rows(result, expected)
    for source in ("patient_feed", "admission_feed", "bed_insert"):
        assert not warehouse.read(f"{source}_quarantine").isEmpty()
