"""SQL access to the tables, standard reports and lookup functions.

Warehouse views are defined in SQL over tables in the Spark catalog. They are created once and
reflect later commits from any session that shares the catalog (see ``wardflow.sources.catalog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.crypto import Cipher, decrypt_columns
from wardflow.functions.time import HOURS_PER_YEAR, Clock, clock_sql
from wardflow.operators.joins import skew_join_condition
from wardflow.reports import views
from wardflow.schema import CATALOG_LISTS, LOADED_TABLES, MEDICAL_HISTORY, RECORD_TABLES
from wardflow.session import configure_planner, create_isolated_session
from wardflow.sources.extract import TableSource, catalog_entries
from wardflow.sources.warehouse import Warehouse

MULTIPLE_ROWS_ERROR = "a lookup found more than one row"

_TABLES = [table.name for table in (*RECORD_TABLES, *LOADED_TABLES)]

# Spark plans a lookup as a join, not as one query per row. A non-aggregate scalar subquery would
# already fail on multiple rows, but Spark runs it as a nested loop over a large table, so matches
# are counted explicitly instead. The null-safe equality gives each side of the join its own
# shuffle, which Spark needs in order to split a skewed key.
_FUNCTIONS = (
    f"""
    FUNCTION only_match(found STRUCT<matches: BIGINT, value: INT>, wanted STRING) RETURNS INT
    RETURN if(found.matches > 1, raise_error('{MULTIPLE_ROWS_ERROR} with ' || wanted), found.value)
    """,
    """
    FUNCTION age_of_patient(wanted_id BIGINT) RETURNS INT
    RETURN only_match(
        (SELECT struct(count(*), max(age)) FROM {patient} WHERE patient_id <=> wanted_id
            AND patient_id IS NOT NULL),
        'patient_id ' || wanted_id
    )
    """,
    """
    FUNCTION length_of_admission(wanted_id BIGINT) RETURNS INT
    RETURN coalesce(only_match(
        (SELECT struct(count(*), max(length_of_stay)) FROM {admission}
            WHERE admission_id <=> wanted_id AND admission_id IS NOT NULL),
        'admission_id ' || wanted_id
    ), 0)
    """,
)

# Use the normalized address tables once populated; otherwise fall back to patient_address.
_PATIENT_HOMES = f"""
SELECT patient_id, address.*
FROM address_link link JOIN address ON {skew_join_condition("link", "address", "address_id")}
UNION ALL
SELECT * FROM patient_address WHERE NOT EXISTS (SELECT 1 FROM address_link)
"""

_INPATIENT_BOARD = """
WITH held AS (
    SELECT patient_id, count(DISTINCT bed_id) AS open_beds, max(care_level) AS care_level
    FROM patient_bed JOIN bed USING (bed_id)
    WHERE end_date IS NULL
    GROUP BY patient_id
), free AS (
    SELECT care_level, count(*) AS free_beds FROM unoccupied_beds
    WHERE care_level IS NOT NULL
    GROUP BY care_level
), people AS (
    SELECT patient_id, age, open_beds, care_level FROM patient LEFT JOIN held USING (patient_id)
)
SELECT admission_id, admission.patient_id, age, length_of_stay, coalesce(open_beds, 0) AS open_beds,
    people.care_level, coalesce(free_beds, 0) AS free_beds
FROM admission
JOIN people ON admission.patient_id <=> people.patient_id
LEFT JOIN free ON people.care_level <=> free.care_level
WHERE discharge_date IS NULL
"""

_WARD_COUNTS = """
SELECT (SELECT count(*) FROM patient) AS patients,
    (SELECT count(*) FROM admission) AS admissions,
    (SELECT count(*) FROM bed) AS beds,
    (SELECT count(*) FROM patient_bed) AS assignments,
    (SELECT count(*) FROM unoccupied_beds) AS free_beds,
    (SELECT count(*) FROM patient_distribution) AS distribution_rows
"""


def register_warehouse(
    warehouse: Warehouse, clock: Clock = None, cipher: Cipher | None = None
) -> None:
    """Set the warehouse as the session's current database and register its views and functions.

    ``patient`` includes ``age`` and ``admission`` includes ``length_of_stay``. The views are
    temporary because they depend on the session's clock and on whether it can decrypt statuses.
    """
    spark = warehouse.spark
    for name in _TABLES:
        spark.catalog.dropTempView(name)
    _create_sql_objects(spark, warehouse, "TEMPORARY", clock, cipher)


def publish_views(warehouse: Warehouse, clock: Clock = None) -> str:
    """Persist the views and functions of ``register_warehouse`` and return their database name.

    Any session that shares the catalog can then ``USE`` the database without this library.
    Statuses remain encrypted because the key is never persisted.
    """
    _create_sql_objects(
        create_isolated_session(warehouse.spark), warehouse, "", clock, cipher=None
    )
    return warehouse.database.name


def _create_sql_objects(
    spark: SparkSession,
    warehouse: Warehouse,
    scope: str,
    clock: Clock,
    cipher: Cipher | None,
) -> None:
    def create_view(name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE {scope} VIEW {name} AS {query}")

    database = warehouse.database
    now = clock_sql(clock)
    database.register()
    configure_planner(spark)
    spark.sql(f"USE {database.name}")

    age_hours = f"24L * datediff({now}, birth_date) + hour({now})"
    stay_days = f"datediff(coalesce(discharge_date, {now}), admission_date)"
    derived_columns = {
        "patient": f"CAST(({age_hours}) div {HOURS_PER_YEAR} AS INT) AS age",
        "admission": f"coalesce({stay_days}, 0) AS length_of_stay",
    }
    for name, column_sql in derived_columns.items():
        create_view(name, f"SELECT *, {column_sql} FROM ({database.rows_of(name)})")
    for name, (kind, key) in CATALOG_LISTS.items():
        filtered_catalog = f"care_catalog WHERE entry_kind = '{kind}'"
        create_view(
            name,
            f"SELECT entry_id AS {key}, entry_type, entry_name FROM {filtered_catalog}",
        )
    create_view("patient_home", _PATIENT_HOMES)
    history_sql = "SELECT DISTINCT * FROM medical_history"
    if cipher:
        # Use the DataFrame API to keep the encryption key out of the SQL text.
        views.as_view(
            decrypt_columns(spark.sql(history_sql), MEDICAL_HISTORY, cipher),
            "history_entry",
        )
    else:
        create_view("history_entry", history_sql)

    relation_names = {
        name: name for name in (*_TABLES, "patient_home", "history_entry")
    }
    for name, build_query in views.REPORT_VIEWS.items():
        create_view(name, build_query(spark).format(**relation_names))
    for function_sql in _FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE {scope} {function_sql.format(**relation_names)}")


def register_views(
    spark: SparkSession, source: TableSource, history: DataFrame, clock: Clock = None
) -> None:
    """Register the reports, catalog lists and functions over raw tables. Nothing is materialized.

    ``history`` replaces the source's medical history, which is not encrypted.
    """
    patient, admission, catalog = map(
        source.read, ("patient", "admission", "care_catalog")
    )
    courses = source.read("treatment_result")
    physician = source.read("physician")
    reports = (
        views.patient_distribution(
            patient, source.read("patient_address"), admission, clock
        ),
        views.unoccupied_beds(source.read("bed"), source.read("patient_bed")),
        views.conditions_and_prognosis(patient, history, catalog, admission),
        views.physician_treatment_effect(courses, physician, catalog),
    )
    for name, report in zip(views.REPORT_VIEWS, reports, strict=True):
        report.createOrReplaceTempView(name)
    for name, (kind, key) in CATALOG_LISTS.items():
        catalog_entries(catalog, kind, key).createOrReplaceTempView(name)
    register_functions(spark, patient, admission, clock)


def register_functions(
    spark: SparkSession, patient: DataFrame, admission: DataFrame, clock: Clock = None
) -> None:
    """Expose the derived columns through views, ``age_of_patient`` and ``length_of_admission``.

    An unknown ID returns a null age or a length of 0. Looking up a duplicated ID raises an error.
    """
    view_names = {"patient": "patient_with_age", "admission": "admission_with_length"}
    views.as_view(views.with_age(patient, clock), view_names["patient"])
    views.as_view(views.with_length_of_stay(admission, clock), view_names["admission"])
    configure_planner(spark)
    for function_sql in _FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY {function_sql.format(**view_names)}")


def view_sizes(spark: SparkSession) -> DataFrame:
    """Return the row count of each registered report view."""
    count_queries = [
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in views.REPORT_VIEWS
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def inpatient_board(spark: SparkSession) -> DataFrame:
    """Return the open stays in the current database, with assigned and available bed counts."""
    return spark.sql(_INPATIENT_BOARD)


def ward_counts(spark: SparkSession) -> DataFrame:
    """Return one row with the row counts of the main tables and reports in the current database."""
    return spark.sql(_WARD_COUNTS)
