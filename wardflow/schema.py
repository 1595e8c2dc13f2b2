"""Hospital table definitions: columns, keys, length limits, allowed values and foreign keys.

Readers take their Spark schemas from here, and ``wardflow.integrity`` derives every check from the
same definitions, so each constraint is maintained in one place.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()

AGE_LIMIT = 150
MIN_ADMISSION_AGE = 12
ZIP_LENGTH = 5
STATUS_BYTES = 250


@dataclass(frozen=True)
class AllowedValues:
    """A column's allowed values, and the validation error code for any other value."""

    verdict: str
    words: tuple[str, ...]


# Allowed values for categorical columns. Two lists accept the string "null" as well as SQL NULL.
SEXES = AllowedValues("bad_sex", ("M", "F"))
EXAM_RESULTS = AllowedValues("bad_result", ("Normal", "Abnormal"))
EXAM_SEVERITIES = AllowedValues("bad_severity", ("Mild", "Moderate", "Severe"))
ADMISSION_TYPES = AllowedValues("bad_admission_type", ("Regular", "Emergency"))
DISCHARGE_TYPES = AllowedValues("bad_discharge_type", ("Recover", "Dead", "null"))
CONDITION_STATUSES = AllowedValues("bad_status", ("Cured", "Continue", "null"))
COURSE_RESULTS = AllowedValues("bad_result", ("Effective", "Ineffective"))


@dataclass(frozen=True)
class ForeignKeyTarget:
    """The target of a foreign key: a table, or the catalog entries of one kind."""

    table: str
    kind: str | None = None

    @property
    def noun(self) -> str:
        return self.kind or self.table


@dataclass(frozen=True)
class Field:
    """A column definition. For ``care_catalog``, ``max_chars`` maps each entry kind to a limit."""

    name: str
    type: DataType
    max_chars: int | Mapping[str, int] | None = None
    max_bytes: int | None = None
    allowed: AllowedValues | None = None
    parent: ForeignKeyTarget | None = None
    encrypted: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. If ``generated_key`` is set, new rows get an auto-incremented key."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    generated_key: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def single_key(self) -> str | None:
        """The primary key column, or ``None`` for a composite key."""
        return self.key[0] if len(self.key) == 1 else None

    @property
    def partition_column(self) -> str:
        """``patient_id`` if present, since changes are applied by patient; else the first key column."""
        return "patient_id" if "patient_id" in self.columns else self.key[0]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.name in self.key or field.parent
        ]

    @property
    def schema(self) -> StructType:
        """The input schema, with sensitive columns as plaintext."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def stored_schema(self) -> StructType:
        """The storage schema, with sensitive columns as binary ciphertext."""
        return StructType(
            [
                StructField(f.name, BinaryType() if f.encrypted else f.type)
                for f in self.fields
            ]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


_PATIENT_ID = Field("patient_id", ID, parent=ForeignKeyTarget("patient"))
_ADDRESS_DETAILS = (
    Field("street_number", TEXT, max_chars=100),
    Field("city", TEXT, max_chars=50),
    Field("state_name", TEXT, max_chars=50),
    Field("zip_code", INT),
)

PATIENT = Table(
    "patient",
    key=("patient_id",),
    generated_key=True,
    fields=(
        Field("patient_id", ID),
        Field("first_name", TEXT, max_chars=50),
        Field("last_name", TEXT, max_chars=50),
        Field("birth_date", DATE),
        Field("sex", TEXT, max_chars=10, allowed=SEXES),
    ),
)

PHYSICIAN = Table(
    "physician",
    key=("physician_id",),
    generated_key=True,
    fields=(
        Field("physician_id", ID),
        Field("first_name", TEXT, max_chars=50),
        Field("last_name", TEXT, max_chars=50),
        Field("specialty", TEXT, max_chars=50),
    ),
)

BED = Table(
    "bed", key=("bed_id",), fields=(Field("bed_id", ID), Field("care_level", INT))
)

CARE_CATALOG = Table(
    "care_catalog",
    key=("entry_id",),
    generated_key=True,
    fields=(
        Field("entry_id", ID),
        Field("entry_kind", TEXT),
        Field("entry_type", TEXT, max_chars={"examination": 50, "treatment": 100}),
        Field(
            "entry_name",
            TEXT,
            max_chars={
                "examination": 50,
                "condition": 250,
                "symptom": 50,
                "treatment": 200,
            },
        ),
    ),
)

# Maps the name of each of the four catalog lists to its entry kind and key column.
CATALOG_LISTS = {
    "examination": ("examination", "examination_id"),
    "medical_condition": ("condition", "medical_condition_id"),
    "clinical_symptom": ("symptom", "symptom_id"),
    "treatment": ("treatment", "treatment_id"),
}

PATIENT_ADDRESS = Table(
    "patient_address",
    key=("patient_id", "address_id"),
    fields=(_PATIENT_ID, Field("address_id", ID), *_ADDRESS_DETAILS),
)

ADMISSION = Table(
    "admission",
    key=("admission_id",),
    generated_key=True,
    fields=(
        Field("admission_id", ID),
        _PATIENT_ID,
        Field("admission_date", TIME),
        Field("discharge_date", TIME),
        Field("admission_type", TEXT, max_chars=10, allowed=ADMISSION_TYPES),
        Field("discharge_type", TEXT, max_chars=10, allowed=DISCHARGE_TYPES),
        Field("frequency_record", INT),
    ),
)

PATIENT_BED = Table(
    "patient_bed",
    key=("patient_bed_id",),
    generated_key=True,
    fields=(
        Field("patient_bed_id", ID),
        Field("bed_id", ID, parent=ForeignKeyTarget("bed")),
        _PATIENT_ID,
        Field("start_date", TIME),
        Field("end_date", TIME),
    ),
)

PATIENT_EXAMINATION = Table(
    "patient_examination",
    key=("examination_id", "patient_id"),
    fields=(
        Field(
            "examination_id", ID, parent=ForeignKeyTarget("care_catalog", "examination")
        ),
        _PATIENT_ID,
        Field("exam_date", TIME),
        Field("exam_result", TEXT, max_chars=50, allowed=EXAM_RESULTS),
        Field("exam_severity", TEXT, max_chars=50, allowed=EXAM_SEVERITIES),
    ),
)

MEDICAL_HISTORY = Table(
    "medical_history",
    key=("medical_condition_id", "patient_id"),
    fields=(
        Field(
            "medical_condition_id",
            ID,
            parent=ForeignKeyTarget("care_catalog", "condition"),
        ),
        _PATIENT_ID,
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field(
            "current_condition",
            TEXT,
            max_bytes=STATUS_BYTES,
            allowed=CONDITION_STATUSES,
            encrypted=True,
        ),
    ),
)

TREATMENT_RESULT = Table(
    "treatment_result",
    key=("treatment_result_id",),
    generated_key=True,
    fields=(
        Field("treatment_result_id", ID),
        Field("physician_id", ID, parent=ForeignKeyTarget("physician")),
        Field("treatment_id", ID, parent=ForeignKeyTarget("care_catalog", "treatment")),
        _PATIENT_ID,
        Field("start_date", TIME),
        Field("end_date", TIME),
        Field("course_result", TEXT, max_chars=20, allowed=COURSE_RESULTS),
    ),
)

PATIENT_SYMPTOM = Table(
    "patient_symptom",
    key=("patient_id", "symptom_id"),
    fields=(
        _PATIENT_ID,
        Field("symptom_id", ID, parent=ForeignKeyTarget("care_catalog", "symptom")),
        Field("start_date", DATE),
        Field("end_date", DATE),
    ),
)

ADDRESS = Table(
    "address",
    key=("address_id",),
    generated_key=True,
    fields=(Field("address_id", ID), *_ADDRESS_DETAILS),
)

ADDRESS_LINK = Table(
    "address_link",
    key=("patient_id", "address_id"),
    fields=(_PATIENT_ID, Field("address_id", ID, parent=ForeignKeyTarget("address"))),
)

BED_CHANGE = Table(
    "bed_change",
    key=("change_id",),
    fields=(
        Field("change_id", ID),
        Field("statement_id", ID),
        Field("change_kind", TEXT),
        Field("changed_at", TIME),
        Field("received_at", TIME),
        Field("patient_bed_id", ID),
        Field("bed_id", ID),
        Field("patient_id", ID),
        Field("start_date", TIME),
        Field("end_date", TIME),
    ),
)

IMPORT_LINE = Table(
    "import_line",
    key=("line_id",),
    generated_key=True,
    fields=(
        Field("line_id", ID),
        Field("batch_id", ID),
        Field("target_table", TEXT),
        Field("line_text", TEXT),
    ),
)

DESK_REGISTRATION = Table(
    "desk_registration",
    key=("patient_id",),
    fields=(*PATIENT.fields, Field("address_id", ID)),
)

STUDY_COURSE = Table(
    "study_course",
    key=("study_course_id",),
    fields=(
        Field("study_course_id", ID),
        Field("treatment_id", ID),
        Field("patient_id", ID),
        Field("start_date", TIME),
    ),
)

# Raw extract tables in dependency order (parents before children).
RECORD_TABLES = (
    PATIENT,
    PHYSICIAN,
    BED,
    CARE_CATALOG,
    PATIENT_ADDRESS,
    ADMISSION,
    PATIENT_BED,
    PATIENT_EXAMINATION,
    MEDICAL_HISTORY,
    TREATMENT_RESULT,
)
# Warehouse-only tables, populated by dedicated loaders.
LOADED_TABLES = (PATIENT_SYMPTOM, ADDRESS, ADDRESS_LINK)
FEEDS = (BED_CHANGE, IMPORT_LINE)
# Extract tables that are never persisted and are read only by dedicated jobs.
AUXILIARY_TABLES = (DESK_REGISTRATION, STUDY_COURSE)

TABLES = {
    table.name: table
    for table in (*RECORD_TABLES, *LOADED_TABLES, *FEEDS, *AUXILIARY_TABLES)
}
