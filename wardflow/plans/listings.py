"""Simple one- or two-step queries over the hospital records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    octet_length,
    split,
    to_date,
    zeroifnull,
)

from wardflow import facts
from wardflow.functions import text, time
from wardflow.functions.parsing import parse_date
from wardflow.functions.time import Clock
from wardflow.operators.joins import anti_join, semi_join, skew_join, union_all
from wardflow.operators.picking import filter_not_null
from wardflow.plans.setup import open_cipher, open_warehouse
from wardflow.reports import sql, views
from wardflow.schema import BED, PATIENT_BED, STATUS_BYTES
from wardflow.sources.extract import Extract
from wardflow.sources.scratch import materialize


def all_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw admission table with its declared schema."""
    return Extract(spark, data_dir).read("admission")


def stays_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays that ended in recovery or death, regardless of how the outcome is formatted."""
    return Extract(spark, data_dir).read("admission").where(facts.has_outcome())


def long_stays(
    spark: SparkSession, data_dir: str, clock: Clock = None, min_days: int = 21
) -> DataFrame:
    """Return stays that have lasted at least ``min_days`` days."""
    stays = views.with_length_of_stay(Extract(spark, data_dir).read("admission"), clock)
    extended_stays = stays.where(col("length_of_stay") >= min_days)
    return extended_stays.select("admission_id", "patient_id", "length_of_stay")


def postdated_discharges(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Return discharges dated after the as-of time given by ``clock``."""
    stays = (
        Extract(spark, data_dir)
        .read("admission")
        .withColumn("as_of", time.clock_column(clock))
    )
    future_discharges = stays.where(col("discharge_date") > col("as_of"))
    return future_discharges.select("admission_id", "discharge_date", "as_of")


def stays_by_visits_told(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by the number of self-reported prior visits, treating null as zero."""
    visits = zeroifnull("frequency_record").alias("visits")
    admissions = Extract(spark, data_dir).read("admission")
    return admissions.groupBy(visits).agg(count("*").alias("stays"))


def stay_facts_by_sql(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Return patient age and length of stay per admission using the registered SQL functions."""
    read = Extract(spark, data_dir).read
    sql.register_functions(spark, read("patient"), read("admission"), clock)
    return spark.sql("""
        SELECT admission_id, age_of_patient(patient_id) AS age,
            length_of_admission(admission_id) AS length_of_stay
        FROM admission_with_length
        """)


def patient_roster(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Read the patient table with its derived age column."""
    return views.with_age(Extract(spark, data_dir).read("patient"), clock)


def age_pyramid(spark: SparkSession, data_dir: str, clock: Clock = None) -> DataFrame:
    """Count patients by sex and ten-year age band."""
    patients = views.with_age(Extract(spark, data_dir).read("patient"), clock)
    decades = expr("age div 10").cast("int").alias("decades")
    return patients.groupBy(facts.sex_label(), decades).agg(
        count("*").alias("patients")
    )


def patient_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and state of each patient address, omitting the street for privacy."""
    addresses = Extract(spark, data_dir).read("patient_address")
    return addresses.select("patient_id", "city", "state_name")


def frequent_patients(
    spark: SparkSession, data_dir: str, min_stays: int = 5
) -> DataFrame:
    """Return patients with at least ``min_stays`` stays, along with their stay counts."""
    read = Extract(spark, data_dir).read
    stay_counts = read("admission").groupBy("patient_id").agg(count("*").alias("stays"))
    return read("patient").join(
        stay_counts.where(col("stays") >= min_stays), "patient_id"
    )


def patients_in_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of patients with an open stay, an open bed assignment or both."""
    read = Extract(spark, data_dir).read
    open_dfs = facts.open_stays(read("admission")), facts.open_assignments(
        read("patient_bed")
    )
    return (
        filter_not_null(union_all(open_dfs), "patient_id")
        .select("patient_id")
        .distinct()
    )


def patients_with_released_bed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with a released bed, whose discharge dates any bed update would overwrite."""
    read = Extract(spark, data_dir).read
    return semi_join(
        read("patient"), filter_not_null(read("patient_bed"), "end_date"), "patient_id"
    )


def surname_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by last name length, to check how well the column is sized."""
    name_length = text.trimmed_length(col("last_name")).alias("name_length")
    patients = Extract(spark, data_dir).read("patient")
    return patients.groupBy(name_length).agg(count("*").alias("patients"))


def delivered_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed birth date for each patient input line."""
    raw_date = get(split("line_text", ","), 3)
    lines = (
        Extract(spark, data_dir)
        .lines("patient")
        .select("line_id", raw_date.alias("written"))
    )
    return lines.withColumn("birth_date", parse_date(col("written")))


def idle_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physicians with no recorded treatment courses."""
    read = Extract(spark, data_dir).read
    return anti_join(read("physician"), read("treatment_result"), "physician_id")


def beds_of_level(spark: SparkSession, data_dir: str, care_level: int = 4) -> DataFrame:
    """Return beds at ``care_level``, which defaults to the most intensive level."""
    return Extract(spark, data_dir).read("bed").where(col("care_level") == care_level)


def beds_ever_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bed IDs referenced by assignments."""
    assignments = filter_not_null(
        Extract(spark, data_dir).read("patient_bed"), "bed_id"
    )
    return assignments.select("bed_id").distinct()


def beds_never_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of beds that have never been assigned."""
    all_beds = Extract(spark, data_dir).read("bed").select("bed_id")
    return all_beds.subtract(beds_ever_assigned(spark, data_dir))


def free_beds_by_level(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count unoccupied beds per care level by querying the ``unoccupied_beds`` view."""
    sql.register_warehouse(
        open_warehouse(Extract(spark, data_dir), warehouse_dir, BED, PATIENT_BED)
    )
    return spark.sql(
        "SELECT care_level, count(*) AS free_beds FROM unoccupied_beds GROUP BY 1"
    )


def open_bed_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed assignments that have not been released."""
    return facts.open_assignments(Extract(spark, data_dir).read("patient_bed"))


def assignments_with_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assignments that match a known bed, with the bed's care level."""
    read = Extract(spark, data_dir).read
    assignments = skew_join(read("patient_bed"), read("bed"), "bed_id")
    return assignments.select("patient_bed_id", "patient_id", "bed_id", "care_level")


def bed_use_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignments by care level, sex and each of the patient's states of residence."""
    read = Extract(spark, data_dir).read
    state = text.normalize_name("state_name").alias("state_name")
    patient_states = read("patient_address").select("patient_id", state).distinct()
    residents = skew_join(patient_states, read("patient"), "patient_id")
    bed_usage = (
        assignments_with_level(spark, data_dir)
        .groupBy("patient_id", "care_level")
        .count()
    )
    return (
        skew_join(bed_usage, residents, "patient_id")
        .groupBy("state_name", facts.sex_label(), "care_level")
        .agg(F.sum("count").alias("assignments"))
    )


def nights_per_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day boundaries crossed by each bed assignment; null for open assignments."""
    nights = time.day_boundaries_crossed("start_date", "end_date").alias("nights")
    return Extract(spark, data_dir).read("patient_bed").select("patient_bed_id", nights)


def hours_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hour boundaries crossed by each treatment course; null for ongoing courses."""
    hours = time.hour_boundaries_crossed(col("start_date"), col("end_date")).alias(
        "clock_hours"
    )
    return facts.distinct_courses(
        Extract(spark, data_dir).read("treatment_result"), hours
    )


def condition_periods(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Return each history entry's date range, defaulting a null end date to the as-of date."""
    until_date = coalesce("end_date", to_date(time.clock_column(clock))).alias(
        "until_date"
    )
    history = Extract(spark, data_dir).read("medical_history")
    return history.select(
        "medical_condition_id", "patient_id", "start_date", until_date
    )


def status_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history entries by stored status size in bytes and whether the status is truncated."""
    num_bytes = octet_length(text.truncate_utf8(col("current_condition"), STATUS_BYTES))
    is_truncated = (num_bytes < octet_length("current_condition")).alias("is_cut")
    history = filter_not_null(
        Extract(spark, data_dir).read("medical_history"), "current_condition"
    )
    return history.groupBy(num_bytes.alias("stored_bytes"), is_truncated).agg(
        count("*").alias("entries")
    )


def try_encryption_key(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Dry-run status encryption, counting distinct ciphertexts and successful round trips."""
    cipher = open_cipher(spark, key, warehouse_dir=None)
    status = col("current_condition")
    history = filter_not_null(
        Extract(spark, data_dir).read("medical_history"), "current_condition"
    )
    round_trip_ok = (cipher.decrypt(col("sealed")) == status).alias("reads_back")
    # Materialize the ciphertexts before the shuffle, since a task retry would generate new nonces.
    encrypted = history.withColumn("sealed", cipher.encrypt(status)).select(
        "sealed", round_trip_ok
    )
    return materialize(encrypted).agg(
        count("*").alias("statuses"),
        count_distinct("sealed").alias("distinct_ciphertexts"),
        count_if("reads_back").alias("read_back"),
    )
