"""Jobs that report on beds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.time import Clock
from wardflow.reports import beds
from wardflow.sources.extract import Extract


def current_bed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current inpatient's bed, flagging stays with no bed or multiple beds.

    Guessing in ambiguous cases could send staff to the wrong bed.
    """
    read = Extract(spark, data_dir).read
    return beds.current_beds(read("admission"), read("patient_bed"), read("bed"))


def bed_occupancy_by_level(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Compute the bed occupancy rate at noon, per care level and day.

    Intensive care can be full while the hospital as a whole is not.
    """
    read = Extract(spark, data_dir).read
    return beds.occupancy_by_level(read("patient_bed"), read("bed"), clock)


def bed_turnover(spark: SparkSession, data_dir: str, clock: Clock = None) -> DataFrame:
    """Measure each bed's time in use and its longest idle gap.

    Long gaps point to beds that are out of service or overlooked.
    """
    read = Extract(spark, data_dir).read
    return beds.turnover(read("patient_bed"), read("bed"), clock)


def double_booked_assignments(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Find pairs of overlapping assignments of different patients to the same bed.

    The usual cause is an unrecorded release, which also keeps the bed marked as unavailable.
    """
    return beds.double_bookings(Extract(spark, data_dir).read("patient_bed"), clock)


def allocate_free_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a free bed for every unassigned inpatient, prioritizing emergencies.

    This job is read-only; ``assign_proposed_beds`` writes the assignments.
    """
    read = Extract(spark, data_dir).read
    return beds.propose_allocation(read("admission"), read("patient_bed"), read("bed"))


def care_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transitions between care levels.

    The transition rates help forecast intensive care demand from current lower-acuity patients.
    """
    read = Extract(spark, data_dir).read
    return beds.level_transitions(read("patient_bed"), read("bed"))


def discharge_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose latest stay and latest bed assignment disagree about discharge.

    Each mismatch is a bed wrongly shown as occupied, or a patient wrongly counted as admitted.
    """
    read = Extract(spark, data_dir).read
    return beds.discharge_mismatches(read("admission"), read("patient_bed"))
