"""Reports on hospital stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    product,
    stack,
    struct,
    to_date,
    when,
    xxhash64,
)

from wardflow import facts
from wardflow.functions.text import matches_word, normalize_category
from wardflow.functions.time import (
    Clock,
    clock_column,
    date_range,
    end_or_clock,
    hours,
    length_of_stay,
    day_boundaries_crossed,
    month_start,
)
from wardflow.operators.ordering import OrderedGroups, first_after, running_total
from wardflow.operators.periods import as_of_join, merge_periods
from wardflow.operators.picking import filter_not_null, max_row_per_key, top_n_per_group


def daily_census(admission: DataFrame, clock: Clock = None) -> DataFrame:
    """Count admissions, discharges, deaths and inpatients for each day up to the ``clock`` date."""
    valid_stays = filter_not_null(admission, "admission_date").where(
        coalesce("discharge_date", "admission_date") >= col("admission_date")
    )
    stacked_events = stack(
        lit(2),
        *(to_date("admission_date"), lit(True), lit(False)),
        *(to_date("discharge_date"), lit(False), facts.is_death()),
    )
    daily_counts = (
        valid_stays.select(stacked_events.alias("census_day", "arrives", "dies"))
        .groupBy("census_day")
        .agg(
            count_if("arrives").alias("admitted"),
            count_if(~col("arrives")).alias("discharged"),
            count_if("dies").alias("deaths"),
        )
    )
    days = date_range(col("first_day"), to_date(clock_column(clock)))
    date_spine = valid_stays.agg(
        to_date(F.min("admission_date")).alias("first_day")
    ).select(explode(days).alias("census_day"))
    # The unpartitioned window processes only one row per day, regardless of the number of stays.
    inpatient_count = F.sum(col("admitted") - col("discharged")).over(
        Window.orderBy("census_day")
    )
    census = date_spine.join(daily_counts, "census_day", "left").fillna(0)
    return census.withColumn("in_hospital", inpatient_count)


def length_percentiles(admission: DataFrame) -> DataFrame:
    """Compute length-of-stay statistics for completed stays by month and admission type.

    The mean and exact percentiles are derived from a histogram of stay lengths.
    """
    group_keys = ["month_start", "admission_type"]
    histogram = (
        facts.finished_stays(admission)
        .groupBy(
            month_start("admission_date").alias("month_start"),
            facts.admission_type_label(),
            day_boundaries_crossed("admission_date", "discharge_date").alias("days"),
        )
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    stay_count = F.sum("count")
    cumulative = histogram.withColumns(
        {
            "so_far": stay_count.over(group_window.orderBy("days")),
            "total": stay_count.over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, col("days")))

    return cumulative.groupBy(*group_keys).agg(
        stay_count.alias("stays"),
        (F.sum(col("days") * col("count")) / stay_count).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def survival_curve(admission: DataFrame, clock: Clock = None) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate by admission type and day of stay."""
    stays = filter_not_null(admission, "admission_date").select(
        facts.admission_type_label(),
        length_of_stay(clock).alias("stay_day"),
        (col("discharge_date").isNotNull() & facts.is_death()).alias("died"),
    )
    outcome_counts = (
        stays.where((col("admission_type") != facts.UNKNOWN) & (col("stay_day") >= 0))
        .groupBy("admission_type", "stay_day")
        .agg(count_if("died").alias("deaths"), count_if(~col("died")).alias("censored"))
    )
    type_window = Window.partitionBy("admission_type")
    at_risk = F.sum(col("deaths") + col("censored")).over(
        type_window.orderBy(desc("stay_day"))
    )
    survival = product(1 - col("deaths") / col("at_risk")).over(
        type_window.orderBy("stay_day")
    )
    return outcome_counts.select(
        "admission_type", "stay_day", at_risk.alias("at_risk"), "deaths", "censored"
    ).withColumn("survival", survival)


def care_episodes(
    admission: DataFrame, clock: Clock = None, gap_hours: int = 24
) -> DataFrame:
    """Merge each patient's stays into episodes, combining those at most ``gap_hours`` apart."""
    stays = filter_not_null(admission, "patient_id").withColumns(
        {"start": col("admission_date"), "end": end_or_clock("discharge_date", clock)}
    )
    episodes = merge_periods(
        stays.where(col("end") >= col("start")),
        ["patient_id"],
        gap=hours(gap_hours),
        totals={"stays": lit(1), "open": col("discharge_date").isNull().cast("int")},
    )
    return episodes.select(
        "patient_id",
        col("number").cast("int").alias("episode_number"),
        col("start").alias("episode_start"),
        col("end").alias("episode_end"),
        "stays",
        (col("open") > 0).alias("still_open"),
    )


def readmissions(admission: DataFrame, within_days: int = 30) -> DataFrame:
    """Find the patient's next admission after each recovery and flag gaps up to ``within_days``."""
    recovered_at = when(
        matches_word("discharge_type", "Recover"), col("discharge_date")
    )
    stacked_events = stack(
        lit(2), "admission_date", lit(False), recovered_at, lit(True)
    )
    events = admission.select(
        "patient_id", "admission_id", stacked_events.alias("at", "leaves")
    )
    is_admission = ~col("leaves")
    admission_event = struct("admission_id", "at")
    # A stay whose discharge precedes its admission would match itself, so look two admissions ahead.
    admission_pair = struct(
        admission_event.alias("first"), col("_next").alias("second")
    )
    lookahead = (
        OrderedGroups.of(
            filter_not_null(events, "patient_id", "at"),
            ["patient_id"],
            ["at", "leaves", "admission_id"],
        )
        .scan(_next=first_after(when(is_admission, admission_event)))
        .scan(_ahead=first_after(when(is_admission, admission_pair)))
    )
    is_self_match = col("_ahead.first.admission_id") == col("admission_id")
    next_admission = when(is_self_match, col("_ahead.second")).otherwise(
        col("_ahead.first")
    )
    gap_days = day_boundaries_crossed("at", next_admission["at"])
    return lookahead.rows.where("leaves").select(
        "admission_id",
        "patient_id",
        next_admission["admission_id"].alias("next_admission_id"),
        gap_days.alias("gap_days"),
        coalesce(gap_days <= within_days, lit(False)).alias("readmitted"),
    )


def earlier_stays(admission: DataFrame) -> DataFrame:
    """Count the patient's prior stays per admission as ``earlier_stays``; null if undated."""
    dated_stays = filter_not_null(admission, "patient_id", "admission_date")
    ordered = OrderedGroups.of(
        dated_stays, ["patient_id"], ["admission_date", "admission_id"]
    )
    prior_counts = ordered.scan(so_far=running_total(lit(1))).rows.select(
        "admission_id", (col("so_far") - 1).alias("earlier_stays")
    )
    return admission.select("admission_id").join(prior_counts, "admission_id", "left")


def last_exam_before_admission(
    admission: DataFrame, patient_examination: DataFrame
) -> DataFrame:
    """Return each admission with the patient's latest exam result as of admission, if any."""
    exam_results = max_row_per_key(
        patient_examination,
        ["patient_id", "exam_date"],
        by=["examination_id", "exam_result", "exam_severity"],
    )
    stays = admission.select("admission_id", "patient_id", "admission_date")
    joined = as_of_join(
        stays, exam_results, "patient_id", "admission_date", "exam_date", "admission_id"
    )
    return joined.select("admission_id", "patient_id", "match.*")


def courses_per_stay(admission: DataFrame, treatment_result: DataFrame) -> DataFrame:
    """Aggregate the treatment courses that started during each admission."""
    is_effective = facts.is_effective().alias("effective")
    courses = facts.distinct_courses(
        treatment_result, "patient_id", "physician_id", "start_date", is_effective
    )
    totals = (
        facts.match_records_to_stays(
            courses, admission, "start_date", "treatment_result_id"
        )
        .groupBy("admission_id")
        .agg(
            count("*").alias("courses"),
            count_if("effective").alias("effective_courses"),
            count_distinct("physician_id").alias("physicians"),
            F.min("start_date").alias("first_course_at"),
        )
    )
    return (
        admission.select("admission_id").join(totals, "admission_id", "left").fillna(0)
    )


def audit_sample(admission: DataFrame, seed: int, per_stratum: int = 20) -> DataFrame:
    """Return a random sample of stays, stratified by month and outcome, with sampling weights.

    Selection uses a hash of the seed and ID, so it is deterministic across row orders and retries.
    """
    stratum_keys = ["month_start", "outcome"]
    stays = filter_not_null(admission, "admission_date").select(
        "admission_id",
        month_start("admission_date").alias("month_start"),
        normalize_category("discharge_type", ("Recover", "Dead"), "other").alias(
            "outcome"
        ),
    )
    hash_order = [xxhash64(lit(seed).cast("long"), "admission_id"), "admission_id"]
    sample = top_n_per_group(stays, stratum_keys, hash_order, per_stratum, "_place")
    sizes = stays.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(sizes, stratum_keys).select(
        *stays.columns, "stratum_size", weight.alias("weight")
    )
