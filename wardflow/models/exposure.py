"""Stratified mortality rates per patient-day, with and without exposure to each study drug.

A patient must survive until a drug is given, so the days before it count as unexposed to avoid
immortal time bias. Days are stratified by day of stay, age decade, presence of any medical history,
and presence of a serious test result to date.

Stays are not exploded into daily rows. Each is split into at most two intervals at its first
serious result. An interval adds +1 to its stratum's at-risk count on its first day and -1 after its
last. After these deltas are aggregated, the row count is bounded by drugs, strata and length of
stay, regardless of the number of patients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    unix_date,
    zeroifnull,
)

from wardflow.facts import finished_stays, has_outcome, is_death
from wardflow.functions.text import matches_word
from wardflow.functions.time import Clock, age
from wardflow.operators.joins import skew_join, union_all
from wardflow.operators.periods import as_of_join
from wardflow.operators.picking import filter_not_null
from wardflow.sources.scratch import materialize

_STRATA_COLUMNS = ["decade", "has_history", "serious"]
# The 97.5th percentile of the standard normal distribution.
_Z_95 = 1.959963984540054


def drug_rate_ratios(
    study_course: DataFrame,
    admission: DataFrame,
    patient: DataFrame,
    medical_history: DataFrame,
    patient_examination: DataFrame,
    clock: Clock = None,
) -> DataFrame:
    """Compute exposed and unexposed days and deaths, and the mortality rate ratio, per drug.

    A stay is eligible if its dates are in order, it ended in recovery or death, and the birth date
    is known. It is at risk on every calendar day from admission through discharge, and exposed from
    the first of those days on which the patient starts the drug.

    ``rate_ratio`` is the Mantel-Haenszel estimate, or null if no unexposed death has exposed days
    in its stratum. ``ratio_low`` and ``ratio_high`` bound the 95% confidence interval of a positive
    ratio, using the variance estimator of Greenland and Robins (1985).
    """
    stays = materialize(
        _get_eligible_stays(
            admission, patient, medical_history, patient_examination, clock
        )
    )
    exposed = materialize(
        _daily_risk_set_changes(
            _with_first_exposure_day(stays, study_course), ["treatment_id"]
        )
    )
    cohort = materialize(
        _daily_risk_set_changes(stays.withColumn("first_day", lit(0)), [])
    )

    days = -F.sum(col("change") * col("day"))
    deaths = F.sum("deaths")
    totals = exposed.groupBy("treatment_id").agg(
        days.alias("days"), deaths.alias("deaths")
    )
    all_days, all_deaths = (
        cohort.agg(zeroifnull(metric)).scalar() for metric in (days, deaths)
    )
    drugs = (
        filter_not_null(study_course, "treatment_id").select("treatment_id").distinct()
    )
    pooled = drugs.join(totals, "treatment_id", "left").join(
        _mantel_haenszel_sums(exposed, cohort), "treatment_id", "left"
    )

    numerator = col("above")
    denominator = col("below")
    ratio = try_divide(numerator, denominator)
    error_factor = exp(_Z_95 * sqrt(try_divide("spread", numerator * denominator)))
    return pooled.select(
        "treatment_id",
        zeroifnull("days").alias("exposed_days"),
        zeroifnull("deaths").alias("exposed_deaths"),
        (all_days - zeroifnull("days")).alias("unexposed_days"),
        (all_deaths - zeroifnull("deaths")).alias("unexposed_deaths"),
        ratio.alias("rate_ratio"),
        (ratio / error_factor).alias("ratio_low"),
        (ratio * error_factor).alias("ratio_high"),
    )


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(to_date(timestamp_col))


def _get_eligible_stays(
    admission: DataFrame,
    patient: DataFrame,
    medical_history: DataFrame,
    patient_examination: DataFrame,
    clock: Clock,
) -> DataFrame:
    """Return eligible stays, with ``last_day`` and ``serious_day`` as offsets from ``admitted``."""
    serious_exams = patient_examination.where(
        matches_word("exam_severity", "Moderate", "Severe")
    )
    decade = floor(age(col("birth_date"), clock) / 10).alias("decade")
    patient_facts = [
        patient.select("patient_id", decade),
        medical_history.select("patient_id", lit(True).alias("history")),
        serious_exams.select(
            "patient_id", _epoch_day("exam_date").alias("serious_from")
        ),
    ]
    covariates = (
        union_all(patient_facts)
        .groupBy("patient_id")
        .agg(
            F.max("decade").alias("decade"),
            (count("history") > 0).alias("has_history"),
            F.min("serious_from").alias("serious_from"),
        )
    )
    stays = finished_stays(admission).where(has_outcome())
    admission_day = _epoch_day("admission_date")
    return skew_join(stays, filter_not_null(covariates, "decade"), "patient_id").select(
        "admission_id",
        "patient_id",
        "decade",
        "has_history",
        is_death().alias("died"),
        admission_day.alias("admitted"),
        (_epoch_day("discharge_date") - admission_day).alias("last_day"),
        (col("serious_from") - admission_day).alias("serious_day"),
    )


def _with_first_exposure_day(stays: DataFrame, study_course: DataFrame) -> DataFrame:
    """Return one row per stay and drug started during it, with the ``first_day`` of exposure."""
    keys = ["patient_id", "treatment_id"]
    courses = filter_not_null(study_course, *keys, "start_date")
    # Negate the days so the backward as-of join finds the first start on or after admission.
    starts = courses.select(
        struct(*keys).alias("pair"), (-_epoch_day("start_date")).alias("back")
    )
    stay_drugs = skew_join(
        stays, courses.select(keys).distinct(), "patient_id"
    ).withColumns({"pair": struct(*keys), "back": -col("admitted")})
    matched = as_of_join(
        stay_drugs, starts.distinct(), "pair", "back", "back", "admission_id"
    )
    exposures = matched.withColumn("first_day", col("back") - col("match.back"))
    return exposures.where(col("first_day") <= col("last_day"))


def _daily_risk_set_changes(stays: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate the net ``change`` in stays at risk and the ``deaths`` per stratum and ``day``."""
    start = col("first_day")
    end = col("last_day") + 1
    split_day = greatest(start, least("serious_day", end))

    def build_event(
        serious: Column, day: Column, change: int, deaths: Column
    ) -> Column:
        fields = serious.alias("serious"), day.alias("day"), lit(change).alias("change")
        return struct(*fields, deaths.cast("int").alias("deaths"))

    bounds = [
        (False, start, 1),
        (False, split_day, -1),
        (True, split_day, 1),
        (True, end, -1),
    ]
    events = [
        build_event(lit(serious), day, change, lit(0))
        for serious, day, change in bounds
    ]
    events.append(build_event(split_day < end, col("last_day"), 0, col("died")))
    return (
        stays.select(*group_cols, "decade", "has_history", inline(array(events)))
        .groupBy(*group_cols, *_STRATA_COLUMNS, "day")
        .agg(F.sum("change").alias("change"), F.sum("deaths").alias("deaths"))
    )


def _with_at_risk_count(changes: DataFrame, group_cols: list[str]) -> DataFrame:
    cumulative_window = Window.partitionBy(*group_cols, *_STRATA_COLUMNS).orderBy("day")
    return changes.withColumn("at_risk", F.sum("change").over(cumulative_window))


def _mantel_haenszel_sums(exposed: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute the Mantel-Haenszel sums for each drug.

    ``above`` is the ratio's numerator, ``below`` its denominator, and ``spread`` the numerator of
    the log ratio's variance. Only strata with at least one death contribute.
    """
    death_strata = _with_at_risk_count(cohort, []).where(col("deaths") > 0)
    cohort_cols = [col(name).alias(f"all_{name}") for name in ("at_risk", "deaths")]
    exposed_strata = exposed.select("treatment_id", *_STRATA_COLUMNS).distinct()
    death_days = death_strata.select(*_STRATA_COLUMNS, "day", *cohort_cols).join(
        exposed_strata, _STRATA_COLUMNS
    )
    count_cols = ("change", "deaths", "all_at_risk", "all_deaths")
    merged = (
        union_all([exposed, death_days])
        .groupBy("treatment_id", *_STRATA_COLUMNS, "day")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )
    deaths = col("deaths")
    all_deaths = col("all_deaths")
    exposed_fraction = col("at_risk") / col("all_at_risk")
    strata = _with_at_risk_count(merged, ["treatment_id"]).where(all_deaths > 0)
    return strata.groupBy("treatment_id").agg(
        F.sum(deaths * (1 - exposed_fraction)).alias("above"),
        F.sum((all_deaths - deaths) * exposed_fraction).alias("below"),
        F.sum(all_deaths * exposed_fraction * (1 - exposed_fraction)).alias("spread"),
    )
