"""Risk-stratified estimates of treatment effects on survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    lit,
    log,
    nullifzero,
    sqrt,
    stack,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from wardflow import facts
from wardflow.functions.statistics import two_sided_p_value
from wardflow.functions.text import matches_word
from wardflow.functions.time import elapsed_hours
from wardflow.models import training
from wardflow.models.features import encode_category, build_stay_features
from wardflow.operators.joins import skew_join, union_all
from wardflow.operators.picking import filter_not_null
from wardflow.schema import EXAM_SEVERITIES
from wardflow.sources.extract import TableSource
from wardflow.sources.scratch import materialize

# Examinations at these day offsets from admission determine the patient's baseline severity.
_BASELINE_DAYS = range(-3, 2)
_STRATA_PER_LOG_ODDS = 4
_Z_95 = 1.959964


def estimate_adjusted_benefit(source: TableSource) -> DataFrame:
    """Estimate each treatment's absolute survival benefit, with a 95% confidence interval.

    Sicker patients get different treatments, so crude mortality rates are confounded. One model
    scores each finished stay's risk from age, sex, conditions, admission type and baseline severity.
    A stay first treated on a given day is then compared with not-yet-treated stays in the same risk
    stratum. Both groups include only stays that continue past that day, to avoid immortal time
    bias. The risk differences are averaged over the treated stays. The data is observational, so
    the estimate is still subject to unmeasured confounding.
    """
    stays_df = materialize(_assign_risk_strata(source))
    treatment_results_df = filter_not_null(
        source.read("treatment_result"), "treatment_id"
    )
    courses_df = facts.distinct_courses(
        treatment_results_df, "patient_id", "treatment_id", "start_date"
    )
    stay_courses_df = facts.match_records_to_stays(
        courses_df, source.read("admission"), "start_date", "treatment_result_id"
    )
    first_starts_df = stay_courses_df.groupBy("admission_id", "treatment_id").agg(
        F.min("start_date").alias("first")
    )
    treated_df = (
        skew_join(first_starts_df, stays_df, "admission_id")
        .withColumn("day", _day_of_stay(col("first")))
        .where(col("day") < col("last_day"))
    )
    overall_totals = struct(count("*").alias("stays"), F.sum("died").alias("deaths"))
    return _pool_risk_differences(
        _build_risk_sets(treated_df, stays_df).withColumn(
            "overall", stays_df.agg(overall_totals).scalar()
        )
    )


def _day_of_stay(timestamp: Column) -> Column:
    return floor(elapsed_hours(col("admission_date"), timestamp) / 24)


def _build_risk_sets(treated_df: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Count at-risk ``stays``, newly treated stays and their deaths per treatment, stratum and day.

    The risk set is all stays that continue past the day, minus those among them treated earlier.
    Both terms are cumulative sums of daily counts, which avoids a pairwise join of stays.
    """
    died = col("died")
    day = col("day")
    last_day = col("last_day")
    count_deltas = stack(
        lit(3),
        *(day, lit(1), lit(0)),
        *(day + 1, lit(0), lit(1)),
        *(last_day, lit(0), lit(-1)),
    ).alias("day", "starts", "joins")
    cumulative_window = Window.partitionBy("treatment_id", "stratum").orderBy("day")
    treated_counts_df = materialize(
        treated_df.select("treatment_id", "stratum", "died", count_deltas)
        .groupBy("treatment_id", "stratum", "day")
        .agg(
            F.sum("starts").alias("treated"),
            F.sum(col("starts") * died).alias("treated_deaths"),
            F.sum(F.sum("joins")).over(cumulative_window).alias("earlier"),
            F.sum(F.sum(col("joins") * died))
            .over(cumulative_window)
            .alias("earlier_deaths"),
        )
        .where(col("treated") > 0)
    )
    descending_window = Window.partitionBy("stratum").orderBy(day.desc())
    later_days_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    stay_ends_df = stays_df.select("stratum", last_day.alias("day"), died)
    ongoing_counts_df = (
        union_all([stay_ends_df, treated_counts_df.select("stratum", "day")])
        .groupBy("stratum", "day")
        .agg(
            F.sum(count(died)).over(later_days_window).alias("stays"),
            F.sum(F.sum(died)).over(later_days_window).alias("deaths"),
        )
    )
    return treated_counts_df.join(ongoing_counts_df, ["stratum", "day"]).withColumns(
        {
            "stays": col("stays") - col("earlier"),
            "deaths": col("deaths") - col("earlier_deaths"),
        }
    )


def _assign_risk_strata(source: TableSource) -> DataFrame:
    stays_df = facts.finished_stays(source.read("admission")).where(facts.has_outcome())
    severity_df = _severity_on_admission(stays_df, source.read("patient_examination"))
    features_df = build_stay_features(stays_df, source)
    training_df = materialize(
        features_df.join(severity_df, "admission_id", "left").select(
            "admission_id",
            "admission_date",
            _day_of_stay(col("discharge_date")).alias("last_day"),
            array_append("numbers", zeroifnull("grade").cast("double")).alias(
                "numbers"
            ),
            array_append("codes", encode_category("grade", col("grade"))).alias(
                "codes"
            ),
            facts.is_death().alias("label"),
        )
    )
    scored_df = training.predict(
        training_df, training.fit(training_df, "binomial"), "risk"
    )
    log_odds = log(try_divide(col("risk"), 1 - col("risk")))
    stratum = zeroifnull(floor(log_odds * _STRATA_PER_LOG_ODDS))
    stratified_df = scored_df.withColumns(
        {"died": col("label").cast("long"), "stratum": stratum}
    )
    return stratified_df.select(
        "admission_id", "admission_date", "last_day", "died", "stratum"
    )


def _severity_on_admission(
    stays_df: DataFrame, examinations_df: DataFrame
) -> DataFrame:
    """Return the highest baseline ``grade`` per admission, from 0 (ungraded) to 3 (severe)."""
    grade_exprs = [
        when(matches_word("exam_severity", severity), grade)
        for grade, severity in enumerate(EXAM_SEVERITIES.words, start=1)
    ]
    daily_grades_df = examinations_df.groupBy(
        "patient_id", to_date("exam_date").alias("day")
    ).agg(F.max(coalesce(*grade_exprs, lit(0))).alias("grade"))
    baseline_dates = array(
        *[date_add("admission_date", offset) for offset in _BASELINE_DAYS]
    )
    baseline_days_df = stays_df.select(
        "admission_id", "patient_id", explode(baseline_dates).alias("day")
    )
    baseline_grades_df = skew_join(
        baseline_days_df, daily_grades_df, ["patient_id", "day"]
    )
    return baseline_grades_df.groupBy("admission_id").agg(F.max("grade").alias("grade"))


def _pool_risk_differences(risk_sets_df: DataFrame) -> DataFrame:
    """Pool risk differences per treatment. Risk sets with no untreated stays carry no weight."""
    treated = col("treated")
    treated_deaths = col("treated_deaths")
    untreated = nullifzero(col("stays") - treated)
    deaths_avoided = (
        treated * (col("deaths") - treated_deaths) / untreated - treated_deaths
    )
    death_rate = col("deaths") / col("stays")
    variance = death_rate * (1 - death_rate) * treated * col("stays") / untreated
    treated_with_controls = F.sum(when(untreated.isNotNull(), treated))
    totals_df = risk_sets_df.groupBy("treatment_id", "overall").agg(
        F.sum(treated).alias("treated"),
        F.sum(treated_deaths).alias("treated_deaths"),
        (F.sum(deaths_avoided) / treated_with_controls).alias("benefit"),
        (sqrt(F.sum(variance)) / treated_with_controls).alias("error"),
    )
    untreated_death_rate = try_divide(
        col("overall.deaths") - treated_deaths, col("overall.stays") - treated
    )
    benefit = col("benefit")
    standard_error = col("error")
    return totals_df.select(
        "treatment_id",
        treated.alias("treated_stays"),
        "treated_deaths",
        (untreated_death_rate - treated_deaths / treated).alias("crude_benefit"),
        benefit.alias("adjusted_benefit"),
        (benefit - _Z_95 * standard_error).alias("benefit_low"),
        (benefit + _Z_95 * standard_error).alias("benefit_high"),
        two_sided_p_value(try_divide(benefit, standard_error)).alias("p_value"),
    )
