"""Outbreak detection by scanning cities and weeks for admissions above a fitted baseline."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    count,
    date_add,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from wardflow.facts import daily_admissions
from wardflow.functions.statistics import log_poisson_tail
from wardflow.functions.time import week_start
from wardflow.operators.joins import skew_join
from wardflow.sources.scratch import materialize

_CITY_KEYS = ["state_name", "city"]
# Pseudocount of admissions that shrinks a state's weekly factor toward 1 when data is sparse.
_REGIONAL_PRIOR = 10.0
# Weeks with a p-value below this are treated as outliers so they do not inflate their own baseline.
_OUTLIER_P_THRESHOLD = 0.005


def outbreak_clusters(
    admission: DataFrame,
    patient_address: DataFrame,
    max_weeks: int = 4,
    max_p: float = 0.001,
    residual_cap: float = 9.0,
) -> DataFrame:
    """Find windows of up to ``max_weeks`` weeks in which a city had significant excess admissions.

    Counts are modelled as Poisson with estimated overdispersion. Of a city's overlapping windows,
    only the most significant is reported. ``adjusted_p_value`` is Bonferroni-corrected for the
    windows tested, so a value below 0.05 is unlikely to be a false positive anywhere in the scan.

    Only p-values up to ``max_p`` are reported. Squared residuals are capped at ``residual_cap``
    times the variance, so that outbreaks do not inflate the overdispersion estimate.
    """
    weeks = _with_baseline(daily_admissions(admission, patient_address, _CITY_KEYS))
    observed = col("observed")
    expected = col("expected")
    squared_residual = least(
        (observed - expected) ** 2, residual_cap * greatest(expected, lit(1))
    )
    dispersion_expr = greatest(
        try_divide(F.sum(squared_residual), F.sum(expected)), lit(1.0)
    )
    dispersion, num_cells = weeks.agg(dispersion_expr, count("*")).first()

    log_p = log_poisson_tail(observed / dispersion, expected / dispersion)
    significant = (
        _aggregate_windows(weeks, max_weeks)
        .withColumn("log_p", log_p)
        .where(log_p <= math.log(max_p))
    )
    return _select_most_significant(significant).select(
        *_CITY_KEYS,
        col("week").alias("first_day"),
        date_add("week", 7 * col("weeks") - 1).alias("last_day"),
        observed.alias("observed_admissions"),
        expected.alias("expected_admissions"),
        (observed / expected).alias("relative_risk"),
        exp("log_p").alias("p_value"),
        least(exp("log_p") * num_cells * max_weeks, lit(1.0)).alias("adjusted_p_value"),
        (col("weeks") == max_weeks).alias("at_length_limit"),
    )


def _with_baseline(daily_counts: DataFrame) -> DataFrame:
    """Return ``observed`` and ``expected`` admissions for every city and week.

    The baseline is fitted twice, the second time with outliers replaced by their expected values.
    A week without admissions is never an outlier, so the first fit skips those weeks.
    """
    observed = col("observed")
    expected = col("expected")
    weekly_counts = daily_counts.groupBy(
        *_CITY_KEYS, week_start("day").alias("week")
    ).agg(F.sum("admissions").alias("observed"))
    raw = materialize(weekly_counts).withColumn("typical", observed)
    is_outlier = log_poisson_tail(observed, expected) < math.log(_OUTLIER_P_THRESHOLD)
    adjusted = _fit_baseline(raw, raw).withColumn(
        "typical", when(is_outlier, expected).otherwise(observed)
    )
    return _fit_baseline(adjusted, _fill_missing_weeks(adjusted))


def _fill_missing_weeks(counts: DataFrame) -> DataFrame:
    """Cross every city with every week present in ``counts``, filling missing counts with zero."""
    all_weeks = counts.agg(collect_set("week")).scalar()
    cities = counts.select(_CITY_KEYS).distinct().withColumn("calendar", all_weeks)
    grid = cities.select(*_CITY_KEYS, explode("calendar").alias("week"))
    return grid.join(counts, [*_CITY_KEYS, "week"], "left").fillna(0)


def _fit_baseline(counts: DataFrame, city_weeks: DataFrame) -> DataFrame:
    """Estimate ``expected`` admissions for each row of ``city_weeks`` from the ``typical`` counts.

    The estimate is the product of the city's share of all admissions, the week's overall total
    (seasonality and epidemic waves), and a regional factor from the rest of the state that week.
    """
    total = F.sum("typical")
    share = total / (counts.agg(total).first()[0] or 1)
    marginals = [
        (["week"], total.alias("everywhere")),
        (_CITY_KEYS, share.alias("city_share")),
        (["state_name"], share.alias("state_share")),
        (["state_name", "week"], total.alias("in_state")),
    ]
    grid = city_weeks
    for keys, marginal in marginals:
        grid = skew_join(grid, counts.groupBy(keys).agg(marginal), keys, "left")
    grid = grid.fillna(0)

    rest_of_state_count = col("in_state") - col("typical")
    rest_of_state_expected = (col("state_share") - col("city_share")) * col(
        "everywhere"
    )
    regional_factor = (rest_of_state_count + _REGIONAL_PRIOR) / (
        rest_of_state_expected + _REGIONAL_PRIOR
    )
    expected = col("city_share") * col("everywhere") * regional_factor
    return materialize(
        grid.select(*_CITY_KEYS, "week", "observed", expected.alias("expected"))
    )


def _aggregate_windows(weeks: DataFrame, max_weeks: int) -> DataFrame:
    """Sum the counts over each window of 1 to ``max_weeks`` weeks, keyed by its start ``week``."""
    city_window = Window.partitionBy(*_CITY_KEYS).orderBy(unix_date("week"))
    windows = []
    for length in range(1, max_weeks + 1):
        frame = city_window.rangeBetween(0, 7 * length - 1)
        totals = [
            F.sum(name).over(frame).alias(name) for name in ("observed", "expected")
        ]
        windows.append(struct(lit(length).alias("weeks"), *totals))
    return weeks.withColumn("runs", array(*windows)).select(
        *_CITY_KEYS, "week", inline("runs")
    )


def _select_most_significant(windows: DataFrame) -> DataFrame:
    """Keep the windows that do not overlap a more significant window in the same city."""
    offsets = sequence(lit(0), col("weeks") - 1)
    covered_week = explode(
        transform(offsets, lambda offset: date_add("week", 7 * offset))
    )
    sort_key = struct("log_p", "weeks", "week")
    best_key = F.min(sort_key).over(Window.partitionBy(*_CITY_KEYS, "covered"))
    return (
        windows.withColumn("covered", covered_week)
        .withColumn("wins", sort_key == best_key)
        .groupBy(windows.columns)
        .agg(bool_and("wins").alias("wins"))
        .where("wins")
    )
