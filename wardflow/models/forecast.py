"""One-day-ahead admission forecasts by state."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, greatest, lit, sequence, when

from wardflow.facts import daily_admissions
from wardflow.functions.time import date_range
from wardflow.operators.joins import semi_join, union_all
from wardflow.sources.scratch import materialize

_LOOKBACK_DAYS = 28


def forecast_admissions(
    admission: DataFrame,
    patient_address: DataFrame,
    first_day: date,
    last_day: date,
    model_path: str,
) -> DataFrame:
    """Train on the days before ``first_day``, and forecast each day from then to ``last_day``.

    A single linear model is shared by all states. It scales a state's recent level by a day-of-week
    factor and adds trend terms. Each forecast uses only the counts of earlier days.
    """
    counts = materialize(daily_admissions(admission, patient_address, ["state_name"]))
    lagged = materialize(_with_recent_counts(counts, first_day, last_day))
    level = (col("last_week") + col("week_before")) / 2
    features = {
        f"level_on_weekday_{weekday}": when(
            F.weekday("day") == weekday, level
        ).otherwise(0.0)
        for weekday in range(7)
    }
    features["trend"] = col("last_week") - col("week_before")
    features["longer_trend"] = level - col("earlier")
    # Use inverse-variance weights, since the variance of a count grows with its mean.
    features_df = lagged.withColumns({**features, "weight": 1 / (1 + level)})
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)

    train_df = examples.where((col("day") < first_day) & (level > 0))
    forecast_df = examples.where(col("day") >= first_day)
    if train_df.isEmpty():
        predictions = forecast_df.withColumn("prediction", level)
    else:
        estimator = LinearRegression(
            labelCol="actual", weightCol="weight", fitIntercept=False
        )
        estimator.fit(train_df).save(model_path)
        predictions = LinearRegressionModel.load(model_path).transform(forecast_df)
    return predictions.select(
        "state_name",
        col("day").alias("forecast_day"),
        col("actual").alias("actual_admissions"),
        greatest("prediction", lit(0.0)).alias("predicted_admissions"),
    )


def _with_recent_counts(
    counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the ``actual`` count and daily means over three lag windows, per state and day.

    Each count is exploded to the days whose lookback includes it, so long gaps add no rows.
    """
    states = counts.where(col("day") < first_day).select("state_name").distinct()
    forecast_days = explode(date_range(lit(first_day), lit(last_day)))
    lagged_counts = (
        semi_join(counts, states, "state_name")
        .withColumn("ago", explode(sequence(lit(0), lit(_LOOKBACK_DAYS))))
        .withColumn("day", date_add("day", "ago"))
    )

    def sum_admissions(min_lag: int, max_lag: int) -> Column:
        in_window = col("ago").between(min_lag, max_lag)
        return F.sum(when(in_window, col("admissions")).otherwise(0))

    return (
        union_all([lagged_counts, states.withColumn("day", forecast_days)])
        .where(col("day") <= last_day)
        .groupBy("state_name", "day")
        .agg(
            sum_admissions(0, 0).alias("actual"),
            (sum_admissions(1, 7) / 7).alias("last_week"),
            (sum_admissions(8, 14) / 7).alias("week_before"),
            (sum_admissions(15, _LOOKBACK_DAYS) / (_LOOKBACK_DAYS - 14)).alias(
                "earlier"
            ),
        )
    )
