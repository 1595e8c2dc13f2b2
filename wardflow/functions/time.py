"""Ages, lengths of stay and other date arithmetic on wall-clock times.

Hospital timestamps have no time zone. All calculations use ``timestamp_ntz`` and ``date``, so
results do not depend on the session time zone or daylight saving time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_add,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    transform,
    trunc,
    when,
)

# The hospital calculates ages using a 365.25-day year.
HOURS_PER_YEAR = 8766

Clock = datetime | None


@dataclass
class DefaultClocks:
    """Default reference times used when no clock is given. Set them to reproduce past runs.

    ``after_feed`` is for jobs that first apply the bed feed, which extends past the extract time.
    """

    now: Clock = None
    after_feed: Clock = None


DEFAULT_CLOCKS = DefaultClocks()


def clock_column(clock: Clock = None) -> Column:
    """Return the reference time for open periods and ages, defaulting to the current time."""
    return expr(clock_sql(clock))


def clock_sql(clock: Clock = None) -> str:
    """Return the SQL expression for ``clock_column``."""
    clock = clock or DEFAULT_CLOCKS.now
    return (
        f"CAST('{clock.isoformat(sep=' ')}' AS TIMESTAMP_NTZ)"
        if clock
        else "localtimestamp()"
    )


def resolve_clock(spark: SparkSession, clock: Clock = None) -> datetime:
    """Resolve the clock to a fixed timestamp for operations that need a stable reference time."""
    return (
        clock or DEFAULT_CLOCKS.now or spark.range(1).select(clock_column()).first()[0]
    )


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(hours=lit(count))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def day_boundaries_crossed(start: Column | str, end: Column | str) -> Column:
    """Count day boundaries between timestamps: 23:59 to 00:01 is 1. Negative if reversed."""
    return datediff(end, start)


def hour_boundaries_crossed(start: Column, end: Column) -> Column:
    """Count hour boundaries between timestamps: 10:59 to 11:01 is 1. Negative if reversed."""
    return (
        day_boundaries_crossed(start, end).cast("long") * 24 + hour(end) - hour(start)
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return elapsed seconds as an exact decimal to avoid floating-point error in sums."""
    return (end - start).cast("decimal(18,6)")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the elapsed time between two timestamps in fractional hours."""
    return elapsed_seconds(start, end).cast("double") / 3600


def end_or_clock(end: Column | str, clock: Clock = None) -> Column:
    """Return the end of a period, or the reference time if the period is still open."""
    return coalesce(end, clock_column(clock))


def age(birth_date: Column, clock: Clock = None) -> Column:
    """Return age in 8766-hour years since midnight on the birth date, truncated toward zero.

    The result can differ from calendar age near a birthday.
    """
    age_hours = hour_boundaries_crossed(
        birth_date.cast("timestamp_ntz"), clock_column(clock)
    )
    return call_function("div", age_hours, lit(HOURS_PER_YEAR)).cast("int")


def length_of_stay(clock: Clock = None) -> Column:
    """Return the length of stay in midnights crossed, or 0 if the admission date is null."""
    days = day_boundaries_crossed(
        "admission_date", end_or_clock("discharge_date", clock)
    )
    return coalesce(days, lit(0))


def date_range(first: Column, last: Column) -> Column:
    """Return an array of dates from ``first`` to ``last`` inclusive, or null for an empty range."""
    offsets = when(first <= last, sequence(lit(0), datediff(last, first)))
    return transform(offsets, lambda offset: date_add(first, offset))
