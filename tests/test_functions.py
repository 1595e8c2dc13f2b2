from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import parse_ts, create_df, settings
from wardflow.functions import statistics, text, time
from wardflow.functions.parsing import parse_as
from wardflow.schema import DATE, ID, INT


def evaluate(spark, schema: str, rows, expression) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("born", "clock", "years"),
    [
        (date(2008, 8, 19), "2020-08-19 00:00", 12),
        (date(2008, 8, 20), "2020-08-19 00:00", 11),
        (date(2001, 3, 1), "2002-03-01 05:59", 0),
        (date(2001, 3, 1), "2002-03-01 06:00", 1),
        (date(2021, 1, 1), "2020-08-19 00:00", 0),
        (date(2022, 1, 1), "2020-08-19 00:00", -1),
        (date(1870, 8, 19), "2020-08-19 00:00", 149),
        (date(1870, 8, 18), "2020-08-19 00:00", 150),
        (None, "2020-08-19 00:00", None),
    ],
)
def test_age_uses_8766_hour_years(spark, born, clock, years):
    assert evaluate(
        spark, "born date", [born], time.age(col("born"), parse_ts(clock))
    ) == [years]


def test_clock_defaults_to_current_time(spark, monkeypatch):
    monkeypatch.setattr(time, "DEFAULT_CLOCKS", time.DefaultClocks())
    birth_date = date(date.today().year - 41, 7, 1)
    assert evaluate(spark, "born date", [birth_date], time.age(col("born")))[0] in (
        40,
        41,
    )
    assert abs((time.resolve_clock(spark) - datetime.now()).total_seconds()) < 60


def test_length_of_stay_counts_day_boundaries(spark):
    cases = {
        (parse_ts("2020-07-01 23:59"), parse_ts("2020-07-02 00:01")): 1,
        (parse_ts("2020-07-01 00:00"), parse_ts("2020-07-01 23:59")): 0,
        (parse_ts("2020-07-03"), parse_ts("2020-07-01")): -2,
        (parse_ts("2020-07-01"), None): 49,
        (None, parse_ts("2020-07-01")): 0,
    }
    schema = "admission_date timestamp_ntz, discharge_date timestamp_ntz"
    stay_days = time.length_of_stay(parse_ts("2020-08-19"))
    assert evaluate(spark, schema, cases, stay_days) == [*cases.values()]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_hour_differences_ignore_session_time_zone(spark, zone):
    intervals = [
        (parse_ts("2021-01-01 10:59"), parse_ts("2021-01-01 11:14")),
        (parse_ts("2021-01-01 10:15"), parse_ts("2021-01-01 10:45")),
        (parse_ts("2021-03-14 02:30"), parse_ts("2021-03-14 01:00")),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    endpoints = (col("a"), col("b"))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(
            spark, schema, intervals, time.hour_boundaries_crossed(*endpoints)
        ) == [1, 0, -1]
        assert evaluate(spark, schema, intervals, time.elapsed_hours(*endpoints)) == [
            0.25,
            0.5,
            -1.5,
        ]


def test_matches_word_ignores_only_case_and_trailing_spaces(spark):
    matching = ["Normal", "NORMAL", "normal   "]
    non_matching = [
        " Normal",
        "Normal\t",
        "Normal\n",
        "Normal ",
        "Abnormal",
        "Nörmal",
        "",
        None,
    ]
    actual = evaluate(
        spark, "v string", matching + non_matching, text.matches_word("v", "Normal")
    )
    assert actual == [True] * len(matching) + [False] * len(non_matching)


def test_truncate_utf8_respects_character_boundaries(spark):
    values = ["", "abcde", "abcdef", "abcdé", "abc😀", "ab😀", "a😀b"]
    expected = [value.encode()[:5].decode(errors="ignore").encode() for value in values]
    truncated = text.truncate_utf8(col("v"), 5)
    assert evaluate(spark, "v string", [*values, None], truncated) == [*expected, None]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            ID,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "-1", "+1", "1 ", "1\n", "1.0", "٣"],
        ),
        (INT, {"9" * 9: 10**9 - 1}, ["0" * 10]),
        (
            DATE,
            {
                "2020/02/29": date(2020, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            [
                "2021-02-29",
                "2020/02-03",
                "2020-2-3",
                "0000-01-01",
                "2020-02-03 00:00",
                "2020-02",
            ],
        ),
    ],
)
def test_parsing_is_strict(spark, kind, readable, unreadable):
    parsed = evaluate(
        spark, "v string", [*readable, *unreadable], parse_as(col("v"), kind)
    )
    assert parsed == [*readable.values()] + [None] * len(unreadable)


def test_two_sided_p_value_matches_normal_distribution(spark):
    z_scores = [0.0, -0.5, 1.96, 4.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate(
        spark, "z double", z_scores, statistics.two_sided_p_value(col("z"))
    )
    assert actual == pytest.approx(expected, abs=2e-7)


def test_poisson_tail_is_a_tight_upper_bound(spark):
    cases = [(3.0, 0.1), (12.0, 3.0), (150.0, 100.0)]
    log_tail = statistics.log_poisson_tail(col("k"), col("mean"))
    *log_bounds, zero_count_log_bound = evaluate(
        spark, "k double, mean double", [*cases, (0.0, 2.0)], log_tail
    )
    assert zero_count_log_bound == 0
    for (k, mean), log_bound in zip(cases, log_bounds, strict=True):
        log_probs = (
            n * math.log(mean) - mean - math.lgamma(n + 1) for n in range(int(k), 1000)
        )
        exact_tail = sum(map(math.exp, log_probs))
        assert exact_tail <= math.exp(log_bound) <= 1.05 * exact_tail
