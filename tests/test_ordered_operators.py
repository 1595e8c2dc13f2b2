"""Test scan, numbering and period operators against brute force, with and without slicing."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tests.support import assert_same_rows, create_df, get_query_plan, settings
from wardflow.operators import ordering, periods
from wardflow.operators.joins import skew_join
from wardflow.operators.numbering import number_rows
from wardflow.operators.ordering import OrderedGroups
from wardflow.sources.scratch import materialize


@pytest.fixture(params=["1000000", "4"], ids=["whole", "sliced"])
def slicing(request, spark):
    with settings(spark, {ordering.SLICE_ROWS: request.param}):
        yield


def generate_skewed_periods(count: int = 240) -> list[tuple]:
    """Generate (id, key, party, start, end) rows skewed toward key 0 and party 0."""
    rng = random.Random(count)
    starts = [rng.randint(0, 150) for _ in range(count)]
    return [
        (
            n,
            rng.choice([0, 0, 0, 1, n]),
            rng.choice([0, 0, 1, 2]),
            start,
            start + length,
        )
        for n, start in enumerate(starts)
        for length in [rng.choice([0, 1, 1, 2, 3, 90 if n % 50 == 0 else 1])]
    ]


PERIOD_SCHEMA = "id int, key int, party int, start int, end int"


def test_scans(spark, slicing):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaab"), n, rng.choice([None] * 9 + [n % 17])) for n in range(300)
    ]
    value = col("value")
    groups = OrderedGroups.of(
        create_df(spark, "key string, n int, value int", rows), ["key"], ["n"]
    )
    groups = groups.scan(
        total=ordering.running_total(zeroifnull(value)),
        highest=ordering.max_before(value),
        before=ordering.last_before(value),
        after=ordering.first_after(value),
    )
    expected = []
    for key, n, current in rows:
        preceding = [v for k, m, v in rows if k == key and m < n and v is not None]
        following = [v for k, m, v in rows if k == key and m > n and v is not None]
        neighbors = [None, *preceding][-1], [*following, None][0]
        total = sum(preceding) + (current or 0)
        expected.append(
            (key, n, current, total, max(preceding, default=None), *neighbors)
        )
    assert_same_rows(groups.rows, expected)


def test_scan_of_small_groups_uses_single_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 10)
    groups = OrderedGroups.of(df, ["key"], ["id"]).scan(
        n=ordering.running_total(lit(1))
    )
    assert get_query_plan(groups.rows).count("Exchange") == 1


def test_skewed_group_is_split_across_partitions_by_default(spark):
    df = (
        spark.range(1_200_000).withColumn("key", least("id", lit(1))).repartition("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        groups = OrderedGroups.of(df, ["key"], ["id"]).scan(
            n=ordering.running_total(lit(1))
        )
        mismatch_count = count_if(col("n") != greatest("id", lit(1)))
        partition_stats = (
            groups.rows.groupBy(spark_partition_id())
            .agg(F.count("*"), mismatch_count)
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < 400_000
    assert sum(stats[2] for stats in partition_stats) == 0


@pytest.mark.parametrize("layout", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, layout):
    values = random.Random(2).sample(range(10_000), 500)
    df = create_df(spark, "v int", [(value,) for value in values]).repartition(layout)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, [desc("v")], "n", after=2**40)
    expected = enumerate(sorted(values, reverse=True), start=2**40 + 1)
    assert_same_rows(numbered_df.select("n", "v"), expected)


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(spark, slicing, strict):
    left = [(n, key, start) for n, key, _, start, _ in generate_skewed_periods()]
    left += [(1000, None, 5), (1001, 0, None)]
    right = sorted(
        {(key, start) for _, key, _, start, _ in generate_skewed_periods(40)}
    )
    joined_df = periods.as_of_join(
        create_df(spark, "id int, key int, asked int", left),
        create_df(spark, "key int, offered int", [*right, (None, 1), (0, None)]),
        *("key", "asked", "offered", "id"),
        strict=strict,
    )

    def find_latest_match(key, as_of):
        candidates = [time for k, time in right if k == key and as_of is not None]
        return max(
            (time for time in candidates if time + strict <= as_of), default=None
        )

    expected = [(n, find_latest_match(key, as_of)) for n, key, as_of in left]
    assert_same_rows(joined_df.select("id", "match.offered"), expected)


@pytest.mark.parametrize("gap", [0, 2])
def test_merge_periods(spark, slicing, gap):
    rows = generate_skewed_periods()
    merged_df = periods.merge_periods(
        create_df(spark, PERIOD_SCHEMA, rows), ["key"], lit(gap), {"rows": lit(1)}
    )
    expected = []
    for key, start, end in sorted((key, start, end) for _, key, _, start, end in rows):
        last = (
            expected[-1]
            if expected and expected[-1][0] == key
            else [key, 0, None, None]
        )
        if last[1] and start <= last[3] + gap:
            last[3], last[5] = max(last[3], end), last[5] + 1
        else:
            expected.append([key, last[1] + 1, start, end, last[3], 1])
    assert_same_rows(merged_df, expected)


def test_count_within(spark, slicing):
    rows = generate_skewed_periods()
    events = [(key, start) for _, key, _, start, _ in generate_skewed_periods(150)]
    counts_df = periods.count_within(
        create_df(spark, PERIOD_SCHEMA, rows),
        create_df(spark, "key int, at int", events),
        "key",
        "id",
    )
    times_by_period = {
        (key, n): [time for k, time in events if k == key and start <= time <= end]
        for n, key, _, start, end in rows
    }
    assert_same_rows(
        counts_df,
        [
            (*row, len(times), min(times))
            for row, times in times_by_period.items()
            if times
        ],
    )


def test_union_of_copartitioned_inputs_does_not_split_groups(spark, as_on_a_cluster):
    rows = [(n, n % 3, n * 7 % 101) for n in range(200)]
    events_df = materialize(create_df(spark, "id int, key int, at int", rows))
    latest_df = events_df.groupBy("key").agg(F.max("at").alias("latest"))
    joined_df = skew_join(events_df, latest_df, "key").where("at <= latest")
    periods_df = joined_df.where("id < 100").withColumns(
        {"start": col("at"), "end": col("at") + 5}
    )
    counts_df = periods.count_within(
        periods_df, joined_df.where("id >= 100").distinct(), "key", "id"
    )
    expected = Counter(
        n
        for n, key, start in rows[:100]
        for _, k, t in rows[100:]
        if k == key and start <= t <= start + 5
    )
    assert_same_rows(counts_df.select("id", "moments"), expected.items())


def test_overlapping_pairs(spark, slicing):
    rows = generate_skewed_periods()
    pairs_df = periods.overlapping_pairs(
        create_df(spark, PERIOD_SCHEMA, rows), "key", "party"
    )
    expected = [
        (a[0], b[0], max(a[3], b[3]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and a[2] != b[2] and max(a[3], b[3]) < min(a[4], b[4])
    ]
    ids = "first.id", "second.id"
    assert_same_rows(
        pairs_df.select(least(*ids), greatest(*ids), "second.start"), expected
    )


def test_same_party_overlaps_are_not_enumerated(spark):
    df = spark.range(200_000).select(
        "id",
        lit(1).alias("key"),
        (col("id") == 100_000).alias("party"),
        col("id").alias("start"),
        lit(10**10).alias("end"),
    )
    assert periods.overlapping_pairs(df, "key", "party").count() == 199_999
