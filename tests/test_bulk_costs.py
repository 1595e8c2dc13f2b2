"""Test that bulk table builds and large feed loads avoid redundant work and idle tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import md5

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    ts_at_hour,
    settings,
    write_extract,
)
from wardflow.loading.database import (
    get_build_counts,
    build_database,
    rejects_table_name,
)
from wardflow.schema import BED, PATIENT, PATIENT_ADDRESS, PATIENT_BED
from wardflow.sources.extract import Extract
from wardflow.sources.lookups import lookup_by_key
from wardflow.sources.partitioning import PARTITION_IDS

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action``, according to Spark's task metrics."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        context.statusStore().lastStageAttempt(n).shuffleWriteBytes() for n in stage_ids
    )


def test_build_shuffles_full_rows_only_for_write(spark, tmp_path, warehouse):
    # Use digests as synthetic names so that they do not compress.
    patients = [
        (n, *(md5(f"{n}{s}".encode()).hexdigest() for s in "ab")) for n in range(20_000)
    ]
    extract = Extract(
        spark, write_extract(tmp_path / "extract", patient=patients + patients[:50])
    )
    shuffle_once = (
        extract.read("patient")
        .repartition(8)
        .write.format("noop")
        .mode("overwrite")
        .save
    )

    def build() -> None:
        build_database(warehouse, extract, None, ts_at_hour(0), [PATIENT])

    assert (
        0
        < measure_shuffle_bytes(spark, build)
        < 1.5 * measure_shuffle_bytes(spark, shuffle_once)
    )
    assert_same_rows(warehouse.read("patient").select(PATIENT.columns[:3]), patients)
    assert get_build_counts(warehouse.snapshot())["patient"]["rows_repeated"] == 50


def test_build_deduplicates_rows_with_partially_null_keys(spark, tmp_path, warehouse):
    links = [
        (1, 1, "a"),
        (1, 1, "c"),
        (1, 1, "b"),
        (1, 2, "a"),
        (9, 1, "a"),
        (None, 1, "a"),
    ]
    links += [
        (1, None, "a"),
        (1, None, "a"),
        (1, None, "b"),
        (None, None, "a"),
        (None, None, "a"),
    ]
    extract_dir = write_extract(
        tmp_path / "extract", patient=[(1,)], patient_address=links
    )
    build_database(
        warehouse,
        Extract(spark, extract_dir),
        None,
        ts_at_hour(0),
        [PATIENT, PATIENT_ADDRESS],
    )
    columns = PATIENT_ADDRESS.columns[:3]
    assert_same_rows(
        warehouse.read("patient_address").select(columns), [(1, 1, "c"), (1, 2, "a")]
    )
    assert_same_rows(
        warehouse.read(rejects_table_name(PATIENT_ADDRESS)).select(
            *columns, "verdict", "copies"
        ),
        [
            (1, 1, "a", "duplicate_key", 2),
            (9, 1, "a", "unknown_patient", 1),
            (None, 1, "a", "null_key", 1),
            (1, None, "a", "null_key", 2),
            (1, None, "b", "null_key", 1),
            (None, None, "a", "null_key", 2),
        ],
    )


def count_files_written(spark, warehouse, ids: range) -> int:
    with warehouse.transaction() as tx:
        tx.declare(BED)
        written_df = tx.append("bed", create_df(spark, BED, zip(ids)))
    assert_same_rows(written_df.select("bed_id"), zip(ids))
    return len(written_df.inputFiles())


def test_only_large_partitions_are_written_by_multiple_tasks(spark, warehouse):
    ids = range(0, 10**6, 1000)
    with settings(spark, NO_COALESCE_CONF):
        assert count_files_written(spark, warehouse, ids) >= 4
    assert count_files_written(spark, warehouse, ids) == 1
    assert list(warehouse.snapshot().partitions("bed")) == [0]


def test_sparse_ids_produce_one_file_per_partition(spark, warehouse):
    with settings(spark, NO_COALESCE_CONF):
        assert (
            count_files_written(spark, warehouse, range(10**9, 10**9 + 10**7, 10**5))
            == 10
        )


def test_lookup_with_wrong_partition_hints_limits_key_recomputation(spark, warehouse):
    stored_rows = [(3 * n, 1, n % 30, None, None) for n in range(900)]
    with settings(spark, {PARTITION_IDS: "10"}), warehouse.transaction() as tx:
        tx.declare(PATIENT_BED)
        tx.append("patient_bed", create_df(spark, PATIENT_BED, stored_rows))
    scan_count = spark.sparkContext.accumulator(0)

    def generate_hinted_keys(_):
        scan_count.add(1)
        return [(key, patient_id % 20) for key, _, patient_id, *_ in stored_rows]

    keys_rdd = spark.sparkContext.parallelize([0], 1).flatMap(generate_hinted_keys)
    keys_df = spark.createDataFrame(
        keys_rdd, "patient_bed_id bigint, patient_id bigint"
    )
    assert_same_rows(lookup_by_key(tx, PATIENT_BED, keys_df), stored_rows)
    assert 0 < scan_count.value <= 3
