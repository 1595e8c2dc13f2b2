"""Spark session setup and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_FORCE_OPTIMIZE_SKEWED_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs and streams reuse more compiled classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("wardflow").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same cluster, catalog and config, but its own views and caches."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            # ``conf.set`` rejects the cluster-level settings that a builder can leave in a session.
            new_session._jconf.setConfString(name, value)
    return new_session


def configure_planner(spark: SparkSession) -> None:
    """Apply the two planner settings the operators require, even to externally created sessions."""
    # Spark 4.1 skips the shuffle after a union of co-partitioned inputs, but under AQE the union
    # can lose that partitioning, silently splitting groups across partitions.
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    # Split skewed join keys even if that adds a shuffle downstream.
    if spark.conf.get(_FORCE_OPTIMIZE_SKEWED_JOIN, None) is None:
        spark.conf.set(_FORCE_OPTIMIZE_SKEWED_JOIN, "true")


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
