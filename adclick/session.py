"""Spark session creation and the settings that operators use to size partitions and broadcasts."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.adclick.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings` over the cluster config. The UI is off by default."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every expression makes plans much slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A training run generates more classes than the default cache size of 100, and reuses most.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


def clone_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a separate session with the same settings, using `defaults` for any unset keys."""
    session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), int(aqe_partitions or 0)
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one file scan task reads."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    amount, unit = re.search(r"(\d+)([kmgtp]?)", setting.lower()).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast.

    The result is -1 if automatic broadcast joins are disabled for the session.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
