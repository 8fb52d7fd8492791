"""Spark session setup, and configurable size limits for tasks and broadcasts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.tallyhound.maxRowsPerTask"
BROADCAST_BYTES_KEY = "spark.tallyhound.maxBroadcastBytes"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session for these jobs. The master and its resources come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
        # Many short stages share generated code. A single class loader and a larger cache avoid recompiling it.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName("tallyhound")
        .config(map=defaults | dict(settings or {}))
        .getOrCreate()
    )


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size for a single task. Larger groups are split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "200000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table. Larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed, clamped between 1 and the session's shuffle partition count."""
    return min(
        max(math.ceil(total_size / size_per_task), 1), get_shuffle_partitions(spark)
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fixed_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across scans inside a ``with`` block, even if executors are added or removed."""
    conf_key = "spark.sql.files.minPartitionNum"
    return session_settings(
        spark,
        {
            conf_key: spark.conf.get(conf_key, None)
            or str(spark.sparkContext.defaultParallelism)
        },
    )
