"""Spark session setup for the CLI, and helpers for choosing partition and task counts."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_TASKS = 200_000

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "quartercast", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return a partition count for data of unknown size: the session's setting, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def compute_task_count(
    spark: SparkSession, row_count: int, rows_per_task: int, tasks_per_core: int = 1
) -> int:
    """Return a task count that uses every core and targets `rows_per_task`, within the `MAX_TASKS` scheduling limit."""
    return max(
        tasks_per_core * spark.sparkContext.defaultParallelism,
        min(math.ceil(row_count / rows_per_task), MAX_TASKS),
    )
