"""Spark session configuration for the jobs, and helpers for running actions concurrently."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configuration that cannot change after the session starts.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Applied unless overridden by the cluster configuration or at job submission.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions in chained joins too, even though the next join needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep one sketch per month and product in memory to avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default, Spark redacts the JDBC URL and password in logged plans, but not the username.
    "spark.sql.redaction.options.regex": "(?i)url|user",
}

ROWS_PER_TASK = 500_000


def build_session(name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings above, overridden by ``conf``.

    Job results do not depend on these settings.
    """
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and averages at most ``ROWS_PER_TASK`` rows per task.

    Adaptive query execution sizes tasks by compressed input size. Rows of IDs, dates and small
    numbers need ten to twenty times as much memory in a sort or hash table.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently to improve cluster utilization.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
