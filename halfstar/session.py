"""Helpers to create a Spark session, read its configuration and run jobs concurrently."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4
DEFAULT_BROADCAST_THRESHOLD = "64m"
BYTES_PER_TASK = 256 << 20
MAX_TASKS_PER_PARTITION = 16

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many stages would otherwise evict their own entries from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local runs are short, so they benefit from faster heap growth and earlier JIT compilation.
SINGLE_MACHINE_CONF = {
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseTransparentHugePages -XX:CICompilerCount=9 -XX:MetaspaceSize=512m"
    ),
}


def start_session(
    master: str | None = None, extra_conf: dict | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. ``master`` defaults to spark-submit's.

    Any other session also works: results do not depend on its time zone or partition counts.
    """
    builder = SparkSession.builder.appName("halfstar").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=SINGLE_MACHINE_CONF)
    return builder.config(map=extra_conf or {}).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or the library default if unset.

    Our default is higher than Spark's because it applies to measured rather than estimated sizes.
    """
    threshold = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_THRESHOLD
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the task count for a stage whose data expands to ``n_bytes`` after the shuffle.

    Spark sizes tasks by shuffle bytes alone. The result is a multiple of the core count.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(
        n_bytes // BYTES_PER_TASK,
        MAX_TASKS_PER_PARTITION * get_shuffle_partitions(spark),
    )
    return n_cores * max(1, round(n_tasks / n_cores))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a bounded thread pool, so short jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
