"""Spark configuration that the jobs are tuned for, and session-level helpers."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    # AQE sizes shuffle partitions and splits skewed ones. These are Spark's defaults; keep them on.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "fleetlog") -> SparkSession.Builder:
    """A builder with ``SETTINGS``. The cluster sets master, sizes and ``spark.checkpoint.dir``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


_lock = threading.Lock()
_ref_counts: Counter = Counter()
_original_values: dict[tuple[int, str], str] = {}


@contextmanager
def switched_on(
    spark: SparkSession, setting: str, value: str | int = "true"
) -> Iterator[None]:
    """Override a session setting, restoring it when the last thread exits its ``with`` block."""
    key = (id(spark), setting)
    with _lock:
        if not _ref_counts[key]:
            _original_values[key] = spark.conf.get(setting)
            spark.conf.set(setting, value)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                spark.conf.set(setting, _original_values.pop(key))
