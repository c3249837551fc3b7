"""Spark session configuration and a thread pool for running concurrent jobs in one session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that take effect only at application startup.
STARTUP_CONF = {
    # A refresh generates more classes than the default cache size of 100, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster or the caller can override.
DEFAULT_CONF = {
    # Prefer a shuffled hash join to a sort-merge join when every lookup partition's runtime size is within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "hazledger", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from `spark-submit` or `conf`.

    The jobs produce the same results in any session. They rely on adaptive query execution, which is enabled by
    default, to split hot join keys.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )
    for key in DEFAULT_CONF.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the submitting thread's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, max_workers: int):
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, fn: Callable, /, *args: object, **kwargs: object) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(fn), *args, **kwargs
        )
