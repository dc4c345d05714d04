"""Spark session configuration and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SPARK_CONF = {
    # Adaptive query execution (AQE) handles skew below the salting threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression slows down small, frequent syncs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "cdcflow") -> SparkSession:
    """Build a session with :data:`SPARK_CONF`; master and resources come from ``spark-submit``.

    The Spark UI is disabled unless ``spark.ui.enabled`` is set at submit time.
    """
    SparkContext._ensure_initialized()
    ui_conf = {"spark.ui.enabled": SparkConf().get("spark.ui.enabled", "false")}
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SPARK_CONF | ui_conf)
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in settings}
    changed_keys = [name for name in settings if original_conf[name] != settings[name]]
    for name in changed_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in changed_keys:
            spark.conf.set(name, original_conf[name])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
