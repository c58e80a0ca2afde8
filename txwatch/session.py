"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also accept any other session."""
    conf = SparkConf().setAll(list({**_SESSION_DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.appName("txwatch").config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs concurrently and return their results. If one fails, raise after all finish."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
