"""Spark sessions, scoped settings and concurrent actions."""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark's default Parquet timestamp type (INT96) has no statistics, which prevents predicate pushdown on timestamps.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

DEFAULT_SETTINGS = {
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs repeat the same plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_CONFIG_LOCK = Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str = "talentlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `defaults` that are not explicitly set on the session.

    Settings are session-wide, so each default is reference-counted and unset when the last thread using it exits.
    """
    with _CONFIG_LOCK:
        applied_keys = [
            key
            for key in defaults
            if _SETTING_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _SETTING_REF_COUNTS[spark, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _CONFIG_LOCK:
            for key in applied_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions as concurrent Spark jobs, so that straggler tasks do not leave the cluster idle.

    Wait for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, items: Collection, action: Callable) -> dict:
    """Apply `action` to each item using `run_concurrently`, and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *[partial(action, item) for item in items]))
    )
