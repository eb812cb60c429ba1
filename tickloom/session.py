"""Spark session settings that the library depends on."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Keys, daily partitions and the calendar are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON; the last value is used, matching the JSON file reader.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM won't JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

STARTUP_SETTINGS = {
    # Lets Spark remove the checkpoints of intermediate results that are no longer in use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A mart build or batch generates more classes than the default codegen cache holds, so every
    # rerun would recompile all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured session. The master comes from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("tickloom")
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the worker PYTHONPATH so that later UDFs can import it.

    This is enough on a single machine. On a cluster, install it or ship it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[1])
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
