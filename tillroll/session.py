"""Helpers for creating Spark sessions and applying temporary configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_JOB_SETTINGS = {
    # Above 2,000 partitions Spark reports average block sizes by default, which hides data skew
    # from adaptive query execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SINGLE_MACHINE_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def job_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the session configured by spark-submit, with this project's job settings applied."""
    builder = SparkSession.builder.appName("tillroll")
    return builder.config(map={**_JOB_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that runs in local mode."""
    master = {"spark.master": f"local[{cores}]"}
    return job_session({**master, **_SINGLE_MACHINE_SETTINGS, **(settings or {})})


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same tables and current database and its own copy of the config."""
    cloned = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned.conf.getAll.items():
        # Application-level settings cannot be set here, but already apply to every session.
        with suppress(AnalysisException):
            cloned.conf.set(key, value)
    cloned.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    if database := spark.catalog.currentDatabase():
        cloned.catalog.setCurrentDatabase(database)
    return cloned


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
