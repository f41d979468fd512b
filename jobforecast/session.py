"""Spark session helpers. The library works with any session; only the CLI creates its own."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply config values for keys that are not already set on the session."""
    missing_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def get_session() -> SparkSession:
    """Get or create the session configured by ``spark-submit``."""
    # Recording the Python call site of every column expression makes plans slow to build.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return builder.appName("jobforecast").getOrCreate()
