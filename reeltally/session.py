"""Spark configuration. The library works with any session; the CLI builds its own here."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lets Spark remove the checkpoints of finished batches while a job keeps running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches repeat the same plans. They reuse generated code only if it fits in the codegen
    # cache and streams share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing a few years of date partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by the launcher."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def metastore_settings(location: str) -> dict[str, str]:
    """Return the Spark settings for a persistent Hive catalog.

    ``location`` is the ``thrift://`` URI of a Hive metastore, or a local directory for an
    embedded Derby metastore, which only one process can use at a time.
    """
    if location.startswith("thrift://"):
        connection_settings = {"spark.hadoop.hive.metastore.uris": location}
    else:
        url = f"jdbc:derby:;databaseName={location};create=true"
        connection_settings = {"spark.hadoop.javax.jdo.option.ConnectionURL": url}
    return {"spark.sql.catalogImplementation": "hive", **connection_settings}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
