"""Spark session configuration for the jobs. These settings affect performance, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Split skewed join partitions even if this adds a shuffle for the next operator.
JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
# Streaming state is never evicted, so it must not be limited by heap size.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A 1 MB shuffle partition can produce hundreds of output files, overloading one core
    # while others sit idle. Stages with enough data for all cores are not affected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The default encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs and micro-batches repeat the same query plans, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    **JOIN_SETTINGS,
    **STATE_SETTINGS,
}


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that a job needs at scale, without overriding explicitly set values."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using the launcher's master unless `master` is given."""
    builder = SparkSession.builder.appName("fleettrail")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
