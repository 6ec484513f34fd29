"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.schemas import TABLE_SCHEMAS
from fleettrail.session import JOIN_SETTINGS, apply_default_settings
from fleettrail.sinks.loads import LoadDirectory


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, path: str | None = None
) -> DataFrame:
    """Read a table from `path`, defaulting to `data_dir/table_name.parquet`.

    If `path` contains published snapshots, read the latest one.
    """
    apply_default_settings(spark, JOIN_SETTINGS)
    loads = LoadDirectory(spark, path).loads() if path else []
    if loads and loads[-1].kind == "snapshot":
        path = loads[-1].path
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        path or f"{data_dir}/{table_name}.parquet"
    )


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `folder` using the schema of `table_name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)
