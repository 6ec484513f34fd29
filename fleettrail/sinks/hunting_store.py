"""Threat hunting tables, with one flat record per event for security queries."""

from pyspark.sql import SparkSession

from fleettrail.schemas import (
    INT,
    LONG,
    NORMALIZED_FIELDS,
    STRING,
    TIMESTAMP,
    make_schema,
)
from fleettrail.sinks.tables import AppendTable, DatePartitioning

HUNTING_SCHEMA = make_schema(
    request_id=STRING,
    event_id=LONG,
    **{
        name: TIMESTAMP if field.endswith("_t") else STRING
        for name, field in NORMALIZED_FIELDS.items()
    },
)

LEGACY_HUNTING_SCHEMA = make_schema(
    request_id=STRING,
    event_index=INT,
    time_generated=TIMESTAMP,
    event_type=STRING,
    url=STRING,
    title=STRING,
    download_state=STRING,
    download_danger=STRING,
    user_email=STRING,
    directory_device_id=STRING,
    payload_json=STRING,
    source=STRING,
)

GENERATED_DATE_PARTITIONING = DatePartitioning(
    "generated_date", "time_generated", sorted_by=("time_generated",)
)


def open_hunting_table(spark: SparkSession, path: str) -> AppendTable:
    partitioning = DatePartitioning(
        "collector_date", "collector_time", ("directory_device_id", "event_time")
    )
    return AppendTable(spark, path, HUNTING_SCHEMA, partitioning)


def open_legacy_hunting_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, LEGACY_HUNTING_SCHEMA, GENERATED_DATE_PARTITIONING)
