"""Enrichment of events with context from the requests that delivered them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import arrival_sort_key
from fleettrail.operators.constraints import MAX_COLUMN_LENGTHS, first_oversized_column
from fleettrail.schemas import EVENT_FIELDS
from fleettrail.scratch import materialize
from fleettrail.vocabulary import UNKNOWN_DEVICE

# Events parsed directly from requests use their index in the request body as `event_id`.
BODY_ORDER = ("received_at", "request_id", "event_id")


def _device_folder(device: Column) -> Column:
    return F.coalesce(device, F.lit(UNKNOWN_DEVICE))


def with_request_context(events: DataFrame) -> DataFrame:
    """Add the request-level `request_time`, `device_folder` and `mixes_devices` columns.

    The time and device come from the request's first event. In most requests all events share
    both, so only the exceptions are joined. This avoids shuffling the events if exceptions are few.
    """
    device = _device_folder(F.col("directory_device_id"))
    mixed_requests = materialize(
        events.groupBy("request_id")
        .agg(
            F.min("received_at").alias("request_time"),
            F.max("received_at").alias("last_time"),
            F.min_by(device, arrival_sort_key()).alias("device_folder"),
            (F.min(device) != F.max(device)).alias("mixes_devices"),
        )
        .filter("mixes_devices or request_time < last_time")
        .drop("last_time")
    )
    return events.join(mixed_requests, "request_id", "left").select(
        *events.columns,
        F.coalesce("request_time", "received_at").alias("request_time"),
        F.coalesce("device_folder", device).alias("device_folder"),
        F.coalesce("mixes_devices", F.lit(False)).alias("mixes_devices"),
    )


def with_event_device_folder(events: DataFrame) -> DataFrame:
    """Derive `device_folder` from each event's own device ID, for events with no known request."""
    device = _device_folder(F.col("directory_device_id"))
    return events.withColumns({"device_folder": device, "mixes_devices": F.lit(False)})


def find_failed_requests(events: DataFrame) -> DataFrame:
    """Return the position and column of each request's first column length violation, if any."""
    return (
        events.withColumn("column_name", first_oversized_column())
        .filter(F.col("column_name").isNotNull())
        .groupBy("request_id")
        .agg(
            F.min(arrival_sort_key()).alias("failed_at"),
            F.min_by("column_name", arrival_sort_key()).alias("column_name"),
        )
    )


def with_storable(events: DataFrame, failures: DataFrame) -> DataFrame:
    """Add `storable`: the store accepts only the events before a request's first failure."""
    failed_at = F.col("failed_at")
    return events.join(
        failures.select("request_id", failed_at), "request_id", "left"
    ).select(
        *events.columns,
        (failed_at.isNull() | (arrival_sort_key() < failed_at)).alias("storable"),
    )


def flatten_requests(validated_requests: DataFrame) -> DataFrame:
    """Explode the output of `validate_requests` into one row per event or refused request.

    Request context and `storable` are computed here, while each request is still a single row,
    so neither needs a shuffle.
    """

    def is_oversized(event: Column) -> Column:
        event_columns = {
            name: event[name] for name in MAX_COLUMN_LENGTHS if name in EVENT_FIELDS
        }
        return first_oversized_column(**event_columns).isNotNull()

    devices = F.transform(
        "events", lambda event: _device_folder(event["directory_device_id"])
    )
    requests = validated_requests.select(
        "request_id",
        "received_at",
        "key_id",
        "forwarded_for",
        "azure_client_ip",
        "status",
        "error",
        "events",
        F.col("received_at").alias("request_time"),
        F.get(devices, 0).alias("device_folder"),
        (F.array_min(devices) != F.array_max(devices)).alias("mixes_devices"),
        (F.array_position(F.transform("events", is_oversized), True) - 1).alias(
            "failed_index"
        ),
    )
    index = F.col("index")
    failed_index = F.col("failed_index")
    return (
        requests.select("*", F.posexplode_outer("events").alias("index", "event"))
        .select(
            "*",
            "event.*",
            index.cast("long").alias("event_id"),
            ((failed_index < 0) | (index < failed_index)).alias("storable"),
        )
        .drop("events", "event", "index", "failed_index")
    )
