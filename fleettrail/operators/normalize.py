"""Shuffle-free projections from events to hunting records and exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.binding import with_computed_column
from fleettrail.functions.events import attribution_confidence, event_category
from fleettrail.functions.legacy_wire import PAYLOAD_FIELDS, read_payload
from fleettrail.functions.network import extract_client_address
from fleettrail.sources.policies import collects_titles

PRODUCER = "browser-extension"
# Sentinel value that legacy clients send for a missing timestamp.
_UNSET_TIME = "0001-01-01T00:00:00Z"

_SHARED_HUNTING_COLUMNS = (
    "time_generated",
    "event_type",
    *PAYLOAD_FIELDS,
    "user_email",
    "directory_device_id",
)


def normalize(events: DataFrame) -> DataFrame:
    """Add the missing hunting record columns to admitted events.

    `public_ip` is the address observed by the platform; the client-reported value is not trusted.
    """
    return events.withColumns(
        {
            "device_serial": F.col("serial_number"),
            "public_ip": F.col("azure_client_ip"),
            "attribution_confidence": attribution_confidence(),
            "collector_time": F.col("received_at"),
            "client_ip": extract_client_address("forwarded_for"),
            "event_category": event_category(),
        }
    )


def normalize_legacy(events: DataFrame) -> DataFrame:
    """Add the legacy hunting record columns to parsed legacy events."""
    return with_computed_column(events, "_payload", read_payload("payload")).select(
        *events.columns,
        F.coalesce("observed_at", "received_at").alias("time_generated"),
        "_payload.*",
        "device.user_email",
        "device.directory_device_id",
        F.coalesce("payload", F.lit("{}")).alias("payload_json"),
        F.lit(PRODUCER).alias("source"),
    )


def clear_unset_times(events: DataFrame) -> DataFrame:
    is_set = F.col("observed_at") != F.lit(_UNSET_TIME).cast("timestamp")
    return events.withColumn("observed_at", F.when(is_set, F.col("observed_at")))


def unify_hunting_records(events: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """Union events from the current and legacy collectors on their shared columns."""
    current = events.withColumn(
        "time_generated", F.coalesce("event_time", "received_at")
    )
    legacy = normalize_legacy(legacy_events)
    columns = ("collector", *_SHARED_HUNTING_COLUMNS)
    return (
        current.withColumn("collector", F.lit("current"))
        .select(*columns)
        .unionByName(legacy.withColumn("collector", F.lit("legacy")).select(*columns))
    )


def project_for_privacy(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Select only page, download and attribution metadata, redacting titles according to policy."""
    return events.join(
        policies.select("key_id", "collect_titles"), "key_id", "left"
    ).select(
        "event_id",
        "event_type",
        "event_time",
        "session_id",
        "user_email",
        "directory_device_id",
        "serial_number",
        "internal_ip",
        "org_unit",
        "school",
        "url",
        "domain",
        F.when(collects_titles(), F.col("title")).alias("title"),
        (~collects_titles() & F.col("title").isNotNull()).alias("title_redacted"),
        "download_file_name",
        "download_mime",
        "download_danger",
        "download_state",
    )
