"""Deduplication of events that a device re-sent after missing the collector's response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import has_event_time

# Events that match on these columns are duplicates.
DEDUP_COLUMNS = (
    "session_id",
    "user_email",
    "directory_device_id",
    "event_time",
    "event_type",
)
DEDUP_KEY = (*DEDUP_COLUMNS, "untimed_id")


def with_dedup_key(events: DataFrame) -> DataFrame:
    """Add `untimed_id` for `DEDUP_KEY`, so events without a timestamp are never deduplicated."""
    return events.withColumn("untimed_id", F.when(~has_event_time(), F.col("event_id")))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first arrival of each event, with its occurrence count and last arrival time."""
    return (
        with_dedup_key(events)
        .groupBy(*DEDUP_KEY)
        .agg(
            F.min(F.struct("received_at", "event_id", "url")).alias("first"),
            F.count("*").alias("copy_count"),
            F.max("received_at").alias("last_received_at"),
        )
        .select(
            "first.event_id",
            *DEDUP_COLUMNS,
            "first.url",
            "first.received_at",
            "copy_count",
            "last_received_at",
        )
    )
