"""Row-level predicates and derived columns for the event tables."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.text import has_text
from fleettrail.vocabulary import (
    ACTIVITY_TYPES,
    HARMLESS_VERDICTS,
    LIVE_TYPES,
    UNKNOWN_DEVICE,
)

ARRIVAL_ORDER = ("received_at", "event_id")


def arrival_sort_key() -> Column:
    """Return a sort key that orders events by arrival at the collector."""
    return F.struct(*ARRIVAL_ORDER)


def is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def has_event_time() -> Column:
    return F.col("event_time").isNotNull()


def is_usage_event() -> Column:
    """Check for timestamped usage, excluding lifecycle events, which can be days late."""
    return is_event_type(*LIVE_TYPES) & has_event_time()


def has_session() -> Column:
    return F.col("session_id").isNotNull()


def has_user() -> Column:
    return has_text("user_email")


def has_device() -> Column:
    return has_text("directory_device_id")


def has_known_device() -> Column:
    """Check that the device ID is present and is not the `UNKNOWN_DEVICE` placeholder."""
    return has_device() & (F.col("directory_device_id") != UNKNOWN_DEVICE)


def attribution_confidence() -> Column:
    """Rate the event's user and device attribution as HIGH, MEDIUM or LOW confidence."""
    return (
        F.when(~has_user(), "LOW")
        .when(has_device() & has_session(), "HIGH")
        .when(has_text("serial_number"), "MEDIUM")
        .otherwise("LOW")
    )


def event_category() -> Column:
    return F.when(is_event_type(*ACTIVITY_TYPES), "ACTIVITY").otherwise("SESSION")


def is_flagged(harmless_verdicts: Sequence[str] = HARMLESS_VERDICTS) -> Column:
    """Check whether the download has a browser verdict outside `harmless_verdicts`; never null."""
    return has_text("download_danger") & ~F.col("download_danger").isin(
        list(harmless_verdicts)
    )
