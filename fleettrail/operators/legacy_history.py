"""Build sessions and activity rows from legacy events, which have no sessions or ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettrail.functions.events import has_user
from fleettrail.functions.ids import stable_uuid
from fleettrail.functions.text import has_text
from fleettrail.functions.times import MINUTE, micros_between
from fleettrail.operators.normalize import normalize_legacy
from fleettrail.operators.ordered import (
    OrderedGroups,
    last_non_null,
    previous_non_null,
    running_count,
)
from fleettrail.schemas import ACTIVITY, SESSIONS_SCHEMA
from fleettrail.scratch import materialize
from fleettrail.vocabulary import TIMEOUT_MINUTES, UNKNOWN_TYPE

_VALUE_COLUMNS = ("event_type", "url", "title", "download_state", "download_danger")
# `row_no` is only a tie-breaker: rows that match on the rest produce identical activity rows.
IMPORT_ORDER = (
    "received_at",
    "directory_device_id",
    "event_time",
    "user_email",
    *_VALUE_COLUMNS,
    "row_no",
)


def to_legacy_store_rows(legacy_events: DataFrame) -> DataFrame:
    """Apply the store's column names and defaults to legacy events and add a unique `row_no`."""
    return materialize(
        normalize_legacy(legacy_events)
        .fillna({"event_type": UNKNOWN_TYPE})
        .select(
            "received_at",
            "directory_device_id",
            F.col("time_generated").alias("event_time"),
            F.nullif("user_email", F.lit("")).alias("user_email"),
            *_VALUE_COLUMNS,
            "device.serial_number",
            F.monotonically_increasing_id().alias("row_no"),
        )
    )


def assign_legacy_sessions(
    df: DataFrame, timeout_minutes: int = TIMEOUT_MINUTES.default
) -> DataFrame:
    """Sessionize each device's events, adding `session_no` and `session_id`.

    A new session starts when the user changes or the gap between events exceeds the timeout.
    """
    by_device = OrderedGroups(
        df, ["directory_device_id"], ["event_time", "user_email", "row_no"]
    )
    df = by_device.scan(
        df, before=previous_non_null(F.struct("event_time", "user_email"))
    )
    is_new_session = (
        F.col("before").isNull()
        | ~F.col("user_email").eqNullSafe(F.col("before.user_email"))
        | (micros_between("before.event_time", "event_time") > timeout_minutes * MINUTE)
    )
    session_start = last_non_null(F.when(is_new_session, F.unix_micros("event_time")))
    df = by_device.scan(
        df, session_no=running_count(is_new_session), opened_at=session_start
    )
    session_id = stable_uuid(
        "legacy-session", "directory_device_id", "session_no", "opened_at"
    )
    return df.select(
        *IMPORT_ORDER, "serial_number", "session_no", session_id.alias("session_id")
    )


def summarize_legacy_sessions(sessionized: DataFrame) -> DataFrame:
    return sessionized.groupBy(
        "directory_device_id", "session_no", "session_id", "user_email"
    ).agg(
        F.max("serial_number").alias("device_serial"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count("*").alias("event_count"),
        F.min("received_at").alias("created_at"),
        F.max("received_at").alias("updated_at"),
    )


def to_stored_sessions(sessions: DataFrame) -> DataFrame:
    """Convert legacy sessions to closed session rows, using collector timestamps.

    Attribution confidence is never HIGH because the session ids were not reported by a device.
    """
    confidence = F.when(has_user() & has_text("device_serial"), "MEDIUM").otherwise(
        "LOW"
    )
    return _add_missing_columns(
        sessions,
        SESSIONS_SCHEMA,
        session_start_time=F.col("created_at"),
        last_seen=F.col("updated_at"),
        attribution_confidence=confidence,
        is_active=F.lit(False),
    )


def to_stored_activity(sessionized: DataFrame) -> DataFrame:
    """Build activity rows, treating a device's events with equal `received_at` as one request."""
    request_id = stable_uuid(
        "legacy-request", "directory_device_id", F.unix_micros("received_at")
    )
    return _add_missing_columns(
        sessionized,
        ACTIVITY,
        correlation_id=request_id,
        created_at=F.col("received_at"),
    )


def _add_missing_columns(
    df: DataFrame, schema: StructType, **overrides: Column
) -> DataFrame:
    missing_fields = (field for field in schema if field.name not in df.columns)
    return df.withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in missing_fields} | overrides
    )
