"""Transform admitted events into rows for the reporting store's tables."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import (
    ARRIVAL_ORDER,
    arrival_sort_key,
    attribution_confidence,
    has_session,
    is_event_type,
)
from fleettrail.functions.ids import stable_uuid
from fleettrail.functions.network import resolve_domain
from fleettrail.functions.text import has_text
from fleettrail.functions.times import MINUTE, micros_between, seconds_between
from fleettrail.operators.clock import resolve_as_of_time
from fleettrail.operators.joins import union_all
from fleettrail.schemas import SESSIONS_SCHEMA
from fleettrail.vocabulary import (
    CLOSING_TYPES,
    HEARTBEAT,
    LIVE_TYPES,
    TIMEOUT_MINUTES,
    UNKNOWN_DEVICE,
    UNKNOWN_TYPE,
)

# The columns that `to_store_rows` requires and that attribute an event to a device and user.
ATTRIBUTION_COLUMNS = (
    *ARRIVAL_ORDER,
    "request_id",
    "azure_client_ip",
    "event_type",
    "event_time",
    "session_id",
    "user_email",
    "directory_device_id",
    "serial_number",
    "internal_ip",
    "org_unit",
    "school",
    "extension_version",
)

_FIRST_EVENT_COLUMNS = (
    "session_start_time",
    "created_at",
    "directory_device_id",
    "device_serial",
    "user_email",
    "internal_ip",
    "public_ip",
    "attribution_confidence",
    "extension_version",
    "org_unit",
    "school",
)


def synthetic_session_id() -> Column:
    """Generate a deterministic single-event session ID for an event that has no session."""
    return stable_uuid("event", "request_id", "event_id")


def to_store_rows(events: DataFrame) -> DataFrame:
    """Apply the store's column names and defaults. Confidence is computed before defaults apply."""
    return events.withColumns(
        {
            "session_id": F.coalesce("session_id", synthetic_session_id()),
            "session_minted": ~has_session(),
            "directory_device_id": F.coalesce(
                "directory_device_id", F.lit(UNKNOWN_DEVICE)
            ),
            "event_type": F.coalesce("event_type", F.lit(UNKNOWN_TYPE)),
            "event_time": F.coalesce("event_time", "received_at"),
            "attribution_confidence": attribution_confidence(),
            "device_serial": F.col("serial_number"),
            "public_ip": F.col("azure_client_ip"),
            "correlation_id": F.col("request_id"),
            "created_at": F.col("received_at"),
        }
    )


def to_session_rows(
    events: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Convert each event to a candidate session row for `merge_sessions`.

    `first_event` holds the event's `order_by` sort key. `closing_event` holds the same key for a
    logout or session end, and is null otherwise.
    """
    sort_key = F.struct(*order_by)
    time_cols = ("session_start_time", "created_at", "last_seen", "updated_at")
    return (
        to_store_rows(events)
        .withColumns(
            {**dict.fromkeys(time_cols, F.col("received_at")), "is_active": F.lit(True)}
        )
        .select(
            *SESSIONS_SCHEMA.names,
            sort_key.alias("first_event"),
            F.when(is_event_type(*CLOSING_TYPES), sort_key).alias("closing_event"),
        )
    )


def merge_sessions(*versions: DataFrame, backdated: bool = False) -> DataFrame:
    """Merge session versions into one row per session.

    Accepts rows from `to_session_rows`, from this function and from a sessions table.

    Attributes come from the earliest version, which is the stored row if one exists. Each later
    event updates the last-seen time, and a later closing event ends the session permanently. A
    session whose first event is a logout therefore stays active. With `backdated`, the events
    are treated as older arrivals and never move a timestamp backwards.

    This is a single aggregation, so skewed sessions are partially aggregated before the shuffle
    and a streaming query can maintain it as state.
    """
    first_event = F.min(F.struct("first_event"))
    closing_event = F.max("closing_event")
    is_closed = closing_event.isNotNull() & ~closing_event.eqNullSafe(
        first_event["first_event"]
    )
    takes_precedence = F.col("first_event").isNotNull() & F.lit(not backdated)
    return (
        union_all(*versions)
        .groupBy("session_id")
        .agg(
            F.min_by(F.struct(*_FIRST_EVENT_COLUMNS), F.struct("first_event")).alias(
                "first"
            ),
            F.max(F.struct(takes_precedence, "last_seen", "updated_at")).alias("last"),
            (F.bool_and("is_active") & ~is_closed).alias("is_active"),
            first_event["first_event"].alias("first_event"),
            closing_event.alias("closing_event"),
        )
        .select("*", "first.*", "last.last_seen", "last.updated_at")
        .drop("first", "last")
    )


def with_session_ref(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add `session_ref`: the session ID, or `event:<event_id>` if the session ID is synthetic."""
    synthetic_refs = events.filter(~has_session()).select(
        synthetic_session_id().alias("session_id"),
        F.concat(F.lit("event:"), F.col("event_id").cast("string")).alias("minted_for"),
    )
    return sessions.join(synthetic_refs, "session_id", "left").select(
        F.coalesce("minted_for", "session_id").alias("session_ref"),
        *SESSIONS_SCHEMA.names,
    )


def build_load_receipts(
    events: DataFrame, existing_sessions: DataFrame, error_code: str
) -> DataFrame:
    """Summarize the store's writes per request. `events` must have a `storable` column."""
    new_session_counts = (
        to_store_rows(events.filter("storable"))
        .groupBy("session_id")
        .agg(F.min_by("request_id", arrival_sort_key()).alias("request_id"))
        .join(existing_sessions, "session_id", "left_anti")
        .groupBy("request_id")
        .agg(F.count("*").alias("sessions_created"))
    )
    event_counts = events.groupBy("request_id").agg(
        F.count("*").alias("event_count"), F.count_if("storable").alias("stored_count")
    )
    is_fully_stored = F.col("stored_count") == F.col("event_count")
    return event_counts.join(new_session_counts, "request_id", "left").withColumns(
        {
            "sessions_created": F.coalesce("sessions_created", F.lit(0)),
            "sql_writes": F.when(is_fully_stored, 2 * F.col("event_count")).otherwise(
                0
            ),
            "error_code": F.when(~is_fully_stored, error_code),
        }
    )


def filter_heartbeats(events: DataFrame) -> DataFrame:
    """Return the heartbeats that belong to a session."""
    return to_store_rows(
        events.filter(is_event_type(HEARTBEAT) & has_session())
    ).select(
        "event_id",
        "session_id",
        "directory_device_id",
        "user_email",
        F.col("event_time").alias("heartbeat_time"),
        "internal_ip",
        "public_ip",
        "created_at",
    )


def fill_domains(activity: DataFrame) -> DataFrame:
    """Resolve each row's `domain` and record its source in `origin`: STORED, URL or NONE."""
    origin = (
        F.when(F.col("_was_stored"), "STORED")
        .when(F.col("domain").isNotNull(), "URL")
        .otherwise("NONE")
    )
    filled = activity.withColumns(
        {"_was_stored": has_text("domain"), "domain": resolve_domain()}
    )
    return filled.select(*activity.columns, origin.alias("origin"))


def expire_sessions(
    sessions: DataFrame,
    as_of: datetime.datetime | None = None,
    timeout_minutes: int = TIMEOUT_MINUTES.default,
) -> DataFrame:
    """Return the active sessions that have been idle longer than the timeout, marked inactive."""
    now = resolve_as_of_time(as_of, sessions, "last_seen")
    return sessions.filter(
        F.col("is_active")
        & (micros_between("last_seen", now) > timeout_minutes * MINUTE)
    ).withColumns({"is_active": F.lit(False), "updated_at": now})


def summarize_expired_sessions(
    expired_sessions: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the idle duration and last activity time of each session from `expire_sessions`."""
    last_activity = (
        activity.filter(is_event_type(*LIVE_TYPES))
        .groupBy("session_id")
        .agg(F.max("event_time").alias("last_use"))
    )
    return expired_sessions.join(last_activity, "session_id", "left").select(
        "session_id",
        "user_email",
        "directory_device_id",
        seconds_between("last_seen", "updated_at").alias("idle_seconds"),
        F.coalesce("last_use", "last_seen").alias("ended_at"),
    )
