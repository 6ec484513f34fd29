"""Sessionize browser signals per device and generate session lifecycle events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.ids import stable_uuid
from fleettrail.functions.network import address_confidence, extract_first_ipv4
from fleettrail.functions.text import empty_to_null
from fleettrail.functions.times import MINUTE, SECOND, micros_between
from fleettrail.operators.joins import join_null_safe
from fleettrail.operators.ordered import (
    OrderedGroups,
    last_non_null,
    previous_non_null,
    running_count,
)
from fleettrail.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, make_schema
from fleettrail.sources import policies as policy
from fleettrail.vocabulary import (
    LOGIN,
    LOGOUT,
    SESSION_END,
    SESSION_START,
    SUSPEND,
    TIMEOUT_MINUTES,
)

SIGNAL_ORDER = ("signal_time", "signal_id")

# The per-device state needed to resume sessionization in a later batch.
DEVICE_STATE_SCHEMA = make_schema(
    device_key=LONG,
    session_no=LONG,
    session_id=STRING,
    last_use=make_schema(signal_time=TIMESTAMP, user_email=STRING),
    is_suspended=BOOLEAN,
)

# The events that one signal can generate, in emission order.
_END_STEP, _LOGOUT_STEP, _START_STEP, _LOGIN_STEP, _SIGNAL_STEP = _STEPS = (
    1,
    2,
    3,
    4,
    5,
)

_DEVICE_CONTEXT_COLUMNS = (
    "directory_device_id",
    "serial_number",
    "org_unit",
    "school",
    "extension_version",
)


def _is_suspend() -> Column:
    return F.col("signal_type") == SUSPEND


def _usage_struct() -> Column:
    return F.when(~_is_suspend(), F.struct("signal_time", "user_email"))


def _start_reason(timeout_minutes: Column | int) -> Column:
    """Return the reason the signal starts a new session, or null if it does not."""
    last_use = F.col("last_use")
    idle_micros = micros_between(last_use["signal_time"], "signal_time")
    return (
        F.when(_is_suspend(), None)
        .when(last_use.isNull(), "FIRST")
        .when(~last_use["user_email"].eqNullSafe(F.col("user_email")), "USER_CHANGE")
        .when(F.col("was_suspended"), "SUSPEND")
        .when(idle_micros > F.lit(timeout_minutes).cast("long") * MINUTE, "TIMEOUT")
    )


def _with_previous_state(signals: DataFrame, by_device: OrderedGroups) -> DataFrame:
    signals = signals.withColumn("user_email", empty_to_null("user_email"))
    return by_device.scan(
        signals,
        last_use=previous_non_null(_usage_struct()),
        was_suspended=previous_non_null(_is_suspend()),
    )


def assign_sessions(
    signals: DataFrame,
    timeout_minutes: Column | int = TIMEOUT_MINUTES.default,
    *,
    carried: DataFrame | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add `start_reason`, `session_no`, `session_id` and `earlier_session_id` to each signal.

    A signal starts a session if it is the device's first, changes the user, follows a suspend,
    or occurs more than the timeout after the previous one. A suspend belongs to the session it
    closes. `carried` is the output of `get_latest_device_states` for the preceding signals.
    """
    by_device = OrderedGroups(sized_like or signals, ["device_key"], SIGNAL_ORDER)
    if carried is None:
        signals = signals.withColumn("_carried", F.lit(None).cast(DEVICE_STATE_SCHEMA))
    else:
        states = carried.select(
            "device_key", F.struct(*DEVICE_STATE_SCHEMA.names).alias("_carried")
        )
        signals = join_null_safe(signals, states, ["device_key"], "left")

    df = (
        _with_previous_state(signals, by_device)
        .withColumn("last_use", F.coalesce("last_use", "_carried.last_use"))
        .withColumn(
            "was_suspended", F.coalesce("was_suspended", "_carried.is_suspended")
        )
        .withColumn("start_reason", _start_reason(timeout_minutes))
    )
    is_session_start = F.col("start_reason").isNotNull()
    new_session_id = stable_uuid(
        "session", "device_key", "signal_id", F.unix_micros("signal_time")
    )
    df = by_device.scan(
        df.withColumn("_opened", F.when(is_session_start, new_session_id)),
        session_no=running_count(is_session_start),
        session_id=last_non_null("_opened"),
        earlier_session_id=previous_non_null("_opened"),
    )
    return df.withColumns(
        {
            "session_no": F.col("session_no")
            + F.coalesce("_carried.session_no", F.lit(0)),
            "session_id": F.coalesce("session_id", "_carried.session_id"),
            "earlier_session_id": F.coalesce(
                "earlier_session_id", "_carried.session_id"
            ),
        }
    ).drop("_carried", "_opened")


def get_latest_device_states(sessionized: DataFrame) -> DataFrame:
    """Return each device's state after its latest signal in the output of `assign_sessions`."""
    state = F.struct(
        "session_no",
        "session_id",
        F.coalesce(_usage_struct(), "last_use").alias("last_use"),
        _is_suspend().alias("is_suspended"),
    )
    return (
        sessionized.groupBy("device_key")
        .agg(F.max_by(state, F.struct(*SIGNAL_ORDER)).alias("state"))
        .select("device_key", "state.*")
    )


def summarize_sessions(sessionized: DataFrame) -> DataFrame:
    """Aggregate the output of `assign_sessions` to one row per session."""
    return (
        sessionized.filter(~_is_suspend())
        .groupBy("device_key", "session_no", "session_id", "user_email")
        .agg(
            F.max("start_reason").alias("start_reason"),
            F.min("signal_time").alias("start_time"),
            F.max("signal_time").alias("last_time"),
            F.count("*").alias("signal_count"),
        )
    )


def lifecycle_events(sessionized: DataFrame) -> DataFrame:
    """Explode the output of `assign_sessions` into one row per event, numbered by `step`.

    A signal that starts a session first ends the previous one, logs out its user if the user
    changed, starts the new session and logs in its user. These events all use the signal's time
    and user. A suspend becomes a session end event, so a suspended session is ended twice.
    """
    step = F.col("step")
    is_session_start = F.col("start_reason").isNotNull()
    steps = F.when(is_session_start, F.lit([*_STEPS])).otherwise(F.lit([_SIGNAL_STEP]))
    event_type = (
        F.when(step == _END_STEP, SESSION_END)
        .when(
            step == _LOGOUT_STEP, F.when(F.col("start_reason") == "USER_CHANGE", LOGOUT)
        )
        .when(step == _START_STEP, SESSION_START)
        .when(step == _LOGIN_STEP, F.when(F.col("user_email").isNotNull(), LOGIN))
        .when(_is_suspend(), SESSION_END)
        .otherwise(F.col("signal_type"))
    )
    closes_previous = step < _START_STEP
    session_id = F.when(closes_previous, F.col("earlier_session_id")).otherwise(
        F.col("session_id")
    )
    return (
        sessionized.withColumn("step", F.explode(steps))
        .withColumns(
            {
                "event_type": event_type,
                "event_time": F.col("signal_time"),
                "session_id": session_id,
                "session_no": F.col("session_no") - closes_previous.cast("int"),
            }
        )
        .filter(F.col("event_type").isNotNull() & F.col("session_id").isNotNull())
    )


def emit_events(
    signals: DataFrame, devices: DataFrame, policies: DataFrame
) -> DataFrame:
    """Build the fleet's canonical events, applying each device's policy and context."""
    rules = policies.select("key_id", "inactivity_timeout_minutes", "collect_titles")
    enriched = signals.join(devices, "device_key", "left").join(rules, "key_id", "left")
    sessionized = assign_sessions(
        enriched.withColumn("internal_ip", extract_first_ipv4("ice_candidate")),
        policy.effective_policy_value("inactivity_timeout_minutes"),
        sized_like=signals,
    )
    has_content = (F.col("step") == _SIGNAL_STEP) & ~_is_suspend()
    content_columns = {
        "url": F.col("url"),
        "title": F.when(policy.collects_titles(), empty_to_null("title")),
        "download_file_name": F.col("download_file_name"),
        "download_mime": empty_to_null("download_mime"),
        "download_danger": empty_to_null("download_danger"),
        "download_state": empty_to_null("download_state"),
    }
    return lifecycle_events(sessionized).select(
        "signal_id",
        "step",
        "device_key",
        "session_no",
        "session_id",
        empty_to_null("event_type").alias("event_type"),
        "event_time",
        "user_email",
        *(empty_to_null(name).alias(name) for name in _DEVICE_CONTEXT_COLUMNS),
        "internal_ip",
        address_confidence("internal_ip").alias("internal_ip_confidence"),
        *(
            F.when(has_content, value).alias(name)
            for name, value in content_columns.items()
        ),
    )


def to_admitted_events(emitted_events: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    """Convert emitted events to admitted events, and return them with their sort columns.

    Each signal's events are treated as a single request that arrived with no delay.
    """
    null_string = F.lit(None).cast("string")
    events = emitted_events.withColumns(
        {
            "request_id": stable_uuid("signal", "device_key", "signal_id"),
            "event_id": F.col("step"),
            "received_at": F.col("event_time"),
            "azure_client_ip": null_string,
            "domain": null_string,
        }
    )
    return events, ("received_at", "signal_id", "step")


def sweep_timeouts(signals: DataFrame, timeouts_minutes: Sequence[int]) -> DataFrame:
    """Compute session counts and durations for each timeout, sharing a single sort."""
    by_device = OrderedGroups(signals, ["device_key"], SIGNAL_ORDER)
    projected = signals.select("device_key", *SIGNAL_ORDER, "signal_type", "user_email")
    df = (
        _with_previous_state(projected, by_device)
        .filter(~_is_suspend())
        .withColumns(
            {f"opens_{t}": _start_reason(t).isNotNull() for t in timeouts_minutes}
        )
    )
    running_aggs = {}
    for t in timeouts_minutes:
        running_aggs[f"began_{t}"] = last_non_null(
            F.when(F.col(f"opens_{t}"), F.col("signal_time"))
        )
        running_aggs[f"last_opened_{t}"] = previous_non_null(f"opens_{t}")

    def build_metrics(timeout: int) -> Column:
        is_session_start = F.col(f"opens_{timeout}")
        session_count = F.count_if(is_session_start)
        multi_signal_count = F.count_if(
            ~is_session_start & F.col(f"last_opened_{timeout}")
        )
        gap_micros = micros_between("last_use.signal_time", "signal_time").cast(
            "decimal(28,0)"
        )
        total_duration = F.sum(F.when(is_session_start, 0).otherwise(gap_micros)).cast(
            "double"
        )
        max_duration = F.max(micros_between(f"began_{timeout}", "signal_time"))
        return F.struct(
            F.lit(timeout).alias("timeout_minutes"),
            session_count.alias("session_count"),
            (session_count - multi_signal_count).alias("single_signal_count"),
            F.try_divide(total_duration / SECOND, session_count).alias("mean_seconds"),
            (max_duration / SECOND).alias("max_seconds"),
        )

    return (
        by_device.scan(df, **running_aggs)
        .agg(F.array(*map(build_metrics, timeouts_minutes)).alias("measures"))
        .select(F.inline("measures"))
    )
