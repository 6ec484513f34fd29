"""Jobs that process raw browser signals that have not been sessionized."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleettrail.functions.network import address_confidence, extract_first_ipv4
from fleettrail.operators import reports, sessionize, stretches
from fleettrail.scratch import new_checkpoint_path, materialize, scratch_scope
from fleettrail.sinks.loads import LoadDirectory
from fleettrail.sinks.reporting_store import ReportingStore
from fleettrail.sinks.tables import DatePartitioning, publish
from fleettrail.sources.tables import read_table
from fleettrail.vocabulary import TIMEOUT_MINUTES


def _emit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize.emit_events(
        read_table(spark, data_dir, "browser_signals"),
        read_table(spark, data_dir, "managed_devices"),
        read_table(spark, data_dir, "device_policies"),
    )


def emit_device_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the fleet's browser signals into the events that its devices would send.

    Each device's signals are sessionized using its policy's timeout. A signal that opens a session
    first ends the previous one, logs out the previous user if the user changed, starts the new
    session and logs in its user; these are `step` 1 to 4, and the signal itself is step 5. Events
    are enriched with the device's context and internal IP, and titles are removed where the policy
    forbids them. The result is published to `events`, partitioned by date.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "events")
    partitioning = DatePartitioning(
        "event_date", "event_time", sorted_by=("device_key", "event_time")
    )
    return publish(_emit_events(spark, data_dir), f"{output_dir}/events", partitioning)


def signals_to_daily_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily device usage report end to end from browser signals.

    Events generated as in `emit_device_events` are loaded into an empty store's sessions and
    activity tables. A late signal or policy change can shift any session's boundaries, so each run
    rebuilds the store as a full snapshot in `reporting`. The `device_usage_daily` report is computed
    from that snapshot, published under the same name and returned.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "usage")

    def write_snapshot(path: str) -> None:
        with scratch_scope():
            events, order_columns = sessionize.to_admitted_events(
                materialize(_emit_events(spark, data_dir))
            )
            ReportingStore(spark, path).load(events, "signals", order_columns)

    snapshot_path = LoadDirectory(spark, f"{output_dir}/reporting").commit(
        None, write_snapshot, "snapshot"
    )
    store = ReportingStore(spark, snapshot_path)
    daily_usage = reports.device_usage_daily(
        store.sessions.read(), store.read_activity()
    )
    return publish(daily_usage, f"{output_dir}/device_usage_daily")


def session_resolve(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_minutes: int = TIMEOUT_MINUTES.default,
) -> DataFrame:
    """Sessionize each device's signals so that usage can be attributed to one user at a time.

    Returns one row per session with its per-device sequence number, deterministic UUID, user,
    timestamps and signal count. `start_reason` is the first match among FIRST, USER_CHANGE, SUSPEND
    and TIMEOUT. A gap equal to the timeout does not split a session, an empty user is treated as
    missing, and suspend signals belong to no session.
    """
    signals = read_table(spark, data_dir, "browser_signals").select(
        "device_key", *sessionize.SIGNAL_ORDER, "signal_type", "user_email"
    )
    return sessionize.summarize_sessions(
        sessionize.assign_sessions(signals, timeout_minutes)
    )


def inactivity_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_minutes: int = TIMEOUT_MINUTES.default,
) -> DataFrame:
    """Sessionize each device's signals by inactivity alone, ignoring user changes.

    Any gap longer than the timeout ends a session. Returns one row per session with its first and
    last signal times and its counts of signals and identified users.
    """
    signals = read_table(spark, data_dir, "browser_signals")
    return stretches.inactivity_sessions(signals, timeout_minutes)


def session_timeout_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    timeouts_minutes: Sequence[int] = (5, 10, 20, 30, 60, 120, 240),
) -> DataFrame:
    """Compare session statistics across inactivity timeouts, to help choose a policy.

    Applies the `session_resolve` rules with each timeout. Returns one row per timeout with the
    session count, single-signal session count, and mean and maximum session duration.
    """
    signals = read_table(spark, data_dir, "browser_signals")
    return sessionize.sweep_timeouts(signals, timeouts_minutes)


def internal_ip_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each signal's internal IP from its ICE candidate and assign a confidence level.

    Uses the first IPv4 address in the candidate string. Confidence is HIGH for a private range,
    LOW otherwise, and UNAVAILABLE if no address is found.
    """
    return (
        read_table(spark, data_dir, "browser_signals")
        .select("signal_id", extract_first_ipv4("ice_candidate").alias("internal_ip"))
        .withColumn("internal_ip_confidence", address_confidence("internal_ip"))
    )
