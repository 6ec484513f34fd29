"""Operational jobs for fleet and collector administrators."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from fleettrail.operators import (
    delivery_health,
    devices,
    fleet,
    graph,
    intervals,
    sequences,
)
from fleettrail.operators.rate_limit import TokenBucket
from fleettrail.scratch import new_checkpoint_path
from fleettrail.sinks.tables import publish
from fleettrail.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accepted_events")


def key_rotation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices still using each signing key, to determine when it can be retired.

    A device's current key comes from its most recently received event. `successor_key_id` is the
    most common current key among the devices that have rotated off a key.
    """
    return fleet.key_rotation_progress(_events(spark, data_dir))


def extension_version_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices on each extension version per day, to track a rollout.

    A device's last reported version is forward-filled across days without events.
    `reporting_count` counts the devices in `device_count` that reported on that day.
    """
    return fleet.extension_version_rollout(_events(spark, data_dir))


def attribution_confidence_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user and device attribution confidence per day and extension version.

    An event is HIGH with a user, a directory id and a session, MEDIUM with at least a user and a
    serial, and LOW otherwise. The remaining counts show which of these fields are missing.
    """
    return fleet.attribution_confidence_daily(_events(spark, data_dir))


def undeclared_fields_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extension versions that send fields not covered by the schema and privacy rules.

    Returns one row per version and top-level field name, with event and device counts and when it
    was seen. Values are never included, since they may contain data that must not be collected.
    """
    return fleet.summarize_undeclared_fields(_events(spark, data_dir))


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in session heartbeats, which indicate lost batches or sleeping devices.

    Heartbeats are expected every five minutes, so an interval of ten minutes or more is a gap.
    Visits and downloads inside the gap suggest that the device was awake and its heartbeats were
    lost.
    """
    return sequences.heartbeat_gaps(_events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per school and day, for capacity planning.

    A session is active from its first to its last activity event on that day, inclusive.
    `peak_time` is when the peak was first reached.
    """
    return intervals.peak_concurrent_sessions(_events(spark, data_dir))


def silent_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime.datetime | None = None,
    days: int = 7,
) -> DataFrame:
    """List the managed devices that never reported or have stopped reporting.

    `reason` is NO_ID if the device has no directory id to match on, NEVER if it appears in neither
    the new events nor the stored activity, and SILENT if it was last seen more than `days` days
    before `as_of`, which defaults to the latest arrival time.
    """
    return devices.silent_devices(
        read_table(spark, data_dir, "managed_devices"),
        _events(spark, data_dir),
        read_table(spark, data_dir, "stored_activity"),
        as_of,
        days,
    )


def device_user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each device's user history to `device_users` as validity intervals (SCD Type 2).

    An interval starts at the first event from a different user and ends when the next one starts,
    regardless of idle time in between. Each device's last interval is open-ended.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "history")
    history = devices.device_user_history(_events(spark, data_dir))
    return publish(history, f"{output_dir}/device_users")


def device_identity_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve directory ids and serials to physical devices across enrolments and repairs.

    Re-enrolment changes the directory id and a repair changes the serial, so ids transitively
    linked by shared serials belong to one device. Returns each id with its device's canonical
    (smallest) id, id count and serial count.
    """
    sessions = read_table(spark, data_dir, "stored_sessions")
    identity_columns = ["directory_device_id", "serial_number"]
    return graph.resolve_device_identities(
        _events(spark, data_dir)
        .select(*identity_columns)
        .union(read_table(spark, data_dir, "managed_devices").select(*identity_columns))
        .union(sessions.select("directory_device_id", "device_serial"))
    )


def policy_audit(
    spark: SparkSession, data_dir: str, *, bucket: TokenBucket = TokenBucket()
) -> DataFrame:
    """Report each key's effective device policy and whether the collector will accept its requests.

    Numeric settings have defaults and limits applied; `clamped_settings` lists those that were out
    of range. `signing` is OK or a failure reason: NO_POLICY, CANNOT_SIGN (unusable policy secret),
    UNKNOWN_KEY (not known to the collector) or WRONG_SECRET. The peak rate assumes that all of the
    key's devices send on every flush. Run this before and after a key rotation.
    """
    return delivery_health.audit_policies(
        read_table(spark, data_dir, "managed_devices"),
        read_table(spark, data_dir, "device_policies"),
        read_table(spark, data_dir, "collector_settings"),
        bucket,
    )


def legacy_migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which devices still use the legacy collector, to determine when it can be retired.

    Returns one row per device seen by either collector. `stage` is LEGACY_ONLY, CURRENT_ONLY,
    MOVED if its legacy events stopped before its current ones began, or BOTH otherwise.
    """
    legacy_events = read_table(spark, data_dir, "legacy_events")
    return delivery_health.migration_progress(_events(spark, data_dir), legacy_events)
