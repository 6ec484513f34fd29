"""Reports on sessions and activity."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.operators import reports
from fleettrail.sources.tables import read_table
from fleettrail.vocabulary import TIMEOUT_MINUTES


def _read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "stored_sessions"),
        read_table(spark, data_dir, "stored_activity"),
    )


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open sessions, to show who is currently using each device.

    Returns each session's attributes and first login time, if any. A session remains active
    regardless of idle time, until it ends or `stale_sessions_expire` closes it.
    """
    return reports.active_sessions(*_read_stored_tables(spark, data_dir))


def device_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List who was signed in on each device and when, one row per session.

    The first login, last logout and last closing event are timestamped by the device clock. The
    session start uses the collector clock, so it can be later than the login.
    """
    return reports.device_login_history(*_read_stored_tables(spark, data_dir))


def user_device_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and IP addresses per user and device.

    Returns one row per user and device in the stored sessions. Users are not normalized, so each
    spelling variant forms its own group, as does a missing user.
    """
    return reports.user_device_attribution(
        read_table(spark, data_dir, "stored_sessions")
    )


def user_device_attribution_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage per user and device, merging spelling variants of the same account.

    Equivalent to `user_device_attribution` under a case-insensitive collation: users, devices,
    serials and IP addresses are lowercased and stripped of trailing spaces. `spelling_count` is the
    number of user spelling variants merged into the row.
    """
    return reports.user_device_attribution_folded(
        read_table(spark, data_dir, "stored_sessions")
    )


def domain_usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and devices per day, user and domain, with the first and last visit times.

    A visit is a navigation event, dated by its event time in UTC. The stored domain is used,
    falling back to the URL host. Visits with no user or domain are included so totals reconcile.
    """
    return reports.domain_usage_by_user(read_table(spark, data_dir, "stored_activity"))


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline for each session by numbering its events chronologically.

    `step_no` is ordered by device event time and then activity id, so late-arriving events are
    still sequenced correctly.
    """
    return reports.session_timeline(read_table(spark, data_dir, "stored_activity"))


def device_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, sessions, visits and downloads per device and day.

    Days are based on event time in UTC. Each download state change counts as a download. The
    serial is the maximum across that day's sessions.
    """
    return reports.device_usage_daily(*_read_stored_tables(spark, data_dir))


def school_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage by school, unit and day, for a drill-down dashboard.

    Distinct user, device and session counts are not additive, so they are computed exactly at each
    `level`: DAY, UNIT, SCHOOL and ALL. Activity rows inherit their session's school and unit.
    """
    return reports.school_usage_rollup(*_read_stored_tables(spark, data_dir))


def domain_dwell_time(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_minutes: int = TIMEOUT_MINUTES.default
) -> DataFrame:
    """Estimate dwell time per user and domain from visits and heartbeats.

    The time between a session's consecutive activity events is attributed to the last visited page,
    unless it exceeds the timeout. Returns visit counts and seconds per identified user and domain.
    """
    activity = read_table(spark, data_dir, "stored_activity")
    return reports.domain_dwell_time(activity, timeout_minutes)


def session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each session's start, login, logout and end from event times.

    `last_live_time` is its last visit, download or heartbeat; the end is often detected days later.
    `lifecycle` shows which markers were received: COMPLETE, OPEN, NO_START or NO_MARKERS.
    """
    return reports.session_times(read_table(spark, data_dir, "accepted_events"))
