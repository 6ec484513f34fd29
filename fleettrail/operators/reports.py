"""Reports over the sessions and activity tables.

Activity is pre-aggregated per session before any join to the sessions table or distinct count,
so high-volume sessions do not skew either operation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import has_session, has_user, is_event_type
from fleettrail.functions.network import resolve_domain
from fleettrail.functions.text import blank_to_null, normalize_for_comparison
from fleettrail.functions.times import MINUTE, SECOND, micros_between, utc_date
from fleettrail.operators.ordered import (
    OrderedGroups,
    next_value,
    last_non_null,
    running_count,
)
from fleettrail.vocabulary import (
    CLOSING_TYPES,
    DOWNLOAD,
    LIVE_TYPES,
    LOGIN,
    LOGOUT,
    NAVIGATION,
    SESSION_START,
    TIMEOUT_MINUTES,
    UNKNOWN_DEVICE,
)

_TIMELINE_ORDER = ("event_time", "activity_id")
DOMAIN_USAGE_KEY = ("usage_date", "user_email", "domain")


def _event_time_if_type(*event_types: str) -> Column:
    return F.when(is_event_type(*event_types), F.col("event_time"))


def session_times(events: DataFrame) -> DataFrame:
    """Return each session's device-reported timestamps and lifecycle status."""
    has_start = F.col("start_time").isNotNull()
    has_end = F.col("end_time").isNotNull()
    lifecycle = (
        F.when(has_start & has_end, "COMPLETE")
        .when(has_start, "OPEN")
        .when(has_end, "NO_START")
        .otherwise("NO_MARKERS")
    )
    return (
        events.filter(has_session())
        .groupBy("session_id")
        .agg(
            F.min(_event_time_if_type(SESSION_START)).alias("start_time"),
            F.min(_event_time_if_type(LOGIN)).alias("login_time"),
            F.max(_event_time_if_type(LOGOUT)).alias("logout_time"),
            F.max(_event_time_if_type(*CLOSING_TYPES)).alias("end_time"),
            F.max(_event_time_if_type(*LIVE_TYPES)).alias("last_live_time"),
        )
        .withColumn("lifecycle", lifecycle)
    )


def active_sessions(sessions: DataFrame, activity: DataFrame) -> DataFrame:
    logins = session_times(activity.filter(is_event_type(LOGIN)))
    return (
        sessions.filter("is_active")
        .join(logins, "session_id", "left")
        .select(
            "session_id",
            "user_email",
            "directory_device_id",
            "device_serial",
            "login_time",
            "last_seen",
            "internal_ip",
            "public_ip",
            "attribution_confidence",
            "org_unit",
            "school",
        )
    )


def device_login_history(sessions: DataFrame, activity: DataFrame) -> DataFrame:
    times = session_times(activity.filter(is_event_type(LOGIN, *CLOSING_TYPES)))
    return sessions.join(times, "session_id", "left").select(
        "session_id",
        "directory_device_id",
        "device_serial",
        "user_email",
        "session_start_time",
        F.col("end_time").alias("session_end_time"),
        "login_time",
        "logout_time",
        "internal_ip",
        "public_ip",
        "attribution_confidence",
    )


def user_device_attribution(
    sessions: DataFrame, *extra_aggregations: Column
) -> DataFrame:
    return sessions.groupBy("user_email", "directory_device_id").agg(
        F.max("device_serial").alias("device_serial"),
        F.min("session_start_time").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("*").alias("session_count"),
        F.count_distinct("internal_ip").alias("internal_ip_count"),
        F.count_distinct("public_ip").alias("public_ip_count"),
        *extra_aggregations,
    )


def user_device_attribution_folded(sessions: DataFrame) -> DataFrame:
    """Build the attribution report, ignoring case and trailing spaces."""
    text_columns = (
        "user_email",
        "directory_device_id",
        "device_serial",
        "internal_ip",
        "public_ip",
    )
    normalized = sessions.withColumns(
        {
            "spelling": F.col("user_email"),
            **{name: normalize_for_comparison(name) for name in text_columns},
        }
    )
    return user_device_attribution(
        normalized, F.count_distinct("spelling").alias("spelling_count")
    )


def visits_per_device(activity: DataFrame) -> DataFrame:
    """Aggregate domain usage per device, so it can be rolled up with exact device counts."""
    return (
        activity.filter(is_event_type(NAVIGATION))
        .withColumns({"usage_date": utc_date("event_time"), "domain": resolve_domain()})
        .groupBy(*DOMAIN_USAGE_KEY, "directory_device_id")
        .agg(
            F.count("*").alias("visit_count"),
            F.lit(1).cast("long").alias("device_count"),
            F.min("event_time").alias("first_visit"),
            F.max("event_time").alias("last_visit"),
        )
    )


def merge_visit_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial domain usage aggregates that cover disjoint visits and disjoint devices."""
    return partial_counts.groupBy(*DOMAIN_USAGE_KEY).agg(
        F.sum("visit_count").alias("visit_count"),
        F.sum("device_count").alias("device_count"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
    )


def domain_usage_by_user(activity: DataFrame) -> DataFrame:
    return merge_visit_counts(visits_per_device(activity))


def session_timeline(activity: DataFrame) -> DataFrame:
    detail_columns = (
        "user_email",
        "directory_device_id",
        "event_type",
        "event_time",
        "url",
        "domain",
        "title",
        "download_file_name",
        "download_danger",
    )
    return (
        OrderedGroups(activity, ["session_id"], _TIMELINE_ORDER)
        .scan(
            activity.select("activity_id", "session_id", *detail_columns),
            step_no=running_count(),
        )
        .select("activity_id", "session_id", "step_no", *detail_columns)
    )


def _session_days(activity: DataFrame) -> DataFrame:
    usage_date = utc_date("event_time").alias("usage_date")
    return activity.groupBy(
        usage_date, "directory_device_id", "session_id", "user_email"
    ).agg(
        F.count_if(is_event_type(NAVIGATION)).alias("navigation_count"),
        F.count_if(is_event_type(DOWNLOAD)).alias("download_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def device_usage_daily(sessions: DataFrame, activity: DataFrame) -> DataFrame:
    return (
        _session_days(activity)
        .join(sessions.select("session_id", "device_serial"), "session_id", "left")
        .groupBy("usage_date", "directory_device_id")
        .agg(
            F.max("device_serial").alias("device_serial"),
            F.count_distinct("user_email").alias("user_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.sum("navigation_count").alias("navigation_count"),
            F.sum("download_count").alias("download_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def school_usage_rollup(sessions: DataFrame, activity: DataFrame) -> DataFrame:
    """Roll up usage by school, org unit and day, with exact distinct counts at every level."""
    device = F.col("directory_device_id")
    level = (
        F.when(F.grouping("school") == 1, "ALL")
        .when(F.grouping("org_unit") == 1, "SCHOOL")
        .when(F.grouping("usage_date") == 1, "UNIT")
        .otherwise("DAY")
    )
    totals = (
        _session_days(activity)
        .join(sessions.select("session_id", "school", "org_unit"), "session_id", "left")
        .withColumn("user", blank_to_null("user_email"))
        .withColumn("device", F.when(device != UNKNOWN_DEVICE, device))
        .rollup("school", "org_unit", "usage_date")
        .agg(
            level.alias("level"),
            F.count_distinct("user").alias("user_count"),
            F.count_distinct("device").alias("device_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.sum("navigation_count").alias("navigation_count"),
            F.sum("download_count").alias("download_count"),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def domain_dwell_time(
    activity: DataFrame, timeout_minutes: int = TIMEOUT_MINUTES.default
) -> DataFrame:
    """Sum dwell time by attributing each gap between a session's usage events to the open page."""
    usage_events = activity.filter(is_event_type(*LIVE_TYPES))
    visit = F.when(
        is_event_type(NAVIGATION),
        F.struct("user_email", resolve_domain().alias("domain")),
    )
    timeline = OrderedGroups(usage_events, ["session_id"], _TIMELINE_ORDER).scan(
        usage_events.select("session_id", *_TIMELINE_ORDER, visit.alias("visit")),
        page=last_non_null("visit"),
        next_time=next_value("event_time"),
    )
    gap = micros_between("event_time", "next_time")
    dwell_micros = (
        F.when(gap <= timeout_minutes * MINUTE, gap).otherwise(0).cast("decimal(28,0)")
    )
    return (
        timeline.select("page.*", "visit", dwell_micros.alias("credit"))
        .filter(has_user() & F.col("domain").isNotNull())
        .groupBy("user_email", "domain")
        .agg(
            F.count("visit").alias("visit_count"),
            (F.sum("credit").cast("double") / SECOND).alias("dwell_seconds"),
        )
    )
