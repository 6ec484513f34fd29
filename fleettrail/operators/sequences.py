"""Threat-hunting queries over event sequences within a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import (
    has_session,
    is_flagged,
    is_usage_event,
    has_event_time,
    is_event_type,
)
from fleettrail.functions.text import has_text
from fleettrail.functions.times import SECOND, micros_between
from fleettrail.operators.hunting import extract_visits
from fleettrail.operators.ordered import OrderedGroups, last_non_null, previous_non_null
from fleettrail.vocabulary import (
    ACCEPTED_VERDICT,
    ACTIVITY_TYPES,
    DOWNLOAD,
    HEARTBEAT,
    HEARTBEAT_SECONDS,
    NAVIGATION,
)

_TIME_ORDER = ("event_time", "event_id")
VERDICT_COLUMNS = (
    *_TIME_ORDER,
    "session_id",
    "user_email",
    "directory_device_id",
    "url",
    "download_danger",
)


def download_provenance(events: DataFrame) -> DataFrame:
    """Return each download with its outcome and the last page visited before it.

    The browser sends a URL only when a download starts. Later updates have no download ID, so
    they are attributed to the session's most recently started one. Re-sent events are deduplicated.
    """
    events = events.filter(
        is_event_type(*ACTIVITY_TYPES) & has_session() & has_event_time()
    )
    dedup_key = (
        "session_id",
        "event_type",
        "event_time",
        "url",
        "download_state",
        "download_danger",
    )
    deduplicated = (
        events.groupBy(*dedup_key)
        .agg(
            F.min(F.struct("event_id", "user_email", "download_file_name")).alias(
                "first"
            )
        )
        .select(*dedup_key, "first.*")
    )
    is_start = is_event_type(DOWNLOAD) & F.col("url").isNotNull()
    timeline = OrderedGroups(events, ["session_id"], _TIME_ORDER).scan(
        deduplicated,
        start_id=last_non_null(F.when(is_start, F.col("event_id"))),
        page=last_non_null(F.when(is_event_type(NAVIGATION), F.struct("url"))),
    )
    start_details = F.when(
        is_start, F.struct("user_email", "url", "download_file_name", "page")
    )
    state_sort_key = F.when(has_text("download_state"), F.struct(*_TIME_ORDER))
    return (
        timeline.filter(is_event_type(DOWNLOAD) & F.col("start_id").isNotNull())
        .groupBy(F.col("start_id").alias("event_id"), "session_id")
        .agg(
            F.max(start_details).alias("start"),
            F.count_if(~is_start).alias("change_count"),
            F.max_by("download_state", state_sort_key).alias("final_state"),
            F.bool_or(is_flagged()).alias("was_flagged"),
            F.bool_or(F.col("download_danger").eqNullSafe(ACCEPTED_VERDICT)).alias(
                "was_accepted"
            ),
        )
        .select(
            "event_id",
            "session_id",
            "start.user_email",
            "start.url",
            "start.download_file_name",
            "change_count",
            "final_state",
            "was_flagged",
            "was_accepted",
            F.col("start.page.url").alias("referrer_url"),
        )
    )


def download_verdicts(events: DataFrame) -> DataFrame:
    """Select download warnings and acceptances as input for `accepted_warnings`."""
    is_acceptance = F.col("download_danger") == ACCEPTED_VERDICT
    return events.filter(
        is_event_type(DOWNLOAD)
        & has_session()
        & has_event_time()
        & (is_flagged() | is_acceptance)
    ).select(*VERDICT_COLUMNS)


def accepted_warnings(verdicts: DataFrame, within_seconds: int) -> DataFrame:
    """Return warnings followed by an acceptance in the same session within `within_seconds`."""
    # Scan in descending time order, so the last acceptance seen is the first at or after the row.
    with_sort_keys = verdicts.withColumns(
        {"_age": -F.unix_micros("event_time"), "_is_warning": is_flagged()}
    )
    return (
        OrderedGroups(verdicts, ["session_id"], ["_age", "_is_warning", "event_id"])
        .scan(
            with_sort_keys,
            accepted_at=last_non_null(
                F.when(~F.col("_is_warning"), F.col("event_time"))
            ),
        )
        .filter("_is_warning")
        .filter(micros_between("event_time", "accepted_at") <= within_seconds * SECOND)
        .select(*verdicts.columns, "accepted_at")
        .withColumnRenamed("event_time", "warned_at")
    )


def periodic_visits(
    events: DataFrame, min_visits: int = 10, max_variation: float = 0.1
) -> DataFrame:
    """Detect beaconing: sessions that visit a domain at intervals too regular for a human."""
    events = events.filter(is_event_type(NAVIGATION) & has_session() & has_event_time())
    visits = OrderedGroups(events, ["session_id"], ["domain", *_TIME_ORDER]).scan(
        extract_visits(events).select("session_id", "domain", *_TIME_ORDER),
        before=previous_non_null(F.struct("domain", "event_time")),
    )
    previous_time = F.when(
        F.col("before.domain") == F.col("domain"), F.col("before.event_time")
    )
    # Use exact decimal sums so that a variation at the threshold does not depend on row order.
    gap = micros_between(previous_time, "event_time").cast("decimal(18,0)")
    gap_count, gap_sum = F.col("gaps"), F.col("total")
    scaled_variance = F.try_multiply(gap_count, F.col("squares")) - gap_sum * gap_sum
    return (
        visits.groupBy("session_id", "domain")
        .agg(
            F.count_if(gap > 0).alias("gaps"),
            F.min("event_time").alias("first_visit"),
            F.sum(gap).alias("total"),
            F.sum(gap * gap).alias("squares"),
        )
        .select(
            "session_id",
            "domain",
            (gap_count + 1).alias("visit_count"),
            "first_visit",
            F.try_divide(gap_sum.cast("double") / SECOND, gap_count).alias(
                "mean_gap_seconds"
            ),
            F.try_divide(F.sqrt(scaled_variance), gap_sum.cast("double")).alias(
                "gap_variation"
            ),
        )
        .filter(
            (F.col("visit_count") >= min_visits)
            & (F.col("gap_variation") <= max_variation)
        )
    )


def heartbeat_gaps(
    events: DataFrame, interval_seconds: int = HEARTBEAT_SECONDS
) -> DataFrame:
    """Find gaps of at least two heartbeat intervals per session and count the activity in each."""
    usage_events = events.filter(is_usage_event() & has_session())
    event_time = F.col("event_time")
    # Heartbeats sort first on timestamp ties, which excludes activity at the exact end of a gap.
    timeline = OrderedGroups(
        usage_events, ["session_id"], ["event_time", "is_activity", "event_id"]
    ).scan(
        usage_events.select(
            "session_id", *_TIME_ORDER, (~is_event_type(HEARTBEAT)).alias("is_activity")
        ),
        gap_start=previous_non_null(F.when(~F.col("is_activity"), event_time)),
    )
    gap_seconds = F.unix_seconds(
        F.timestamp_micros(micros_between("gap_start", "gap_end"))
    )
    return (
        timeline.filter(event_time > F.col("gap_start"))
        .groupBy("session_id", "gap_start")
        .agg(
            F.max(F.when(~F.col("is_activity"), event_time)).alias("gap_end"),
            F.count_if("is_activity").alias("events_in_gap"),
        )
        .withColumn("missed_beats", F.floor(gap_seconds / interval_seconds) - 1)
        .filter(F.col("missed_beats") > 0)
        .select("session_id", "gap_start", "gap_end", "missed_beats", "events_in_gap")
    )
