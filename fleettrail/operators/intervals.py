"""Interval overlap queries that use a sweep line instead of pairwise joins.

Each interval is exploded into start and end points, and a running count over the sorted points
gives the number of active intervals. The cost is a sort, even for a heavily shared account or IP.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import (
    attribution_confidence,
    has_device,
    has_session,
    has_user,
    is_usage_event,
)
from fleettrail.functions.times import (
    MINUTE,
    micros_between,
    add_micros,
    time_bucket,
    utc_date,
)
from fleettrail.operators.ordered import (
    OrderedGroups,
    last_non_null,
    running_count,
    running_sum,
)
from fleettrail.operators.stretches import merge_intervals, bucket_intervals
from fleettrail.scratch import materialize
from fleettrail.vocabulary import TIMEOUT_MINUTES

# Point kinds in tie-break order for equal timestamps, which makes both endpoints inclusive.
_START, _SIGHTING, _QUESTION, _END = range(4)

_ADDRESS_COLUMNS = ("internal_ip", "public_ip")
_LOOKUP_RESULT_COLUMNS = (
    "event_id",
    "event_time",
    "user_email",
    "directory_device_id",
    "session_id",
    "attribution_confidence",
)


def _build_intervals(events: DataFrame, *keys: str) -> DataFrame:
    """Build one interval per key, materializing the much smaller result to scan events once."""
    bounds = F.min("event_time").alias("start_time"), F.max("event_time").alias(
        "end_time"
    )
    return materialize(events.groupBy(*keys).agg(*bounds))


def _explode_endpoints(intervals: DataFrame) -> DataFrame:
    """Explode each interval into start and end rows with `at`, `kind` and a +1/-1 `change`."""
    endpoints = [
        F.struct(
            F.col(time_col).alias("at"),
            F.lit(kind).alias("kind"),
            F.lit(delta).alias("change"),
        )
        for time_col, kind, delta in (("start_time", _START, 1), ("end_time", _END, -1))
    ]
    return intervals.select("*", F.inline(F.array(*endpoints)))


def overlapping_user_sessions(events: DataFrame) -> DataFrame:
    """Return usage intervals that overlap an interval of the same user on another device.

    An interval's overlap count is the number of intervals that start at or before its end, minus
    those that end before its start. The same-device count is then subtracted from the count
    across all of the user's devices.
    """
    usage = events.filter(is_usage_event() & has_session() & has_user() & has_device())
    interval_keys = ["session_id", "user_email", "directory_device_id"]
    all_devices = ""
    scope = F.explode(F.array(F.lit(all_devices), "directory_device_id"))
    is_end = F.col("kind") == _END
    points = _explode_endpoints(_build_intervals(usage, *interval_keys)).withColumn(
        "scope", scope
    )
    points = OrderedGroups(
        points, ["user_email", "scope"], ["at", "kind", "session_id"]
    ).scan(points, started=running_count(~is_end), ended=running_count(is_end))
    scope_delta = F.when(is_end, F.col("started")).otherwise(-F.col("ended"))
    cross_device_delta = F.when(F.col("scope") == all_devices, scope_delta).otherwise(
        -scope_delta
    )
    return (
        points.groupBy(*interval_keys, "start_time", "end_time")
        .agg(F.sum(cross_device_delta).alias("overlap_count"))
        .filter(F.col("overlap_count") > 0)
    )


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return peak session concurrency per school and day, and when it was first reached."""
    usage = events.filter(is_usage_event() & has_session()).withColumn(
        "usage_date", utc_date("event_time")
    )
    group_keys = ["school", "usage_date"]
    points = _explode_endpoints(_build_intervals(usage, *group_keys, "session_id"))
    points = OrderedGroups(points, group_keys, ["at", "kind", "session_id"]).scan(
        points, in_use=running_sum("change")
    )
    return (
        points.filter(F.col("kind") == _START)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("session_count"),
            F.max("in_use").alias("peak_sessions"),
            F.min_by("at", F.struct(-F.col("in_use"), "at")).alias("peak_time"),
        )
    )


def look_up_addresses(
    lookups: DataFrame, events: DataFrame, window_minutes: int = TIMEOUT_MINUTES.default
) -> DataFrame:
    """As-of join each lookup to the latest event from its address within the lookback window.

    Also counts the candidate devices seen at that address during the window.
    """
    lookback = window_minutes * MINUTE
    events = materialize(_filter_candidate_events(lookups, events, lookback))
    event_points = events.select(
        *_ADDRESS_COLUMNS,
        F.col("event_time").alias("at"),
        F.lit(_SIGHTING).alias("kind"),
        F.col("event_id").alias("id"),
        F.struct(*_LOOKUP_RESULT_COLUMNS).alias("sighting"),
    )
    lookup_points = lookups.select(
        *_ADDRESS_COLUMNS,
        F.col("seen_at").alias("at"),
        F.lit(_QUESTION).alias("kind"),
        F.col("lookup_id").alias("id"),
    )
    # A device remains a candidate for one lookback window after each of its events.
    interval_keys = [*_ADDRESS_COLUMNS, "directory_device_id"]
    intervals = bucket_intervals(
        events.filter(has_device()), interval_keys, "event_time", lookback
    )
    intervals = merge_intervals(intervals, interval_keys, lookback).withColumn(
        "end_time", add_micros("last_time", lookback)
    )
    points = (
        _explode_endpoints(intervals)
        .select(*_ADDRESS_COLUMNS, "at", "kind", "change")
        .unionByName(event_points, allowMissingColumns=True)
        .unionByName(lookup_points.distinct(), allowMissingColumns=True)
    )
    all_addresses = events.select(*_ADDRESS_COLUMNS).unionByName(
        lookups.select(*_ADDRESS_COLUMNS)
    )
    scanned_points = OrderedGroups(
        all_addresses, _ADDRESS_COLUMNS, ["at", "kind", "id"]
    ).scan(
        points,
        last_sighting=last_non_null("sighting"),
        candidate_devices=running_sum(F.coalesce("change", F.lit(0))),
    )
    is_recent = micros_between("last_sighting.event_time", "at") <= lookback
    return (
        scanned_points.filter(F.col("kind") == _QUESTION)
        .withColumn("answer", F.when(is_recent, F.col("last_sighting")))
        .select(F.col("id").alias("lookup_id"), "answer.*", "candidate_devices")
    )


def _filter_candidate_events(
    lookups: DataFrame, events: DataFrame, lookback: int
) -> DataFrame:
    """Keep events whose address has a lookup in the same or the next time bucket.

    This keeps the shuffle small when there are few lookups, regardless of the history's size.
    """
    bucket = time_bucket("seen_at", lookback)
    lookup_keys = lookups.select(
        *_ADDRESS_COLUMNS, F.explode(F.array(bucket, bucket - lookback)).alias("slot")
    )
    return (
        events.withColumnRenamed("azure_client_ip", "public_ip")
        .withColumn("attribution_confidence", attribution_confidence())
        .select(
            *_ADDRESS_COLUMNS,
            *_LOOKUP_RESULT_COLUMNS,
            time_bucket("event_time", lookback).alias("slot"),
        )
        .dropna(subset=lookup_keys.columns)
        .join(lookup_keys.distinct(), lookup_keys.columns, "left_semi")
        .drop("slot")
    )
