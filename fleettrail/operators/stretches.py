"""Group timestamps into activity intervals, splitting on gaps longer than a given threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.text import blank_to_null
from fleettrail.functions.times import MINUTE, micros_between, time_bucket
from fleettrail.operators.ordered import OrderedGroups, previous_max, running_count
from fleettrail.vocabulary import TIMEOUT_MINUTES


def bucket_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Aggregate timestamps into one interval per key and time bucket of `max_gap` microseconds.

    No gap within a bucket can exceed `max_gap`, so these intervals never need splitting. Each key
    yields at most one interval per bucket, regardless of its row count.
    """
    return (
        df.groupBy(*keys, time_bucket(time_col, max_gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("last_time"),
            F.count("*").alias("event_count"),
        )
        .drop("_slot")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge intervals that overlap or are at most `max_gap` microseconds apart.

    Expects the output of `bucket_intervals` or of this function, where the number of intervals
    per key is bounded by the time range.
    """
    groups = OrderedGroups(None, keys, ["start_time", "last_time"])
    return (
        _assign_interval_groups(intervals, groups, max_gap)
        .groupBy(*keys, "_stretch")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("last_time").alias("last_time"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_stretch")
    )


def _assign_interval_groups(
    intervals: DataFrame, groups: OrderedGroups, max_gap: int
) -> DataFrame:
    intervals = groups.scan(intervals, _covered_until=previous_max("last_time"))
    exceeds_gap = micros_between("_covered_until", "start_time") > max_gap
    return groups.scan(intervals, _stretch=running_count(exceeds_gap))


def inactivity_sessions(
    signals: DataFrame, timeout_minutes: int = TIMEOUT_MINUTES.default
) -> DataFrame:
    """Sessionize each device's signals by inactivity alone, and count distinct users per session.

    Produces the same boundaries as `session_window`, which would sort all of a device's signals
    in a single task.
    """
    point_intervals = signals.select(
        "device_key",
        "signal_id",
        blank_to_null("user_email").alias("user_email"),
        F.col("signal_time").alias("start_time"),
        F.col("signal_time").alias("last_time"),
    )
    by_device = OrderedGroups(signals, ["device_key"], ["start_time", "signal_id"])
    return (
        _assign_interval_groups(point_intervals, by_device, timeout_minutes * MINUTE)
        .groupBy("device_key", "_stretch")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("last_time").alias("last_time"),
            F.count("*").alias("signal_count"),
            F.count_distinct("user_email").alias("user_count"),
        )
        .drop("_stretch")
    )
