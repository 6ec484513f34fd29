"""Approximate aggregations using bounded, mergeable sketches where exact ones are too expensive."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import has_known_device, has_event_time, is_event_type
from fleettrail.functions.text import blank_to_null, has_text
from fleettrail.functions.times import seconds_between, utc_date
from fleettrail.operators.hunting import extract_visits
from fleettrail.vocabulary import NAVIGATION

# A theta sketch of 2^12 hashes is exact up to that many distinct values, then has about 1.6% error.
_SKETCH_BITS = 12


def _sketch(value: Column) -> Column:
    return F.theta_sketch_agg(value, _SKETCH_BITS)


def _estimate_union(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, _SKETCH_BITS))


def domain_reach(*tables: DataFrame) -> DataFrame:
    """Return the visit count and approximate distinct user and device counts per domain."""
    device_id = F.when(has_known_device(), F.col("directory_device_id"))
    return (
        extract_visits(*tables)
        .groupBy("domain")
        .agg(
            F.count("*").alias("visit_count"),
            F.theta_sketch_estimate(_sketch(blank_to_null("user_email"))).alias(
                "approx_users"
            ),
            F.theta_sketch_estimate(_sketch(device_id)).alias("approx_devices"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a theta sketch of distinct users per key and day."""
    return events.groupBy("key_id", utc_date("received_at").alias("report_date")).agg(
        F.count("*").alias("event_count"),
        _sketch(blank_to_null("user_email")).alias("users"),
    )


def active_users_between(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Estimate distinct users per key over an inclusive date range from `daily_user_sketches`."""
    return (
        sketches.filter(F.col("report_date").between(start_date, end_date))
        .groupBy("key_id")
        .agg(_estimate_union("users").alias("approx_users"))
    )


def rolling_active_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window active users per key, for each day with events."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy("key_id", F.date_add("report_date", F.col("age")).alias("report_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("event_count"))).alias("event_count"),
            _estimate_union(F.when(is_current_day, F.col("users"))).alias(
                "approx_users_1d"
            ),
            _estimate_union("users").alias(f"approx_users_{window_days}d"),
        )
        .filter(F.col("event_count").isNotNull())
    )


def ingest_lag(
    events: DataFrame, late_threshold_seconds: int = 3_600, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of the lag between event time and arrival time, per day and key."""
    percentiles = (50, 95, 99)
    lag = seconds_between("event_time", "received_at")
    lag_quantiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        events.filter(has_event_time())
        .groupBy(utc_date("received_at").alias("received_date"), "key_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag > late_threshold_seconds).alias("late_count"),
            lag_quantiles.alias("lags"),
        )
        .withColumns({f"lag_p{p}": F.col("lags")[i] for i, p in enumerate(percentiles)})
        .drop("lags")
    )


def frequent_urls(
    events: DataFrame, min_share: float = 0.001, merge_groups: int = 256
) -> DataFrame:
    """Return every URL with at least `min_share` of all visits, and none with less than half that.

    Each task builds one frequent-items sketch, so the long tail of URLs is never shuffled. The
    sketches are merged in two stages so that no single task receives all of them.
    """
    # A sketch that tracks n items has an error of at most 3.5 / n of the total count.
    max_items_tracked = F.lit(round(16 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("url"), max_items_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(round(2 / min_share))
    )
    return (
        events.filter(is_event_type(NAVIGATION) & has_text("url"))
        .select(
            "url",
            F.pmod(F.spark_partition_id(), F.lit(merge_groups)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("visits"))
        .groupBy(
            F.lit("all")
        )  # Without a grouping key, Spark fails on a task with no sketches.
        .agg(merged_sketch.alias("sketch"), F.sum("visits").alias("total_visits"))
        .select(F.inline(top_k).alias("url", "approx_visits"), "total_visits")
        .filter(F.col("approx_visits") >= 0.75 * min_share * F.col("total_visits"))
    )
