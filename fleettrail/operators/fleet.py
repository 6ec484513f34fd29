"""Fleet health metrics: key rotation, extension version rollout and event data quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.functions import strict_json as js
from fleettrail.functions.events import (
    arrival_sort_key,
    attribution_confidence,
    has_device,
    has_session,
    has_user,
)
from fleettrail.functions.text import blank_to_null, has_text
from fleettrail.functions.times import utc_date
from fleettrail.operators.joins import join_null_safe
from fleettrail.scratch import materialize


def key_rotation_progress(events: DataFrame) -> DataFrame:
    """Count current and migrated devices per signing key and find its most common successor."""
    key_usage = materialize(
        events.filter(has_device())
        .groupBy("directory_device_id", "key_id")
        .agg(
            F.min("received_at").alias("first_used"),
            F.max(arrival_sort_key()).alias("last_use"),
        )
    )
    current_keys = key_usage.groupBy("directory_device_id").agg(
        F.max_by("key_id", "last_use").alias("current_key_id")
    )
    transitions = (
        join_null_safe(key_usage, current_keys, ["directory_device_id"], "inner")
        .groupBy("key_id", "current_key_id")
        .agg(
            F.count("*").alias("devices"),
            F.min("first_used").alias("first_used"),
            F.max("last_use.received_at").alias("last_used"),
        )
    )
    device_count = F.col("devices")
    is_migrated = F.col("key_id") != F.col("current_key_id")
    successor_sort_key = F.when(is_migrated, F.struct(-device_count, "current_key_id"))
    return transitions.groupBy("key_id").agg(
        F.sum(device_count).alias("devices_seen"),
        F.sum(F.when(is_migrated, 0).otherwise(device_count)).alias("devices_current"),
        F.sum(F.when(is_migrated, device_count).otherwise(0)).alias("devices_moved"),
        F.min_by("current_key_id", successor_sort_key).alias("successor_key_id"),
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
    )


def extension_version_rollout(events: DataFrame) -> DataFrame:
    """Count devices per version and day, forward-filling versions on days without a report.

    Computes a running sum of version deltas and expands only the totals by day, which avoids
    generating a row per device and inactive day. Window partitions have at most one row per day.
    """
    events = events.filter(has_device() & has_text("extension_version"))
    device_window = Window.partitionBy("directory_device_id").orderBy("day")
    device_days = (
        events.groupBy("directory_device_id", utc_date("received_at").alias("day"))
        .agg(F.max_by("extension_version", arrival_sort_key()).alias("held"))
        .withColumn("left", F.lag("held").over(device_window))
    )
    version_deltas = [
        F.struct(
            F.col(version_col).alias("extension_version"), F.lit(delta).alias("change")
        )
        for version_col, delta in (("held", 1), ("left", -1))
    ]
    daily_deltas = materialize(
        device_days.select("day", F.inline(F.array(*version_deltas)))
        .filter(F.col("extension_version").isNotNull())
        .groupBy("extension_version", "day")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("reporting"),
        )
    )
    version_window = Window.partitionBy("extension_version").orderBy("day")
    last_day = daily_deltas.agg(F.max("day")).scalar()
    is_report_day = F.col("report_date") == F.col("day")
    return (
        daily_deltas.withColumn("device_count", F.sum("change").over(version_window))
        .withColumn("until", F.date_sub(F.lead("day").over(version_window), 1))
        .filter(F.col("device_count") > 0)
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn("report_date", F.explode(F.sequence("day", "until")))
        .select(
            "report_date",
            "extension_version",
            "device_count",
            F.when(is_report_day, F.col("reporting"))
            .otherwise(0)
            .alias("reporting_count"),
        )
    )


def attribution_confidence_daily(events: DataFrame) -> DataFrame:
    """Count events by confidence level and missing identifier, per day and extension version."""
    confidence = F.col("confidence")
    return (
        events.withColumn("confidence", attribution_confidence())
        .groupBy(utc_date("received_at").alias("received_date"), "extension_version")
        .agg(
            F.count_if(confidence == "HIGH").alias("high_count"),
            F.count_if(confidence == "MEDIUM").alias("medium_count"),
            F.count_if(confidence == "LOW").alias("low_count"),
            F.count_if(~has_user()).alias("no_user_count"),
            F.count_if(~has_device()).alias("no_device_count"),
            F.count_if(~has_session()).alias("no_session_count"),
            (F.count_if(confidence == "HIGH") / F.count("*")).alias("high_share"),
        )
    )


def summarize_undeclared_fields(events: DataFrame) -> DataFrame:
    """Summarize fields not in the schema per extension version. Reports names, never values."""
    field_names = js.member_names(js.parse_object("extra_json"))
    return (
        events.filter(F.col("extra_json").isNotNull())
        .withColumn("field_name", F.explode(field_names))
        .groupBy("extension_version", "field_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(blank_to_null("directory_device_id")).alias(
                "device_count"
            ),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
