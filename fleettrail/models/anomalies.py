"""Anomaly detection for device days, against the baselines of the device and its school.

A day is a set of features in four categories: the hours, users, domains and download types seen
that day, including whether a domain or download type occurs in a burst. The rarer a feature is on
the device's other days, the higher its surprisal. The day's surprisal per category is then compared
with that of those other days, because some devices do something new every day. Estimates for
devices with little history are smoothed towards the school's baseline.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.functions.events import (
    has_known_device,
    is_flagged,
    is_usage_event,
    is_event_type,
)
from fleettrail.functions.network import resolve_domain
from fleettrail.functions.text import blank_to_null, normalize_for_comparison
from fleettrail.functions.times import utc_date, utc_hour
from fleettrail.operators.joins import join_null_safe
from fleettrail.operators.numbering import number_rows
from fleettrail.scratch import materialize
from fleettrail.vocabulary import ACCEPTED_VERDICT, DOWNLOAD, NAVIGATION

_ASPECTS = ("hour", "user", "domain", "download")
_DEVICE_DAY_KEY = ("directory_device_id", "usage_date")
# Smoothing weight: the school's baseline counts as this many days of device history.
_SCHOOL_WEIGHT = 3.0
# Daily count thresholds at which a domain or download type is considered a burst.
_BURST_SIZES = [16, 64, 256]


def rank_device_days(
    events: DataFrame, activity: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return every device day with its `anomaly_rank`, `score`, per-category scores and `reason`.

    A category's score is how far its surprisal exceeds the device's baseline, in standard
    deviations across the school's device days. `score` is their Euclidean norm. `reason` is the
    feature with the highest surprisal in the top-scoring category.
    """
    schools = devices.groupBy("directory_device_id").agg(
        F.max(blank_to_null("school")).alias("school")
    )
    history = events.unionByName(activity, allowMissingColumns=True)
    features = materialize(
        join_null_safe(
            _extract_features(history), schools, ["directory_device_id"], "left"
        )
    )
    daily_surprisal = materialize(_aggregate_daily_surprisal(_with_surprisal(features)))

    school_stats = daily_surprisal.groupBy("school").agg(
        *(F.avg(category).alias(f"{category}_mean") for category in _ASPECTS),
        *(F.stddev_pop(category).alias(f"{category}_spread") for category in _ASPECTS),
    )
    scores = {f"{category}_score": _deviation_score(category) for category in _ASPECTS}
    top_category = F.greatest(
        *(
            F.struct(
                F.col(f"{category}_score").alias("score"),
                F.col(f"{category}_fact").alias("fact"),
            )
            for category in _ASPECTS
        )
    )
    scored = (
        join_null_safe(daily_surprisal, school_stats, ["school"], "inner")
        .withColumns(scores)
        .select(
            *_DEVICE_DAY_KEY,
            "school",
            F.sqrt(reduce(add, (F.col(name) ** 2 for name in scores))).alias("score"),
            *scores,
            F.when(top_category["score"] > 0, top_category["fact"]).alias("reason"),
        )
    )
    ranked = number_rows(
        materialize(scored), [F.desc("score"), *_DEVICE_DAY_KEY], "anomaly_rank"
    )
    return ranked.select("anomaly_rank", *scored.columns)


def _extract_features(history: DataFrame) -> DataFrame:
    download_type = (
        F.when(is_flagged(), "flagged")
        .when(
            F.col("download_danger") == ACCEPTED_VERDICT, "accepted despite a warning"
        )
        .otherwise(blank_to_null("download_mime"))
    )
    values = (
        F.format_string("%02d", utc_hour("event_time")),
        normalize_for_comparison(blank_to_null("user_email")),
        F.when(is_event_type(NAVIGATION), resolve_domain()),
        F.when(is_event_type(DOWNLOAD), download_type),
    )
    features = [
        F.struct(F.lit(category).alias("aspect"), value.alias("value"))
        for category, value in zip(_ASPECTS, values)
    ]
    return (
        history.filter(is_usage_event() & has_known_device())
        .withColumn("usage_date", utc_date("event_time"))
        .select(*_DEVICE_DAY_KEY, F.inline(F.array(*features)))
        .filter(F.col("value").isNotNull())
        .groupBy(*_DEVICE_DAY_KEY, "aspect", "value")
        .count()
        .select(
            *_DEVICE_DAY_KEY,
            "aspect",
            F.explode(_expand_burst_features()).alias("value"),
        )
    )


def _expand_burst_features() -> Column:
    """Return an array of the feature's value plus one value per burst threshold its count reaches."""
    can_burst = F.col("aspect").isin("domain", "download")
    bursts = (
        F.when(
            can_burst & (F.col("count") >= threshold),
            F.concat("value", F.lit(f", {threshold}+ times")),
        )
        for threshold in _BURST_SIZES
    )
    return F.array_compact(F.array("value", *bursts))


def _with_surprisal(features: DataFrame) -> DataFrame:
    """Add `surprise`: the feature's negative log-probability, estimated from all other days."""
    device_days = features.groupBy("school", "directory_device_id").agg(
        F.count_distinct("usage_date").alias("device_days")
    )
    school_days = device_days.groupBy("school").agg(
        F.sum("device_days").alias("school_days")
    )
    school_feature_key = ["school", "aspect", "value"]
    school_feature_counts = features.groupBy(*school_feature_key).agg(
        F.count("*").alias("school_hits")
    )

    # Each window partition holds at most one row per day.
    feature_window = Window.partitionBy("directory_device_id", "aspect", "value")
    enriched = features.withColumn("device_hits", F.count("*").over(feature_window))
    enriched = join_null_safe(
        enriched, device_days.drop("school"), ["directory_device_id"], "inner"
    )
    enriched = join_null_safe(enriched, school_days, ["school"], "inner")
    enriched = join_null_safe(
        enriched, school_feature_counts, school_feature_key, "inner"
    )

    school_prob = (F.col("school_hits") - 0.5) / F.col("school_days")
    device_prob = (F.col("device_hits") - 1 + _SCHOOL_WEIGHT * school_prob) / (
        F.col("device_days") - 1 + _SCHOOL_WEIGHT
    )
    return enriched.withColumn("surprise", -F.log(device_prob))


def _aggregate_daily_surprisal(features: DataFrame) -> DataFrame:
    aggregations = []
    for category in _ASPECTS:
        in_category = F.col("aspect") == category
        sort_key = F.when(in_category, F.struct("surprise", "value"))
        aggregations += [
            F.sum(F.when(in_category, F.col("surprise")).otherwise(0.0)).alias(
                category
            ),
            F.max_by(F.concat_ws(" ", "aspect", "value"), sort_key).alias(
                f"{category}_fact"
            ),
        ]
    return features.groupBy(*_DEVICE_DAY_KEY, "school").agg(*aggregations)


def _deviation_score(category: str) -> Column:
    # Each window partition holds at most one row per day.
    device_window = Window.partitionBy("directory_device_id")
    other_days_total = F.sum(category).over(device_window) - F.col(category)
    baseline = (other_days_total + _SCHOOL_WEIGHT * F.col(f"{category}_mean")) / (
        F.count("*").over(device_window) - 1 + _SCHOOL_WEIGHT
    )
    # Floor the standard deviation so minor deviations in a low-variance school do not rank highest.
    stddev = F.greatest(F.col(f"{category}_spread"), F.lit(1.0))
    return F.round(F.greatest((F.col(category) - baseline) / stddev, F.lit(0.0)), 6)
