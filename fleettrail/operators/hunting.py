"""Common threat hunting queries: domains, downloads, timelines and shared accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.binding import with_computed_column
from fleettrail.functions.events import has_device, has_user, is_flagged, is_event_type
from fleettrail.functions.network import resolve_domain
from fleettrail.functions.text import blank_to_null
from fleettrail.functions.times import HOUR, MINUTE, seconds_between, add_micros
from fleettrail.operators.clock import Instant, resolve_as_of_time
from fleettrail.operators.joins import join_null_safe, union_all
from fleettrail.operators.numbering import number_rows
from fleettrail.operators.ordered import (
    OrderedGroups,
    top_n_per_group,
    previous_non_null,
    running_count,
)
from fleettrail.vocabulary import DOWNLOAD, HARMLESS_VERDICTS, NAVIGATION


def hunting_records_to_events(records: DataFrame) -> DataFrame:
    """Map hunting records to the admitted event columns that the hunting queries expect."""
    position = F.col("event_id").alias("position")
    return records.withColumns(
        {
            "received_at": F.col("collector_time"),
            "azure_client_ip": F.col("public_ip"),
            "event_id": F.struct("collector_time", "request_id", position),
        }
    )


def extract_visits(*dfs: DataFrame) -> DataFrame:
    """Return navigations with a resolvable `domain` from event or activity tables."""
    return (
        with_computed_column(
            union_all(*dfs).filter(is_event_type(NAVIGATION)), "_site", resolve_domain()
        )
        .filter(F.col("_site").isNotNull())
        .drop("domain")
        .withColumnRenamed("_site", "domain")
    )


def recent_domains_by_user(
    events: DataFrame, as_of: Instant = None, top_n: int = 10
) -> DataFrame:
    """Return each user's `top_n` most recently visited domains."""
    domains = (
        extract_visits(
            events.filter(
                has_user() & (F.col("event_time") <= resolve_as_of_time(as_of, events))
            )
        )
        .groupBy("user_email", "domain")
        .agg(F.max("event_time").alias("last_visit"), F.count("*").alias("visit_count"))
    )
    return top_n_per_group(
        domains, ["user_email"], [F.desc("last_visit"), "domain"], top_n, "recency_rank"
    ).select("user_email", "domain", "recency_rank", "last_visit", "visit_count")


def dangerous_downloads(
    events: DataFrame, harmless_verdicts: Sequence[str] = HARMLESS_VERDICTS
) -> DataFrame:
    """Return downloads with a verdict outside `harmless_verdicts`, ranked newest first."""
    flagged = events.filter(
        is_event_type(DOWNLOAD) & is_flagged(harmless_verdicts)
    ).select(
        "event_id",
        "event_time",
        "user_email",
        "directory_device_id",
        "session_id",
        "url",
        resolve_domain().alias("domain"),
        "download_file_name",
        "download_mime",
        "download_danger",
        "download_state",
    )
    ranked = number_rows(
        flagged, [F.desc_nulls_last("event_time"), "event_id"], "recency_rank"
    )
    return ranked.select("event_id", "recency_rank", *flagged.columns[1:])


def find_new_domains(
    events: DataFrame, activity: DataFrame, as_of: Instant = None, hours: int = 24
) -> DataFrame:
    """Return domains visited for the first time within the last `hours` hours."""
    now = resolve_as_of_time(as_of, events)
    cutoff = add_micros(now, -hours * HOUR)
    # Older visits only serve to exclude a domain, so leave their users out of the distinct count.
    recent_user = F.when(F.col("event_time") > cutoff, blank_to_null("user_email"))
    return (
        extract_visits(events, activity)
        .filter(F.col("event_time") <= now)
        .withColumn("recent_user", recent_user)
        .groupBy("domain")
        .agg(
            F.min("event_time").alias("first_visit"),
            F.max("event_time").alias("last_visit"),
            F.count("*").alias("visit_count"),
            F.count_distinct("recent_user").alias("user_count"),
        )
        .filter(F.col("first_visit") > cutoff)
    )


def device_timeline(
    events: DataFrame, directory_device_id: str | None = None
) -> DataFrame:
    """Number each device's events chronologically, optionally filtering to a single device."""
    events = events.filter(has_device())
    if directory_device_id is not None:
        events = events.filter(F.col("directory_device_id") == directory_device_id)
    detail_cols = (
        "event_type",
        "session_id",
        "user_email",
        "url",
        "download_file_name",
        "internal_ip",
    )
    timeline = events.select(
        "event_id",
        "directory_device_id",
        F.coalesce("event_time", "received_at").alias("timeline_time"),
        *detail_cols,
        F.col("azure_client_ip").alias("public_ip"),
    )
    return (
        OrderedGroups(events, ["directory_device_id"], ["timeline_time", "event_id"])
        .scan(
            timeline,
            step_no=running_count(),
            time_before=previous_non_null("timeline_time"),
        )
        .select(
            "event_id",
            "directory_device_id",
            "step_no",
            "timeline_time",
            seconds_between("time_before", "timeline_time").alias("gap_seconds"),
            *detail_cols,
            "public_ip",
        )
    )


def user_device_correlation(events: DataFrame, min_devices: int = 2) -> DataFrame:
    """Return users seen on multiple devices. Collects only distinct devices, never events."""
    return (
        events.filter(has_user() & has_device())
        .groupBy("user_email", "directory_device_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .groupBy("user_email")
        .agg(
            F.count("*").alias("device_count"),
            F.sort_array(F.collect_list("directory_device_id")).alias("devices"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("device_count") >= min_devices)
    )


def recent_legacy_records(
    legacy_events: DataFrame, as_of: Instant = None, minutes: int = 30
) -> DataFrame:
    """Apply `filter_recent_records` to events admitted by the legacy collector."""
    records = legacy_events.select(
        F.coalesce("observed_at", "received_at").alias("time_generated"),
        "event_type",
        "device.*",
        F.coalesce("payload", F.lit("{}")).alias("payload_json"),
    )
    return filter_recent_records(
        records, resolve_as_of_time(as_of, legacy_events), minutes
    )


def filter_recent_records(
    records: DataFrame, now: Column, minutes: int = 30
) -> DataFrame:
    """Return legacy records generated in the last `minutes` minutes, ranked newest first.

    Records dated after `now` are included. Records with equal timestamps share a rank.
    """
    recent = records.filter(
        F.col("time_generated") > add_micros(now, -minutes * MINUTE)
    ).select(
        "time_generated",
        "event_type",
        "user_email",
        "directory_device_id",
        "payload_json",
    )
    timestamp_ranks = number_rows(
        recent.groupBy("time_generated").count(),
        [F.desc("time_generated")],
        "recency_rank",
        weight="count",
    )
    ranked = join_null_safe(recent, timestamp_ranks, ["time_generated"], "inner")
    return ranked.select("recency_rank", *recent.columns)
