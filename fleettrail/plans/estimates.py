"""Approximate fleet-wide metrics computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.operators import sketches
from fleettrail.scratch import new_checkpoint_path
from fleettrail.sinks.intake import IngestLedger
from fleettrail.sinks.tables import AppendTable, DatePartitioning
from fleettrail.sources.tables import read_table


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's distinct users and devices, using bounded memory per domain.

    Covers stored activity and new events. Visit counts are exact. Distinct counts of identified
    users and devices are exact up to about 4,000, and usually within 2% above that.
    """
    return sketches.domain_reach(
        read_table(spark, data_dir, "accepted_events"),
        read_table(spark, data_dir, "stored_activity"),
    )


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing seven-day active users per key.

    Unprocessed events are appended to `sketches` as one bounded-size sketch per key and arrival
    date, so a day can be loaded incrementally. The result is computed from that table alone; use
    `active_users_between` to query it for any other date range.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "active-users")
    events = read_table(spark, data_dir, "accepted_events")
    events = events.select(
        "request_id", "event_id", "received_at", "key_id", "user_email"
    )
    schema = sketches.daily_user_sketches(events).schema
    table = AppendTable(
        spark, f"{output_dir}/sketches", schema, DatePartitioning("report_date")
    )
    IngestLedger(spark, output_dir, "sketches").take(
        events,
        lambda new_events, load_id: table.append(
            sketches.daily_user_sketches(new_events), load_id
        ),
    )
    return sketches.rolling_active_users(table.read())


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ingest lag (arrival time minus event time) per day and key.

    The p50, p95 and p99 values have a rank error of at most 0.1%. Counts of all events and of
    events over an hour late are exact. Clock skew is not corrected, so lag can be negative.
    """
    return sketches.ingest_lag(read_table(spark, data_dir, "accepted_events"))


def approx_frequent_urls(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the fleet's most visited URLs without counting the long tail.

    Returns every URL with at least `min_share` of all visits, and none below half that threshold.
    The error in each count is less than `min_share / 4` of all visits.
    """
    return sketches.frequent_urls(
        read_table(spark, data_dir, "accepted_events"), min_share
    )
