"""Streaming jobs. Each returns its output table once its feed is exhausted.

Restarted with the same `output_dir`, a job resumes without losing or duplicating rows. A replayed
source table may gain later rows between runs; modified or backdated rows are rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.collectors import Collector, LegacyCollector
from fleettrail.operators.admission import MAX_SKEW_SECONDS, AdmissionRules
from fleettrail.operators.rate_limit import TokenBucket, throttling_per_minute
from fleettrail.operators.store_rows import with_session_ref
from fleettrail.scratch import new_checkpoint_path
from fleettrail.sinks.delivery import EventStores, StoreAvailability
from fleettrail.sources.tables import read_table
from fleettrail.streaming.alerts import DownloadAlerts, SilentSessionAlerts
from fleettrail.streaming.collection import CollectorSink, RateLimitSink
from fleettrail.streaming.first_arrivals import NewDomainAlerts, ReplayDedup
from fleettrail.streaming.runner import StreamSource
from fleettrail.streaming.sessions import (
    InactivitySessions,
    SessionLifecycle,
    SessionsUpsert,
)
from fleettrail.streaming.tables import DeviceDimension, DomainUsage
from fleettrail.vocabulary import TIMEOUT_MINUTES


def stream_ingest_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
    settings_path: str | None = None,
    rules: AdmissionRules = AdmissionRules(),
    bucket: TokenBucket = TokenBucket(),
    reporting_enabled: bool = True,
    hunting_enabled: bool = True,
) -> DataFrame:
    """Run the full collector pipeline on a stream of requests and return the hunting table.

    Each micro-batch is admitted and stored as in `ingest_requests`, with one row per request in
    `receipts`. Token bucket state persists across batches and restarts, so the stored data does
    not depend on micro-batch boundaries.
    """
    stores = EventStores(
        spark,
        output_dir or new_checkpoint_path(spark, "collector"),
        read_table(spark, data_dir, "stored_sessions"),
        read_table(spark, data_dir, "stored_activity"),
        reporting=StoreAvailability(reporting_enabled),
        hunting=StoreAvailability(hunting_enabled),
    )
    settings = read_table(spark, data_dir, "collector_settings", settings_path)
    collector = Collector(stores, settings, rules, bucket)
    CollectorSink(spark, stores.path, "request_envelopes", collector).run(
        data_dir, feed
    )
    return stores.hunting.read().select(
        "request_id",
        F.col("event_id").cast("int").alias("event_index"),
        "key_id",
        "collector_time",
        "event_type",
        "event_time",
        "session_id",
        "user_email",
        "directory_device_id",
        "url",
        "public_ip",
        "attribution_confidence",
        "event_category",
    )


def stream_legacy_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
    settings_path: str | None = None,
    max_skew_seconds: int = MAX_SKEW_SECONDS,
    hunting_enabled: bool = True,
) -> DataFrame:
    """Run the legacy collector on a stream of requests and summarize its two stores.

    Each micro-batch is stored as in `legacy_ingest`. Returns the counts of landed request bodies,
    bytes and derived hunting records per day, hour, key and client.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "legacy-collector")
    settings = read_table(spark, data_dir, "collector_settings", settings_path)
    collector = LegacyCollector(output_dir, settings, max_skew_seconds, hunting_enabled)
    CollectorSink(spark, output_dir, "legacy_envelopes", collector).run(data_dir, feed)
    return collector.account()


def stream_rate_limit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
    bucket: TokenBucket = TokenBucket(),
) -> DataFrame:
    """Rate-limit a request stream by key and count allowed and rejected requests per minute.

    Uses the same token buckets as `rate_limit_replay`. They refill based on request arrival time,
    so results do not depend on processing speed. Each request's outcome is appended to `decisions`.
    """
    job = RateLimitSink(
        spark, output_dir or new_checkpoint_path(spark, "throttling"), bucket
    )
    job.run(data_dir, feed)
    return throttling_per_minute(job.decisions.read())


def stream_session_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
    timeout_minutes: int = TIMEOUT_MINUTES.default,
) -> DataFrame:
    """Sessionize a stream of signals and append the session lifecycle events to `events`.

    Sessions and steps match `emit_device_events`, with a single timeout for all devices. No end
    event is emitted for a session that is still open.
    """
    job = SessionLifecycle(
        spark, output_dir or new_checkpoint_path(spark, "lifecycle"), timeout_minutes
    )
    job.run(data_dir, feed)
    return job.events.read()


def stream_inactivity_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
    timeout_minutes: int = TIMEOUT_MINUTES.default,
) -> DataFrame:
    """Maintain each device's session windows in `sessions`, with no limit on event lateness.

    Windows use event time and close after a gap longer than the timeout. A late event may extend
    a window or merge two. Open windows are included.
    """
    job = InactivitySessions(
        spark, output_dir or new_checkpoint_path(spark, "stretches"), timeout_minutes
    )
    job.run(data_dir, feed)
    return job.sessions.read()


def stream_sessions_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Upsert a stream of events into a copy of the stored sessions in `reporting`.

    Each micro-batch is merged atomically using the rules of `sessions_upsert`, so readers never see
    a partial merge and the result matches a single batch run.
    """
    stored_sessions = read_table(spark, data_dir, "stored_sessions")
    job = SessionsUpsert(
        spark, output_dir or new_checkpoint_path(spark, "sessions"), stored_sessions
    )
    job.run(data_dir, feed)
    return with_session_ref(job.output.read(), job.input_so_far(data_dir, feed))


def stream_replay_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Deduplicate a stream of events, appending the first occurrence of each to `passed`.

    Duplicates are detected as in `replay_dedup`, no matter how late they arrive.
    """
    job = ReplayDedup(spark, output_dir or new_checkpoint_path(spark, "dedup"))
    job.run(data_dir, feed)
    return job.output.read()


def stream_device_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Incrementally update the `devices` table, seeded from the stored sessions.

    The schema matches `device_dimension`. Each stored session counts as a device contact at its
    start time, ordered before all streamed events.
    """
    stored_sessions = read_table(spark, data_dir, "stored_sessions")
    job = DeviceDimension(
        spark, output_dir or new_checkpoint_path(spark, "devices"), stored_sessions
    )
    job.run(data_dir, feed)
    return job.output.read()


def stream_domain_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Incrementally aggregate visits per day, user and domain into `report`.

    The schema matches `domain_usage_by_user`, with exact device counts. A late event updates the
    aggregates for its event date, regardless of age.
    """
    job = DomainUsage(spark, output_dir or new_checkpoint_path(spark, "domain-usage"))
    job.run(data_dir, feed)
    return job.report.read()


def stream_new_domain_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Append to `alerts` the first visit to each domain not yet seen in the store or the stream.

    The first visit to arrive triggers the alert, even if one with an earlier event time arrives
    later. Each domain triggers at most one alert.
    """
    history = read_table(spark, data_dir, "stored_activity")
    job = NewDomainAlerts(
        spark, output_dir or new_checkpoint_path(spark, "new-domains"), history
    )
    job.run(data_dir, feed)
    return job.output.read()


def stream_download_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
    within_seconds: int = 60,
) -> DataFrame:
    """Alert when a user accepts a flagged download despite the browser's warning.

    `alerts` gets one row per warning that is followed within `within_seconds` by an acceptance in
    the same session, with the time of the first such acceptance. The two events may arrive in
    either order and with any delay.
    """
    job = DownloadAlerts(
        spark,
        output_dir or new_checkpoint_path(spark, "download-alerts"),
        within_seconds,
    )
    job.run(data_dir, feed)
    return job.alerts.read()


def stream_silent_session_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
    timeout_minutes: int = TIMEOUT_MINUTES.default,
) -> DataFrame:
    """Alert when an open session sends no events for longer than the inactivity timeout.

    Inactivity is measured against the latest arrival time across all events. Once it exceeds the
    timeout, the session's last event is appended to `alerts`. A session can trigger multiple
    alerts, but none after its first logout or end event.
    """
    job = SilentSessionAlerts(
        spark, output_dir or new_checkpoint_path(spark, "silence"), timeout_minutes
    )
    job.run(data_dir, feed)
    return job.alerts.read()
