"""Tests that streaming output is independent of micro-batch boundaries, failures and restarts."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleettrail.plans import JOBS
from fleettrail.plans.collection import ingest_requests
from fleettrail.plans.streams import stream_download_alerts, stream_ingest_requests
from fleettrail.sinks.delivery import EventStores
from fleettrail.streaming.alerts import DownloadAlerts, SilentSessionAlerts
from fleettrail.streaming.collection import CollectorSink
from fleettrail.streaming.runner import StreamSource
from fleettrail.streaming.sessions import InactivitySessions, SessionsUpsert
from tests.expected import assert_matches_reference
from tests.support import (
    make_accepted_events,
    to_arrow_table,
    assert_same_rows,
    timestamp_at,
    create_df,
    session_id,
    fail_after_publishing,
    fail_before_publishing,
    collect_sorted_tuples,
)

STREAMING_JOBS = [
    name
    for name in JOBS
    if name.startswith("stream_") and name != "stream_ingest_requests"
]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_recovers_from_mid_batch_failure(spark, awkward_data, output, job):
    source = StreamSource(replay_batches=4)
    with fail_after_publishing("-batch1"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        JOBS[job](spark, awkward_data, output, feed=source)
    assert_matches_reference(
        job, JOBS[job](spark, awkward_data, output, feed=source), awkward_data
    )


def test_restarted_collector_matches_batch_ingestion(spark, awkward_data, tmp_path):
    stream_stores, batch_stores = (
        EventStores(spark, str(tmp_path / name)) for name in ("streamed", "whole")
    )
    source = StreamSource(replay_batches=3)
    with fail_before_publishing("activity/load=00000002"), pytest.raises(
        StreamingQueryException
    ):
        stream_ingest_requests(spark, awkward_data, stream_stores.path, feed=source)
    stream_ingest_requests(spark, awkward_data, stream_stores.path, feed=source)
    ingest_requests(spark, awkward_data, batch_stores.path)

    def get_tables(stores):
        reporting_tables = stores.reporting.sessions, stores.reporting.activity
        return (
            stores.raw,
            stores.normalized,
            stores.hunting,
            stores.errors,
            *reporting_tables,
        )

    for actual, expected in zip(get_tables(stream_stores), get_tables(batch_stores)):
        assert_same_rows(actual.read(), expected.read())


@pytest.fixture(scope="module")
def wide_requests(spark, tmp_path_factory):
    """Return a data directory with 1,000 requests whose synthetic bodies total 100 MB."""
    data_dir = tmp_path_factory.mktemp("wide")
    spark.range(1000).select(
        F.col("id").cast("string").alias("request_id"),
        F.timestamp_seconds("id").alias("received_at"),
        F.rpad(F.col("id").cast("string"), 100_000, "x").alias("body"),
    ).write.parquet(f"{data_dir}/request_envelopes.parquet")
    return str(data_dir)


def test_replay_limits_file_size_for_wide_rows(spark, wide_requests, output):
    CollectorSink(spark, output, "request_envelopes", collector := mock.Mock()).run(
        wide_requests
    )
    replayed_df = spark.read.parquet(f"{output}/replay/inbox", recursiveFileLookup=True)
    file_sizes_df = replayed_df.groupBy("_metadata.file_path").agg(
        F.sum(F.octet_length("body"))
    )
    sizes = [size for _, size in file_sizes_df.collect()]
    assert max(sizes) <= 32 << 20 and sum(sizes) == 100_000_000
    assert collector.ingest.call_count == 2


def test_collector_reads_ids_without_scanning_or_caching_bodies(
    spark, wide_requests, output
):
    request_ids, cache_flags = [], []

    def ingest(requests, load_id):
        request_ids.extend(
            int(row.request_id) for row in requests.select("request_id").collect()
        )
        cache_flags.append(requests.is_cached)
        plan = (
            requests.select("request_id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "ReadSchema: struct<request_id:string>" in plan

    CollectorSink(spark, output, "request_envelopes", mock.Mock(ingest=ingest)).run(
        wide_requests
    )
    assert sorted(request_ids) == list(range(1000)) and cache_flags == [False, False]


def test_deduplicates_across_batches_with_same_timestamp(spark, data):
    data_dir = data(
        accepted_events=make_accepted_events(*[{"event_time": timestamp_at()}] * 3)
    )
    with mock.patch.object(F, "current_timestamp", lambda: F.lit(timestamp_at())):
        deduplicated_df = JOBS["stream_replay_dedup"](
            spark, data_dir, feed=StreamSource(replay_batches=3)
        )
    assert collect_sorted_tuples(deduplicated_df, "event_id") == [(1,)]


def test_stream_uses_rocksdb_state_store_when_provider_is_unset(spark, data, output):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    JOBS["stream_replay_dedup"](
        session, data(accepted_events=make_accepted_events({})), output
    )
    assert (
        "RocksDBStateStoreProvider" in Path(output, "checkpoint/offsets/0").read_text()
    )


def test_long_window_alerts_are_independent_of_batch_boundaries(spark, data):
    download = {"event_type": "DOWNLOAD", "session_id": session_id(1)}
    # The second batch covers the days before and after the first acceptance, but not that day itself.
    verdicts = [("file", 21), ("accepted", 24), ("accepted", 27)]
    verdicts += [("file", 0), ("file", 48), ("file", 49)]
    events = make_accepted_events(
        *(
            download | {"download_danger": v, "event_time": timestamp_at(hours=h)}
            for v, h in verdicts
        )
    )
    alerts_df = stream_download_alerts(
        spark, data(accepted_events=events), within_seconds=36_000
    )
    assert collect_sorted_tuples(alerts_df, "warned_at", "accepted_at") == [
        (timestamp_at(hours=21), timestamp_at(hours=24))
    ]


@pytest.fixture
def running(tmp_path):
    """Yield a function that starts a long-running streaming job on an input directory.

    Starting a job returns a function that sends it one batch and waits for it to be processed.
    """
    input_dir, queries = tmp_path / "inbox", []
    input_dir.mkdir()

    def send_batch(*events):
        file_name = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(to_arrow_table("accepted_events", events), tmp_path / file_name)
        Path(tmp_path / file_name).rename(input_dir / file_name)
        queries[0].processAllAvailable()

    def start_stream(job):
        queries.append(
            job.start(StreamSource(str(input_dir), continuous=True, interval_seconds=0))
        )
        return send_batch

    yield start_stream
    for query in queries:
        query.stop()


def test_inactivity_alert_fires_as_soon_as_timeout_is_exceeded(spark, output, running):
    job = SilentSessionAlerts(spark, output)
    send_batch = running(job)
    session_start, at_timeout, after_timeout = make_accepted_events(
        {"session_id": session_id(1), "received_at": timestamp_at()},
        {"received_at": timestamp_at(minutes=20)},
        {"received_at": timestamp_at(minutes=20, microseconds=1)},
    )
    send_batch(session_start, at_timeout)
    assert job.alerts.read().isEmpty()
    send_batch(after_timeout)
    assert collect_sorted_tuples(job.alerts.read(), "session_id", "silent_since") == [
        (session_id(1), timestamp_at())
    ]


def test_late_event_merges_two_sessions(spark, output, running):
    job = InactivitySessions(spark, output)
    send_batch = running(job)
    *initial_events, late_event = make_accepted_events(
        *(
            {"directory_device_id": "d", "event_time": timestamp_at(minutes=m)}
            for m in (0, 40, 10**6, 20)
        )
    )
    send_batch(*initial_events)
    assert job.sessions.read().count() == 3
    send_batch(late_event)
    assert collect_sorted_tuples(
        job.sessions.read(), "start_time", "last_time", "event_count"
    ) == [
        (timestamp_at(), timestamp_at(minutes=40), 3),
        (timestamp_at(minutes=10**6), timestamp_at(minutes=10**6), 1),
    ]


def test_late_acceptance_with_earlier_event_time_updates_alert(spark, output, running):
    job = DownloadAlerts(spark, output)
    send_batch = running(job)
    download = {"event_type": "DOWNLOAD", "session_id": session_id(1)}
    verdicts = (("accepted", 60), ("file", 0), ("file", -1), ("accepted", 0))
    acceptance, *warnings, late_acceptance = make_accepted_events(
        *(
            download | {"download_danger": v, "event_time": timestamp_at(seconds=s)}
            for v, s in verdicts
        )
    )
    send_batch(acceptance)
    send_batch(*warnings)
    assert collect_sorted_tuples(job.alerts.read(), "event_id", "accepted_at") == [
        (2, timestamp_at(seconds=60))
    ]
    send_batch(late_acceptance)
    assert collect_sorted_tuples(job.alerts.read(), "event_id", "accepted_at") == [
        (2, timestamp_at()),
        (3, timestamp_at()),
    ]


def test_out_of_order_batch_upserts_only_affected_sessions(spark, output, running):
    job = SessionsUpsert(spark, output, create_df(spark, "stored_sessions", []))
    send_batch = running(job)
    login, logout, unrelated_event = make_accepted_events(
        {"session_id": session_id(1), "event_type": "LOGIN", "user_email": "first"},
        {"session_id": session_id(1), "event_type": "LOGOUT", "user_email": "next"},
        {"session_id": session_id(2), "user_email": "other"},
    )
    send_batch(logout, unrelated_event)
    send_batch(login)
    sessions = collect_sorted_tuples(
        job.output.read(), "user_email", "is_active", "last_seen"
    )
    assert sessions == [
        ("first", False, timestamp_at(seconds=2)),
        ("other", True, timestamp_at(seconds=3)),
    ]
    assert spark.read.parquet(job.output.loads()[-1].path).count() == 1
