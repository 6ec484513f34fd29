"""Tests for incremental, repeated and interrupted loads of the reporting store."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleettrail.plans import store as jobs
from fleettrail.schemas import ACTIVITY
from fleettrail.sinks.errors import ErrorTable
from fleettrail.sinks.published_reports import (
    REPORTS,
    PublishedReports,
    register_report_views,
)
from fleettrail.sinks.reporting_store import ReportingStore
from fleettrail.sinks.tables import read_published
from tests.expected import assert_matches_reference
from tests.support import (
    Stopped,
    make_accepted_events,
    assert_same_rows,
    timestamp_at,
    get_file_mtimes,
    recorded_writes,
    collect_rows,
    session_id,
    fail_before_publishing,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def parts(awkward_data, data):
    """Return the paths of three consecutive batches of edge-case events; the last is small."""
    events = read_table_rows(awkward_data, "accepted_events")
    events.sort(key=lambda event: (event["received_at"], event["event_id"]))
    batches = (events[:200], events[200:-40], events[-40:])
    return [
        f"{data(accepted_events=batch)}/accepted_events.parquet" for batch in batches
    ]


def test_incremental_refresh_matches_full_recompute(spark, awkward_data, parts, output):
    for path in parts:
        daily_df = jobs.reporting_views_refresh(
            spark, awkward_data, output, events_path=path
        )
    assert_matches_reference("reporting_views_refresh", daily_df, awkward_data)

    store = ReportingStore(spark, f"{output}/reporting")
    full_load_df = jobs.sessions_upsert(spark, awkward_data).drop("session_ref")
    assert_same_rows(store.sessions.read(), full_load_df)
    published = PublishedReports(store, f"{output}/reports")
    register_report_views(other_spark := spark.newSession(), f"{output}/reports")
    for name, report in REPORTS.items():
        expected_rows = collect_rows(
            report.compute(store.sessions.read(), store.read_activity())
        )
        assert_same_rows(published.read(name), expected_rows)
        assert_same_rows(other_spark.table(name), expected_rows)
        assert spark.table(name).count() == len(expected_rows)

    mtimes_before = get_file_mtimes(output)
    jobs.reporting_views_refresh(spark, awkward_data, output, events_path=parts[1])
    assert get_file_mtimes(output) == mtimes_before


def test_refresh_reads_only_affected_dates_and_rewrites_only_affected_devices(
    spark, data, output
):
    def refresh(*events):
        return jobs.reporting_views_refresh(
            spark, data(accepted_events=make_accepted_events(*events)), output
        )

    def make_visit(session_no, device_id, day_offset):
        fields = {
            "directory_device_id": device_id,
            "event_time": timestamp_at(days=day_offset),
        }
        return {
            "event_type": "NAVIGATION",
            "session_id": session_id(session_no),
            **fields,
        }

    history = [
        make_visit(1, "a", -9),
        make_visit(2, "a", -1),
        make_visit(3, "b", -1),
        make_visit(3, "b", 0),
    ]
    refresh(*history[:1])
    refresh(*history)
    # Corrupt an old partition's file so that any attempt to read it fails with a checksum error.
    (old_file,) = Path(output).glob(
        f"reporting/activity/*/event_date={timestamp_at(days=-9).date()}/part-*"
    )
    old_file.write_text("damaged")
    assert refresh(*history, make_visit(2, "a", 0)).count() == 5
    assert collect_sorted_tuples(spark.table("session_timeline"), F.max("step_no")) == [
        (2,)
    ]
    latest_changes_dir = max(Path(output).glob("reports/device_usage_daily/changes=*"))
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(latest_changes_dir)), "directory_device_id"
        )
        == [("a",)] * 2
    )


def test_refresh_computes_changed_sessions_once_for_all_reports(spark, data, output):
    visit = {
        "event_type": "NAVIGATION",
        "session_id": session_id(1),
        "url": "https://a.test/",
    }
    login = {"event_type": "LOGIN", "session_id": session_id(2), "user_email": ""}
    events = make_accepted_events(
        visit, login, visit | {"session_id": session_id(3)}, visit, visit, {}
    )
    jobs.reporting_views_refresh(spark, data(accepted_events=events[:3]), output)
    with recorded_writes() as writes:
        jobs.reporting_views_refresh(spark, data(accepted_events=events), output)
    store = ReportingStore(spark, f"{output}/reporting")
    source_dfs = store.sessions.read(), store.read_activity()
    for name, report in REPORTS.items():
        assert_same_rows(spark.table(name), report.compute(*source_dfs))

    session_consumers = " ".join(
        write.path for write in writes if write.reads("/reporting/sessions/")
    )
    assert (
        "active_sessions" not in session_consumers
        and "device_login_history" not in session_consumers
    )
    activity_consumers = [
        write for write in writes if write.reads("/reporting/activity/")
    ]
    assert sum("url" in write.columns for write in activity_consumers) == 1
    assert not any("correlation_id" in write.columns for write in activity_consumers)


def test_interrupted_load_resumes_without_duplicates(spark, awkward_data, output):
    with fail_before_publishing("activity/load=00000001"), pytest.raises(Stopped):
        jobs.reporting_store_load(spark, awkward_data, output)
    receipts_df = jobs.reporting_store_load(spark, awkward_data, output)
    assert_matches_reference("reporting_store_load", receipts_df, awkward_data)

    stored_count, created_count, failed_count = receipts_df.agg(
        F.sum("stored_count"), F.sum("sessions_created"), F.count("error_code")
    ).first()
    store = ReportingStore(spark, f"{output}/reporting")
    existing_activity = read_table_rows(awkward_data, "stored_activity")
    activity_by_id = {
        row["activity_id"]: row for row in collect_rows(store.read_activity())
    }
    assert (
        len(activity_by_id)
        == store.read_activity().count()
        == len(existing_activity) + stored_count
    )
    assert all(activity_by_id[row["activity_id"]] == row for row in existing_activity)
    existing_sessions = read_table_rows(awkward_data, "stored_sessions")
    assert store.sessions.read().count() == len(existing_sessions) + created_count
    assert 0 < failed_count == ErrorTable(spark, f"{output}/errors").read().count()


@pytest.mark.parametrize(
    "job", [jobs.activity_append, jobs.session_heartbeats, jobs.sessions_upsert]
)
def test_load_is_idempotent(spark, awkward_data, output, job):
    job(spark, awkward_data, output)
    mtimes_before = get_file_mtimes(output)
    assert_matches_reference(
        job.__name__, job(spark, awkward_data, output), awkward_data
    )
    assert get_file_mtimes(output) == mtimes_before


def test_every_event_is_either_clean_or_quarantined(spark, awkward_data, output):
    violations_df = jobs.constraint_quarantine(spark, awkward_data, output)
    invalid_ids = set(collect_sorted_tuples(violations_df, "event_id"))
    clean_ids = collect_sorted_tuples(spark.read.parquet(f"{output}/clean"), "event_id")
    all_ids = [
        (event["event_id"],)
        for event in read_table_rows(awkward_data, "accepted_events")
    ]
    assert sorted([*clean_ids, *invalid_ids]) == sorted(all_ids)
    assert read_published(spark, f"{output}/quarantine").count() == len(invalid_ids)


def test_expiry_updates_only_stale_sessions_and_is_idempotent(
    spark, awkward_data, output
):
    expired_ids = {
        row["session_id"]
        for row in collect_rows(jobs.stale_sessions_expire(spark, awkward_data, output))
    }
    original_rows = read_table_rows(awkward_data, "stored_sessions")
    expiry_updates = {
        "is_active": False,
        "updated_at": max(row["last_seen"] for row in original_rows),
    }
    assert expired_ids
    assert_same_rows(
        ReportingStore(spark, f"{output}/reporting").sessions.read(),
        [
            row | expiry_updates if row["session_id"] in expired_ids else row
            for row in original_rows
        ],
    )
    assert jobs.stale_sessions_expire(spark, awkward_data, output).isEmpty()


def test_domain_backfill_updates_only_domain_and_is_idempotent(
    spark, awkward_data, data, output
):
    domains = dict(
        collect_sorted_tuples(
            jobs.domain_backfill(spark, awkward_data, output), "activity_id", "domain"
        )
    )
    written_rows = collect_rows(
        spark.read.parquet(f"{output}/activity").select(*ACTIVITY.names)
    )
    original_rows = read_table_rows(awkward_data, "stored_activity")
    assert_same_rows(
        written_rows,
        [row | {"domain": domains[row["activity_id"]]} for row in original_rows],
    )
    rerun_df = jobs.domain_backfill(spark, data(stored_activity=written_rows))
    assert dict(collect_sorted_tuples(rerun_df, "activity_id", "domain")) == domains


def test_refresh_removes_expired_sessions_from_active_sessions(
    spark, awkward_data, output
):
    jobs.reporting_views_refresh(spark, awkward_data, output)
    active_ids = set(
        collect_sorted_tuples(spark.table("active_sessions"), "session_id")
    )
    expired_ids = set(
        collect_sorted_tuples(
            jobs.stale_sessions_expire(spark, awkward_data, output), "session_id"
        )
    )
    jobs.reporting_views_refresh(spark, awkward_data, output)
    assert expired_ids and expired_ids < active_ids
    assert (
        set(collect_sorted_tuples(spark.table("active_sessions"), "session_id"))
        == active_ids - expired_ids
    )
