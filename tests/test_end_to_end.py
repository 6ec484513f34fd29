"""End-to-end tests for hunts, reports and repairs on the stores populated by the collectors."""

import pytest
from pyspark.sql import functions as F

from fleettrail.plans.collection import fanout_with_sink_failures
from fleettrail.plans.end_to_end import (
    hunting_store_repair,
    requests_to_hunts,
    requests_to_reports,
)
from fleettrail.plans.store import legacy_history_import
from fleettrail.sinks.delivery import EventStores
from fleettrail.sinks.intake import InputConflictError
from fleettrail.sinks.published_reports import REPORTS
from fleettrail.sinks.reporting_store import ReportingStore
from fleettrail.sinks.tables import read_published
from tests.support import (
    make_accepted_events,
    timestamp_at,
    get_file_mtimes,
    session_id,
    collect_sorted_tuples,
)

SUMMARY_COLUMNS = (
    "normalized_count",
    "hunting_before",
    "restored_count",
    "hunting_after",
    "gap_start",
)


def test_repair_backfills_outage_gap_and_restores_query_results(
    spark, data, no_data, output
):
    outage_time = timestamp_at(hours=3)
    base_event = {
        "user_email": "u",
        "session_id": session_id(1),
        "event_time": timestamp_at(),
        "domain": "a.test",
    }
    visit = base_event | {"event_type": "NAVIGATION", "directory_device_id": "a"}
    download = base_event | {"event_type": "DOWNLOAD", "directory_device_id": "b"}
    events = make_accepted_events(
        visit, *[download | {"download_danger": "file", "received_at": outage_time}] * 2
    )
    fanout_with_sink_failures(
        spark, data(accepted_events=events), output, reporting_outages=[]
    )
    mtimes_before = get_file_mtimes(f"{output}/normalized")

    def run_job(job, **options):
        return job(spark, no_data, output, ingest=False, **options)

    assert run_job(requests_to_hunts, hunts=["dangerous_downloads"]).isEmpty()
    assert collect_sorted_tuples(
        run_job(hunting_store_repair, repair=False), *SUMMARY_COLUMNS
    ) == [(3, 1, 0, 1, outage_time)]
    assert collect_sorted_tuples(run_job(hunting_store_repair), *SUMMARY_COLUMNS) == [
        (3, 1, 2, 3, outage_time)
    ]
    assert collect_sorted_tuples(run_job(hunting_store_repair), *SUMMARY_COLUMNS) == [
        (3, 3, 0, 3, None)
    ]
    assert get_file_mtimes(f"{output}/normalized") == mtimes_before

    assert collect_sorted_tuples(run_job(requests_to_hunts), "hunt", "figure") == [
        *[("dangerous_downloads", rank) for rank in (1, 2)],
        *[("device_timeline", step) for step in (1, 1, 2)],
        ("new_domains_24h", 1),
        ("recent_domains_by_user", 1),
        ("user_device_correlation", 2),
    ]
    correlation_df = read_published(spark, f"{output}/hunts/user_device_correlation")
    assert collect_sorted_tuples(correlation_df, "devices") == [(["a", "b"],)]
    assert {
        name
        for (name,) in collect_sorted_tuples(run_job(requests_to_reports), "report")
    } == set(REPORTS)


def test_repair_persists_only_mismatched_records_and_counts_duplicates(
    spark, data, output
):
    outage_event = {"received_at": timestamp_at(hours=3)}
    events = make_accepted_events(
        *[{}] * 20,
        *[outage_event] * 3,
        outage_event | {"url": ""},
        outage_event | {"key_id": None},
    )
    data_dir = data(accepted_events=events)
    fanout_with_sink_failures(spark, data_dir, output, reporting_enabled=False)
    hunting_store = EventStores(spark, output).hunting
    record_df = hunting_store.read().filter("event_id = 1")
    outage_record_df = record_df.withColumn(
        "collector_time", F.lit(outage_event["received_at"])
    )
    unmatched_df = record_df.withColumn("key_id", F.lit("other"))
    hunting_store.append(outage_record_df.union(unmatched_df).union(unmatched_df))

    summary_df = hunting_store_repair(spark, data_dir, output, ingest=False)
    assert collect_sorted_tuples(summary_df, "key_id", *SUMMARY_COLUMNS) == [
        (None, 1, 0, 1, 1, outage_event["received_at"]),
        ("key", 24, 21, 3, 24, outage_event["received_at"]),
        ("other", 0, 2, 0, 2, None),
    ]
    diff_files = [
        path for path in summary_df.inputFiles() if f"{output}/hunting/" not in path
    ]
    assert spark.read.parquet(*diff_files).count() == 4


@pytest.mark.parametrize(
    "job", [hunting_store_repair, requests_to_hunts, requests_to_reports]
)
def test_missing_store_path_raises_file_not_found(spark, no_data, output, job):
    with pytest.raises(FileNotFoundError):
        job(spark, no_data, output, ingest=False)


def test_legacy_import_is_idempotent_and_creates_closed_sessions(spark, data, output):
    def make_event(user, device="d", **offset):
        context = {"directory_device_id": device, "user_email": user}
        return {"received_at": timestamp_at(**offset), "device": context}

    events = [
        make_event(""),
        make_event(None),
        make_event("a"),
        make_event("a"),
        make_event("a", minutes=20),
    ]
    events += [
        make_event("a", minutes=40, microseconds=1),
        make_event("a", " "),
        {"received_at": timestamp_at()},
    ]
    existing_activity = [
        {"activity_id": 70, "session_id": session_id(1), "event_time": timestamp_at()}
    ]
    for _ in range(2):
        data_dir = data(legacy_events=events, stored_activity=existing_activity)
        imported_df = legacy_history_import(spark, data_dir, output)
    assert collect_sorted_tuples(
        imported_df, "session_no", "user_email", "event_count"
    ) == [(1, None, 2), (2, "a", 3), (3, "a", 1)]
    store = ReportingStore(spark, f"{output}/reporting")
    session_ids = collect_sorted_tuples(imported_df, "session_id")
    assert (
        collect_sorted_tuples(
            store.sessions.read().filter("not is_active"), "session_id"
        )
        == session_ids
    )
    new_activity_df = store.read_activity().join(
        store.sessions.read(), "session_id", "left_semi"
    )
    assert collect_sorted_tuples(new_activity_df, "activity_id", "event_type") == [
        (n, "UNKNOWN") for n in range(71, 77)
    ]
    assert read_published(spark, f"{output}/legacy_set_aside").count() == 2
    with pytest.raises(InputConflictError):
        legacy_history_import(spark, data(legacy_events=events[1:]), output)
