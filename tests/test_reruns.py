"""Rerun each writing job into one output directory with identical, extended and corrected input."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fleettrail.plans import JOBS
from fleettrail.sinks.intake import InputConflictError
from fleettrail.sinks.landing import LegacyLandingZone, NormalizedZone, RawZone
from fleettrail.sinks.tables import read_published
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Stopped,
    make_accepted_events,
    assert_same_rows,
    timestamp_at,
    fail_before_publishing,
    collect_sorted_tuples,
    write_tables,
)

# These jobs chain other jobs, repair stores or persist only sketches, and have their own rerun tests.
TESTED_ELSEWHERE = re.compile(
    "requests_to_.*|.*_repair|.*_import|(raw|normalized)_backfill|approx_rolling_active_users"
)
WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
    and not TESTED_ELSEWHERE.fullmatch(name)
]
# For each incremental table: its sort columns and a correction to apply to its first rows.
INCREMENTAL_INPUTS = {
    "accepted_events": (
        ("received_at", "event_id"),
        {"user_email": "new", "event_time": timestamp_at()},
    ),
    "request_envelopes": (("received_at", "request_id"), {"signature": "new"}),
    "legacy_envelopes": (("received_at", "request_id"), {"signature": "new"}),
    "browser_signals": (("signal_time", "signal_id"), {"user_email": "new"}),
    "landed_files": (("file_path",), {"file_text": "{}"}),
}
ZONES = {"raw": RawZone, "normalized": NormalizedZone, "legacy": LegacyLandingZone}
# Skip bookkeeping and partial aggregates, which depend on batch boundaries, and non-table outputs.
EXCLUDED_TABLES_PATTERN = re.compile(
    "intake/.*|replay.*|seed|appended|buckets|model|reporting"
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    full = generate_edge_case_tables(seed=1)
    # Give each event its own request ID so that no request spans the batch boundary.
    for event in full["accepted_events"]:
        event["request_id"] = str(event["event_id"])
    initial, corrected = dict(full), dict(full)
    for table, (sort_columns, correction) in INCREMENTAL_INPUTS.items():
        rows = sorted(
            full[table], key=lambda row: [row[column] for column in sort_columns]
        )[:40]
        full[table], initial[table] = rows, rows[: len(rows) // 2]
        corrected[table] = [row | correction for row in initial[table]] + rows[
            len(rows) // 2 :
        ]
    return [
        write_tables(tmp_path_factory.mktemp("input"), **tables)
        for tables in (initial, full, corrected)
    ]


def assert_same_stores(spark, actual_dir, expected_dir):
    """Assert that each non-empty table in `expected_dir` has the same rows in `actual_dir`."""
    files = (
        str(file.relative_to(expected_dir))
        for file in Path(expected_dir).rglob("part-*")
    )
    tables = {re.split(r"/\w+=", file)[0] for file in files}
    tables = {table for table in tables if not EXCLUDED_TABLES_PATTERN.fullmatch(table)}
    assert tables
    for table in tables:
        read_table = (
            (lambda *args: ZONES[table](*args).read())
            if table in ZONES
            else read_published
        )
        dfs = (
            read_table(spark, f"{root}/{table}").drop("raw_path")
            for root in (actual_dir, expected_dir)
        )
        assert_same_rows(*dfs)


@pytest.fixture(scope="module")
def checks(request, spark, inputs, tmp_path_factory):
    """Check the selected jobs concurrently, since a single job leaves most cores idle."""
    initial_dir, full_dir, corrected_dir = inputs

    def check_reruns(name, base_dir):
        job, reused_dir = JOBS[name], f"{base_dir}/reused"
        for data_dir in initial_dir, initial_dir, full_dir:
            job(spark, data_dir, reused_dir)
        job(spark, full_dir, f"{base_dir}/whole")
        assert_same_stores(spark, reused_dir, f"{base_dir}/whole")
        try:
            result_df = job(spark, corrected_dir, reused_dir)
        except InputConflictError:
            return
        assert_same_rows(result_df, job(spark, corrected_dir, f"{base_dir}/corrected"))
        # A request's rejections remain in the log even if it is admitted later.
        if name != "request_admission":
            assert_same_stores(spark, reused_dir, f"{base_dir}/corrected")

    tests = request.session.items
    selected_tests = (
        test for test in tests if test.function is test_no_row_is_lost_doubled_or_stale
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        job_names = reversed([test.callspec.params["job"] for test in selected_tests])
        return {
            name: pool.submit(check_reruns, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize(
    "job", [job for job in WRITING_JOBS if job != "stale_sessions_expire"]
)
def test_no_row_is_lost_doubled_or_stale(checks, job):
    checks[job].result()


def test_interrupted_load_completes_before_new_input_is_ingested(spark, data, output):
    job = JOBS["reporting_store_load"]
    events = make_accepted_events({}, {})
    with fail_before_publishing("reporting/activity/load=00000001"), pytest.raises(
        Stopped
    ):
        job(spark, data(accepted_events=events[:1]), output)
    with pytest.raises(InputConflictError, match="unfinished"):
        job(spark, data(accepted_events=events[1:]), output)
    job(spark, data(accepted_events=events), output)
    activity_df = read_published(spark, f"{output}/reporting/activity")
    assert collect_sorted_tuples(activity_df, "activity_id", "event_id") == [
        (1, 1),
        (2, 2),
    ]


def test_rejects_events_present_in_only_one_of_two_stores(spark, data, output):
    events = make_accepted_events({}, {})
    JOBS["sessions_upsert"](spark, data(accepted_events=events[:1]), output)
    with pytest.raises(InputConflictError, match="only some"):
        JOBS["reporting_store_load"](spark, data(accepted_events=events), output)


def test_daily_sketch_does_not_double_count_overlapping_batches(spark, data, output):
    job = JOBS["approx_rolling_active_users"]
    events = make_accepted_events(*({"user_email": u} for u in "aba"))
    for batch in events[:1], events[:1], events[:2], events[1:]:
        result_df = job(spark, data(accepted_events=batch), output)
    assert collect_sorted_tuples(result_df, "event_count", "approx_users_1d") == [
        (3, 2)
    ]
    with pytest.raises(InputConflictError, match="other values"):
        job(
            spark,
            data(accepted_events=make_accepted_events({"user_email": "corrected"})),
            output,
        )


def test_stream_rejects_late_arriving_row(spark, data, output):
    events = make_accepted_events({}, {})
    JOBS["stream_replay_dedup"](spark, data(accepted_events=events[1:]), output)
    with pytest.raises(InputConflictError, match="event_id 1"):
        JOBS["stream_replay_dedup"](spark, data(accepted_events=events), output)


def test_rerun_signs_quarantined_batches_after_secret_is_added(spark, data, output):
    # The secret is a dummy test value.
    for policies in [], [{"key_id": "key", "shared_secret": "dGVzdA=="}]:
        data_dir = data(
            accepted_events=make_accepted_events({}), device_policies=policies
        )
        batches_df = JOBS["pack_signed_batches"](spark, data_dir, output)
    assert collect_sorted_tuples(batches_df, "is_signed") == [(True,)]
    assert read_published(spark, f"{output}/outbox").count() == 1
    assert read_published(spark, f"{output}/set_aside").isEmpty()
