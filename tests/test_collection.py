"""Tests for the collectors' writes to their stores, including store failures and reruns."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fleettrail.collectors import LegacyCollector
from fleettrail.plans import collection
from fleettrail.plans.streams import stream_ingest_requests
from fleettrail.schemas import EVENT_FIELDS, NORMALIZED_FIELDS
from fleettrail.sinks.delivery import EventStores
from fleettrail.sinks.isolation import DailyOutage, write_with_retries
from fleettrail.sinks.landing import NormalizedZone, RawZone
from fleettrail.sinks.loads import LoadDirectory
from fleettrail.sinks.tables import read_published
from fleettrail.sources.tables import read_table
from tests import brute_force
from tests.support import (
    Stopped,
    make_accepted_events,
    assert_same_rows,
    timestamp_at,
    block_writes,
    get_file_mtimes,
    recorded_writes,
    collect_rows,
    fail_before_publishing,
    read_table_rows,
    collect_sorted_tuples,
)

WRITE_METRIC_COLUMNS = ("raw_writes", "sql_writes", "hunting_writes", "errors")


def test_receipts_match_stores_and_rerun_is_idempotent(spark, awkward_data, output):
    receipts = collect_rows(collection.ingest_requests(spark, awkward_data, output))
    stores = EventStores(spark, output)
    accepted_count = sum(receipt["accepted"] for receipt in receipts)
    assert (
        accepted_count == stores.raw.read().count() == stores.normalized.read().count()
    )
    assert accepted_count == stores.hunting.read().count()
    assert all(Path(r["raw_path"]).is_dir() for r in receipts if r["status"] == 202)

    activity_df = stores.reporting.activity.read(stores.raw.loads()[0].load_id)
    stored_counts = dict(
        collect_sorted_tuples(activity_df.groupBy("correlation_id").count(), "*")
    )
    error_layers = dict(
        collect_sorted_tuples(stores.errors.read(), "correlation_id", "layer")
    )
    assert "SQL" in error_layers.values()
    for receipt in receipts:
        stored_count = stored_counts.get(receipt["request_id"], 0)
        is_partial = stored_count < receipt["accepted"]
        expected_layer = (
            "Admission" if receipt["status"] != 202 else "SQL" if is_partial else None
        )
        assert receipt["sql_writes"] == (0 if is_partial else 2 * stored_count)
        assert error_layers.get(receipt["request_id"]) == expected_layer
    assert activity_df.join(
        stores.reporting.sessions.read(), "session_id", "left_anti"
    ).isEmpty()

    mtimes_before = get_file_mtimes(output)
    assert_same_rows(collection.ingest_requests(spark, awkward_data, output), receipts)
    assert get_file_mtimes(output) == mtimes_before


def test_rejected_and_mixed_device_rows_are_written_without_rescanning_batch(
    spark, awkward_data, output
):
    with recorded_writes() as writes:
        event_count = stream_ingest_requests(spark, awkward_data, output).count()
    stores = EventStores(spark, output)
    for zone in (stores.raw, stores.normalized):
        assert list(Path(zone.path).glob("load=*/key=*/devices=mixed-*"))
        assert zone.read().count() == event_count
    rejected_df = read_published(spark, f"{output}/receipts").filter("status != 202")
    admission_errors_df = stores.errors.read().filter("layer = 'Admission'")
    assert (
        collect_sorted_tuples(rejected_df, "request_id")
        == collect_sorted_tuples(admission_errors_df, "correlation_id")
        != []
    )

    def get_input_files(path_part):
        return {
            source
            for write in writes
            if path_part in write.path
            for source in write.sources
        }

    for table in ("/_mixed", "/errors/", "/receipts/"):
        assert get_input_files(table) and not get_input_files(table) & get_input_files(
            "/hunting/"
        )


def test_events_round_trip_through_raw_zone(spark, awkward_data, output):
    collection.raw_landing(spark, awkward_data, output)
    lines = [
        row["line"] for row in collect_rows(RawZone(spark, f"{output}/raw").read())
    ]
    assert all(set(EVENT_FIELDS.values()) <= set(json.loads(line)) for line in lines)

    def to_comparable(event, extras):
        return {name: event[name] for name in EVENT_FIELDS} | {"extras": extras or None}

    landed_events = [
        brute_force.parse_event(brute_force.load_json(line)) for line in lines
    ]
    assert_same_rows(
        [to_comparable(event, event["extra_json"]) for event in landed_events],
        [
            to_comparable(
                event, brute_force.parse_undeclared_fields(event["extra_json"])
            )
            for event in read_table_rows(awkward_data, "accepted_events")
        ],
    )


def test_normalized_lines_match_schema_fields_exactly(spark, data, output):
    event = {
        "claimed_public_ip": "claimed",
        "azure_client_ip": "seen",
        "extra_json": '{"x":1}',
    }
    data_dir = data(accepted_events=make_accepted_events(event))
    for _ in range(2):
        collection.normalize_and_land(spark, data_dir, output)
    (row,) = collect_rows(NormalizedZone(spark, f"{output}/normalized").read())
    assert list(json.loads(row["line"])) == list(NORMALIZED_FIELDS.values())
    assert json.loads(row["line"])["PublicIp_s"] == "seen"
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/appended"), "record_count"
    ) == [(1,)]


def test_empty_input_writes_no_output(spark, no_data, output):
    assert collection.normalize_and_land(spark, no_data, output).isEmpty()
    assert not Path(output).exists()


def test_outage_fails_entire_requests_in_affected_store_only(spark, data, output):
    events = make_accepted_events(
        {
            "request_id": "before",
            "received_at": timestamp_at(hours=11, microseconds=-1),
        },
        {"request_id": "before", "received_at": timestamp_at(hours=11)},
        {"request_id": "during", "received_at": timestamp_at(hours=12, minutes=30)},
        {"request_id": "after", "received_at": timestamp_at(hours=13)},
    )
    receipts_df = collection.fanout_with_sink_failures(
        spark,
        data(accepted_events=events),
        output,
        reporting_outages=[DailyOutage.parse("23:00-01:00")],
        hunting_outages=[],
    )
    assert collect_sorted_tuples(receipts_df, "request_id", *WRITE_METRIC_COLUMNS) == [
        ("after", 1, 2, 1, []),
        ("before", 2, 4, 2, []),
        ("during", 1, 0, 1, ["SQL:WRITE_FAILED"]),
    ]
    stores = EventStores(spark, output)
    assert stores.reporting.sessions.read().count() == 3
    assert collect_sorted_tuples(
        stores.errors.read(), "error_time", "correlation_id", "message"
    ) == [(timestamp_at(hours=12, minutes=30), "during", "The store is down.")]


def test_new_loads_are_counted_without_reading_them_back(spark, data, output):
    events = make_accepted_events(
        {"request_id": None},
        {"received_at": timestamp_at(hours=3)},
        {"received_at": None},
    )
    data_dir = data(accepted_events=events * 2)
    with recorded_writes() as writes:
        receipts_df = collection.fanout_with_sink_failures(spark, data_dir, output)
    assert collect_sorted_tuples(receipts_df, "request_id", *WRITE_METRIC_COLUMNS) == [
        (None, 2, 4, 2, []),
        ("request-2", 2, 4, 0, ["Sentinel:INGEST_FAILED"]),
        ("request-3", 2, 0, 0, ["SQL:WRITE_FAILED", "Sentinel:INGEST_FAILED"]),
    ]
    for table in ("hunting", "reporting"):
        assert not any(write.reads(f"{output}/{table}/") for write in writes)


def test_resumed_delivery_reports_writes_from_interrupted_run(spark, data, output):
    data_dir = data(
        accepted_events=make_accepted_events({"received_at": timestamp_at(hours=3)})
    )
    with fail_before_publishing("deliveries/"), pytest.raises(Stopped):
        collection.fanout_with_sink_failures(spark, data_dir, output)
    swapped_outages = {
        "reporting_outages": [DailyOutage.parse("15:00-16:00")],
        "hunting_outages": [],
    }
    receipts_df = collection.fanout_with_sink_failures(
        spark, data_dir, output, **swapped_outages
    )
    assert collect_sorted_tuples(receipts_df, *WRITE_METRIC_COLUMNS) == [
        (1, 2, 0, ["Sentinel:INGEST_FAILED"])
    ]


@pytest.mark.parametrize(
    ("broken", "writes"),
    [
        ("reporting", (1, 0, 1, ["SQL:WRITE_FAILED"])),
        ("hunting", (1, 2, 0, ["Sentinel:INGEST_FAILED"])),
    ],
)
def test_unwritable_store_is_logged_and_skipped(spark, data, output, broken, writes):
    block_writes(f"{output}/{broken}")
    receipts_df = collection.fanout_with_sink_failures(
        spark, data(accepted_events=make_accepted_events({})), output
    )
    assert collect_sorted_tuples(receipts_df, *WRITE_METRIC_COLUMNS) == [writes]
    assert EventStores(spark, output).errors.read().count() == 1


@pytest.mark.parametrize("broken", ["sessions", "activity"])
def test_single_table_write_failure_leaves_reporting_store_unchanged(
    spark, data, output, broken
):
    block_writes(f"{output}/reporting/{broken}")
    data_dir = data(accepted_events=make_accepted_events({}))
    receipts_df = collection.fanout_with_sink_failures(spark, data_dir, output)
    assert collect_sorted_tuples(receipts_df, *WRITE_METRIC_COLUMNS) == [
        (1, 0, 1, ["SQL:WRITE_FAILED"])
    ]
    store = EventStores(spark, output).reporting
    assert not store.sessions.loads() and not store.activity.loads()


@pytest.mark.parametrize("broken", ["raw", "normalized"])
def test_landing_zone_write_failure_aborts_delivery(spark, data, output, broken):
    block_writes(f"{output}/{broken}")
    with pytest.raises(Exception, match=broken):
        collection.fanout_with_sink_failures(
            spark, data(accepted_events=make_accepted_events({})), output
        )
    stores = EventStores(spark, output)
    assert not stores.normalized.loads() and not stores.hunting.loads()
    assert not stores.reporting.sessions.loads()
    assert bool(stores.raw.loads()) == (broken == "normalized")


def test_receipts_are_not_published_until_token_bucket_state_is_stored(
    spark, no_data, output
):
    block_writes(f"{output}/buckets")
    with pytest.raises(Exception, match="buckets"):
        collection.ingest_requests(spark, no_data, output)
    assert LoadDirectory(spark, f"{output}/hunting").loads()
    assert not LoadDirectory(spark, f"{output}/receipts").loads()


def test_disabled_stores_are_skipped_without_errors(spark, data, output):
    receipts_df = collection.fanout_with_sink_failures(
        spark,
        data(accepted_events=make_accepted_events({})),
        output,
        reporting_enabled=False,
        hunting_enabled=False,
    )
    assert collect_sorted_tuples(receipts_df, *WRITE_METRIC_COLUMNS) == [(1, 0, 0, [])]
    assert (
        not Path(output, "reporting").exists() and not Path(output, "hunting").exists()
    )


def test_write_is_retried_once_before_reporting_failure():
    assert write_with_retries(mock.Mock(side_effect=[OSError("once"), None])) is None
    assert (
        write_with_retries(
            mock.Mock(side_effect=[OSError("once"), OSError("twice"), None])
        )
        == "twice"
    )


def test_job_cancellation_is_not_treated_as_store_failure(spark):
    sc = spark.sparkContext
    sc._jsc.sc().cancelJobGroupAndFutureJobs("stopped")
    sc.setLocalProperty("spark.jobGroup.id", "stopped")
    try:
        with pytest.raises(Exception, match="cancelled"):
            write_with_retries(spark.range(1).collect)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_legacy_raw_bodies_are_retained_when_hunting_write_fails(
    spark, awkward_data, output
):
    block_writes(f"{output}/legacy_hunting")
    assert collection.legacy_ingest(spark, awkward_data, output).isEmpty()
    collector = LegacyCollector(
        output, read_table(spark, awkward_data, "collector_settings")
    )
    accepted_count = collector.receipts.read().filter(F.col("status") == 202).count()
    assert (
        0
        < accepted_count
        == collector.raw.read().count()
        == collector.errors.read().count()
    )


def test_exports_exclude_secrets_and_undeclared_fields(spark, data, output):
    # Dummy test values.
    secret = "c2VjcmV0IGZvciB0aGUgdGVzdA=="
    page_text = "what was typed"
    data_dir = data(
        accepted_events=make_accepted_events(
            {"extra_json": json.dumps({"page": page_text})}, {"key_id": "none"}
        ),
        device_policies=[{"key_id": "key", "shared_secret": secret}],
    )
    collection.pack_signed_batches(spark, data_dir, output)
    collection.privacy_projection(spark, data_dir, output)
    rows_by_table = {
        name: collect_rows(spark.read.parquet(f"{output}/{name}"))
        for name in ("outbox", "set_aside", "export")
    }
    assert [len(rows) for rows in rows_by_table.values()] == [1, 1, 2]
    assert secret not in str(rows_by_table) and page_text not in str(rows_by_table)


def test_oversized_batch_is_quarantined_with_full_payload(spark, data, output):
    def pack_events(*titles):
        events = make_accepted_events(*({"title": title} for title in titles))
        # The secret is a dummy test value.
        policies = [{"key_id": "key", "shared_secret": "dGVzdA==", "batch_size": 1}]
        data_dir = data(accepted_events=events, device_policies=policies)
        return collection.pack_signed_batches(spark, data_dir, output)

    max_title_bytes = 1_048_576 - len(pack_events("").first().body)
    batches_df = pack_events("x" * max_title_bytes, "x" * (max_title_bytes - 1) + "é")
    assert collect_sorted_tuples(batches_df, "first_event_id", "is_oversize") == [
        (1, False),
        (2, True),
    ]
    outbox_df = read_table(spark, "", "request_envelopes", f"{output}/outbox")
    assert collect_sorted_tuples(outbox_df, F.octet_length("body")) == [(1_048_576,)]
    quarantine_df = read_published(spark, f"{output}/set_aside")
    assert collect_sorted_tuples(quarantine_df, F.octet_length("body"), "reason") == [
        (1_048_577, "OVERSIZE")
    ]
