"""Tests for reading, compacting and recovering landed files. All corrupt data is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleettrail.plans import landed_files as jobs
from fleettrail.plans.collection import (
    fanout_with_sink_failures,
    legacy_ingest,
    raw_landing,
)
from fleettrail.sinks.landing import NormalizedZone
from fleettrail.sinks.reporting_store import ReportingStore
from tests.support import (
    make_accepted_events,
    assert_same_rows,
    timestamp_at,
    get_file_mtimes,
    collect_rows,
    read_table_rows,
    collect_sorted_tuples,
)

EVENT = json.dumps(
    {"eventType": "LOGIN", "eventTimeUtc": "2025-09-20T10:00:00Z", "title": "é"}
)
RECORD = json.dumps({"UserEmail_s": "a", "KeyId_s": "own", "EventTimeUtc_t": "soon"})
FILES = {
    "raw/key/a b/c%20+é/2025/09/20/1.jsonl": f"{EVENT}\n\ncut short\n{EVENT}",
    "raw/key//2025/09/20/2.jsonl": EVENT,
    "normalized/key/_d/2025/09/20/empty.jsonl": "",
    "normalized/key/d/2025/09/20/3.jsonl": f"{RECORD}\n[1]",
    "legacy/dt=2025-09-20/hour=07/events-4.jsonl": '{"events":\n[{}]}\tkeyId=k\tclient=c\n',
    "legacy/dt=2025-09-20/hour=07/events-5.jsonl": '{"events":[{}]}',
}


def write_files(root, files):
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text, encoding="utf-8")
    return str(root)


def write_landed_files_table(data, files, **tables):
    rows = [{"file_path": path, "file_text": text} for path, text in files.items()]
    return data(landed_files=rows, **tables)


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "object store", FILES)


@pytest.mark.parametrize(
    ("job", "column", "set_aside"),
    [
        (jobs.landed_raw_read, "line", "cut short"),
        (jobs.legacy_raw_read, "file_text", '{"events":[{}]}'),
    ],
)
def test_folder_and_table_sources_return_same_rows(
    spark, data, no_data, folder, output, job, column, set_aside
):
    data_dir = write_landed_files_table(data, FILES)
    folder_rows = collect_rows(job(spark, no_data, output, folder=folder))
    assert folder_rows
    assert_same_rows(folder_rows, job(spark, data_dir))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/quarantine"), column
    ) == [(set_aside,)]


def test_compaction_rerun_overwrites_partition_and_preserves_source(
    spark, no_data, folder, output
):
    mtimes_before = get_file_mtimes(folder)
    for _ in range(2):
        summary_df = jobs.normalized_files_compact(
            spark, no_data, output, folder=folder
        )
    assert collect_sorted_tuples(
        summary_df, "key_id", "record_count", "bad_line_count"
    ) == [("key", 1, 1)]
    assert get_file_mtimes(folder) == mtimes_before


def test_reads_hidden_empty_and_special_character_files(
    spark, data, no_data, tmp_path, output
):
    devices = ("d1", "_d2", ".d3", "a/_b/.c", "_x=y", "_[{*", "_a:b", "d._COPYING_")
    files = {f"raw/key/{device}/2025/09/20/1.jsonl": EVENT for device in devices}
    files |= {
        f"raw/_key/d/2025/09/20/{name}.jsonl": EVENT
        for name in ("1", "_2", ".3", "_4=5")
    }
    files |= {f"normalized/key/.d/2025/09/20/{name}.jsonl": "" for name in ("1", "_2")}
    files["legacy/dt=2025-09-20/hour=07/events-1.jsonl"] = ""
    folder = write_files(tmp_path / "store", files)
    data_dir = write_landed_files_table(data, files)
    for job, expected_count in (jobs.landed_raw_read, 12), (
        jobs.normalized_files_compact,
        1,
    ):
        assert len(table_rows := collect_rows(job(spark, data_dir))) == expected_count
        assert_same_rows(job(spark, no_data, folder=folder), table_rows)
    jobs.legacy_raw_read(spark, no_data, output, folder=folder)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/quarantine"), "file_text"
    ) == [("",)]


def test_landing_zone_read_recovers_device_folder_per_request(spark, data, output):
    requests = [("one", "A"), ("one", "B"), ("two", "B"), ("two", "B"), ("three", None)]
    events = make_accepted_events(
        *({"request_id": r, "directory_device_id": d} for r, d in requests)
    )
    raw_landing(spark, data_dir := data(accepted_events=events), output)
    lines_df = jobs.landed_raw_read(spark, data_dir, folder=output)
    assert collect_sorted_tuples(lines_df, "device_folder", "directory_device_id") == [
        ("A", "A"),
        ("A", "B"),
        ("B", "B"),
        ("B", "B"),
        ("unknown", None),
    ]
    line_numbers_df = lines_df.groupBy("file_path").agg(
        F.sort_array(F.collect_list("line_no"))
    )
    assert all(
        line_numbers == list(range(1, len(line_numbers) + 1))
        for _, line_numbers in line_numbers_df.collect()
    )


def test_normalized_backfill_ensures_exactly_one_record_per_raw_line(
    spark, data, output
):
    def make_visits_jsonl(field, *urls):
        return "\n".join(json.dumps({field: url}) for url in urls)

    files = {
        "raw/key/d/2025/09/20/a.jsonl": make_visits_jsonl("url", "one", "two", "two"),
        "normalized/key/d/2025/09/20/a.jsonl": make_visits_jsonl("Url_s", "two"),
    }
    missing_df = jobs.normalized_backfill(
        spark, write_landed_files_table(data, files), output
    )
    assert collect_sorted_tuples(missing_df, "line_no") == [(1,), (3,)]

    files[new_path := "raw/key/d/2025/09/20/b.jsonl"] = make_visits_jsonl("url", "one")
    landing_log = [
        {
            "file_path": new_path,
            "request_id": "r",
            "received_at": timestamp_at(),
            "azure_client_ip": "seen",
        }
    ]
    missing_df = jobs.normalized_backfill(
        spark, write_landed_files_table(data, files, landing_log=landing_log), output
    )
    assert collect_sorted_tuples(missing_df, "file_path") == [(new_path,)]
    records_df = NormalizedZone(spark, f"{output}/normalized").read_records()
    assert collect_sorted_tuples(records_df, "url", "public_ip", "collector_time") == [
        ("one", None, timestamp_at(hours=-12)),
        ("one", "seen", timestamp_at()),
        ("two", None, timestamp_at(hours=-12)),
    ]


def test_raw_backfill_is_idempotent(spark, awkward_data, output):
    missing_count = jobs.raw_backfill(spark, awkward_data, output).count()
    assert missing_count
    assert jobs.raw_backfill(spark, awkward_data, output).isEmpty()

    store = ReportingStore(spark, f"{output}/reporting")
    stored_count = len(read_table_rows(awkward_data, "stored_activity"))
    assert store.read_activity().count() == stored_count + missing_count
    last_seen = dict(
        collect_sorted_tuples(store.sessions.read(), "session_id", "last_seen")
    )
    for original_session in read_table_rows(awkward_data, "stored_sessions"):
        assert (
            last_seen[original_session["session_id"]] >= original_session["last_seen"]
        )


def test_missing_container_reads_as_empty_but_missing_root_raises(
    spark, no_data, tmp_path
):
    assert jobs.landed_raw_read(spark, no_data, folder=str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        jobs.landed_raw_read(spark, no_data, folder=str(tmp_path / "misspelled"))


def test_both_stores_recover_from_outage_using_landed_files(spark, data, output):
    timestamps = (timestamp_at(), timestamp_at(hours=2, minutes=45))
    events = make_accepted_events(
        *({"key_id": "k/1", "received_at": t, "event_time": t} for t in timestamps)
    )
    data_dir = data(accepted_events=events)
    fanout_with_sink_failures(spark, data_dir, output)

    def get_store_counts():
        reconciliation_df = jobs.store_reconciliation(
            spark, data_dir, folder=output, store_dir=f"{output}/reporting"
        )
        return collect_sorted_tuples(
            reconciliation_df, "raw_count", "normalized_count", "stored_count"
        )

    assert get_store_counts() == [(2, 2, 1)]
    missing_df = jobs.raw_backfill(spark, data_dir, output, folder=output)
    assert collect_sorted_tuples(missing_df, "event_time") == [timestamps[1:]]
    assert get_store_counts() == [(2, 2, 2)]
    summary_df = jobs.normalized_files_compact(spark, data_dir, output, folder=output)
    assert collect_sorted_tuples(summary_df, "key_id", "record_count") == [("k/1", 2)]


def test_normalized_backfill_is_idempotent(spark, no_data, folder):
    assert jobs.normalized_backfill(spark, no_data, folder, folder=folder).count() == 3
    assert jobs.normalized_backfill(spark, no_data, folder, folder=folder).isEmpty()
    summary_df = jobs.normalized_files_compact(spark, no_data, folder=folder)
    assert collect_sorted_tuples(summary_df, "key_id", "record_count") == [("key", 4)]


def test_legacy_events_round_trip_through_landed_files(spark, awkward_data, output):
    columns = ("event_index", "event_type", "user_email", "directory_device_id")
    ingested_rows = collect_sorted_tuples(
        legacy_ingest(spark, awkward_data, output), *columns
    )
    events_df = jobs.legacy_raw_read(spark, awkward_data, folder=output)
    assert ingested_rows and collect_sorted_tuples(events_df, *columns) == ingested_rows
    assert events_df.select("file_path", "event_index").distinct().count() == len(
        ingested_rows
    )


@pytest.mark.parametrize(
    ("job", "rows"), [(jobs.landed_raw_read, 4), (jobs.legacy_raw_read, 1)]
)
def test_files_before_start_date_are_excluded(spark, no_data, folder, job, rows):
    assert (
        job(spark, no_data, folder=folder, since=timestamp_at().date()).count() == rows
    )
    assert job(
        spark, no_data, folder=folder, since=timestamp_at(days=1).date()
    ).isEmpty()


def test_files_before_start_date_are_pruned_without_being_opened(
    spark, no_data, folder
):
    corrupt_file = Path(folder, "raw/key/d/2025/09/19/damaged.jsonl.gz")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("not compressed at all")
    assert (
        jobs.landed_raw_read(
            spark, no_data, folder=folder, since=timestamp_at().date()
        ).count()
        == 4
    )
