"""Jobs that process landed files in the object store.

Jobs read the `landed_files` table, or read the files directly if `folder` is given. `folder` may
also be the `output_dir` of one of this library's collectors. `since` restricts the input to files
landed on or after that date, for example in daily incremental runs.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.concurrency import run_concurrently
from fleettrail.folders import Folder
from fleettrail.functions.events import has_event_time
from fleettrail.operators import recovery
from fleettrail.operators.filing import partition_events
from fleettrail.operators.normalize import normalize
from fleettrail.operators.requests import with_event_device_folder
from fleettrail.schemas import TABLE_SCHEMAS
from fleettrail.scratch import new_checkpoint_path, materialize
from fleettrail.sinks.landing import NormalizedZone
from fleettrail.sinks.loads import content_load_id
from fleettrail.sinks.reporting_store import ReportingStore
from fleettrail.sinks.tables import (
    DatePartitioning,
    PartitionOverwriteTable,
    empty_dataframe,
    publish,
)
from fleettrail.sources import landed
from fleettrail.sources.object_store import read_folder
from fleettrail.sources.tables import read_table

_LINE_KEY = ("file_path", "line_no")


def _read_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    since: datetime.date | None,
    *containers: str,
) -> DataFrame:
    if folder:
        return read_folder(spark, folder, *containers, since=since)
    files = read_table(spark, data_dir, "landed_files")
    return landed.whole_files(landed.filter_landed_since(files, since))


def _read_landing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    if Folder(spark, f"{data_dir}/landing_log.parquet").exists():
        return read_table(spark, data_dir, "landing_log")
    return empty_dataframe(spark, TABLE_SCHEMAS["landing_log"])


def _materialize_parsed(df: DataFrame, text: str, valid_condition: str) -> DataFrame:
    """Materialize parsed rows for reuse, keeping the raw `text` column only for rejected rows."""
    return materialize(
        df.withColumn(text, F.when(~F.expr(valid_condition), F.col(text)))
    )


def landed_raw_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    since: datetime.date | None = None,
) -> DataFrame:
    """Parse raw files into typed events, with the key, device and date from their paths.

    Returns one row per non-empty line. Invalid lines have null event fields, are also written to
    `quarantine`, and do not affect the rest of their file.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "raw-read")
    files = _read_files(spark, data_dir, folder, since, landed.RAW)
    lines = _materialize_parsed(landed.parse_raw_events(files), "line", "is_valid")
    publish(
        lines.filter("not is_valid").select(*_LINE_KEY, "line"),
        f"{output_dir}/quarantine",
    )
    return lines.select(
        *_LINE_KEY,
        "key_id",
        "device_folder",
        "landing_date",
        "is_valid",
        "event_type",
        "event_time",
        "session_id",
        "user_email",
        "directory_device_id",
        "serial_number",
        "internal_ip",
        "url",
        "title",
        "download_danger",
    )


def legacy_raw_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    since: datetime.date | None = None,
) -> DataFrame:
    """Parse the legacy collector's files into events, with their date, hour, key and client.

    Each file is a request body followed by a trailer, so standard JSON readers cannot parse it.
    Files with a malformed body or trailer produce no events and are written to `quarantine`.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "legacy-read")
    files = landed.parse_legacy_files(
        _read_files(spark, data_dir, folder, since, landed.LEGACY)
    )
    files = _materialize_parsed(files, "file_text", "events is not null")
    malformed_files = files.filter("events is null").select("file_path", "file_text")
    publish(malformed_files, f"{output_dir}/quarantine")
    return landed.explode_legacy_events(files)


def normalized_files_compact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    since: datetime.date | None = None,
) -> DataFrame:
    """Compact the normalized files into a few large files of hunting records per day.

    Records are written to the `compacted` table; reprocessing a day overwrites its partition. Lines
    that are not JSON objects go to `quarantine`, and the source is not modified. Returns, per day
    and key, counts of the files and invalid lines read and a summary of the compacted data.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "compaction")
    files = _read_files(spark, data_dir, folder, since, landed.NORMALIZED)
    lines = _materialize_parsed(
        landed.parse_normalized_records(files), "line", "is_valid"
    )
    records = lines.filter("is_valid").drop(
        *_LINE_KEY, "line", "is_valid", "device_folder"
    )
    invalid_lines = lines.filter("not is_valid")
    partitioning = DatePartitioning(
        "landing_date", sorted_by=("directory_device_id", "event_time")
    )
    table = PartitionOverwriteTable(
        spark, f"{output_dir}/compacted", records.schema, partitioning
    )
    run_concurrently(
        spark,
        lambda: table.replace_days(records),
        lambda: publish(
            invalid_lines.select(*_LINE_KEY, "line"), f"{output_dir}/quarantine"
        ),
    )
    return recovery.compaction_summary(
        landed.select_event_files(files, landed.NORMALIZED),
        invalid_lines,
        table.read(latest_load_only=True),
    )


def raw_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    since: datetime.date | None = None,
) -> DataFrame:
    """Backfill the raw events missing from `reporting`, and return them.

    An event is missing if no activity row matches on device, user, type, time and (when the event
    has one) session. Lines that are invalid or have no event time to match on go to `set_aside`.
    Events are enriched with the request's id, arrival time and IP address from the `landing_log`
    table, where available. Reruns with the same `output_dir` are idempotent and return no rows.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "backfill")
    store = ReportingStore(
        spark,
        f"{output_dir}/reporting",
        read_table(spark, data_dir, "stored_sessions"),
        read_table(spark, data_dir, "stored_activity"),
    )
    lines = landed.parse_raw_events(
        _read_files(spark, data_dir, folder, since, landed.RAW)
    )
    lines = _materialize_parsed(lines, "line", "event_time is not null")
    rejected_lines = lines.filter(~has_event_time()).select(
        *_LINE_KEY, "is_valid", "line"
    )
    missing_events, _ = run_concurrently(
        spark,
        lambda: materialize(
            recovery.find_missing_from_store(lines, store.read_activity())
        ),
        lambda: publish(rejected_lines, f"{output_dir}/set_aside"),
    )
    events = recovery.to_admitted_events(
        missing_events, _read_landing_log(spark, data_dir)
    )
    store.load(
        events,
        content_load_id(missing_events),
        ("received_at", *_LINE_KEY),
        backdated=True,
    )
    return missing_events.select(*_LINE_KEY, *recovery.EVENT_MATCH_KEY).fillna(
        recovery.STORE_DEFAULTS
    )


def normalized_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    since: datetime.date | None = None,
) -> DataFrame:
    """Backfill `normalized` for raw events with no normalized record, and return those events.

    If a collector fails between its raw and normalized writes, those events are invisible to hunts.
    Each valid raw line must have its own record with the same key and equal shared fields, either
    in the source files or in the output of earlier runs. Request IP addresses and arrival times
    come from the `landing_log` table; when unavailable, the record has no addresses and its
    collector time is estimated.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "backfill")
    zone = NormalizedZone(spark, f"{output_dir}/normalized")
    files = _read_files(spark, data_dir, folder, since, landed.RAW, landed.NORMALIZED)
    source_path = folder and Folder(spark, folder).full_path()
    if zone.loads() and source_path != Folder(spark, output_dir).full_path():
        files = files.unionByName(
            read_folder(spark, output_dir, landed.NORMALIZED, since=since)
        )
    missing_events = materialize(
        recovery.find_missing_from_normalized(
            landed.parse_raw_events(files).drop("line"),
            landed.parse_normalized_records(files),
        )
    )
    if not missing_events.isEmpty():
        events = recovery.to_admitted_events(
            missing_events, _read_landing_log(spark, data_dir)
        )
        zone.land(normalize(partition_events(with_event_device_folder(events))))
    return missing_events.select(*_LINE_KEY, "key_id", *recovery.EVENT_MATCH_KEY)


def store_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    since: datetime.date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Reconcile event counts per day and device across raw files, normalized files and the store.

    Covers the days that have raw files, and counts JSON object lines by the device in their
    payload. Compares against the reporting store in `store_dir` if given, otherwise the stored
    activity. Where `is_consistent` is false, run `raw_backfill` or `normalized_backfill`.
    """
    files = _read_files(spark, data_dir, folder, since, landed.RAW, landed.NORMALIZED)
    if store_dir:
        return recovery.reconcile(
            files, ReportingStore(spark, store_dir).read_activity()
        )
    return recovery.reconcile(files, read_table(spark, data_dir, "stored_activity"))
