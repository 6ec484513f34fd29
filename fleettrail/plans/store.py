"""Jobs that load and maintain the reporting store.

The tables in `data_dir` are never modified; jobs work on copies in `output_dir`. When rerun with
the same `output_dir`, a load job ingests only new events and rejects changes to existing ones.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.concurrency import run_concurrently
from fleettrail.functions.events import has_session, is_event_type
from fleettrail.functions.text import has_text
from fleettrail.functions.wire import write_event
from fleettrail.operators import constraints, devices, legacy_history, store_rows
from fleettrail.operators.requests import find_failed_requests, with_storable
from fleettrail.schemas import ACTIVITY
from fleettrail.scratch import new_checkpoint_path, materialize
from fleettrail.sinks.errors import REPORTING_FAILURE, ErrorTable, to_error_rows
from fleettrail.sinks.intake import InputConflictError, IngestLedger
from fleettrail.sinks.loads import content_load_id
from fleettrail.sinks.published_reports import PublishedReports, register_report_views
from fleettrail.sinks.reporting_store import ACTIVITY_PARTITIONING, ReportingStore
from fleettrail.sinks.tables import AppendTable, DatePartitioning, publish
from fleettrail.sources.tables import read_table
from fleettrail.vocabulary import HEARTBEAT, TIMEOUT_MINUTES

_IMPORT_PREFIX = "legacy-import-"


def _open_store(spark: SparkSession, data_dir: str, output_dir: str) -> ReportingStore:
    return ReportingStore(
        spark,
        f"{output_dir}/reporting",
        read_table(spark, data_dir, "stored_sessions"),
        read_table(spark, data_dir, "stored_activity"),
    )


def sessions_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    events_path: str | None = None,
) -> DataFrame:
    """Upsert new events into the sessions table of `reporting` and return the full table.

    The first event to arrive creates the session and sets its attributes. Later events update its
    last-seen time, and a logout or session end closes it permanently. An event without a session
    gets its own, identified in `session_ref` by the event id. The upsert is atomic and skips
    events that were already ingested.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "store")
    store = _open_store(spark, data_dir, output_dir)
    events = read_table(spark, data_dir, "accepted_events", events_path)
    IngestLedger(spark, output_dir, "sessions").take(events, store.upsert_sessions)
    return store_rows.with_session_ref(store.sessions.read(), events)


def activity_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    events_path: str | None = None,
) -> DataFrame:
    """Append new events to the activity table of `reporting` and return the new rows.

    The table is partitioned by event date. Missing devices, types and times get the store's
    defaults. An event without a session gets a generated session id, flagged by `session_minted`.
    The request id becomes the correlation id. No event is appended twice.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "store")
    store = _open_store(spark, data_dir, output_dir)
    events = read_table(spark, data_dir, "accepted_events", events_path)
    _, load_id = IngestLedger(spark, output_dir, "activity").take(
        events, store.append_activity
    )
    other_columns = [
        name for name in ACTIVITY.names if name not in ("activity_id", "session_id")
    ]
    return store.activity.read(load_id).select(
        "event_id", "session_id", "session_minted", *other_columns
    )


def reporting_store_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    events_path: str | None = None,
) -> DataFrame:
    """Load new events into both tables of `reporting`, enforcing column length limits.

    A request fails at its first event with a value that is too long. Earlier events are kept, and
    the request is logged once in `errors`. Returns a receipt per request with counts of events
    received, events stored and sessions created. An interrupted run can be completed by rerunning
    the job.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "store")
    store = _open_store(spark, data_dir, output_dir)
    layer, code = REPORTING_FAILURE
    message = F.format_string(
        "The value of %s is over its stored limit.", "column_name"
    )

    def write_batch(events: DataFrame, load_id: str) -> None:
        failures = materialize(find_failed_requests(events))
        run_concurrently(
            spark,
            lambda: store.load(
                with_storable(events, failures).filter("storable"), load_id
            ),
            lambda: ErrorTable(spark, f"{output_dir}/errors").log(
                failures.select("*", "failed_at.received_at"),
                load_id,
                layer,
                code,
                message,
            ),
        )

    input_events = read_table(spark, data_dir, "accepted_events", events_path)
    events, load_id = IngestLedger(spark, output_dir, "sessions", "activity").take(
        input_events, write_batch
    )
    events = with_storable(events, find_failed_requests(events))
    return store_rows.build_load_receipts(
        events, store.sessions.read(before=load_id), code
    )


def reporting_views_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    events_path: str | None = None,
) -> DataFrame:
    """Load new events, refresh the six tables in `reports` and return `device_usage_daily`.

    After the first run the refresh is incremental: only sessions and dates affected by the new
    events are recomputed, regardless of age. Each report is also registered as a SQL view of the
    same name. Column length limits are not enforced.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "store")
    store = _open_store(spark, data_dir, output_dir)
    events = read_table(spark, data_dir, "accepted_events", events_path)
    IngestLedger(spark, output_dir, "sessions", "activity").take(events, store.load)
    reports = PublishedReports(store, f"{output_dir}/reports")
    reports.refresh()
    register_report_views(spark, f"{output_dir}/reports")
    return reports.read("device_usage_daily")


def legacy_history_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    timeout_minutes: int = TIMEOUT_MINUTES.default,
) -> DataFrame:
    """Import the legacy collector's events into `reporting` so that the reports include them.

    Legacy events have no session ids, so they are sessionized per device: a new session starts when
    the user changes or a gap exceeds the timeout. These sessions are stored as closed, never merged
    with other sessions, and returned with their timestamps and event counts. Events without a
    device are written to `legacy_set_aside`.

    A store allows only one import, since additional events could shift session boundaries.
    Repeating the same import is a no-op, and a different one is rejected.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "store")
    store = _open_store(spark, data_dir, output_dir)
    events = read_table(spark, data_dir, "legacy_events")
    load_id = f"{_IMPORT_PREFIX}{timeout_minutes}-{content_load_id(events)}"
    for load in store.sessions.loads():
        if load.load_id.startswith(_IMPORT_PREFIX) and load.load_id != load_id:
            raise InputConflictError(
                f"{load.path} is an import of other events or by another timeout"
            )

    has_device = has_text("device.directory_device_id")
    legacy_rows = legacy_history.to_legacy_store_rows(events.filter(has_device))
    sessionized = materialize(
        legacy_history.assign_legacy_sessions(legacy_rows, timeout_minutes)
    )
    sessions = materialize(legacy_history.summarize_legacy_sessions(sessionized))
    rejected_events = events.filter(~has_device).withColumn(
        "reason", F.lit("NO_DEVICE")
    )
    run_concurrently(
        spark,
        lambda: publish(rejected_events, f"{output_dir}/legacy_set_aside"),
        lambda: store.add_history(
            legacy_history.to_stored_sessions(sessions),
            legacy_history.to_stored_activity(sessionized),
            load_id,
            legacy_history.IMPORT_ORDER,
        ),
    )
    return sessions.drop("created_at", "updated_at")


def device_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `devices`, with one row per directory device id and its latest known attributes.

    First and last contact times use collector time. Serial number, org unit, school, IP addresses
    and user each take the last non-null value in arrival order. Events without a device are grouped
    under `unknown`.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "devices")
    events = read_table(spark, data_dir, "accepted_events")
    return publish(devices.build_device_dimension(events), f"{output_dir}/devices")


def session_heartbeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append heartbeat events, which show that a session is still active, to `heartbeats`.

    The table is partitioned by date. Heartbeats without a session are logged in `errors` instead.
    Returns the rows of this load. No event is appended twice.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "heartbeats")
    heartbeats = read_table(spark, data_dir, "accepted_events").filter(
        is_event_type(HEARTBEAT)
    )
    partitioning = DatePartitioning(
        "heartbeat_date", "heartbeat_time", sorted_by=("session_id", "heartbeat_time")
    )
    schema = store_rows.filter_heartbeats(heartbeats).schema
    table = AppendTable(spark, f"{output_dir}/heartbeats", schema, partitioning)

    def write_batch(events: DataFrame, load_id: str) -> None:
        run_concurrently(
            spark,
            lambda: table.append(store_rows.filter_heartbeats(events), load_id),
            lambda: ErrorTable(spark, f"{output_dir}/errors").log(
                events.filter(~has_session()),
                f"{load_id}-heartbeats",
                layer="Constraints",
                code="REQUIRED",
                message="A heartbeat has no session_id.",
                payload=write_event(),
            ),
        )

    _, load_id = IngestLedger(spark, output_dir, "heartbeats").take(
        heartbeats, write_batch
    )
    return table.read(load_id).drop(partitioning.name)


def constraint_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split events into `clean` and `quarantine` by the store's constraints; return the violations.

    A violation is a null in a REQUIRED column, or a value that is TOO_LONG in UTF-16 code units.
    Unlike in `reporting_store_load`, an invalid event does not block the rest of its request. It
    produces one error row listing all its violations. A rerun overwrites both tables, so a
    corrected event moves from `quarantine` to `clean`.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "constraints")
    events = read_table(spark, data_dir, "accepted_events")
    is_valid = constraints.satisfies_constraints()
    _, invalid_events = run_concurrently(
        spark,
        lambda: publish(events.filter(is_valid), f"{output_dir}/clean"),
        lambda: materialize(constraints.with_violations(events.filter(~is_valid))),
    )
    reasons = F.transform(
        "violations", lambda v: F.concat_ws(" ", v["column_name"], v["rule"])
    )
    errors = to_error_rows(
        invalid_events,
        layer="Constraints",
        code="VIOLATED",
        message=F.format_string(
            "Event %d: %s", "event_id", F.array_join(reasons, ", ")
        ),
        payload=write_event(),
    )
    publish(errors, f"{output_dir}/quarantine")
    return invalid_events.select("event_id", F.inline("violations"))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the unique and foreign key constraints that file storage does not enforce.

    Returns one row per finding and id: DUPLICATE_DEVICE and DUPLICATE_SESSION for duplicate keys,
    ORPHAN_ACTIVITY for activity with no matching session, EMPTY_SESSION for a session with no
    activity, and DEVICE_MISMATCH when a session and its activity reference different known devices.
    """
    return constraints.audit_integrity(
        read_table(spark, data_dir, "stored_sessions"),
        read_table(spark, data_dir, "stored_activity"),
        read_table(spark, data_dir, "managed_devices"),
    )


def domain_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `activity` with domains backfilled from URLs, since the extension does not send them.

    Existing domains are kept, and all domains are lowercased. Returns each row's domain and its
    `origin`: STORED, URL, or NONE if the URL has no host.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "domains")
    backfilled = store_rows.fill_domains(read_table(spark, data_dir, "stored_activity"))
    publish(backfilled.drop("origin"), f"{output_dir}/activity", ACTIVITY_PARTITIONING)
    return backfilled.select("activity_id", "domain", "origin")


def stale_sessions_expire(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime.datetime | None = None,
    timeout_minutes: int = TIMEOUT_MINUTES.default,
) -> DataFrame:
    """Close and return the stale sessions in `reporting` that never received an end event.

    A session is stale if it is active and was last seen more than the timeout before `as_of`, which
    defaults to the latest last-seen time across all sessions. `ended_at` is the session's latest
    event time as reported by the device, falling back to its last-seen time.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "store")
    store = _open_store(spark, data_dir, output_dir)
    expired = materialize(
        store_rows.expire_sessions(store.sessions.read(), as_of, timeout_minutes)
    )
    store.sessions.upsert(expired)
    return store_rows.summarize_expired_sessions(expired, store.read_activity())
