"""End-to-end reference jobs: run the row-by-row collectors, then the downstream reference SQL."""

from fleettrail.plans.sql import sql_equivalents
from fleettrail.schemas import ACTIVITY, SESSIONS_SCHEMA
from tests import brute_force
from tests.support import run_sql, read_table_rows

_SQL_STATEMENTS = sql_equivalents()


def _run_reference_sql(job_name, data_dir, **tables):
    return run_sql(_SQL_STATEMENTS[job_name], data_dir, **tables).to_pylist()


def requests_to_reports(data_dir):
    events = [
        event
        for event, is_storable in brute_force.get_admitted_events(data_dir)
        if is_storable
    ]
    activity = read_table_rows(data_dir, "stored_activity")
    max_activity_id = max((row["activity_id"] for row in activity), default=0)
    for row in _run_reference_sql("activity_append", data_dir, accepted_events=events):
        row["activity_id"] = max_activity_id + row["event_id"]
        activity.append({name: row[name] for name in ACTIVITY.names})
    sessions = _run_reference_sql("sessions_upsert", data_dir, accepted_events=events)
    sessions = [{name: row[name] for name in SESSIONS_SCHEMA.names} for row in sessions]
    dimension_columns = (
        "user_email",
        "directory_device_id",
        "device_serial",
        "domain",
        "event_type",
    )
    for report, start_column, end_column, metric_column in (
        ("active_sessions", "login_time", "last_seen", None),
        ("device_login_history", "session_start_time", "session_end_time", None),
        ("user_device_attribution", "first_seen", "last_seen", "session_count"),
        ("domain_usage_by_user", "first_visit", "last_visit", "visit_count"),
        ("session_timeline", "event_time", None, "step_no"),
        ("device_usage_daily", "first_seen", "last_seen", "session_count"),
    ):
        for row in _run_reference_sql(
            report, data_dir, stored_sessions=sessions, stored_activity=activity
        ):
            measures = dict(
                first_time=row[start_column],
                last_time=row.get(end_column),
                figure=row.get(metric_column),
            )
            yield {
                "report": report,
                **{name: row.get(name) for name in dimension_columns},
                **measures,
            }


def requests_to_hunts(data_dir):
    def build_arrival_rows(table_name):
        """Return placeholder rows with every request's arrival time; no hunt outputs them."""
        return [
            {"received_at": row["received_at"]}
            for row in read_table_rows(data_dir, table_name)
        ]

    events = [event for event, _ in brute_force.get_admitted_events(data_dir)]
    legacy_events = [
        {
            "event_type": row["event_type"],
            "observed_at": row["time_generated"],
            "device": {
                name: row[name] for name in ("user_email", "directory_device_id")
            },
        }
        for row in brute_force.legacy_ingest(data_dir)
    ]
    for row in build_arrival_rows("legacy_envelopes"):
        legacy_events.append(
            row | {"observed_at": row["received_at"].replace(year=2000)}
        )
    tables = dict(
        accepted_events=events + build_arrival_rows("request_envelopes"),
        legacy_events=legacy_events,
    )
    dimension_columns = (
        "user_email",
        "directory_device_id",
        "domain",
        "event_type",
        "url",
    )
    for hunt, time_column, metric_column in (
        ("recent_domains_by_user", "last_visit", "visit_count"),
        ("dangerous_downloads", "event_time", "recency_rank"),
        ("new_domains_24h", "first_visit", "visit_count"),
        ("device_timeline", "timeline_time", "step_no"),
        ("user_device_correlation", "last_seen", "device_count"),
        ("recent_legacy_records", "time_generated", "recency_rank"),
    ):
        for row in _run_reference_sql(hunt, data_dir, stored_activity=[], **tables):
            dimensions = {name: row.get(name) for name in dimension_columns}
            yield {
                "hunt": hunt,
                **dimensions,
                "found_at": row[time_column],
                "figure": row[metric_column],
            }


COMPOSED_JOBS = {job.__name__: job for job in (requests_to_reports, requests_to_hunts)}
