"""The six dashboard reports, materialized as tables with stable names."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleettrail.concurrency import run_concurrently
from fleettrail.operators import reports
from fleettrail.operators.joins import join_null_safe
from fleettrail.operators.pruning import DatePruner
from fleettrail.schemas import ACTIVITY, DATE, SESSIONS_SCHEMA, STRING, make_schema
from fleettrail.scratch import materialize, scratch_scope
from fleettrail.sinks.reporting_store import ReportingStore
from fleettrail.sinks.tables import KeyedTable, empty_dataframe, read_published

_Inputs = tuple[DataFrame, DataFrame]
_SESSION_DAYS_SCHEMA = make_schema(session_id=STRING, event_date=DATE)
# Activity columns read by the daily device report, the domain report and all reports combined.
_OWNER_COLUMNS = ("session_id", "user_email", "directory_device_id")
_USAGE_COLUMNS = (*_OWNER_COLUMNS, "event_type", "event_time")
_VISIT_COLUMNS = (*_USAGE_COLUMNS, "url", "domain")
_REPORT_COLUMNS = (
    *_VISIT_COLUMNS,
    "activity_id",
    "title",
    "download_file_name",
    "download_danger",
)


class _SessionChanges(NamedTuple):
    """Incremental refresh inputs for the sessions that gained activity in a set of loads."""

    sessions: DataFrame
    # All activity for these sessions, both existing and new.
    activity: DataFrame
    # Distinct (date, session, user, device) combinations in that activity.
    owners: DataFrame
    # Activity for all sessions on those dates, read with partition pruning.
    same_days: DataFrame


def _get_session_inputs(_: ReportingStore, changed: _SessionChanges) -> _Inputs:
    return changed.sessions, changed.activity


def _get_user_device_inputs(store: ReportingStore, changed: _SessionChanges) -> _Inputs:
    join_keys = ["user_email", "directory_device_id"]
    affected_pairs = changed.sessions.select(*join_keys).distinct()
    return (
        join_null_safe(store.sessions.read(), affected_pairs, join_keys, "left_semi"),
        changed.activity,
    )


def _get_user_day_inputs(store: ReportingStore, changed: _SessionChanges) -> _Inputs:
    return empty_dataframe(store.spark, SESSIONS_SCHEMA), _get_affected_activity(
        "user_email", changed
    ).select(*_VISIT_COLUMNS)


def _get_device_day_inputs(store: ReportingStore, changed: _SessionChanges) -> _Inputs:
    activity = materialize(
        _get_affected_activity("directory_device_id", changed).select(*_USAGE_COLUMNS)
    )
    return store.sessions.lookup(activity.select("session_id")), activity


def _get_affected_activity(owner_col: str, changed: _SessionChanges) -> DataFrame:
    """Return all activity for the (date, user) or (date, device) groups that changed."""
    groups = materialize(changed.owners.select("event_date", owner_col).distinct())
    return _filter_activity_by_groups(changed.same_days, groups)


def _filter_activity_by_groups(activity: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the activity rows that match `groups`, using a null-safe semi join."""
    return join_null_safe(activity, groups, groups.columns, "left_semi")


class _Report(NamedTuple):
    """A report's key, its computation and its input selector for incremental refreshes."""

    key: Sequence[str]
    compute: Callable[[DataFrame, DataFrame], DataFrame]
    affected: Callable[[ReportingStore, _SessionChanges], _Inputs]


REPORTS = {
    "active_sessions": _Report(
        ["session_id"], reports.active_sessions, _get_session_inputs
    ),
    "device_login_history": _Report(
        ["session_id"], reports.device_login_history, _get_session_inputs
    ),
    "user_device_attribution": _Report(
        ["user_email", "directory_device_id"],
        lambda sessions, _: reports.user_device_attribution(sessions),
        _get_user_device_inputs,
    ),
    "domain_usage_by_user": _Report(
        reports.DOMAIN_USAGE_KEY,
        lambda _, activity: reports.domain_usage_by_user(activity),
        _get_user_day_inputs,
    ),
    "session_timeline": _Report(
        ["session_id", "activity_id"],
        lambda _, activity: reports.session_timeline(activity),
        _get_session_inputs,
    ),
    "device_usage_daily": _Report(
        ["usage_date", "directory_device_id"],
        reports.device_usage_daily,
        _get_device_day_inputs,
    ),
}


def register_report_views(spark: SparkSession, path: str) -> None:
    """Register each report under `path` as a temp view of the same name, in any Spark session."""
    for name in REPORTS:
        read_published(spark, f"{path}/{name}").createOrReplaceTempView(name)


class PublishedReports:
    """Report tables derived from a reporting store, each stored under `path/NAME`."""

    def __init__(self, store: ReportingStore, path: str):
        self._store = store
        empty_inputs = empty_dataframe(store.spark, SESSIONS_SCHEMA), empty_dataframe(
            store.spark, ACTIVITY
        )
        self._tables = {
            name: KeyedTable(
                store.spark,
                f"{path}/{name}",
                report.compute(*empty_inputs).schema,
                report.key,
            )
            for name, report in REPORTS.items()
        }
        # Index of the date partitions that contain each session's earlier activity.
        self._session_days = KeyedTable(
            store.spark,
            f"{path}/session_days",
            _SESSION_DAYS_SCHEMA,
            _SESSION_DAYS_SCHEMA.names,
            bucket_by=["session_id"],
        )

    def read(self, name: str) -> DataFrame:
        return self._tables[name].read()

    def refresh(self) -> None:
        """Process the store's new loads, recomputing only the affected sessions and dates."""
        load_ids = [load.load_id for load in self._store.activity.loads()]
        if not load_ids:
            return
        # An interrupted refresh can leave each report with a different backlog of loads.
        unprocessed_by_report = {
            name: _get_unprocessed_load_ids(table, load_ids)
            for name, table in self._tables.items()
        }
        if unprocessed_ids := _get_unprocessed_load_ids(self._session_days, load_ids):
            session_days = (
                self._store.activity.read(*unprocessed_ids)
                .select(*_SESSION_DAYS_SCHEMA.names)
                .distinct()
            )
            self._session_days.upsert(session_days, load_ids[-1])
        with scratch_scope():
            changes_by_load_ids = {
                unprocessed_ids: self._changed_activity(unprocessed_ids)
                for unprocessed_ids in set(unprocessed_by_report.values())
                if 0 < len(unprocessed_ids) < len(load_ids)
            }
            updates = [
                partial(
                    self._update,
                    name,
                    changes_by_load_ids.get(unprocessed_ids),
                    load_ids[-1],
                )
                for name, unprocessed_ids in unprocessed_by_report.items()
                if unprocessed_ids
            ]
            run_concurrently(self._store.spark, *updates)
        self._drop_expired_sessions(load_ids)

    def _drop_expired_sessions(self, activity_load_ids: list[str]) -> None:
        """Delete from `active_sessions` the sessions closed by loads that added no activity."""
        ids_with_activity = set(activity_load_ids)
        sessions = self._store.sessions
        if expiry_loads := [
            load for load in sessions.loads() if load.load_id not in ids_with_activity
        ]:
            table = self._tables["active_sessions"]
            ended_sessions = table.read().join(
                sessions.read().filter("is_active"), "session_id", "left_anti"
            )
            table.upsert(
                ended_sessions.limit(0),
                f"expiry-{expiry_loads[-1].load_id}",
                remove=ended_sessions,
            )

    def _changed_activity(self, load_ids: Sequence[str]) -> _SessionChanges:
        """Find the sessions affected by the loads and their activity, for reuse across reports."""
        table = self._store.activity
        session_days = materialize(
            self._session_days.lookup(table.read(*load_ids).select("session_id"))
        )
        pruned_activity = table.read().filter(
            DatePruner(session_days, "event_date").include("event_date")
        )
        activity = materialize(
            _filter_activity_by_groups(pruned_activity, session_days).select(
                "event_date", *_REPORT_COLUMNS
            )
        )
        owners = materialize(activity.select("event_date", *_OWNER_COLUMNS).distinct())
        sessions = materialize(self._store.sessions.lookup(owners.select("session_id")))
        return _SessionChanges(sessions, activity, owners, pruned_activity)

    def _update(self, name: str, changed: _SessionChanges | None, load_id: str) -> None:
        report, ended_sessions = REPORTS[name], None
        if changed is None:
            inputs = self._store.sessions.read(), self._store.activity.read()
        else:
            inputs = report.affected(self._store, changed)
            if name == "active_sessions":
                ended_sessions = inputs[0].filter("not is_active")
        self._tables[name].upsert(
            report.compute(*inputs), load_id, remove=ended_sessions
        )


def _get_unprocessed_load_ids(
    table: KeyedTable, load_ids: list[str]
) -> tuple[str, ...]:
    committed_ids = {load.load_id for load in table.loads()}
    processed_count = max(
        (n for n, load_id in enumerate(load_ids, 1) if load_id in committed_ids),
        default=0,
    )
    return tuple(load_ids[processed_count:])
