"""Streaming jobs for session lifecycle events, session upserts and gap-based sessionization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.concurrency import run_concurrently
from fleettrail.functions.events import has_device, has_event_time
from fleettrail.functions.times import MINUTE, micros_between, utc_date
from fleettrail.operators.pruning import DatePruner
from fleettrail.operators.sessionize import (
    DEVICE_STATE_SCHEMA,
    SIGNAL_ORDER,
    assign_sessions,
    get_latest_device_states,
    lifecycle_events,
)
from fleettrail.operators.store_rows import (
    ATTRIBUTION_COLUMNS,
    to_session_rows,
    merge_sessions,
)
from fleettrail.operators.stretches import merge_intervals, bucket_intervals
from fleettrail.schemas import INT, LONG, STRING, TIMESTAMP, make_schema
from fleettrail.scratch import materialize
from fleettrail.sinks.reporting_store import ReportingStore
from fleettrail.sinks.tables import AppendTable, KeyedTable
from fleettrail.streaming.runner import AggregatingJob, StreamJob
from fleettrail.vocabulary import TIMEOUT_MINUTES

LIFECYCLE_EVENTS = make_schema(
    signal_id=LONG,
    step=INT,
    device_key=LONG,
    session_no=LONG,
    session_id=STRING,
    event_type=STRING,
    event_time=TIMESTAMP,
    user_email=STRING,
)
INACTIVITY_SESSIONS = make_schema(
    directory_device_id=STRING,
    start_time=TIMESTAMP,
    last_time=TIMESTAMP,
    event_count=LONG,
)


class SessionLifecycle(StreamJob):
    """Appends each signal's lifecycle events to `events`, keeping one state row per device."""

    source = "browser_signals"
    columns = ("device_key", *SIGNAL_ORDER, "signal_type", "user_email")
    order = SIGNAL_ORDER

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout_minutes: int = TIMEOUT_MINUTES.default,
    ):
        super().__init__(spark, path)
        self.events = AppendTable(spark, f"{path}/events", LIFECYCLE_EVENTS)
        self._devices = KeyedTable(
            spark, f"{path}/device_states", DEVICE_STATE_SCHEMA, ["device_key"]
        )
        self._timeout_minutes = timeout_minutes

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        state_df = self._devices.lookup(batch_df.select("device_key"), before=load_id)
        sessionized_df = materialize(
            assign_sessions(batch_df, self._timeout_minutes, carried=state_df)
        )
        run_concurrently(
            self.spark,
            lambda: self.events.append(lifecycle_events(sessionized_df), load_id),
            lambda: self._devices.upsert(
                get_latest_device_states(sessionized_df), load_id
            ),
        )


class SessionsUpsert(AggregatingJob):
    """Upserts the sessions updated by each micro-batch into the reporting store."""

    columns = ATTRIBUTION_COLUMNS

    def __init__(self, spark: SparkSession, path: str, stored_sessions: DataFrame):
        super().__init__(
            spark, path, ReportingStore(spark, f"{path}/reporting").sessions
        )
        self._stored_sessions = stored_sessions

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return merge_sessions(
            to_session_rows(stream_df), self.seed(self._stored_sessions)
        )


class InactivitySessions(StreamJob):
    """Maintains `sessions` by splitting each device's events on inactivity gaps in event time.

    A late event may extend a session or merge two, in which case their rows are replaced. The
    table is keyed by time first, so each batch reads only the affected dates.
    """

    _DEVICE = ["directory_device_id"]
    columns = (*_DEVICE, "event_time")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout_minutes: int = TIMEOUT_MINUTES.default,
    ):
        super().__init__(spark, path)
        key_columns = ["start_time", "last_time", *self._DEVICE]
        self.sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            INACTIVITY_SESSIONS,
            key_columns,
            bucket_by=self._DEVICE,
        )
        self._gap = timeout_minutes * MINUTE

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_event_time() & has_device())

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        intervals_df = materialize(
            bucket_intervals(batch_df, self._DEVICE, "event_time", self._gap)
        )
        date_pruner = DatePruner(
            intervals_df, utc_date("start_time"), utc_date("last_time")
        )
        time_bounds_df = intervals_df.groupBy(*self._DEVICE).agg(
            F.min("start_time").alias("earliest"), F.max("last_time").alias("latest")
        )
        candidates_df = (
            self.sessions.lookup(intervals_df.select(*self._DEVICE), before=load_id)
            .filter(date_pruner.are_near("start_time", "last_time", self._gap))
            .join(time_bounds_df, self._DEVICE)
            .filter(micros_between("last_time", "earliest") <= self._gap)
            .filter(micros_between("latest", "start_time") <= self._gap)
            .select(*INACTIVITY_SESSIONS.names)
        )
        merged_df = merge_intervals(
            intervals_df.unionByName(candidates_df), self._DEVICE, self._gap
        )
        self.sessions.upsert(merged_df, load_id, remove=candidates_df)
