"""Streaming alerts that correlate events within a session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.concurrency import run_concurrently
from fleettrail.functions.events import ARRIVAL_ORDER, has_session, is_event_type
from fleettrail.functions.times import MINUTE, SECOND, micros_between, utc_date
from fleettrail.operators.clock import resolve_as_of_time
from fleettrail.operators.joins import join_null_safe
from fleettrail.operators.ordered import OrderedGroups, next_value, running_count
from fleettrail.operators.pruning import DatePruner
from fleettrail.operators.sequences import (
    VERDICT_COLUMNS,
    accepted_warnings,
    download_verdicts,
)
from fleettrail.schemas import LONG, STRING, TIMESTAMP, project_schema, make_schema
from fleettrail.scratch import materialize
from fleettrail.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from fleettrail.streaming.runner import StreamJob
from fleettrail.vocabulary import CLOSING_TYPES, TIMEOUT_MINUTES

DOWNLOAD_ALERTS_SCHEMA = make_schema(
    event_id=LONG,
    session_id=STRING,
    user_email=STRING,
    directory_device_id=STRING,
    url=STRING,
    download_danger=STRING,
    warned_at=TIMESTAMP,
    accepted_at=TIMESTAMP,
)
SILENCE_ALERTS_SCHEMA = make_schema(
    event_id=LONG,
    session_id=STRING,
    silent_since=TIMESTAMP,
    user_email=STRING,
    directory_device_id=STRING,
)


class DownloadAlerts(StreamJob):
    """Maintains the `alerts` table of download warnings that the user overrode.

    Warnings and acceptances may arrive out of order and arbitrarily far apart, so all of them are
    retained. A late-arriving acceptance with an earlier event time updates the alert.
    """

    columns = (*VERDICT_COLUMNS, "event_type")

    def __init__(self, spark: SparkSession, path: str, within_seconds: int = 60):
        super().__init__(spark, path)
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", DOWNLOAD_ALERTS_SCHEMA, ["event_id"]
        )
        schema = project_schema(self.source, VERDICT_COLUMNS)
        key_cols = ["event_time", "session_id", "event_id"]
        self._verdicts = KeyedTable(
            spark, f"{path}/verdicts", schema, key_cols, bucket_by=["session_id"]
        )
        self._within_seconds = within_seconds

    def transform(self, stream: DataFrame) -> DataFrame:
        return download_verdicts(stream)

    def process(self, batch: DataFrame, load_id: str) -> None:
        window_micros = self._within_seconds * SECOND
        batch = materialize(batch)
        pruner = DatePruner(batch, utc_date("event_time"))
        prior_verdicts = self._verdicts.lookup(
            batch.select("session_id"), before=load_id
        )
        # The batch can affect warnings up to one window away, and each looks one window ahead.
        prior_verdicts = prior_verdicts.filter(
            pruner.are_near("event_time", margin=2 * window_micros)
        )

        def upsert_alerts() -> None:
            verdicts = materialize(batch.unionByName(prior_verdicts))
            alerts = accepted_warnings(verdicts, self._within_seconds)
            self.alerts.upsert(
                alerts.filter(pruner.are_near("warned_at", margin=window_micros)),
                load_id,
            )

        run_concurrently(
            self.spark, upsert_alerts, lambda: self._verdicts.upsert(batch, load_id)
        )


class SilentSessionAlerts(StreamJob):
    """Appends to `alerts` each event after which an open session exceeds the inactivity timeout.

    The current time is the latest arrival time of any event. State consists of closed session ids
    and each open session's last event, kept until another event arrives or it triggers an alert.
    """

    _LAST_EVENT = (*ARRIVAL_ORDER, "session_id", "user_email", "directory_device_id")
    columns = (*_LAST_EVENT, "event_type")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout_minutes: int = TIMEOUT_MINUTES.default,
    ):
        super().__init__(spark, path)
        self.alerts = AppendTable(spark, f"{path}/alerts", SILENCE_ALERTS_SCHEMA)
        self._closed = KeyedTable(
            spark, f"{path}/closed", make_schema(session_id=STRING), ["session_id"]
        )
        self._waiting = SnapshotTable(
            spark, f"{path}/waiting", project_schema(self.source, self._LAST_EVENT)
        )
        self._timeout = timeout_minutes * MINUTE

    def process(self, batch: DataFrame, load_id: str) -> None:
        session_events = batch.filter(has_session())
        closed_sessions = self._closed.lookup(
            session_events.select("session_id"), before=load_id
        )
        events = join_null_safe(
            session_events, closed_sessions, ["session_id"], "left_anti"
        ).unionByName(self._waiting.read(before=load_id), allowMissingColumns=True)
        is_closing = is_event_type(*CLOSING_TYPES)
        events = OrderedGroups(session_events, ["session_id"], ARRIVAL_ORDER).scan(
            events,
            closings=running_count(is_closing),
            next_arrival=next_value("received_at"),
        )
        inactive_until = F.coalesce("next_arrival", resolve_as_of_time(None, batch))
        outcome = (
            F.when(
                F.col("closings") > 0,
                F.when(is_closing & (F.col("closings") == 1), "closes"),
            )
            .when(
                micros_between("received_at", inactive_until) > self._timeout, "alerts"
            )
            .when(F.col("next_arrival").isNull(), "waits")
        )
        classified_events = materialize(
            events.withColumn("outcome", outcome).filter("outcome is not null")
        )
        alerts = classified_events.filter("outcome = 'alerts'").withColumnRenamed(
            "received_at", "silent_since"
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(alerts, load_id),
            lambda: self._closed.upsert(
                classified_events.filter("outcome = 'closes'"), load_id
            ),
            lambda: self._waiting.replace(
                classified_events.filter("outcome = 'waits'"), load_id
            ),
        )
