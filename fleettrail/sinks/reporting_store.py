"""The reporting store: a sessions table and an append-only table of session activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettrail.concurrency import run_concurrently
from fleettrail.functions.events import ARRIVAL_ORDER
from fleettrail.operators.numbering import number_rows
from fleettrail.operators.store_rows import (
    to_session_rows,
    merge_sessions,
    to_store_rows,
)
from fleettrail.schemas import ACTIVITY, BOOLEAN, LONG, SESSIONS_SCHEMA, make_schema
from fleettrail.scratch import materialize, scratch_scope
from fleettrail.sinks.loads import published_together
from fleettrail.sinks.tables import AppendTable, DatePartitioning, KeyedTable

ACTIVITY_PARTITIONING = DatePartitioning(
    "event_date", "event_time", sorted_by=("directory_device_id", "event_time")
)
# Row lineage columns. Both are null in the store's seed rows.
_LINEAGE_SCHEMA = make_schema(event_id=LONG, session_minted=BOOLEAN)
_INITIAL_LOAD_ID = "initial"


class ReportingStore:
    """Sessions and activity tables under `path`, optionally seeded from existing tables.

    Write methods take admitted events and a load ID, and skip loads that are already committed.
    `order_by` lists the columns that sort events by arrival; activity IDs follow that order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored_sessions: DataFrame | None = None,
        stored_activity: DataFrame | None = None,
    ):
        self.spark = spark
        self.sessions = KeyedTable(
            spark, f"{path}/sessions", SESSIONS_SCHEMA, ["session_id"], stored_sessions
        )
        self.activity = AppendTable(
            spark,
            f"{path}/activity",
            StructType([*ACTIVITY, *_LINEAGE_SCHEMA]),
            ACTIVITY_PARTITIONING,
        )
        self._stored_activity = stored_activity

    def load(
        self,
        events: DataFrame,
        load_id: str,
        order_by: Sequence[str] = ARRIVAL_ORDER,
        *,
        backdated: bool = False,
    ) -> None:
        """Write the events to both tables. If either write fails, neither is published."""
        with published_together(self.sessions, self.activity):
            run_concurrently(
                self.spark,
                lambda: self.upsert_sessions(
                    events, load_id, order_by, backdated=backdated
                ),
                lambda: self.append_activity(events, load_id, order_by),
            )

    def add_history(
        self,
        sessions: DataFrame,
        activity: DataFrame,
        load_id: str,
        order_by: Sequence[str],
    ) -> None:
        """Like `load`, but for new sessions and activity that already use the tables' columns."""
        lineage = {"event_id": F.lit(None).cast(LONG), "session_minted": F.lit(True)}
        with published_together(self.sessions, self.activity):
            run_concurrently(
                self.spark,
                lambda: self.sessions.upsert(sessions, load_id),
                lambda: self._append(activity.withColumns(lineage), load_id, order_by),
            )

    def copy_stored_tables(self) -> None:
        """Seed a new store immediately instead of during its first load."""

        def copy_sessions() -> None:
            if not self.sessions.loads():
                self.sessions.replace(self.sessions.read(), _INITIAL_LOAD_ID)

        with published_together(self.sessions, self.activity):
            run_concurrently(self.spark, copy_sessions, self._copy_stored_activity)

    def upsert_sessions(
        self,
        events: DataFrame,
        load_id: str,
        order_by: Sequence[str] = ARRIVAL_ORDER,
        *,
        backdated: bool = False,
    ) -> None:
        """Insert new sessions and update existing ones; see `merge_sessions`."""
        if self.sessions.find(load_id):
            return
        versions = to_session_rows(events, order_by)
        if self.sessions.is_due_for_snapshot():
            snapshot = merge_sessions(
                versions, self.sessions.read(), backdated=backdated
            )
            self.sessions.replace(snapshot, load_id)
            return
        with scratch_scope():
            updates = materialize(merge_sessions(versions))
            existing = self.sessions.lookup(updates.select("session_id"))
            self.sessions.upsert(
                merge_sessions(updates, existing, backdated=backdated), load_id
            )

    def append_activity(
        self, events: DataFrame, load_id: str, order_by: Sequence[str] = ARRIVAL_ORDER
    ) -> None:
        """Append one row per event, assigning monotonically increasing activity IDs."""
        self._append(to_store_rows(events), load_id, order_by)

    def read_activity(self) -> DataFrame:
        """Return all activity, or the seed activity if nothing has been loaded yet."""
        if self._awaits_stored_activity():
            return self._stored_activity
        return self.activity.read().select(*ACTIVITY.names)

    def _awaits_stored_activity(self) -> bool:
        return self._stored_activity is not None and not self.activity.loads()

    def _append(self, df: DataFrame, load_id: str, order_by: Sequence[str]) -> None:
        if self.activity.find(load_id):
            return
        required_cols = {*self.activity.schema.names, *order_by} - {"activity_id"}
        df = df.select(*(name for name in df.columns if name in required_cols))
        start_id = self._highest_activity_id() + 1
        with scratch_scope():
            numbered, _ = run_concurrently(
                self.spark,
                lambda: number_rows(df, order_by, "activity_id", start_id),
                self._copy_stored_activity,
            )
            self.activity.append(numbered, load_id)

    def _copy_stored_activity(self) -> None:
        if self._awaits_stored_activity():
            null_lineage = {
                field.name: F.lit(None).cast(field.dataType)
                for field in _LINEAGE_SCHEMA
            }
            self.activity.append(
                self._stored_activity.withColumns(null_lineage), _INITIAL_LOAD_ID
            )

    def _highest_activity_id(self) -> int:
        """Return the maximum activity ID, or 0 if there is no activity.

        IDs increase across loads, so the latest non-empty load contains the maximum.
        """
        newest_first = (
            self.activity.read(load.load_id) for load in self.activity.loads()[::-1]
        )
        for df in (
            [self._stored_activity] if self._awaits_stored_activity() else newest_first
        ):
            max_id = df.agg(F.max("activity_id")).first()[0]
            if max_id is not None:
                return max_id
        return 0
