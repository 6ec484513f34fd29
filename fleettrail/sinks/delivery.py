"""Fan-out of admitted events to the four stores, with a receipt per request."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleettrail.concurrency import run_concurrently
from fleettrail.functions.events import ARRIVAL_ORDER
from fleettrail.operators.filing import PARTITION_COLUMNS
from fleettrail.operators.joins import union_all
from fleettrail.operators.normalize import normalize
from fleettrail.schemas import LONG, STRING, make_schema
from fleettrail.scratch import materialize
from fleettrail.sinks.errors import HUNTING_FAILURE, REPORTING_FAILURE, ErrorTable
from fleettrail.sinks.hunting_store import open_hunting_table
from fleettrail.sinks.isolation import DailyOutage, write_with_retries, is_during_outage
from fleettrail.sinks.landing import NormalizedZone, RawZone
from fleettrail.sinks.loads import published_together
from fleettrail.sinks.reporting_store import ReportingStore
from fleettrail.sinks.tables import AppendTable

ALL_STORES = ("raw", "normalized", "sessions", "activity", "hunting")
DELIVERIES_SCHEMA = make_schema(
    request_id=STRING,
    accepted=LONG,
    raw_writes=LONG,
    normalized_writes=LONG,
    sql_writes=LONG,
    hunting_writes=LONG,
    errors=ArrayType(STRING),
)


class StoreAvailability(NamedTuple):
    """Whether writes to a store are enabled, and its known outage windows."""

    enabled: bool = True
    outages: Sequence[DailyOutage] = ()


class _PendingLoad:
    """A pending table load of the events that match the `takes` predicate."""

    def __init__(
        self,
        table: AppendTable,
        availability: StoreAvailability,
        load_id: str,
        request_id: str,
        predicate: Column,
    ):
        self._table, self._switch = table, availability
        self._load_id = load_id
        self._request_id = request_id
        self.takes = predicate & ~is_during_outage(availability.outages, "request_time")
        self.is_new = self._is_readable() and not table.find(load_id)

    def is_published(self) -> bool:
        return self._is_readable() and self._table.find(self._load_id) is not None

    def read_requests(self) -> DataFrame:
        """Return the `request_id` of each row that this load wrote to the table."""
        return self._table.read(self._load_id).select(
            F.col(self._request_id).alias("request_id")
        )

    def _is_readable(self) -> bool:
        return self._switch.enabled and write_with_retries(self._table.loads) is None


class EventStores:
    """Raw files, normalized files, the reporting store and the hunting table under `path`.

    The raw and normalized files are the source of truth, so delivery fails if they cannot be
    written. The other two stores can be rebuilt from them, so their failures are only logged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored_sessions: DataFrame | None = None,
        stored_activity: DataFrame | None = None,
        reporting: StoreAvailability = StoreAvailability(),
        hunting: StoreAvailability = StoreAvailability(),
    ):
        self.spark = spark
        self.path = path
        self.raw = RawZone(spark, f"{path}/raw")
        self.normalized = NormalizedZone(spark, f"{path}/normalized")
        self.reporting = ReportingStore(
            spark, f"{path}/reporting", stored_sessions, stored_activity
        )
        self.hunting = open_hunting_table(spark, f"{path}/hunting")
        self.errors = ErrorTable(spark, f"{path}/errors")
        self._reporting_switch = reporting
        self._hunting_switch = hunting

    def deliver(
        self,
        events: DataFrame,
        load_id: str,
        order_by: Sequence[str] = ARRIVAL_ORDER,
        mixed_events: DataFrame | None = None,
    ) -> DataFrame:
        """Write the events to every store and return a receipt per request.

        `events` is the output of `partition_events` and should be materialized, since every store
        reads it. Its `storable` column is false for events that the reporting store rejects. See
        `LandingZone.land` for how `mixed_events` is used.
        """
        records = normalize(events)
        mixed_records = None if mixed_events is None else normalize(mixed_events)
        # Write both zones concurrently, but publish normalized records only after their raw lines.
        with published_together(self.normalized):
            run_concurrently(
                self.spark,
                lambda: self.raw.land(events, load_id, mixed_events),
                lambda: self.normalized.land(records, load_id, mixed_records),
            )

        activity = self.reporting.activity
        storable = F.col("storable")
        reporting_load = _PendingLoad(
            activity, self._reporting_switch, load_id, "correlation_id", storable
        )
        hunting_load = _PendingLoad(
            self.hunting, self._hunting_switch, load_id, "request_id", F.lit(True)
        )

        def write_reporting() -> None:
            if self._reporting_switch.enabled:
                self.reporting.load(
                    events.filter(reporting_load.takes), load_id, order_by
                )

        def write_hunting() -> None:
            if self._hunting_switch.enabled:
                self.hunting.append(records.filter(hunting_load.takes), load_id)

        reporting_error, hunting_error = run_concurrently(
            self.spark,
            lambda: write_with_retries(write_reporting),
            lambda: write_with_retries(write_hunting),
        )
        failures = F.array_compact(
            F.array(
                _delivery_error(
                    REPORTING_FAILURE, self._reporting_switch, "stored", reporting_error
                ),
                _delivery_error(
                    HUNTING_FAILURE,
                    self._hunting_switch,
                    "hunting_writes",
                    hunting_error,
                ),
            )
        )
        write_counts = self._count_writes(
            events, {"stored": reporting_load, "hunting_writes": hunting_load}
        )
        requests = materialize(write_counts.withColumn("failures", failures))
        self.errors.log(
            requests.select("request_id", "received_at", F.inline("failures")),
            load_id,
            F.col("layer"),
            F.col("code"),
            F.col("message"),
        )
        accepted = F.col("accepted")
        return requests.select(
            "request_id",
            "accepted",
            accepted.alias("raw_writes"),
            accepted.alias("normalized_writes"),
            # One session write and one activity write per event; partially stored requests report 0.
            F.when(F.col("stored") == accepted, 2 * accepted)
            .otherwise(0)
            .alias("sql_writes"),
            "hunting_writes",
            F.transform("failures", lambda f: F.concat_ws(":", f.layer, f.code)).alias(
                "errors"
            ),
            self.raw.folder(load_id).alias("raw_path"),
        )

    def _count_writes(
        self, events: DataFrame, loads: Mapping[str, _PendingLoad]
    ) -> DataFrame:
        """Count each request's accepted events and how many were actually written to each table.

        Loads are published atomically, so a new load contains exactly the events that match its
        predicate. A load from an earlier run is read back, since that run may have had different
        outage windows.
        """
        flags = {"accepted": F.lit(True), **dict.fromkeys(loads, F.lit(False))}
        previous_writes = []
        for name, load in loads.items():
            if not load.is_published():
                continue
            if load.is_new:
                flags[name] = load.takes
            else:
                previous_writes.append(
                    load.read_requests().withColumn(name, F.lit(True))
                )
        partition_info = F.struct("received_at", *PARTITION_COLUMNS).alias("place")
        flagged_rows = union_all(
            events.withColumns(flags).select("request_id", partition_info, *flags),
            *previous_writes,
        )
        counts = [F.count_if(name).alias(name) for name in flags]
        return (
            flagged_rows.groupBy("request_id")
            .agg(F.min("place").alias("place"), *counts)
            .select("*", "place.*")
            .drop("place")
        )


def _delivery_error(
    error_type: tuple[str, str],
    availability: StoreAvailability,
    count_column: str,
    error: str | None,
) -> Column:
    """Return an error struct if an enabled store is missing any of a request's events, else null."""
    message = F.when(
        is_during_outage(availability.outages, "received_at"), "The store is down."
    ).otherwise(error or "A value is over its stored limit.")
    layer, code = error_type
    return F.when(
        F.lit(availability.enabled) & (F.col(count_column) < F.col("accepted")),
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit(code).alias("code"),
            message.alias("message"),
        ),
    )
