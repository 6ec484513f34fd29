"""End-to-end jobs that run a collector and then process the stores it populated.

With `ingest=False`, each job skips ingestion and uses the existing stores in `output_dir`.
"""

import datetime
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettrail.collectors import legacy_receipts_table
from fleettrail.concurrency import run_concurrently
from fleettrail.folders import Folder
from fleettrail.operators import hunting, recovery
from fleettrail.operators.clock import resolve_as_of_time
from fleettrail.operators.joins import union_all
from fleettrail.plans.collection import (
    fanout_with_sink_failures,
    ingest_requests,
    legacy_ingest,
)
from fleettrail.schemas import LONG, TIMESTAMP, make_schema, make_string_schema
from fleettrail.scratch import new_checkpoint_path, materialize
from fleettrail.sinks.delivery import EventStores
from fleettrail.sinks.hunting_store import open_hunting_table, open_legacy_hunting_table
from fleettrail.sinks.published_reports import PublishedReports
from fleettrail.sinks.reporting_store import ReportingStore
from fleettrail.sinks.tables import publish
from fleettrail.sources.tables import read_table

# Source columns for `found_at` and `figure` in the combined findings, by hunt.
_HUNT_MEASURES = {
    "recent_domains_by_user": ("last_visit", "visit_count"),
    "dangerous_downloads": ("event_time", "recency_rank"),
    "new_domains_24h": ("first_visit", "visit_count"),
    "device_timeline": ("timeline_time", "step_no"),
    "user_device_correlation": ("last_seen", "device_count"),
    "recent_legacy_records": ("time_generated", "recency_rank"),
}
# Source columns for `first_time`, `last_time` and `figure` in the combined result, by report.
_REPORT_MEASURES = {
    "active_sessions": ("login_time", "last_seen", None),
    "device_login_history": ("session_start_time", "session_end_time", None),
    "user_device_attribution": ("first_seen", "last_seen", "session_count"),
    "domain_usage_by_user": ("first_visit", "last_visit", "visit_count"),
    "session_timeline": ("event_time", None, "step_no"),
    "device_usage_daily": ("first_seen", "last_seen", "session_count"),
}


def requests_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ingest: bool = True,
) -> DataFrame:
    """Run the collector, refresh the six tables in `reports`, and return their union.

    A new store is seeded from the stored tables, and its reports are published immediately.
    Requests are then ingested with `ingest_requests`, and the reports are refreshed with the new
    data. Later Spark sessions can query them by name after calling `register_report_views`. Each
    result row has its `report` name, dimension columns, two main timestamps and main metric.
    """
    output_dir = _resolve_stores_dir(spark, output_dir, ingest, "reporting")
    seed_table_names = ("stored_sessions", "stored_activity") if ingest else ()
    seed_dfs = (read_table(spark, data_dir, name) for name in seed_table_names)
    store = ReportingStore(spark, f"{output_dir}/reporting", *seed_dfs)
    reports = PublishedReports(store, f"{output_dir}/reports")
    if ingest:
        store.copy_stored_tables()
        reports.refresh()
        ingest_requests(spark, data_dir, output_dir)
    reports.refresh()
    return _union_results(
        "report",
        {name: reports.read(name) for name in _REPORT_MEASURES},
        ("user_email", "directory_device_id", "device_serial", "domain", "event_type"),
        make_schema(first_time=TIMESTAMP, last_time=TIMESTAMP, figure=LONG),
        _REPORT_MEASURES,
    )


def requests_to_hunts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ingest: bool = True,
    hunts: Sequence[str] = tuple(_HUNT_MEASURES),
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Run both collectors, then the routine hunts on their hunting tables; return the findings.

    The reporting store is skipped, so the hunting tables are the only history searched. `as_of`
    defaults to the relevant collector's latest request time or, with `ingest=False`, the latest
    stored one. Each hunt's full result is published to `hunts/NAME`, where `event_id` combines the
    collector time, the request and the event's position in the request body. Each finding has its
    `hunt` name, dimension columns, timestamp and main metric.
    """
    if not hunts or not set(hunts) <= set(_HUNT_MEASURES):
        raise ValueError(f"choose hunts among {', '.join(_HUNT_MEASURES)}")
    output_dir = _resolve_stores_dir(
        spark, output_dir, ingest, "hunting", "legacy_hunting"
    )
    if ingest:
        run_concurrently(
            spark,
            lambda: ingest_requests(
                spark, data_dir, output_dir, reporting_enabled=False
            ),
            lambda: legacy_ingest(spark, data_dir, output_dir),
        )
    events = hunting.hunting_records_to_events(
        open_hunting_table(spark, f"{output_dir}/hunting").read()
    )
    as_of_time = resolve_as_of_time(
        as_of, read_table(spark, data_dir, "request_envelopes") if ingest else events
    )

    def get_recent_legacy_records() -> DataFrame:
        receipts = legacy_receipts_table(spark, f"{output_dir}/legacy_receipts").read()
        records = open_legacy_hunting_table(
            spark, f"{output_dir}/legacy_hunting"
        ).read()
        return hunting.filter_recent_records(
            records, resolve_as_of_time(as_of, receipts)
        )

    hunt_queries: dict[str, Callable[[], DataFrame]] = {
        "recent_domains_by_user": lambda: hunting.recent_domains_by_user(
            events, as_of_time
        ),
        "dangerous_downloads": lambda: hunting.dangerous_downloads(events),
        "new_domains_24h": lambda: hunting.find_new_domains(
            events, events.limit(0), as_of_time
        ),
        "device_timeline": lambda: hunting.device_timeline(events),
        "user_device_correlation": lambda: hunting.user_device_correlation(events),
        "recent_legacy_records": get_recent_legacy_records,
    }

    def run_hunt(name: str) -> tuple[str, DataFrame]:
        return name, publish(hunt_queries[name](), f"{output_dir}/hunts/{name}")

    return _union_results(
        "hunt",
        dict(
            run_concurrently(
                spark,
                *(partial(run_hunt, name) for name in hunt_queries if name in hunts),
            )
        ),
        ("user_email", "directory_device_id", "domain", "event_type", "url"),
        make_schema(found_at=TIMESTAMP, figure=LONG),
        _HUNT_MEASURES,
    )


def hunting_store_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ingest: bool = True,
    repair: bool = True,
) -> DataFrame:
    """Backfill missing `hunting` records from `normalized`, for example after an outage.

    Events are first delivered with `fanout_with_sink_failures`. The two stores are then compared
    on all record fields and on occurrence counts, so duplicates from re-sent events are preserved.
    The files have no request or event ids, so restored records have none either.

    Returns, per day and key, the record counts in the files and in the table before and after the
    repair, the number restored, and the first and last collector time of the missing records.
    With `repair=False`, the job only reports differences. The repair is idempotent.
    """
    output_dir = _resolve_stores_dir(spark, output_dir, ingest, "normalized")
    if ingest:
        fanout_with_sink_failures(spark, data_dir, output_dir)
    stores = EventStores(spark, output_dir)
    # Materialize first: aggregating in each of the many file scan tasks uses far more memory.
    normalized_records = materialize(stores.normalized.read_records())
    hunting_before = stores.hunting.read()
    differences = materialize(recovery.diff_records(normalized_records, hunting_before))
    missing_records = recovery.expand_missing_records(differences)
    if repair and not missing_records.isEmpty():
        stores.hunting.append(union_all(hunting_before.limit(0), missing_records))
    return recovery.repair_summary(hunting_before, differences, stores.hunting.read())


def _resolve_stores_dir(
    spark: SparkSession, output_dir: str | None, ingest: bool, *any_of: str
) -> str:
    if ingest:
        return output_dir or new_checkpoint_path(spark, "collector")
    if not output_dir or not set(any_of) & set(Folder(spark, output_dir).names()):
        raise FileNotFoundError(
            f"output_dir must name a folder with {' or '.join(any_of)} in it"
        )
    return output_dir


def _union_results(
    label_column: str,
    tables: Mapping[str, DataFrame],
    dimension_columns: Sequence[str],
    measure_schema: StructType,
    measure_columns: Mapping[str, Sequence[str | None]],
) -> DataFrame:
    """Union all tables under a common schema, filling missing columns with nulls."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        source_columns = [*dimension_columns, *measure_columns[name]]
        target_fields = [*make_string_schema(dimension_columns), *measure_schema]
        values = (
            F.col(source) if source in df.columns else F.lit(None)
            for source in source_columns
        )
        columns = (
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, target_fields)
        )
        return df.select(F.lit(name).alias(label_column), *columns)

    return union_all(*(align_schema(name, df) for name, df in tables.items()))
