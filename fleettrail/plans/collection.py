"""Jobs that ingest events into the stores or export them downstream.

Append jobs are incremental: a rerun with the same `output_dir` processes and reports only new rows.
Input that modifies a previously ingested row is rejected.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.collectors import Collector, LegacyCollector
from fleettrail.concurrency import run_concurrently
from fleettrail.operators import normalize, packing, recovery, replays
from fleettrail.operators.admission import MAX_SKEW_SECONDS, AdmissionRules
from fleettrail.operators.filing import partition_events
from fleettrail.operators.rate_limit import TokenBucket
from fleettrail.operators.requests import with_request_context
from fleettrail.schemas import NORMALIZED_FIELDS
from fleettrail.scratch import new_checkpoint_path, materialize
from fleettrail.sinks.delivery import (
    ALL_STORES,
    DELIVERIES_SCHEMA,
    EventStores,
    StoreAvailability,
)
from fleettrail.sinks.hunting_store import (
    GENERATED_DATE_PARTITIONING,
    open_hunting_table,
)
from fleettrail.sinks.intake import IngestLedger
from fleettrail.sinks.isolation import DailyOutage
from fleettrail.sinks.landing import NormalizedZone, RawZone
from fleettrail.sinks.tables import AppendTable, empty_dataframe, publish
from fleettrail.sources.tables import read_table

_REPORTING_OUTAGES = (DailyOutage(datetime.time(14, 0), datetime.time(15, 0)),)
_HUNTING_OUTAGES = (DailyOutage(datetime.time(14, 30), datetime.time(16, 0)),)


def _partition_for_landing(events: DataFrame) -> DataFrame:
    return partition_events(with_request_context(events))


def ingest_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests_path: str | None = None,
    settings_path: str | None = None,
    rules: AdmissionRules = AdmissionRules(),
    bucket: TokenBucket = TokenBucket(),
    reporting_enabled: bool = True,
    hunting_enabled: bool = True,
) -> DataFrame:
    """Run the full collector pipeline on a table of requests, and return a receipt for each.

    Requests are validated as in `request_admission`. Admitted events land in `raw` and then
    `normalized`, and are loaded into `reporting` (seeded with a copy of the stored tables) and
    `hunting`. Rejections and failed writes are logged to `errors`.

    A receipt contains the status, the accepted event count, the rows written to each table and
    the raw output directory. The reporting store stops loading a request at its first event with
    an oversized value, in which case the receipt reports no `sql_writes`. Each request is
    processed once and is not reprocessed if the settings change later.
    """
    stores = EventStores(
        spark,
        output_dir or new_checkpoint_path(spark, "collector"),
        read_table(spark, data_dir, "stored_sessions"),
        read_table(spark, data_dir, "stored_activity"),
        reporting=StoreAvailability(reporting_enabled),
        hunting=StoreAvailability(hunting_enabled),
    )
    settings = read_table(spark, data_dir, "collector_settings", settings_path)
    requests = read_table(spark, data_dir, "request_envelopes", requests_path)
    collector = Collector(stores, settings, rules, bucket)
    _, load_id = IngestLedger(spark, stores.path, *ALL_STORES).take(
        requests, collector.ingest
    )
    return collector.receipts.read(load_id)


def legacy_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests_path: str | None = None,
    settings_path: str | None = None,
    max_skew_seconds: int = MAX_SKEW_SECONDS,
    hunting_enabled: bool = True,
) -> DataFrame:
    """Run the full legacy collector pipeline, and return the appended hunting records.

    Requests are validated as in `legacy_admission`. Admitted bodies land unchanged in `legacy`,
    partitioned by day and hour, and are retained even if `legacy_hunting` is disabled or fails.
    That table gets one record per event: its timestamp (falling back to arrival time), user,
    device and payload. The payload's URL, title, state and danger are also extracted into columns.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "legacy-collector")
    collector = LegacyCollector(
        output_dir,
        read_table(spark, data_dir, "collector_settings", settings_path),
        max_skew_seconds,
        hunting_enabled,
    )
    requests = read_table(spark, data_dir, "legacy_envelopes", requests_path)
    _, load_id = IngestLedger(spark, output_dir, "legacy").take(
        requests, collector.ingest
    )
    return collector.hunting.read(load_id).drop(GENERATED_DATE_PARTITIONING.name)


def fanout_with_sink_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reporting_outages: Sequence[DailyOutage] = _REPORTING_OUTAGES,
    hunting_outages: Sequence[DailyOutage] = _HUNTING_OUTAGES,
    reporting_enabled: bool = True,
    hunting_enabled: bool = True,
) -> DataFrame:
    """Fan out admitted events to all four stores, tolerating reporting and hunting outages.

    A request that arrives during a store's daily outage is not written to that store. The failure
    is logged to `errors` and affects no other store or request, and the events can be recovered
    from `raw` and `normalized`. Unexpected write failures are handled the same way. Only a failed
    write to `raw` or `normalized` fails the job. By default, the reporting store is treated as
    down from 14:00 to 15:00 UTC, and the hunting table from 14:30 to 16:00.

    Returns one receipt per request, also saved in `deliveries`, with the rows written to each store
    and the errors logged. The reporting store starts empty and enforces no length limits.
    """
    stores = EventStores(
        spark,
        output_dir or new_checkpoint_path(spark, "fanout"),
        reporting=StoreAvailability(reporting_enabled, reporting_outages),
        hunting=StoreAvailability(hunting_enabled, hunting_outages),
    )
    receipts = AppendTable(spark, f"{stores.path}/deliveries", DELIVERIES_SCHEMA)

    def deliver_batch(events: DataFrame, load_id: str) -> None:
        prepared = materialize(_partition_for_landing(events)).withColumn(
            "storable", F.lit(True)
        )
        receipts.append(stores.deliver(prepared, load_id), load_id)

    accepted_events = read_table(spark, data_dir, "accepted_events")
    _, load_id = IngestLedger(spark, stores.path, *ALL_STORES).take(
        accepted_events, deliver_batch
    )
    return receipts.read(load_id)


def raw_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land admitted events in `raw` as an immutable record of what was received.

    Each event is written as a JSON line with all its schema fields and extra fields, partitioned
    by key, arrival date and the device of its request's first event. Reads the files back and
    returns a summary per key, device and day: the line count, the count of lines with extra
    fields, and the event time range. Landing is idempotent.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "landing")
    zone = RawZone(spark, f"{output_dir}/raw")
    _, load_id = IngestLedger(spark, output_dir, "raw").take(
        read_table(spark, data_dir, "accepted_events"),
        lambda events, load_id: zone.land(_partition_for_landing(events), load_id),
    )
    return recovery.landing_summary(zone.read(load_id, fields=["event_time"]))


def normalize_and_land(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write admitted events as hunting records to `normalized` and `hunting`, and return them.

    Each event is enriched with its attribution confidence, its category, and the key, time and IP
    addresses observed by the collector. Fields outside the schema and the client-reported public
    IP are dropped. Each load's record count is saved in `appended`. Nothing is written if the
    input is empty.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "normalized")
    hunting_table = open_hunting_table(spark, f"{output_dir}/hunting")

    def write_batch(events: DataFrame, load_id: str) -> None:
        zone = NormalizedZone(spark, f"{output_dir}/normalized")
        run_concurrently(
            spark,
            lambda: zone.land(
                normalize.normalize(_partition_for_landing(events)), load_id
            ),
            lambda: hunting_table.append(normalize.normalize(events), load_id),
        )
        load_stats = hunting_table.read(load_id).agg(
            F.lit(load_id).alias("load_id"), F.count("*").alias("record_count")
        )
        AppendTable(spark, f"{output_dir}/appended", load_stats.schema).append(
            load_stats, load_id
        )

    accepted_events = read_table(spark, data_dir, "accepted_events")
    records = empty_dataframe(spark, hunting_table.schema)
    if not accepted_events.isEmpty():
        _, load_id = IngestLedger(spark, output_dir, "normalized", "hunting").take(
            accepted_events, write_batch
        )
        records = hunting_table.read(load_id)
    return records.select("event_id", *NORMALIZED_FIELDS)


def unified_hunting_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both collectors' events to `unified_hunting`, so one hunting query covers them all.

    The table is partitioned by day and has the columns common to both formats, with `collector`
    identifying the source. Events without a timestamp fall back to their arrival time.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "unified")
    records = normalize.unify_hunting_records(
        read_table(spark, data_dir, "accepted_events"),
        read_table(spark, data_dir, "legacy_events"),
    )
    return publish(
        records, f"{output_dir}/unified_hunting", GENERATED_DATE_PARTITIONING
    )


def privacy_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the event fields allowed by the privacy rules to `export`.

    This includes page and download metadata and attribution context, but never fields outside the
    schema. Titles are redacted for keys whose policy disables them, as flagged by `title_redacted`.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "export")
    redacted_events = normalize.project_for_privacy(
        read_table(spark, data_dir, "accepted_events"),
        read_table(spark, data_dir, "device_policies"),
    )
    return publish(redacted_events, f"{output_dir}/export")


def replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that devices sent more than once, keeping the first arrival.

    A device resends its batch if it misses the collector's response. Events are duplicates if
    they match on session, user, device, time and type, however far apart they arrive. Events
    without a timestamp are never deduplicated. `copy_count` includes the retained event.
    """
    return replays.deduplicate_events(read_table(spark, data_dir, "accepted_events"))


def pack_signed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Batch events into signed requests that the collector admits, for sending or replay.

    Events are grouped by key and device and split, in arrival order, into batches of the policy's
    size. Each batch is timestamped with its last event's arrival time and signed with the policy's
    secret. Batches are published to `outbox`, which `ingest_requests` accepts as `requests_path`.
    Those that lack a usable secret or exceed the collector's size limit are written intact to
    `set_aside` with a `reason`. Returns all batches. A rerun overwrites both tables, so policy
    fixes take effect.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "outbox")
    events = read_table(spark, data_dir, "accepted_events")
    policies = read_table(spark, data_dir, "device_policies")
    batches = materialize(packing.pack_batches(events, policies))
    requests = packing.to_requests(batches).withColumn(
        "reason", packing.unsendable_reason()
    )
    run_concurrently(
        spark,
        lambda: publish(
            requests.filter("reason is null").drop("reason"), f"{output_dir}/outbox"
        ),
        lambda: publish(
            requests.filter("reason is not null"), f"{output_dir}/set_aside"
        ),
    )
    return batches
