"""Current and legacy collectors, which validate raw requests and write them to the sinks.

Batch jobs call `ingest` with new requests; streams call it once per micro-batch. Receipts are
published last and act as the load's commit marker. Rerun a load without receipts to complete it.
"""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.concurrency import run_concurrently
from fleettrail.functions.folder_names import is_mixed_bucket
from fleettrail.functions.text import utf8_length
from fleettrail.functions.times import utc_date, utc_hour
from fleettrail.operators.admission import (
    MAX_SKEW_SECONDS,
    AdmissionRules,
    validate_requests,
    validate_legacy_requests,
    explode_events,
    is_admitted,
    apply_rate_limit,
)
from fleettrail.operators.filing import partition_events
from fleettrail.operators.normalize import clear_unset_times, normalize_legacy
from fleettrail.operators.rate_limit import BUCKET_STATE_SCHEMA, TokenBucket
from fleettrail.operators.requests import BODY_ORDER, flatten_requests
from fleettrail.schemas import INT, LONG, STRING, TIMESTAMP, make_schema
from fleettrail.scratch import materialize, scratch_scope
from fleettrail.sinks.delivery import EventStores
from fleettrail.sinks.errors import HUNTING_FAILURE, ErrorTable
from fleettrail.sinks.hunting_store import open_legacy_hunting_table
from fleettrail.sinks.isolation import write_with_retries
from fleettrail.sinks.landing import LegacyLandingZone
from fleettrail.sinks.loads import published_together
from fleettrail.sinks.tables import AppendTable, SnapshotTable
from fleettrail.vocabulary import UNKNOWN_CLIENT

RECEIPTS_SCHEMA = make_schema(
    request_id=STRING,
    status=INT,
    accepted=LONG,
    sql_writes=LONG,
    hunting_writes=LONG,
    raw_path=STRING,
)
LEGACY_RECEIPTS_SCHEMA = make_schema(
    request_id=STRING,
    received_at=TIMESTAMP,
    key_id=STRING,
    client=STRING,
    status=INT,
    event_count=LONG,
)


def legacy_receipts_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, LEGACY_RECEIPTS_SCHEMA)


def log_rejected_requests(
    errors: ErrorTable, validated_df: DataFrame, load_id: str | None = None
) -> None:
    rejected_df = validated_df.filter(~is_admitted())
    errors.log(
        rejected_df,
        load_id,
        "Admission",
        F.col("status").cast("string"),
        F.col("error"),
    )


class Collector:
    """Validates requests and writes their events. Rate limiter state persists across loads."""

    def __init__(
        self,
        stores: EventStores,
        settings_df: DataFrame,
        rules: AdmissionRules = AdmissionRules(),
        bucket: TokenBucket = TokenBucket(),
    ):
        self.stores = stores
        self.receipts = AppendTable(
            stores.spark, f"{stores.path}/receipts", RECEIPTS_SCHEMA
        )
        self._levels = SnapshotTable(
            stores.spark, f"{stores.path}/buckets", BUCKET_STATE_SCHEMA
        )
        self._settings = settings_df
        self._rules = rules
        self._bucket = bucket

    def ingest(self, requests_df: DataFrame, load_id: str) -> None:
        if self.receipts.find(load_id):
            return
        with scratch_scope():
            limiter = apply_rate_limit(
                requests_df, self._bucket, self._levels.read(before=load_id)
            )
            validated_df = validate_requests(
                requests_df, self._settings, self._rules, limiter
            )
            flattened_df = materialize(partition_events(flatten_requests(validated_df)))
            # Errors, receipts and both zones' mixed-line indexes only need this small subset.
            rejected_or_mixed_df = materialize(
                flattened_df.filter(~is_admitted() | is_mixed_bucket("devices"))
            )
            mixed_df = rejected_or_mixed_df.filter(is_admitted())
            rejected_df = rejected_or_mixed_df.filter(~is_admitted())
            delivered_df = self.stores.deliver(
                flattened_df.filter(is_admitted()), load_id, BODY_ORDER, mixed_df
            )
            receipts_df = (
                delivered_df.withColumn("status", F.lit(HTTPStatus.ACCEPTED.value))
                .unionByName(
                    rejected_df.select("request_id", "status"), allowMissingColumns=True
                )
                .fillna(0)
            )
            with published_together(self.receipts):
                run_concurrently(
                    self.stores.spark,
                    lambda: log_rejected_requests(
                        self.stores.errors, rejected_df, f"{load_id}-refused"
                    ),
                    lambda: self._levels.replace(limiter.levels(), load_id),
                    lambda: self.receipts.append(receipts_df, load_id),
                )


class LegacyCollector:
    """Validates legacy requests, lands their raw bodies and appends their hunting records."""

    def __init__(
        self,
        path: str,
        settings_df: DataFrame,
        max_skew_seconds: int = MAX_SKEW_SECONDS,
        hunting_enabled: bool = True,
    ):
        spark = settings_df.sparkSession
        self.raw = LegacyLandingZone(spark, f"{path}/legacy")
        self.hunting = open_legacy_hunting_table(spark, f"{path}/legacy_hunting")
        self.errors = ErrorTable(spark, f"{path}/legacy_errors")
        self.receipts = legacy_receipts_table(spark, f"{path}/legacy_receipts")
        self._settings = settings_df
        self._max_skew_seconds = max_skew_seconds
        self._hunting_enabled = hunting_enabled

    def ingest(self, requests_df: DataFrame, load_id: str) -> None:
        if self.receipts.find(load_id):
            return
        with scratch_scope():
            validated_df = materialize(
                validate_legacy_requests(
                    requests_df, self._settings, self._max_skew_seconds
                )
            )
            admitted_df = validated_df.filter(is_admitted())
            self.raw.land(admitted_df, load_id)
            if self._hunting_enabled:
                events_df = explode_events(admitted_df, "request_id", "received_at")
                records_df = normalize_legacy(clear_unset_times(events_df))
                if error := write_with_retries(
                    lambda: self.hunting.append(records_df, load_id)
                ):
                    self.errors.log(admitted_df, load_id, *HUNTING_FAILURE, error)
            self.receipts.append(validated_df, load_id)

    def account(self) -> DataFrame:
        """Aggregate raw request, byte and hunting record counts by date, hour, key and client."""
        group_cols = ["landing_date", "landing_hour", "key_id", "client"]
        body_sizes_df = self.raw.read().select(
            *group_cols, utf8_length("body").alias("body_bytes")
        )
        record_counts_df = (
            self.hunting.read()
            .groupBy("request_id")
            .count()
            .join(self.receipts.read(), "request_id")
            .select(
                utc_date("received_at").alias("landing_date"),
                utc_hour("received_at").alias("landing_hour"),
                "key_id",
                "client",
                F.col("count").alias("record_count"),
            )
            .fillna({"key_id": "", "client": UNKNOWN_CLIENT})
        )
        return (
            body_sizes_df.unionByName(record_counts_df, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                F.count("body_bytes").alias("request_count"),
                F.sum("body_bytes").alias("body_bytes"),
                F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
            )
        )
