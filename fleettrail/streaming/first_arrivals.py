"""Streaming deduplication that keeps the first row per key, however late duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.functions.events import ARRIVAL_ORDER, arrival_sort_key
from fleettrail.operators.hunting import extract_visits
from fleettrail.operators.joins import union_all
from fleettrail.operators.replays import DEDUP_COLUMNS, DEDUP_KEY, with_dedup_key
from fleettrail.schemas import project_schema
from fleettrail.scratch import materialize
from fleettrail.sinks.tables import AppendTable
from fleettrail.streaming.runner import AggregatingJob

_DOMAIN_ALERT_COLUMNS = (
    "domain",
    "event_id",
    "received_at",
    "event_time",
    "user_email",
    "directory_device_id",
)


def deduplicate_by_arrival(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit the first row per key by arrival order, in the micro-batch where it arrives.

    `dropDuplicates` keeps an arbitrary row within a batch. An aggregate selects the first and
    pre-aggregates hot keys before the shuffle. It re-emits a key whenever the key recurs, so rows
    are tagged and filtered by batch timestamp, which Spark preserves across restarts.
    """
    value_cols = [name for name in stream.columns if name not in key_cols]
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min_by(F.struct(*value_cols, "_batch_time"), arrival_sort_key()).alias(
                "_first"
            )
        )
        .filter(F.col("_first._batch_time") == F.current_timestamp())
        .select(*key_cols, "_first.*")
        .select(*stream.columns)
    )


class _FirstSeenJob(AggregatingJob):
    """Appends each `deduplicate_by_arrival` row once, even if two batches share a timestamp."""

    def process(self, batch: DataFrame, load_id: str) -> None:
        if self.output.loads(before=load_id):
            batch = materialize(batch)
            (min_received_micros,) = batch.agg(
                F.unix_micros(F.min("received_at"))
            ).first()
            is_recent = F.col("received_at") >= F.timestamp_micros(
                F.lit(min_received_micros).cast("long")
            )
            batch = batch.join(
                self.output.read().filter(is_recent), list(ARRIVAL_ORDER), "left_anti"
            )
        super().process(batch, load_id)


class ReplayDedup(_FirstSeenJob):
    """Appends each event to the `passed` table once, dropping replayed duplicates."""

    columns = ("event_id", *DEDUP_COLUMNS, "received_at")

    def __init__(self, spark: SparkSession, path: str):
        output_table = AppendTable(
            spark, f"{path}/passed", project_schema(self.source, self.columns)
        )
        super().__init__(spark, path, output_table)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_by_arrival(with_dedup_key(stream), DEDUP_KEY)


class NewDomainAlerts(_FirstSeenJob):
    """Appends to the `alerts` table the first visit to each domain not present in `history`."""

    columns = (*_DOMAIN_ALERT_COLUMNS, "event_type", "url")

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        alerts = AppendTable(
            spark, f"{path}/alerts", project_schema(self.source, _DOMAIN_ALERT_COLUMNS)
        )
        super().__init__(spark, path, alerts)
        self._history = history

    def transform(self, stream: DataFrame) -> DataFrame:
        # Known domains have a null arrival time, so they sort before every visit.
        known_domains = self.seed(
            extract_visits(self._history).select("domain").distinct()
        )
        first_visits = deduplicate_by_arrival(
            union_all(
                extract_visits(stream).select(*_DOMAIN_ALERT_COLUMNS), known_domains
            ),
            ["domain"],
        )
        return first_visits.filter(F.col("event_id").isNotNull())
