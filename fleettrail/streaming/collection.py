"""Streaming jobs for request ingestion and rate limiting."""

from pyspark.sql import DataFrame, SparkSession

from fleettrail.collectors import Collector, LegacyCollector
from fleettrail.concurrency import run_concurrently
from fleettrail.operators.admission import apply_rate_limit
from fleettrail.operators.rate_limit import BUCKET_STATE_SCHEMA, TokenBucket
from fleettrail.schemas import BOOLEAN, INT, STRING, TIMESTAMP, make_schema
from fleettrail.scratch import materialize
from fleettrail.sinks.tables import AppendTable, SnapshotTable
from fleettrail.streaming.runner import StreamJob

_REQUEST_ORDER = ("received_at", "request_id")
DECISIONS_SCHEMA = make_schema(
    request_id=STRING,
    key_id=STRING,
    received_at=TIMESTAMP,
    allowed=BOOLEAN,
    tokens_left=INT,
)


class CollectorSink(StreamJob):
    """Ingests each micro-batch of the `source` table through a collector as a single load."""

    order = _REQUEST_ORDER

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: str,
        collector: Collector | LegacyCollector,
    ):
        super().__init__(spark, path)
        self.source = source
        self._collector = collector

    def process(self, batch: DataFrame, load_id: str) -> None:
        # Most steps don't need request bodies. Micro-batches get no column pruning, and caching
        # would keep each task's bodies uncompressed in one block that every step must fetch whole.
        self._collector.ingest(materialize(batch), load_id)


class RateLimitSink(StreamJob):
    """Appends the rate limit decision for each request to the `decisions` table."""

    source = "request_envelopes"
    columns = (*_REQUEST_ORDER, "key_id", "ts_header", "signature")
    order = _REQUEST_ORDER

    def __init__(
        self, spark: SparkSession, path: str, bucket: TokenBucket = TokenBucket()
    ):
        super().__init__(spark, path)
        self.decisions = AppendTable(spark, f"{path}/decisions", DECISIONS_SCHEMA)
        self._levels = SnapshotTable(spark, f"{path}/buckets", BUCKET_STATE_SCHEMA)
        self._bucket = bucket

    def process(self, batch: DataFrame, load_id: str) -> None:
        limiter = apply_rate_limit(
            batch, self._bucket, self._levels.read(before=load_id)
        )
        run_concurrently(
            self.spark,
            lambda: self.decisions.append(limiter.decisions(), load_id),
            lambda: self._levels.replace(limiter.levels(), load_id),
        )
