"""Streaming jobs that maintain the device dimension and the domain usage report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.concurrency import run_concurrently
from fleettrail.operators.devices import DEVICES, build_device_dimension
from fleettrail.operators.joins import join_null_safe, union_all
from fleettrail.operators.pruning import DatePruner
from fleettrail.operators.reports import (
    DOMAIN_USAGE_KEY,
    merge_visit_counts,
    visits_per_device,
)
from fleettrail.operators.store_rows import ATTRIBUTION_COLUMNS
from fleettrail.schemas import DATE, LONG, STRING, TIMESTAMP, make_schema
from fleettrail.scratch import materialize
from fleettrail.sinks.tables import KeyedTable
from fleettrail.streaming.runner import AggregatingJob, StreamJob
from fleettrail.vocabulary import UNKNOWN_DEVICE

DOMAIN_USAGE = make_schema(
    usage_date=DATE,
    user_email=STRING,
    domain=STRING,
    visit_count=LONG,
    device_count=LONG,
    first_visit=TIMESTAMP,
    last_visit=TIMESTAMP,
)
_COUNTED_DEVICES = make_schema(
    usage_date=DATE, user_email=STRING, domain=STRING, directory_device_id=STRING
)


class DeviceDimension(AggregatingJob):
    """Maintains the `devices` dimension table, seeded from the stored sessions."""

    columns = ATTRIBUTION_COLUMNS

    def __init__(self, spark: SparkSession, path: str, stored_sessions: DataFrame):
        devices_table = KeyedTable(
            spark, f"{path}/devices", DEVICES, ["directory_device_id"]
        )
        super().__init__(spark, path, devices_table)
        self._stored_sessions = stored_sessions

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return build_device_dimension(stream_df, self.seed(self._stored_sessions))


class DomainUsage(StreamJob):
    """Maintains `report`, which aggregates visits by date, user and domain.

    To keep distinct device counts exact, a second table tracks the devices already counted for
    each report row. Each batch reads only the affected dates.
    """

    columns = (
        "received_at",
        "event_type",
        "event_time",
        "user_email",
        "directory_device_id",
        "url",
        "domain",
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        make_table = partial(KeyedTable, spark, bucket_by=["usage_date"])
        self.report = make_table(f"{path}/report", DOMAIN_USAGE, DOMAIN_USAGE_KEY)
        self._counted = make_table(
            f"{path}/counted_devices", _COUNTED_DEVICES, _COUNTED_DEVICES.names
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.withColumn(
            "event_time", F.coalesce("event_time", "received_at")
        )
        return timestamped_df.fillna({"directory_device_id": UNKNOWN_DEVICE})

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        visits_df = materialize(visits_per_device(batch_df))
        date_filter = DatePruner(visits_df, "usage_date").include("usage_date")
        keys_df = visits_df.select(*self._counted.key)
        existing_keys_df = self._counted.lookup(keys_df, before=load_id).filter(
            date_filter
        )
        existing_report_df = self.report.lookup(
            keys_df.select(*DOMAIN_USAGE_KEY), before=load_id
        )
        new_keys_df = join_null_safe(
            keys_df, existing_keys_df, self._counted.key, "left_anti"
        )
        updated_report_df = merge_visit_counts(
            union_all(
                visits_df.withColumn("device_count", F.lit(0)),
                new_keys_df.withColumn("device_count", F.lit(1)),
                existing_report_df.filter(date_filter),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.report.upsert(updated_report_df, load_id),
            lambda: self._counted.upsert(new_keys_df, load_id),
        )
