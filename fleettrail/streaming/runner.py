"""Run streaming jobs from an inbox directory, or by replaying a table through one."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettrail.folders import Folder
from fleettrail.functions.events import ARRIVAL_ORDER
from fleettrail.functions.text import utf8_length
from fleettrail.schemas import TABLE_SCHEMAS, STRING
from fleettrail.scratch import materialize, scratch_scope
from fleettrail.session import JOIN_SETTINGS, STATE_SETTINGS, apply_default_settings
from fleettrail.sinks.intake import InputConflictError
from fleettrail.sinks.loads import LoadDirectory, content_load_id
from fleettrail.sinks.tables import AppendTable, KeyedTable
from fleettrail.sources.tables import read_table, read_table_stream

# Target replay file size (bytes are uncompressed). Each file is written and read by a single task.
_REPLAY_FILE_ROWS = 250_000
_REPLAY_FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class StreamSource:
    """Input and trigger configuration for a streaming job.

    With an `inbox`, the stream reads its Parquet files oldest first, then stops unless
    `continuous` is set. Otherwise it replays the input table in at least `replay_batches`
    batches, targeting `replay_rows` rows each. A resumed replay processes only rows added to
    the table since the last run; they must have arrived after all previously replayed rows.
    """

    inbox: str | None = None
    continuous: bool = False
    interval_seconds: int = 30
    max_bytes_per_batch: int | None = None
    replay_batches: int = 2
    replay_rows: int = 500_000_000

    def __post_init__(self):
        if self.inbox is None and (self.continuous or self.max_bytes_per_batch):
            raise ValueError(
                "only a stream with an inbox can run for good or limit its bytes"
            )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under `path`."""

    # Input table name, columns to select, and columns that define arrival order.
    source = "accepted_events"
    columns: Sequence[str] = ("*",)
    order: Sequence[str] = ARRIVAL_ORDER

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Write a micro-batch. An interrupted batch is retried with the same `load_id`."""

    def run(self, data_dir: str, config: StreamSource = StreamSource()) -> None:
        """Process the configured inbox, or replay the input table in `data_dir`."""
        if config.inbox:
            self.start(config).awaitTermination()
            return
        input_df = read_table(self.spark, data_dir, self.source)
        for inbox in self._replay(input_df, config):
            self.start(StreamSource(inbox)).awaitTermination()

    def start(self, config: StreamSource) -> StreamingQuery:
        """Start or resume the query on the configured inbox without blocking."""
        apply_default_settings(self.spark, JOIN_SETTINGS | STATE_SETTINGS)
        df = read_table_stream(
            self.spark, config.inbox, self.source, config.max_bytes_per_batch
        )
        trigger = (
            {"processingTime": f"{config.interval_seconds} seconds"}
            if config.continuous
            else {"availableNow": True}
        )
        return (
            self.transform(df.select(*self.columns))
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def input_so_far(self, data_dir: str, config: StreamSource) -> DataFrame:
        """Return all input rows available so far as a batch DataFrame."""
        if config.inbox is None:
            return read_table(self.spark, data_dir, self.source)
        reader = self.spark.read.schema(TABLE_SCHEMAS[self.source])
        return reader.parquet(config.inbox, recursiveFileLookup=True)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, f"batch{batch_id}")

    def _replay(self, df: DataFrame, config: StreamSource) -> Iterator[str]:
        """Publish new rows to an inbox one slice at a time, yielding the inbox path after each."""
        replay_dir = LoadDirectory(self.spark, f"{self.path}/replay")
        inbox = f"{replay_dir.path}/inbox"
        required_columns = {*df.select(*self.columns).columns, *self.order}
        df = df.select(*(name for name in df.columns if name in required_columns))

        def write_slices(path: str) -> None:
            new_df = self._unreplayed(df, replay_dir.path) if replay_dir.loads() else df
            row_count, text_bytes = _size(new_df)
            num_slices = max(
                config.replay_batches, math.ceil(row_count / config.replay_rows)
            )
            files_per_slice = (
                max(row_count // _REPLAY_FILE_ROWS, text_bytes // _REPLAY_FILE_BYTES)
                // num_slices
                + 1
            )
            (
                new_df.repartitionByRange(num_slices * files_per_slice, *self.order)
                .withColumn("slice", F.floor(F.spark_partition_id() / files_per_slice))
                .write.partitionBy("slice")
                .parquet(path)
            )

        replay_dir.commit(content_load_id(df), write_slices)
        Folder(self.spark, inbox).create()
        pending_slices = sorted(
            (load.number, int(name.removeprefix("slice=")), f"{load.path}/{name}")
            for load in replay_dir.loads()
            for name in Folder(self.spark, load.path).names()
            if name.startswith("slice=")
        )
        for load_number, slice_number, path in pending_slices:
            Folder(self.spark, path).publish_as(f"{inbox}/{load_number}-{slice_number}")
            yield inbox
        if not pending_slices:
            yield inbox

    def _unreplayed(self, df: DataFrame, replay_path: str) -> DataFrame:
        """Return the rows not yet staged for replay.

        The stream cannot rewind, so modified or late-arriving rows raise `InputConflictError`.
        """
        staged_df = self.spark.read.schema(df.schema).parquet(
            replay_path, recursiveFileLookup=True
        )
        new_df = materialize(df.exceptAll(staged_df))
        id_column = self.order[-1]
        sort_key = F.struct(*self.order)
        changed_df = new_df.join(staged_df, id_column, "left_semi")
        late_df = new_df.filter(sort_key <= staged_df.agg(F.max(sort_key)).scalar())
        if conflict := changed_df.unionByName(late_df).select(id_column).first():
            raise InputConflictError(
                f"the stream has passed {id_column} {conflict[0]}, which is changed or new; "
                "leave it out or use another folder"
            )
        return new_df


class AggregatingJob(StreamJob):
    """A job whose `transform` ends in an aggregation backed by Spark's state store.

    Each micro-batch contains only the updated groups, so its cost does not grow with the
    state size. These groups are appended to `output`, or upserted if it is a keyed table.
    """

    def __init__(
        self, spark: SparkSession, path: str, output: AppendTable | KeyedTable
    ):
        super().__init__(spark, path)
        self.output = output

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Write the micro-batch unless it has already been written.

        Evaluating the batch commits its state, so it is read exactly once, even after a restart.
        """
        if self.output.find(load_id):
            batch_df.count()
        elif isinstance(self.output, KeyedTable):
            self.output.upsert(batch_df, load_id)
        else:
            self.output.append(batch_df, load_id)

    def seed(self, df: DataFrame) -> DataFrame:
        """Return a stream that emits `df` in the first micro-batch to seed the aggregation."""
        seed_path = LoadDirectory(self.spark, f"{self.path}/seed").commit(
            "initial", df.write.parquet
        )
        return self.spark.readStream.schema(df.schema).parquet(seed_path)


def _size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total UTF-8 byte size of the string columns."""
    string_columns = (field.name for field in df.schema if field.dataType == STRING)
    count, *sizes = df.agg(
        F.count("*"), *(F.sum(utf8_length(name)) for name in string_columns)
    ).first()
    return count, sum(size or 0 for size in sizes)
