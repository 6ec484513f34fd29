"""Spark helpers to broadcast models, run NumPy kernels and collect results of bounded size."""

import os
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm.parcels import get_shuffle_partitions
from fleettrail.llm.texts import slice_by_bytes

MAX_SHARED_BYTES = 256 << 20
_CHUNK_VALUES = 2048
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _Pickled:
    """Unpickles to the wrapped value, even on workers where its class is not installed."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Validate a model's size and broadcast it. Workers reuse it and its caches across tasks."""
    pickled = _Pickled(model)
    if len(pickled.payload) > MAX_SHARED_BYTES:
        raise ValueError(
            f"a model of {len(pickled.payload)} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(pickled)


def sanitize_utf8(column_name: str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, preserving the column name."""
    return F.make_valid_utf8(F.col(column_name).cast("string")).alias(column_name)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, column_name: str = "text"
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF, in slices of bounded size."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    # Mark as nondeterministic so Catalyst does not copy the UDF into a filter and run it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_utf8(column_name)
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of the record batches, each with a bounded number of `text` bytes."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice]


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sum_partition_vectors(
    df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors of size `length` that `kernel` computes for each partition.

    Chunks are summed in a shuffle, so the driver collects one vector regardless of task count.
    """
    schema = "start long, chunk binary"

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = kernel(batches).astype(np.float64)
        chunks = {
            offset: vector[offset : offset + _CHUNK_VALUES]
            for offset in range(0, length, _CHUNK_VALUES)
        }
        if nonzero := {
            offset: chunk.tobytes() for offset, chunk in chunks.items() if chunk.any()
        }:
            yield pa.record_batch(
                {"start": list(nonzero), "chunk": list(nonzero.values())}
            )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for offset, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(chunk.as_py())
        for offset, chunk in totals.items():
            yield pa.record_batch({"start": [offset], "chunk": [chunk.tobytes()]})

    total = np.zeros(length)
    # Assign chunks round-robin: with about as many chunks as partitions, hashing would cause skew.
    chunk_id = (F.col("start") / _CHUNK_VALUES).cast("int")
    chunks_df = df.mapInArrow(emit_chunks, schema).repartitionById(
        get_shuffle_partitions(df), chunk_id
    )
    for start, chunk in chunks_df.mapInArrow(sum_chunks, schema).collect():
        total[start : start + _CHUNK_VALUES] = np.frombuffer(chunk)
    return total


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for queries that write their output to tables.

    Otherwise shuffle files accumulate until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def read_tokenizer(filename: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {filename}, or set TOKENIZER_DIR")
    return Path(folder, filename).read_bytes()
