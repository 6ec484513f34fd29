"""Intermediate tables kept in shared cluster storage so that they survive executor loss."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleettrail.folders import Folder

# Sets the fallback directory for local sessions without `spark.checkpoint.dir`.
SCRATCH_DIR_ENV_VAR = "FLEETTRAIL_SCRATCH_DIR"

_tables_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "tables_in_scope", default=None
)


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/fleettrail/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get(SCRATCH_DIR_ENV_VAR)
    if not checkpoint_dir:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share; "
            f"in local mode {SCRATCH_DIR_ENV_VAR} may name it instead"
        )
    return checkpoint_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a new path, deleted when the enclosing `scratch_scope` or the application exits."""
    path = new_checkpoint_path(spark, "scratch")
    folder = Folder(spark, path)
    scope = _tables_in_scope.get()
    folder.create()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return f"{path}/files"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a `scratch_path` as Parquet and read it back.

    This truncates the lineage, lets downstream readers prune columns, and gives Spark accurate
    size statistics for choosing broadcast joins.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside the block."""
    tables: list[Folder] = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for table in tables:
            table.remove()
