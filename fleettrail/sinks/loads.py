"""Atomic, idempotent commits of loads, the named batches in which every store is written.

A load is staged under `_pending/`, which readers ignore, and then renamed into place. Partial
loads are therefore never visible, and a job skips any load that is already committed. Nothing is
ever overwritten or deleted. This requires a single writer per store and a file system with atomic
directory renames.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.folders import Folder

_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9-]+")
_LOAD_DIR_PATTERN = re.compile(rf"([a-z]+)=(\d{{8,}})-({_LOAD_ID_PATTERN.pattern})")


class Load(NamedTuple):
    number: int
    kind: str
    load_id: str
    path: str


def row_digest(columns: Sequence[str]) -> Column:
    """Hash the values of `columns` together with their null flags."""
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in columns)})"
    )


def content_load_id(*dfs: DataFrame) -> str:
    """Derive a deterministic load ID from the DataFrames' full contents, ignoring row order."""
    digests = (
        df.select(F.xxhash64(F.lit(index), row_digest(df.columns)).alias("digest"))
        for index, df in enumerate(dfs)
    )
    digest_sum = F.sum(F.col("digest").cast("decimal(20, 0)"))
    row_count, digest = (
        reduce(DataFrame.union, digests).agg(F.count("*"), digest_sum).first()
    )
    return f"rows{row_count}-{int(digest or 0) % 2**64:X}"


class LoadDirectory:
    """An append-only directory with one immutable subdirectory per load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Staged loads waiting to be published; None outside `published_together`.
        self._held: list[tuple[str, str, str]] | None = None

    def loads(self, before: str | None = None) -> list[Load]:
        """List loads from oldest to newest, up to but excluding the load with ID `before`."""
        matches = map(
            _LOAD_DIR_PATTERN.fullmatch, Folder(self.spark, self.path).names()
        )
        loads = sorted(
            Load(int(m[2]), m[1], m[3], f"{self.path}/{m[0]}") for m in matches if m
        )
        load_ids = [load.load_id for load in loads]
        return loads[: load_ids.index(before)] if before in load_ids else loads

    def find(self, load_id: str) -> Load | None:
        return next((load for load in self.loads() if load.load_id == load_id), None)

    def commit(
        self, load_id: str | None, write_fn: Callable[[str], None], kind: str = "load"
    ) -> str:
        """Stage a load with `write_fn` and publish it, unless it is already committed.

        Returns the load's directory. A load without an ID is always treated as new.
        """
        load_id = load_id or uuid.uuid4().hex
        if not _LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"a load id has only letters, digits and hyphens: {load_id!r}"
            )
        if existing_load := self.find(load_id):
            return existing_load.path
        staging_path = f"{self.path}/_pending/{uuid.uuid4().hex}"
        write_fn(staging_path)
        if self._held is None:
            return self._publish(staging_path, kind, load_id)
        self._held.append((staging_path, kind, load_id))
        return staging_path

    def _publish(self, staging_path: str, kind: str, load_id: str) -> str:
        sequence_number = max((load.number + 1 for load in self.loads()), default=0)
        path = f"{self.path}/{kind}={sequence_number:08d}-{load_id}"
        Folder(self.spark, staging_path).publish_as(path)
        return path

    def _paths(self, *load_ids: str) -> list[str]:
        """Return the directories of the given loads, or of all loads by default."""
        return [
            load.path
            for load in self.loads()
            if not load_ids or load.load_id in load_ids
        ]


@contextmanager
def published_together(*stores: LoadDirectory) -> Iterator[None]:
    """Stage all loads committed in the block, then publish them one store at a time.

    If a rename fails, the loads already published are rolled back. If the process crashes between
    two renames, rerunning the load completes it.
    """
    published = []
    for store in stores:
        store._held = []
    try:
        yield
        for store in stores:
            for staging_path, kind, load_id in store._held:
                path = store._publish(staging_path, kind, load_id)
                published.append((Folder(store.spark, path), staging_path))
    except (OSError, Py4JJavaError):
        for folder, staging_path in reversed(published):
            folder.publish_as(staging_path)
        raise
    finally:
        for store in stores:
            store._held = None
