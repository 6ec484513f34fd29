"""Exactly-once ingestion of overlapping inputs into append-only stores.

A job's input is often yesterday's table plus new rows. A narrow ledger tracks the rows already
ingested so that each load contains only new ones. Stored rows are immutable, so an input that
conflicts with the ledger is rejected before anything is written.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.folders import Folder
from fleettrail.functions.times import utc_date
from fleettrail.operators.joins import union_all
from fleettrail.operators.pruning import DatePruner
from fleettrail.schemas import DATE, LONG, STRING, make_schema
from fleettrail.scratch import materialize
from fleettrail.sinks.loads import LoadDirectory, content_load_id, row_digest
from fleettrail.sinks.tables import AppendTable

_LEDGER_SCHEMA = make_schema(row_id=STRING, arrival_day=DATE, digest=LONG)
WriteFn = Callable[[DataFrame, str], object]


class InputConflictError(ValueError):
    """Raised when the input conflicts with data stored by an earlier run."""


class IngestLedger:
    """Ledger of the requests or events written to `stores`, kept in `folder/intake`.

    Rows are deduplicated by ID against the ledger entries for the arrival dates in the input.
    """

    def __init__(self, spark: SparkSession, folder: str, *stores: str):
        self._spark = spark
        self._path = f"{folder}/intake"
        self._stores = set(stores)
        self._ledger = self._open("+".join(sorted(stores)))
        self._finished = LoadDirectory(spark, f"{self._ledger.path}/_finished")

    def take(self, df: DataFrame, write_fn: WriteFn) -> tuple[DataFrame, str]:
        """Write the new rows with `write_fn` and return them along with their load ID.

        Rerunning the same input returns the same load without writing. Any incomplete load from
        an earlier run is completed first, which requires the input to still contain its rows.
        """
        arrival_day = utc_date("received_at")
        digest = row_digest(df.columns)
        entries = materialize(
            df.select(_row_id(df), arrival_day, digest).toDF(*_LEDGER_SCHEMA.names)
        )
        load_id = content_load_id(entries)
        existing_entries = self._known(entries, load_id)
        completed_ids = {load.load_id for load in self._finished.loads()}
        for prior_load in self._ledger.loads(before=load_id):
            if prior_load.load_id not in completed_ids:
                pending_entries = self._ledger.read(prior_load.load_id)
                if not pending_entries.exceptAll(entries).isEmpty():
                    raise InputConflictError(
                        f"run the input of the unfinished {prior_load.path} first"
                    )
                self._finish(
                    _join_ledger_entries(df, pending_entries, "left_semi"),
                    prior_load.load_id,
                    write_fn,
                )

        if existing_entries is not None:
            df = _join_ledger_entries(df, existing_entries, "left_anti")
            entries = entries.join(existing_entries, "row_id", "left_anti")
        if load_id not in completed_ids:
            self._ledger.append(entries, load_id)
            self._finish(df, load_id, write_fn)
        return df, load_id

    def _known(self, entries: DataFrame, load_id: str) -> DataFrame | None:
        """Return entries already ingested into these stores, or None if no prior loads exist."""
        prior_ledgers = []
        for name in Folder(self._spark, self._path).names():
            ledger = self._open(name)
            stores = set(name.split("+"))
            if stores & self._stores and ledger.loads(before=load_id):
                in_all_stores = F.lit(stores >= self._stores)
                prior_ledgers.append(
                    ledger.read(before=load_id).withColumn(
                        "in_all_stores", in_all_stores
                    )
                )
        if not prior_ledgers:
            return None
        existing_entries = materialize(
            union_all(*prior_ledgers)
            .filter(DatePruner(entries, "arrival_day").include("arrival_day"))
            .join(entries.select("row_id", F.col("digest").alias("offered")), "row_id")
            .groupBy("row_id")
            .agg(
                F.bool_or(F.col("digest") != F.col("offered")).alias("differs"),
                F.bool_or("in_all_stores").alias("in_all_stores"),
            )
        )
        if conflict := existing_entries.filter("differs or not in_all_stores").first():
            reason = (
                "with other values"
                if conflict.differs
                else "in only some of this job's stores"
            )
            raise InputConflictError(
                f"{conflict.row_id} is already stored {reason}; leave it out or use another folder"
            )
        return existing_entries

    def _finish(self, df: DataFrame, load_id: str, write_fn: WriteFn) -> None:
        write_fn(df, load_id)
        self._finished.commit(load_id, lambda path: Folder(self._spark, path).create())

    def _open(self, name: str) -> AppendTable:
        return AppendTable(self._spark, f"{self._path}/{name}", _LEDGER_SCHEMA)


def _row_id(df: DataFrame) -> Column:
    return F.concat_ws(
        " ", *(name for name in ("request_id", "event_id") if name in df.columns)
    )


def _join_ledger_entries(df: DataFrame, entries: DataFrame, how: str) -> DataFrame:
    return materialize(df.join(entries, _row_id(df) == F.col("row_id"), how))
