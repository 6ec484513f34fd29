"""Test helpers for building small tables and comparing results row by row."""

import datetime
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleettrail.folders import Folder
from fleettrail.schemas import TABLE_SCHEMAS

START = datetime.datetime(2025, 9, 20, 12, tzinfo=datetime.UTC)


def timestamp_at(**offset: float) -> datetime.datetime:
    return START + datetime.timedelta(**offset)


def session_id(number: int) -> str:
    return f"aaaaaaaa-0000-4000-8000-{number:012d}"


def to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing columns with null."""
    rows = list(rows)
    assert all(set(row) <= set(TABLE_SCHEMAS[table].names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_accepted_events(*events: Mapping) -> list[dict]:
    """Build accepted events that, by default, arrive one second apart in separate requests."""
    return [
        {
            "event_id": event_id,
            "request_id": f"request-{event_id}",
            "received_at": timestamp_at(seconds=event_id),
            "key_id": "key",
            **event,
        }
        for event_id, event in enumerate(events, start=1)
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


class Write(NamedTuple):
    path: str
    columns: list[str]
    sources: list[str]

    def reads(self, path_part: str) -> bool:
        return any(path_part in source for source in self.sources)


@contextmanager
def recorded_writes() -> Iterator[list[Write]]:
    """Record the path, columns and input files of each Parquet write within the context."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        writes.append(Write(path, writer._df.columns, writer._df.inputFiles()))
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def block_writes(path: str) -> None:
    """Create a file at a store's directory path to trigger a real write failure."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).touch()


class Stopped(Exception):
    """Raised to simulate a crash of the job's process."""


def fail_before_publishing(path_part: str) -> AbstractContextManager:
    return _inject_publish_failure(path_part, after=False)


def fail_after_publishing(path_part: str) -> AbstractContextManager:
    """Raise `Stopped` for loads whose path contains `path_part`, publishing only the first."""
    return _inject_publish_failure(path_part, after=True)


def _inject_publish_failure(path_part: str, after: bool) -> AbstractContextManager:
    original_publish = Folder.publish_as
    match_counter = itertools.count()

    def publish_or_fail(folder: Folder, path: str) -> None:
        if path_part not in path or (after and next(match_counter) == 0):
            original_publish(folder, path)
        if path_part in path:
            raise Stopped

    return mock.patch.object(Folder, "publish_as", publish_or_fail)


def run_sql(
    statement: str, data_dir: str, **table_overrides: Iterable[Mapping]
) -> pa.Table:
    """Run SQL in DuckDB on the tables in `data_dir`, replacing any given in `table_overrides`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if name in table_overrides:
                connection.register(name, to_arrow_table(name, table_overrides[name]))
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=lambda row: _sort_key(row.values()),
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"\n{got}\n{wanted}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(values: Iterable) -> list:
    def to_comparable(value: object) -> object:
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, dict | list) else value

    return [(value is not None, to_comparable(value)) for value in values]
