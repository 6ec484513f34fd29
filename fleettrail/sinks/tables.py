"""Parquet tables supporting append, full overwrite, partition overwrite and upsert."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettrail.folders import Folder
from fleettrail.functions.times import utc_date
from fleettrail.operators.joins import join_null_safe, union_all
from fleettrail.schemas import DATE, BOOLEAN, LONG, make_schema
from fleettrail.sinks.loads import Load, LoadDirectory

# Target bucket size for keyed tables, which is roughly how much a single-key lookup reads.
BUCKET_BYTES_SETTING = "spark.fleettrail.bucketBytes"
_DEFAULT_BUCKET_BYTES = 16 << 20
_BUCKET_DIR_PATTERN = re.compile(r"_bucket=(\d+)of(\d+)")
# Tags key columns in the Parquet schema so readers can find them without the table definition.
_KEY_METADATA = {"is_key": True}


class DatePartitioning(NamedTuple):
    """Partitioning as `name=yyyy-MM-dd`, by the UTC date of `time` or an existing column `name`.

    Files within a partition are sorted by `sorted_by` so that filters on it can skip row groups.
    """

    name: str
    time: str | None = None
    sorted_by: Sequence[str] = ()


class _LoadRange(NamedTuple):
    """A directory containing the loads numbered `first` through `last`."""

    first: int
    last: int
    path: str


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


class _Table(LoadDirectory):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by_day: DatePartitioning | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.by_day = by_day
        # Hide compacted copies from plain Parquet readers, which already see the original loads.
        self._merged = LoadDirectory(spark, f"{self.path}/_merged")

    def _runs(self, loads: list[Load]) -> list[_LoadRange]:
        """Return the fewest ranges that cover `loads`, using compacted copies where available."""
        compacted_loads = self._merged.loads() if len(loads) > 1 else []
        compacted_ranges = sorted(
            _LoadRange(*map(int, load.load_id.split("-")), load.path)
            for load in compacted_loads
        )
        longest_by_start = {
            r.first: r for r in compacted_ranges if r.last <= loads[-1].number
        }
        ranges = []
        for load_number, _, _, path in loads:
            if not ranges or load_number > ranges[-1].last:
                ranges.append(
                    longest_by_start.get(
                        load_number, _LoadRange(load_number, load_number, path)
                    )
                )
        return ranges

    def _merge(
        self,
        ranges: list[_LoadRange],
        write: Callable[[list[_LoadRange], int, str], None],
    ) -> None:
        """Compact the newest ranges, stopping at a much larger one to limit write amplification."""
        tail, total_bytes = [], 0
        for load_range in reversed(ranges):
            range_bytes = Folder(self.spark, load_range.path).size()
            if len(tail) > 1 and range_bytes > 2 * total_bytes:
                break
            tail, total_bytes = [load_range, *tail], total_bytes + range_bytes
        self._merged.commit(
            f"{tail[0].first}-{tail[-1].last}",
            lambda dest: write(tail, total_bytes, dest),
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.select(*self.schema.names)
        if self.by_day is None:
            df.write.parquet(path)
            return
        partition_col, time_col, sort_cols = self.by_day
        if time_col:
            df = df.withColumn(partition_col, utc_date(time_col))
        # Rebalancing coalesces small partitions and splits large ones to even out file sizes.
        df = df.hint("rebalance", partition_col).sortWithinPartitions(
            partition_col, *sort_cols
        )
        df.write.partitionBy(partition_col).parquet(path)

    def _read(self, paths: list[str], base_path: str | None = None) -> DataFrame:
        """Read the table's columns, including any date column used for partition pruning."""
        schema = self.schema
        if self.by_day and self.by_day.time:
            schema = StructType([*schema, *make_schema(**{self.by_day.name: DATE})])
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", base_path or self.path
        )
        return reader.parquet(*paths).select(*schema.names)


class AppendTable(_Table):
    """An append-only table, compacted so that a read opens at most `max_runs` load ranges."""

    max_runs = 20

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        def write(path: str) -> None:
            if len(ranges := self._runs(self.loads())) >= self.max_runs:
                self._merge(
                    ranges,
                    lambda tail, _, dest: self._write_merged(
                        self._read_runs(tail), dest
                    ),
                )
            self._write(df, path)

        self.commit(load_id, write)

    def read(self, *load_ids: str, before: str | None = None) -> DataFrame:
        """Read the given loads, or else the whole table, optionally as it was before a load."""
        if load_ids:
            return self._read(self._paths(*load_ids))
        return self._read_runs(self._runs(self.loads(before)))

    def _read_runs(self, ranges: list[_LoadRange]) -> DataFrame:
        df = self._read([r.path for r in ranges if r.first == r.last])
        compacted_paths = [r.path for r in ranges if r.first < r.last]
        return (
            df.unionByName(self._read(compacted_paths, self._merged.path))
            if compacted_paths
            else df
        )

    def _write_merged(self, df: DataFrame, path: str) -> None:
        self._write(df if self.by_day else df.hint("rebalance"), path)


class SnapshotTable(_Table):
    """A table in which each load is a full snapshot that supersedes the previous one."""

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        self.commit(load_id, lambda path: self._write(df, path), "snapshot")

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state prior to the load `before`."""
        return self._read([load.path for load in self.loads(before)[-1:]])


def publish(
    df: DataFrame, path: str, by_day: DatePartitioning | None = None
) -> DataFrame:
    """Write `df` as the new snapshot of the table at `path` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema, by_day)
    table.replace(df)
    return table.read().select(*df.columns)


class PartitionOverwriteTable(_Table):
    """A table that reads each date partition from the latest load containing it."""

    def replace_days(self, df: DataFrame) -> None:
        self.commit(None, lambda path: self._write(df, path), "days")

    def read(self, *, latest_load_only: bool = False) -> DataFrame:
        loads = self.loads()
        return self._read(
            _get_latest_partition_paths(
                self.spark, loads[-1:] if latest_load_only else loads
            )
        )


def _get_latest_partition_paths(spark: SparkSession, loads: list[Load]) -> list[str]:
    entries = (
        (load.path, name) for load in loads for name in Folder(spark, load.path).names()
    )
    return list(
        {name: f"{path}/{name}" for path, name in entries if "=" in name}.values()
    )


class KeyedTable(_Table):
    """A merge-on-read table with one row per key: the latest snapshot plus later change layers.

    An upsert writes only the changed rows. Beyond `max_changes` layers, the newest are compacted;
    the table is rewritten only once the changes are as large as the snapshot. The first upsert
    also writes a snapshot, seeded from `initial` if provided.

    Large layers are hash-bucketed on `bucket_by`, some or all of the key columns. The bucket count
    grows with the layer, so looking up a few keys reads about the same amount at any table size.
    Files are sorted by key, so a filter on the first key column skips most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        initial: DataFrame | None = None,
        max_changes: int = 20,
        bucket_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._bucket_by = list(bucket_by or key)
        self._initial = initial
        self._max_changes = max_changes
        self._change_schema = StructType(
            [*schema, *make_schema(_version=LONG, _kept=BOOLEAN)]
        )

    def upsert(
        self, df: DataFrame, load_id: str | None = None, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in `remove`, then upsert `df`, in a single commit."""
        loads = self.loads()
        if not loads and self._initial is None:
            self.replace(df, load_id)
            return

        changes = df.select(*self.schema.names, F.lit(True).alias("_kept"))
        if remove is not None:
            tombstones = remove.select(*self.key, F.lit(False).alias("_kept"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = loads[-1].number + 1 if loads else 0
        changes = changes.withColumn("_version", F.lit(version).cast("long"))
        if self.is_due_for_snapshot():
            self.replace(
                self._newest(_union_versions(*self._read_layers(), changes)), load_id
            )
            return

        def write(path: str) -> None:
            if len(change_layers := self._layers()[1:]) >= self._max_changes:
                self._merge(change_layers, self._write_merged)
            self._write_layer(changes, 0, path)

        self.commit(load_id, write, "changes")

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the table with `df`, choosing the bucket count from the current table size."""
        df, size_bytes = df.select(*self.schema.names), self._size(self._layers())
        self.commit(
            load_id, lambda path: self._write_layer(df, size_bytes, path), "snapshot"
        )

    def is_due_for_snapshot(self) -> bool:
        if not (layers := self._layers()):
            return True
        snapshot_bytes = self._size(layers[:1])
        change_layers = layers[1:]
        if self._bucket_count(snapshot_bytes) > 2 * self._buckets(layers[0])[0]:
            return True
        return (
            len(change_layers) >= self._max_changes
            and self._size(change_layers) >= snapshot_bytes
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state prior to the load `before`."""
        snapshot, changes = self._read_layers(before)
        if changes is None:
            return snapshot
        unchanged = join_null_safe(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(self._newest(changes))

    def lookup(self, lookup_keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows matching `lookup_keys`, which has some or all of the key columns."""
        can_prune = set(self._bucket_by) <= set(lookup_keys.columns)
        snapshot, changes = self._read_layers(
            before, lookup_keys if can_prune else None
        )
        df = snapshot if changes is None else _union_versions(snapshot, changes)
        matched = join_null_safe(
            df, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        )
        return matched if changes is None else self._newest(matched)

    def _layers(self, before: str | None = None) -> list[_LoadRange]:
        """Return the latest snapshot, if any, followed by its change layers."""
        loads = self.loads(before)
        snapshot = max(
            (load for load in loads if load.kind == "snapshot"), default=None
        )
        return self._runs([load for load in loads if snapshot and load >= snapshot])

    def _read_layers(
        self, before: str | None = None, lookup_keys: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Read the snapshot and any changes, pruning buckets that cannot contain `lookup_keys`."""
        layers = self._layers(before)
        if not layers:
            initial = self._read([]) if self._initial is None else self._initial
            return initial.select(*self.schema.names), None
        layer_paths = [[layer.path] for layer in layers]
        layouts = (
            [] if lookup_keys is None else [self._buckets(layer) for layer in layers]
        )
        if (
            max_buckets := max((num_buckets for num_buckets, _ in layouts), default=1)
        ) > 1:
            # Bucket counts are powers of two, so the id for the largest count determines the rest.
            bucket_ids = [
                row[0]
                for row in lookup_keys.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            layer_paths = [
                sorted(
                    {
                        paths[bucket_id % num_buckets]
                        for bucket_id in bucket_ids
                        if bucket_id % num_buckets in paths
                    }
                )
                for num_buckets, paths in layouts
            ]
        change_paths = [path for paths in layer_paths[1:] for path in paths]
        reader = self.spark.read.schema(self._change_schema).option(
            "recursiveFileLookup", True
        )
        return self._read(layer_paths[0]), (
            reader.parquet(*change_paths) if change_paths else None
        )

    def _write_merged(
        self, change_layers: list[_LoadRange], size_bytes: int, path: str
    ) -> None:
        reader = self.spark.read.schema(self._change_schema).option(
            "recursiveFileLookup", True
        )
        versions = reader.parquet(*(layer.path for layer in change_layers))
        latest = self._latest(versions).withColumn(
            "_version", F.lit(change_layers[-1].last).cast("long")
        )
        self._write_layer(latest, size_bytes, path)

    def _write_layer(self, df: DataFrame, size_bytes: int, path: str) -> None:
        for name in self.key:
            df = df.withMetadata(name, _KEY_METADATA)
        if (num_buckets := self._bucket_count(size_bytes)) == 1:
            df.sortWithinPartitions(*self.key).write.parquet(path)
            return
        df = df.withColumn(
            "_bucket", F.format_string(f"%dof{num_buckets}", self._bucket(num_buckets))
        )
        df = df.hint("rebalance", "_bucket").sortWithinPartitions("_bucket", *self.key)
        df.write.partitionBy("_bucket").parquet(path)

    def _buckets(self, layer: _LoadRange) -> tuple[int, dict[int, str]]:
        """Return the layer's bucket count and the path of each non-empty bucket."""
        names = Folder(self.spark, layer.path).names()
        if not (
            matches := [
                match for match in map(_BUCKET_DIR_PATTERN.fullmatch, names) if match
            ]
        ):
            return 1, {0: layer.path}
        return int(matches[0][2]), {
            int(match[1]): f"{layer.path}/{match[0]}" for match in matches
        }

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(num_buckets))

    def _bucket_count(self, size_bytes: int) -> int:
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        return 1 << (size_bytes // bucket_bytes).bit_length()

    def _size(self, layers: list[_LoadRange]) -> int:
        return sum(Folder(self.spark, layer.path).size() for layer in layers)

    def _latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key, including tombstones."""
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_row = F.max_by(
            F.struct(*value_cols, "_kept"), F.struct("_version", "_kept")
        )
        return (
            versions.groupBy(*self.key)
            .agg(latest_row.alias("_row"))
            .select(*self.key, "_row.*")
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return self._latest(versions).filter("_kept").select(*self.schema.names)


def _union_versions(snapshot: DataFrame, *changes: DataFrame | None) -> DataFrame:
    versioned_snapshot = snapshot.withColumns(
        {"_version": F.lit(-1).cast("long"), "_kept": F.lit(True)}
    )
    return union_all(versioned_snapshot, *(df for df in changes if df is not None))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the table at `path`, detecting the table type."""
    loads = LoadDirectory(spark, path).loads()
    if not loads:
        raise FileNotFoundError(f"nothing is published in {path}")
    if (kind := loads[-1].kind) == "snapshot":
        return spark.read.parquet(loads[-1].path).drop("_bucket")
    if kind == "changes":
        schema = spark.read.parquet(loads[-1].path).drop("_version", "_kept").schema
        key_cols = [field.name for field in schema if field.metadata == _KEY_METADATA]
        return KeyedTable(
            spark, path, make_schema(**{f.name: f.dataType for f in schema}), key_cols
        ).read()
    paths = (
        _get_latest_partition_paths(spark, loads)
        if kind == "days"
        else [load.path for load in loads]
    )
    return spark.read.option("basePath", path).parquet(*paths).drop(kind)
