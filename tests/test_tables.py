"""Tests that writes to file-based tables are atomic, idempotent and non-destructive."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleettrail.schemas import DATE, INT, STRING, make_schema
from fleettrail.scratch import new_checkpoint_path, materialize, scratch_scope
from fleettrail.sinks.loads import content_load_id, published_together
from fleettrail.sinks.tables import (
    BUCKET_BYTES_SETTING,
    AppendTable,
    DatePartitioning,
    PartitionOverwriteTable,
    KeyedTable,
    SnapshotTable,
    publish,
    read_published,
)
from tests.support import settings, collect_sorted_tuples

KEY_VALUE_SCHEMA = make_schema(key=STRING, value=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA)


def test_append_is_idempotent_per_load_id(spark, output, pairs):
    table = AppendTable(spark, output, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for load_id, value in (("one", 1), ("two", 2), ("one", 3)):
        table.append(pairs(("a", value)), load_id)
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (2,)]
    assert collect_sorted_tuples(table.read("two"), "value") == [(2,)]
    assert spark.read.parquet(output).count() == 2


def test_rejects_path_traversal_in_load_id(spark, output, pairs):
    with pytest.raises(ValueError, match="load id"):
        AppendTable(spark, output, KEY_VALUE_SCHEMA).append(pairs(), "../elsewhere")


def test_failed_write_preserves_previous_snapshot(spark, output, pairs):
    table = SnapshotTable(spark, output, KEY_VALUE_SCHEMA)
    table.replace(pairs(("a", 1)), "one")
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            pairs(("b", 2)).withColumn("value", F.raise_error("halfway").cast(INT)),
            "two",
        )
    assert collect_sorted_tuples(table.read(), "*") == [("a", 1)]
    table.replace(pairs(("b", 2)), "two")
    assert collect_sorted_tuples(table.read(), "*") == [("b", 2)]
    assert collect_sorted_tuples(table.read(before="two"), "*") == [("a", 1)]


def test_upserts_are_merged_on_read_until_compaction(spark, output, pairs):
    table = KeyedTable(
        spark,
        output,
        KEY_VALUE_SCHEMA,
        ["key"],
        pairs(("old", 0), (None, 0)),
        max_changes=2,
    )
    table.upsert(pairs(("a", 1), ("b", 1)), "one")
    table.upsert(pairs((None, 2), ("b", 2)), "two", remove=pairs(("a", 0), ("b", 0)))
    table.upsert(pairs(("b", 3)), "three")
    assert dict(collect_sorted_tuples(table.read(), "*")) == {"old": 0, None: 2, "b": 3}

    lookup_keys_df = pairs((None, 0), ("a", 0), ("b", 0)).select("key")
    assert dict(collect_sorted_tuples(table.lookup(lookup_keys_df), "*")) == {
        None: 2,
        "b": 3,
    }
    assert dict(
        collect_sorted_tuples(table.lookup(lookup_keys_df, before="two"), "*")
    ) == {None: 0, "a": 1, "b": 1}

    table.upsert(pairs(("a", 4)), "four", remove=pairs(("old", 0)))
    table.upsert(pairs(("b", 9)), "two")
    assert dict(collect_sorted_tuples(table.read(), "*")) == {None: 2, "a": 4, "b": 3}
    assert [load.kind for load in table.loads()] == [
        "snapshot",
        "changes",
        "changes",
        "snapshot",
    ]


def test_overwrites_only_date_partitions_present_in_input(spark, output):
    schema = make_schema(day=DATE, value=INT)
    first_day = datetime.date(2025, 9, 1)
    second_day = datetime.date(2025, 9, 2)
    table = PartitionOverwriteTable(spark, output, schema, DatePartitioning("day"))
    table.replace_days(
        spark.createDataFrame(
            [(first_day, 1), (second_day, 1), (second_day, 2)], schema
        )
    )
    table.replace_days(spark.createDataFrame([(second_day, 3)], schema))
    assert collect_sorted_tuples(table.read(), "day", "value") == [
        (first_day, 1),
        (second_day, 3),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_checkpoint_path(spark, "label").startswith(checkpoint_dir)
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        files = [
            Path(uri.removeprefix("file:"))
            for uri in materialize(outer_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 1


def test_republishing_replaces_published_data(spark, output, pairs):
    with pytest.raises(FileNotFoundError):
        read_published(spark, output)
    publish(pairs(("a", 1)), output)
    publish(pairs(("b", 2)), output)
    assert collect_sorted_tuples(read_published(spark, output), "*") == [("b", 2)]


def test_content_load_id_depends_on_values_and_duplicates_but_not_order(pairs):
    tables = [[], [("a", 1)], [("a", 2)], [("a", 1)] * 2, [("b", 1)] * 2, [("a", None)]]
    assert len({content_load_id(pairs(*rows)) for rows in tables}) == len(tables)
    assert content_load_id(pairs(("a", 1), ("b", 2))) == content_load_id(
        pairs(("b", 2), ("a", 1))
    )


def test_failed_rename_rolls_back_loads_published_together(spark, output, pairs):
    first_table, second_table = (
        AppendTable(spark, f"{output}/{name}", KEY_VALUE_SCHEMA)
        for name in ("first", "second")
    )
    with pytest.raises(OSError), published_together(first_table, second_table):
        first_table.append(pairs(("a", 1)), "one")
        second_table.append(pairs(("a", 1)), "too-long-for-a-name" * 20)
    assert not first_table.loads() and not second_table.loads()


def test_compacting_old_loads_preserves_read_results(spark, output, pairs):
    table = AppendTable(spark, output, KEY_VALUE_SCHEMA)
    table.max_runs = 3
    for index in range(9):
        table.append(pairs(("a", index)).coalesce(1), f"load{index}")
    assert len(table.read().inputFiles()) <= 3
    for df in table.read(), read_published(spark, output), spark.read.parquet(output):
        assert collect_sorted_tuples(df, "value") == [(index,) for index in range(9)]
    assert collect_sorted_tuples(table.read("load1"), "value") == [(1,)]
    assert table.read(before="load4").count() == 4


def test_lookup_scan_size_stays_bounded_as_table_grows(spark, tmp_path, pairs):
    def measure_lookup_bytes(row_count):
        table = KeyedTable(
            spark,
            str(tmp_path / str(row_count)),
            KEY_VALUE_SCHEMA,
            ["key"],
            max_changes=2,
        )
        keys_df = spark.range(row_count).select(
            F.md5(F.col("id").cast("string")).alias("key")
        )
        table.upsert(keys_df.withColumn("value", F.lit(0)))
        lookup_keys = [key for (key,) in keys_df.take(3)]
        for value, key in enumerate(
            [lookup_keys[0], "new", lookup_keys[0], lookup_keys[0]], 1
        ):
            deletes_df = pairs((lookup_keys[1], 0)) if key == "new" else None
            table.upsert(pairs((key, value)).coalesce(1), remove=deletes_df)
        matched_df = table.lookup(
            pairs(*((key, 0) for key in lookup_keys)).select("key")
        )
        assert dict(collect_sorted_tuples(matched_df, "*")) == {
            lookup_keys[0]: 4,
            lookup_keys[2]: 0,
        }
        assert [load.kind for load in table.loads()][2:] == ["changes"] * 3
        published_df = read_published(spark, table.path)
        assert published_df.agg(F.count("*"), F.sum("value")).first() == (row_count, 6)
        return sum(
            Path(uri.removeprefix("file:")).stat().st_size
            for uri in matched_df.inputFiles()
        )

    with settings(spark, {BUCKET_BYTES_SETTING: "30000"}):
        assert measure_lookup_bytes(50_000) < 2 * measure_lookup_bytes(5_000)
