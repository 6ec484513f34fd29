"""Tests that pruning by the dates of new rows skips history without dropping relevant rows."""

from pyspark.sql import functions as F

from fleettrail.functions.times import DAY, MINUTE, utc_date
from fleettrail.operators.pruning import DatePruner
from fleettrail.sinks.tables import KeyedTable
from tests.support import settings, collect_sorted_tuples

BEYOND_YEAR_9999 = 3_000_000 * DAY


def spans(spark, *ranges_micros):
    micros_df = spark.createDataFrame(list(ranges_micros), "start long, end long")
    timestamps_df = micros_df.select(
        *(F.timestamp_micros(name).alias(name) for name in micros_df.columns)
    )
    return timestamps_df.withColumn("day", utc_date("start"))


def collect_ranges_as_micros(df):
    return collect_sorted_tuples(df, F.unix_micros("start"), F.unix_micros("end"))


def test_keeps_ranges_within_margin_of_affected_date(spark):
    within_margin = [(-9 * DAY, -MINUTE), (-DAY, 9 * DAY), (DAY + MINUTE - 1, 9 * DAY)]
    outside_margin = [(-9 * DAY, -MINUTE - 1), (DAY + MINUTE, 9 * DAY)]
    predicate = DatePruner(spans(spark, (0, 5)), "day").are_near("start", "end", MINUTE)
    assert (
        collect_ranges_as_micros(
            spans(spark, *within_margin, *outside_margin).filter(predicate)
        )
        == within_margin
    )


def test_handles_dates_beyond_year_9999_and_empty_input(spark):
    history_df = spans(spark, (0, 0), (BEYOND_YEAR_9999, 0))
    far_future_pruner = DatePruner(spans(spark, (BEYOND_YEAR_9999 + 1, 0)), "day")
    assert collect_ranges_as_micros(
        history_df.filter(far_future_pruner.include("day"))
    ) == [(BEYOND_YEAR_9999, 0)]
    assert history_df.filter(DatePruner(spans(spark), "day").include("day")).isEmpty()


def test_pruning_is_exact_for_500_non_contiguous_dates(spark, output):
    affected_ranges = [(day * DAY, 0) for day in range(0, 1500, 3)]
    spans(spark, *((day * DAY, 0) for day in range(-5, 1505))).write.parquet(output)
    pruner = DatePruner(spans(spark, *affected_ranges), "day")
    history_df = spark.read.parquet(output)
    assert (
        collect_ranges_as_micros(history_df.filter(pruner.include("day")))
        == affected_ranges
    )
    assert (
        collect_ranges_as_micros(history_df.filter(pruner.are_near("start")))
        == affected_ranges
    )


def test_filter_is_pushed_down_to_every_keyed_table_scan(spark, output, capsys):
    df = spans(spark, *((day * DAY, day * DAY) for day in range(100)))
    table = KeyedTable(spark, output, df.schema, ["start", "end"])
    table.upsert(df, "one")
    table.upsert(df, "two")
    matched_df = table.lookup(df.select("end")).filter(
        DatePruner(df, "day").are_near("start")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        matched_df.explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(start," in scan for scan in scans
    )
    assert matched_df.count() == 100
