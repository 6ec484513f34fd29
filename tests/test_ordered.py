"""Tests for running aggregates that split hot keys across tasks to handle skew."""

import pytest
from pyspark.sql import functions as F

from fleettrail.operators import ordered
from fleettrail.operators.ordered import MIN_HOT_ROWS_SETTING, OrderedGroups
from tests.support import assert_same_rows, settings

ROW_COUNT = 900


@pytest.fixture
def rows(spark):
    """Return skewed data in which a third of the rows share a null key and the same time.

    Non-null values are sparse enough that some blocks contain none.
    """
    id_col = F.col("id")
    return spark.range(ROW_COUNT).select(
        id_col,
        F.when(id_col % 3 > 0, id_col % 100).alias("key"),
        F.when(id_col % 3 > 0, -id_col).otherwise(0).alias("time"),
        F.when(id_col % 67 == 1, id_col * 37 % 101).alias("value"),
    )


def scan_all(groups, df):
    first_pass_df = groups.scan(
        df,
        place=ordered.running_count(),
        total=ordered.running_sum("id"),
        latest=ordered.last_non_null("value"),
        previous=ordered.previous_non_null("value"),
        highest=ordered.previous_max("value"),
        following=ordered.next_value("id"),
    )
    return groups.scan(
        first_pass_df, rises=ordered.running_count(F.col("latest") > F.col("previous"))
    )


def test_splitting_hot_group_preserves_results(spark, rows):
    unsplit_df = scan_all(OrderedGroups(None, ["key"], ["time", "id"]), rows)
    with settings(spark, {MIN_HOT_ROWS_SETTING: "0"}):
        groups = OrderedGroups(rows, ["key"], ["time", "id"])
    split_df = scan_all(groups, rows)

    assert_same_rows(split_df.select(*unsplit_df.columns), unsplit_df)
    max_window_rows = (
        split_df.groupBy("key", "_block").count().agg(F.max("count")).first()[0]
    )
    assert max_window_rows < ROW_COUNT / 16


def test_small_groups_are_not_split(rows):
    assert not OrderedGroups(rows, ["key"], ["id"]).has_hot_groups
