"""Compare estimates with exact counts on inputs large enough to exceed sketch capacity."""

import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleettrail.operators import sketches
from fleettrail.plans import estimates
from tests.support import (
    make_accepted_events,
    timestamp_at,
    create_df,
    collect_rows,
    read_table_rows,
    collect_sorted_tuples,
)

EVENT_COUNT = 200_000


def is_close(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


@pytest.fixture
def crowd(spark):
    """Visits by 50,000 users on 7 devices over 10 days, with a long-tailed URL distribution."""
    row_id = F.col("id")
    page_id = F.when(row_id % 2 == 0, F.floor(EVENT_COUNT / (row_id + 2))).otherwise(
        -row_id
    )
    return spark.range(EVENT_COUNT, numPartitions=12).select(
        F.lit("NAVIGATION").alias("event_type"),
        F.lit("key").alias("key_id"),
        F.timestamp_seconds(
            int(timestamp_at().timestamp()) + row_id % 10 * 86_400
        ).alias("received_at"),
        F.format_string("user%d", row_id % 50_000).alias("user_email"),
        F.format_string("device%d", row_id % 7).alias("directory_device_id"),
        F.lit(None).cast("string").alias("domain"),
        F.format_string("https://bücher.test/%d", page_id).alias("url"),
    )


def test_domain_reach_is_within_tolerance_and_ignores_duplicates(crowd):
    ((visits, users, devices),) = collect_sorted_tuples(
        sketches.domain_reach(crowd).drop("domain"), "*"
    )
    assert (visits, devices) == (EVENT_COUNT, 7)
    assert is_close(users, 50_000)
    reach_with_duplicates_df = sketches.domain_reach(crowd.repartition(3), crowd)
    assert collect_sorted_tuples(reach_with_duplicates_df, "approx_users") == [(users,)]


def test_domain_reach_excludes_missing_users_and_devices(spark):
    visit = {"event_type": "NAVIGATION", "domain": "Site.test"}
    events = make_accepted_events(
        visit, visit | {"user_email": " ", "directory_device_id": "unknown"}
    )
    reach_df = sketches.domain_reach(create_df(spark, "accepted_events", events))
    assert collect_sorted_tuples(reach_df, "*") == [("site.test", 2, 0, 0)]


def test_daily_sketches_have_bounded_size_and_merge_over_date_range(crowd):
    daily_sketches_df = sketches.daily_user_sketches(crowd)
    assert daily_sketches_df.agg(F.max(F.length("users"))).first()[0] < 70_000
    active_users_df = sketches.active_users_between(
        daily_sketches_df, timestamp_at(days=2).date(), timestamp_at(days=5).date()
    )
    assert is_close(active_users_df.first().approx_users, 20_000)


def test_rolling_active_users_are_exact_at_low_cardinality(spark, awkward_data):
    users, event_counts = defaultdict(set), Counter()
    for event in read_table_rows(awkward_data, "accepted_events"):
        group_key = event["key_id"], event["received_at"].date()
        event_counts[group_key] += 1
        if (event["user_email"] or "").strip():
            users[group_key].add(event["user_email"])

    def count_active_users(key_id, end_date, window_days):
        return len(
            set().union(
                *(
                    users[key_id, end_date - datetime.timedelta(n)]
                    for n in range(window_days)
                )
            )
        )

    assert collect_sorted_tuples(
        estimates.approx_rolling_active_users(spark, awkward_data), "*"
    ) == sorted(
        (
            *group_key,
            count,
            count_active_users(*group_key, 1),
            count_active_users(*group_key, 7),
        )
        for group_key, count in event_counts.items()
    )


def test_incremental_run_reuses_sketches_from_previous_days(spark, data, output):
    for day, users in ((0, "ab"), (1, "bc"), (1, "bc")):
        events = make_accepted_events(
            *(
                {"received_at": timestamp_at(days=day), "user_email": user}
                for user in users
            )
        )
        result_df = estimates.approx_rolling_active_users(
            spark, data(accepted_events=events), output
        )
    assert collect_sorted_tuples(result_df, "event_count", "approx_users_7d") == [
        (2, 2),
        (2, 3),
    ]


@pytest.mark.parametrize("tables", ["awkward_data", "large_fleet_data"])
def test_lag_percentiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lags = defaultdict(list)
    for event in read_table_rows(data_dir, "accepted_events"):
        if event["event_time"]:
            lag = (event["received_at"] - event["event_time"]).total_seconds()
            lags[event["received_at"].date(), event["key_id"]].append(lag)

    rows = collect_rows(estimates.approx_ingest_lag(spark, data_dir))
    assert len(rows) == len(lags)
    for row in rows:
        exact_lags = sorted(lags[row["received_date"], row["key_id"]])
        assert row["event_count"] == len(exact_lags)
        assert row["late_count"] == sum(lag > 3_600 for lag in exact_lags)
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 1) * len(exact_lags) / 100), 1)
            max_rank = min(
                math.ceil((percentile + 1) * len(exact_lags) / 100), len(exact_lags)
            )
            assert (
                exact_lags[min_rank - 1]
                <= row[f"lag_p{percentile}"]
                <= exact_lags[max_rank - 1]
            )


def test_frequent_urls_include_all_heavy_hitters_and_no_rare_urls(crowd):
    exact_counts = dict(collect_sorted_tuples(crowd.groupBy("url").count(), "*"))
    rows = collect_rows(sketches.frequent_urls(crowd, merge_groups=5))
    assert {url for url, n in exact_counts.items() if n >= 0.001 * EVENT_COUNT} <= {
        row["url"] for row in rows
    }
    for row in rows:
        assert row["total_visits"] == EVENT_COUNT
        assert exact_counts[row["url"]] >= 0.0005 * EVENT_COUNT
        assert (
            abs(row["approx_visits"] - exact_counts[row["url"]]) <= 0.0005 * EVENT_COUNT
        )


def test_frequent_urls_are_empty_for_empty_input(spark, no_data):
    assert collect_rows(estimates.approx_frequent_urls(spark, no_data)) == []
