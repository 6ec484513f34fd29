"""Test model quality on held-out days and check for train/test leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleettrail.models import download_danger
from fleettrail.plans import learning
from fleettrail.vocabulary import LIVE_TYPES
from tests.support import (
    make_accepted_events,
    timestamp_at,
    collect_rows,
    session_id,
    read_table_rows,
    collect_sorted_tuples,
)


def test_dangerous_downloads_score_higher_on_held_out_days(
    spark, large_fleet_data, output
):
    rows = collect_rows(learning.download_danger_model(spark, large_fleet_data, output))
    assert all(0 <= row["score"] <= 1 for row in rows)
    safe_scores, flagged_scores = (
        np.array(
            [
                row["score"]
                for row in rows
                if (row["split"], row["label"]) == ("test", label)
            ]
        )
        for label in (0, 1)
    )
    roc_auc = (np.sign(flagged_scores[:, None] - safe_scores).mean() + 1) / 2
    assert roc_auc >= 0.85
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert metrics.roc_area == pytest.approx(roc_auc, abs=0.005)


def test_held_out_labels_do_not_affect_scores(spark, data):
    def score_downloads(held_out_label):
        download = {"event_type": "DOWNLOAD", "url": "x"}
        events = make_accepted_events(
            download
            | {
                "received_at": timestamp_at(days=-4, microseconds=-1),
                "download_danger": "safe",
            },
            download
            | {"received_at": timestamp_at(days=-4), "download_danger": held_out_label},
            download | {"received_at": timestamp_at(), "download_danger": " "},
        )
        result_df = learning.download_danger_model(spark, data(accepted_events=events))
        return collect_sorted_tuples(result_df, "event_id", "split", "score")

    rows = score_downloads("file")
    assert [split for _, split, _ in rows] == ["train", "test", "unlabeled"]
    assert [score for *_, score in rows + score_downloads("safe")] == pytest.approx(
        [rows[0][2]] * 6
    )


def test_all_features_are_encoded_when_cardinality_exceeds_vector_size(spark):
    rows = [("train", i % 2, [f"domain={i}"]) for i in range(100)]
    downloads_df = spark.createDataFrame(
        rows, "split string, label int, traits array<string>"
    )
    scored_df = download_danger.train(downloads_df, weights=8).transform(downloads_df)
    assert [row.features.numNonzeros() for row in scored_df.collect()] == [1] * 100


def test_user_inference_matches_or_beats_most_frequent_user_baseline(
    spark, large_fleet_data, output
):
    events = read_table_rows(large_fleet_data, "accepted_events")
    first_events = {}
    for event in sorted(
        events, key=lambda event: (event["received_at"], event["event_id"])
    ):
        if (
            event["event_type"] in LIVE_TYPES
            and event["session_id"]
            and event["event_time"]
        ):
            first_events.setdefault(event["session_id"], event)

    rows = collect_rows(
        learning.session_user_inference(spark, large_fleet_data, output)
    )
    inference_session_ids = {row["session_id"] for row in rows}
    user_counts_by_device = defaultdict(Counter)
    for session_id, event in first_events.items():
        if (
            session_id not in inference_session_ids
            and (event["directory_device_id"] or "").strip()
        ):
            user_counts_by_device[event["directory_device_id"]][
                event["user_email"]
            ] += 1

    def get_most_frequent_user(row):
        user_counts = user_counts_by_device[
            first_events[row["session_id"]]["directory_device_id"]
        ]
        return min(
            user_counts, key=lambda user: (-user_counts[user], user), default=None
        )

    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = np.mean(
        [row["predicted_user"] == row["actual_user"] for row in test_rows]
    )
    baseline_accuracy = np.mean(
        [get_most_frequent_user(row) == row["actual_user"] for row in test_rows]
    )
    assert accuracy >= baseline_accuracy
    assert all(
        (row["score"] is None) == (row["predicted_user"] is None) for row in rows
    )
    assert all(0 <= (row["score"] or 0) <= 1 for row in rows)
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert (metrics.accuracy, metrics.baseline_accuracy) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_user_inference_predicts_only_users_seen_in_training(spark, data):
    sessions = (("old", "d1", -5), ("new", "d1", 0), (" ", "d1", -5), ("new", "d2", 0))
    events = make_accepted_events(
        *(
            dict(
                event_type="HEARTBEAT",
                session_id=session_id(i),
                user_email=user,
                directory_device_id=device,
                event_time=timestamp_at(days=day),
            )
            for i, (user, device, day) in enumerate(sessions)
        )
    )
    result_df = learning.session_user_inference(spark, data(accepted_events=events))
    assert collect_sorted_tuples(
        result_df, "session_id", "split", "actual_user", "predicted_user"
    ) == [
        (session_id(1), "test", "new", "old"),
        (session_id(2), "unattributed", None, "old"),
        (session_id(3), "test", "new", None),
    ]


@pytest.mark.parametrize("tables", ["awkward_data", "large_fleet_data"])
def test_clusters_are_compact_and_report_distance_to_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for event in read_table_rows(data_dir, "accepted_events"):
        device = event["directory_device_id"]
        if (
            event["event_type"] in LIVE_TYPES
            and event["event_time"]
            and (device or "").strip()
        ):
            hourly_counts[device][event["event_time"].hour] += 1

    rows = collect_rows(learning.device_usage_clusters(spark, data_dir))
    counts = np.array([hourly_counts.pop(row["directory_device_id"]) for row in rows])
    assert not hourly_counts
    assert counts.sum(axis=1).tolist() == [row["event_count"] for row in rows]

    profiles = counts / counts.sum(axis=1, keepdims=True)
    clusters = np.array([row["cluster"] for row in rows])
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances.tolist()
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.85 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark, data):
    device_hours = (("a", 0), ("b", 0), ("b", 24), ("c", 1), ("d", 2))
    events = make_accepted_events(
        *(
            dict(
                event_type="HEARTBEAT",
                directory_device_id=d,
                event_time=timestamp_at(hours=h),
            )
            for d, h in device_hours
        )
    )
    result_df = learning.device_usage_clusters(spark, data(accepted_events=events))
    clusters = dict(collect_sorted_tuples(result_df, "directory_device_id", "cluster"))
    assert clusters["a"] == clusters["b"]
    assert set(clusters.values()) == {0, 1, 2}


def make_visit_event(device, day, **overrides):
    defaults = {
        "event_type": "NAVIGATION",
        "domain": "school.test",
        "user_email": f"u{device}",
    }
    return (
        defaults
        | {"directory_device_id": f"d{device}", "event_time": timestamp_at(days=day)}
        | overrides
    )


def test_visit_spike_outranks_device_visiting_new_domains_daily(spark, data):
    events = make_accepted_events(
        *(make_visit_event(device, day) for device in range(6) for day in range(20)),
        *(
            make_visit_event(0, day, domain=f"{day}-{n}.test")
            for day in range(20)
            for n in range(5)
        ),
        *[make_visit_event(1, 7)] * 64,
    )
    ranked_df = learning.device_day_anomalies(spark, data(accepted_events=events))
    top_anomaly_df = ranked_df.filter("anomaly_rank = 1")
    assert collect_sorted_tuples(
        top_anomaly_df, "directory_device_id", "usage_date", "reason"
    ) == [("d1", timestamp_at(days=7).date(), "domain school.test, 64+ times")]


def test_injected_anomalies_rank_highest(spark, data):
    events = make_accepted_events(
        *(make_visit_event(device, day) for device in range(6) for day in range(10)),
        make_visit_event(0, 3, event_time=timestamp_at(days=3, hours=-9)),
        make_visit_event(1, 4, user_email="stranger"),
        make_visit_event(2, 5, domain="elsewhere.test"),
        make_visit_event(3, 6, event_type="DOWNLOAD", download_danger="file"),
    )
    devices = [
        {"device_key": n, "directory_device_id": f"d{n}", "school": "North"}
        for n in range(5)
    ]
    rows = collect_rows(
        learning.device_day_anomalies(
            spark, data(accepted_events=events, managed_devices=devices)
        )
    )
    assert sorted(row["anomaly_rank"] for row in rows) == list(range(1, 61))
    top_anomalies = [row for row in rows if row["anomaly_rank"] <= 4]
    assert {row["directory_device_id"]: row["reason"] for row in top_anomalies} == {
        "d0": "hour 03",
        "d1": "user stranger",
        "d2": "domain elsewhere.test",
        "d3": "download flagged",
    }


@pytest.mark.parametrize("tables", ["awkward_data", "no_data"])
@pytest.mark.parametrize(
    "job",
    [
        learning.download_danger_model,
        learning.session_user_inference,
        learning.device_day_anomalies,
    ],
)
def test_scores_are_finite_on_edge_case_and_empty_input(spark, request, job, tables):
    rows = collect_rows(job(spark, request.getfixturevalue(tables)))
    assert bool(rows) == (tables == "awkward_data")
    assert all(math.isfinite(row["score"] or 0) for row in rows)
