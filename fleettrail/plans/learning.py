"""Machine learning jobs that train and apply models on the fleet's events."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fleettrail.models import anomalies, download_danger, usage_clusters, user_inference
from fleettrail.scratch import new_checkpoint_path, materialize
from fleettrail.sinks.loads import LoadDirectory
from fleettrail.sinks.tables import publish
from fleettrail.sources.tables import read_table


def download_danger_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_days: int = 4,
) -> DataFrame:
    """Train a dangerous-download classifier on browser verdicts, and score all downloads.

    The score is the probability of a warning, based only on URL, file name and media type, so
    unlabelled downloads are scored too. Downloads received in the last `test_days` days are held
    out from training. The model is saved to `model`, and its holdout metrics are published to
    `quality`.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "download-danger")
    events = read_table(spark, data_dir, "accepted_events")
    downloads = materialize(download_danger.labelled_downloads(events, test_days))
    model = download_danger.train(downloads)
    model_path = LoadDirectory(spark, f"{output_dir}/model").commit(
        None, model.save, "snapshot"
    )
    scored_downloads = download_danger.score(PipelineModel.load(model_path), downloads)
    publish(
        download_danger.evaluate_held_out(scored_downloads), f"{output_dir}/quality"
    )
    return scored_downloads


def session_user_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_days: int = 4,
) -> DataFrame:
    """Predict the user of each unattributed session from usage patterns in attributed sessions.

    Sessions from the last `test_days` days are held out from training and scored for evaluation.
    Predictions are written to a separate `suggestions` table, never to the reporting store.
    `quality` compares their accuracy with a baseline that predicts the device's usual user.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "user-inference")
    events = read_table(spark, data_dir, "accepted_events")
    predictions = publish(
        user_inference.infer_users(events, test_days), f"{output_dir}/suggestions"
    )
    publish(user_inference.held_out_accuracy(predictions), f"{output_dir}/quality")
    return predictions.drop("baseline_user")


def device_usage_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 6,
) -> DataFrame:
    """Cluster devices by hourly usage pattern, such as classroom, home or always on.

    A device's profile is the share of its activity events in each UTC hour. Returns each device's
    k-means cluster and its distance from the centroid; the centroids are published to `clusters`.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "clusters")
    profiles = usage_clusters.hourly_profiles(
        read_table(spark, data_dir, "accepted_events")
    )
    assignments = usage_clusters.cluster_profiles(profiles, clusters)
    centroids = publish(
        usage_clusters.compute_centroids(assignments), f"{output_dir}/clusters"
    )
    return usage_clusters.with_distances(assignments, centroids).drop("profile")


def device_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank device-days by their deviation from the device and school baselines.

    Each device-day is scored on its hours, users, domains and downloads. `reason` identifies the
    most anomalous feature, giving analysts a starting point for triage.
    """
    return anomalies.rank_device_days(
        read_table(spark, data_dir, "accepted_events"),
        read_table(spark, data_dir, "stored_activity"),
        read_table(spark, data_dir, "managed_devices"),
    )
