"""Predict the user of a session by weighted voting over its features.

Each feature (device, IP address, visited site, etc.) votes for the user it most often co-occurs
with, weighted by its confidence on the training data. One vote per feature keeps the cost linear,
even for a device or site shared by all users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import arrival_sort_key, has_session, is_usage_event
from fleettrail.functions.network import resolve_domain
from fleettrail.functions.text import blank_to_null
from fleettrail.functions.times import DAY, micros_between
from fleettrail.operators.clock import resolve_as_of_time
from fleettrail.operators.joins import join_null_safe
from fleettrail.scratch import materialize

_DEVICE_FEATURE = "device"

# Feature type -> (source columns, vote weight).
_SESSION_FEATURES = {
    _DEVICE_FEATURE: (["device"], 1.0),
    "serial": (["serial"], 0.1),
    "address": (["network", "internal_ip"], 0.1),
}
_SITE_FEATURES = {
    "site in network": (["network", "site"], 0.3),
    "site on device": (["device", "site"], 0.2),
}


def infer_users(events: DataFrame, test_days: int = 4) -> DataFrame:
    """Return a `predicted_user` and its `score` for each session outside the training split.

    This covers sessions without a user and test sessions from the last `test_days`.
    `baseline_user` is the device's most frequent user.
    """
    usage = events.filter(is_usage_event() & has_session())
    sessions = materialize(
        _build_sessions(usage, resolve_as_of_time(None, events), test_days)
    )
    sites = (
        usage.select("session_id", resolve_domain().alias("site"))
        .distinct()
        .join(sessions, "session_id")
    )
    features = materialize(
        _extract_features(sessions, _SESSION_FEATURES).unionByName(
            _extract_features(sites, _SITE_FEATURES)
        )
    )

    is_training = F.col("split") == "train"
    votes = join_null_safe(
        features.filter(~is_training),
        _top_user_per_feature(features.filter(is_training)),
        ["kind", "cue"],
        "inner",
    )
    predictions = (
        votes.groupBy("session_id", "user")
        .agg(
            # Decimal sums are order-independent, which keeps tie-breaking deterministic.
            F.sum((F.col("weight") * F.col("trust")).cast("decimal(18,12)")).alias(
                "support"
            ),
            F.sum(F.col("weight").cast("decimal(18,12)")).alias("weight"),
            F.bool_or(F.col("kind") == _DEVICE_FEATURE).alias("is_baseline"),
        )
        .groupBy("session_id")
        .agg(
            F.min_by("user", F.struct(-F.col("support"), "user")).alias(
                "predicted_user"
            ),
            (F.max("support").cast("double") / F.sum("weight")).alias("score"),
            F.max(F.when(F.col("is_baseline"), F.col("user"))).alias("baseline_user"),
        )
    )
    target_sessions = sessions.filter(~is_training).select(
        "session_id", "split", "actual_user"
    )
    return target_sessions.join(predictions, "session_id", "left")


def _build_sessions(
    usage_events: DataFrame, as_of: Column, test_days: int
) -> DataFrame:
    session_attributes = F.struct(
        blank_to_null("user_email").alias("actual_user"),
        blank_to_null("directory_device_id").alias("device"),
        blank_to_null("serial_number").alias("serial"),
        F.col("azure_client_ip").alias("network"),
        "internal_ip",
        "event_time",
    )
    split = (
        F.when(F.col("actual_user").isNull(), "unattributed")
        .when(micros_between("event_time", as_of) > test_days * DAY, "train")
        .otherwise("test")
    )
    return (
        usage_events.groupBy("session_id")
        .agg(F.min_by(session_attributes, arrival_sort_key()).alias("first"))
        .select("session_id", "first.*")
        .withColumn("split", split)
    )


def _extract_features(
    df: DataFrame, specs: dict[str, tuple[list[str], float]]
) -> DataFrame:
    features = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.array(*columns).alias("cue"),
            F.lit(weight).alias("weight"),
        )
        for kind, (columns, weight) in specs.items()
    ]
    return df.select(
        "session_id", "split", "actual_user", F.inline(F.array(*features))
    ).filter(F.forall("cue", F.isnotnull))


def _top_user_per_feature(training_features: DataFrame) -> DataFrame:
    """Return each feature's most frequent `user` and a confidence score, `trust`.

    The score is that user's share of the occurrences, smoothed to down-weight rare features.
    """
    return (
        training_features.groupBy("kind", "cue", "actual_user")
        .count()
        .groupBy("kind", "cue")
        .agg(
            F.min_by("actual_user", F.struct(-F.col("count"), "actual_user")).alias(
                "user"
            ),
            (F.max("count") / (F.sum("count") + 1)).alias("trust"),
        )
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the model and baseline accuracy on the test sessions."""

    def accuracy(prediction_col: str) -> Column:
        return F.avg(F.col(prediction_col).eqNullSafe(F.col("actual_user")).cast("int"))

    return predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_count"),
        accuracy("predicted_user").alias("accuracy"),
        accuracy("baseline_user").alias("baseline_accuracy"),
    )
