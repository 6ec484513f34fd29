"""Predict the probability that the browser flags a download from its URL, name and MIME type."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import is_flagged, is_event_type
from fleettrail.functions.network import url_host
from fleettrail.functions.text import has_text
from fleettrail.functions.times import DAY, micros_between
from fleettrail.operators.clock import resolve_as_of_time
from fleettrail.vocabulary import DOWNLOAD


def labelled_downloads(events: DataFrame, test_days: int = 4) -> DataFrame:
    """Return started downloads with `label` and `split`, holding out the last `test_days`."""
    age = micros_between("received_at", resolve_as_of_time(None, events))
    split = (
        F.when(F.col("label").isNull(), "unlabeled")
        .when(age > test_days * DAY, "train")
        .otherwise("test")
    )
    return (
        events.filter(is_event_type(DOWNLOAD) & has_text("url"))
        .withColumn(
            "label", F.when(has_text("download_danger"), is_flagged().cast("int"))
        )
        .select(
            "event_id",
            split.alias("split"),
            "label",
            _download_features().alias("traits"),
        )
    )


def _download_features() -> Column:
    """Build `name=value` feature tokens for a download's origin and declared file type."""
    url, file_name, mime = (
        F.lower(F.coalesce(col_name, F.lit("")))
        for col_name in ("url", "download_file_name", "download_mime")
    )
    host = url_host(url)
    extension = F.regexp_extract(file_name, r"\.(\w++)\z", 1)
    features = {
        "scheme": F.substring_index(url, ":", 1),
        "domain": F.substring_index(host, ".", -2),
        "top_level": F.substring_index(host, ".", -1),
        "first_label": F.substring_index(host, ".", 1),
        "host_shape": F.regexp_replace(
            F.regexp_replace(host, r"\p{L}++", "a"), r"\d++", "0"
        ),
        "url_suffix": F.regexp_extract(url, r"\.(\w++)(?:[?#]|\z)", 1),
        "suffix": extension,
        "two_suffixes": file_name.rlike(r"\.\w++\.\w++\z").cast("string"),
        "mime": mime,
        "suffix_as": F.concat_ws(" ", extension, mime),
    }
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    )


def train(downloads: DataFrame, weights: int = 1 << 16) -> PipelineModel:
    """Fit a logistic regression on the hashed features of the training split.

    Duplicate rows are aggregated into one weighted example, so they add no cost per iteration.
    Features are hashed into `weights` buckets, so none is dropped regardless of host cardinality.
    """
    # One placeholder example per label acts as a prior, so fitting works on any training set.
    prior = downloads.sparkSession.range(2, numPartitions=1).select(
        F.lit(["blank"]).alias("traits"), F.col("id").cast("int").alias("label")
    )
    train_df = downloads.filter(F.col("split") == "train").select(*prior.columns)
    weighted_examples = train_df.union(prior).groupBy(*prior.columns).count()
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=weights, binary=True
        ),
        LogisticRegression(
            weightCol="count",
            regParam=0.005,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_examples)


def score(model: PipelineModel, downloads: DataFrame) -> DataFrame:
    prob = vector_to_array("probability")[1]
    return model.transform(downloads).select(
        "event_id", "split", "label", prob.alias("score")
    )


def evaluate_held_out(scored: DataFrame) -> DataFrame:
    """Return one row of test metrics: row counts, ROC AUC and Brier score."""
    test_df = scored.filter(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        test_df
    )
    has_both_labels = F.min("label") < F.max("label")
    return test_df.agg(
        F.count("*").alias("test_count"),
        F.count_if(F.col("label") == 1).alias("flagged_count"),
        F.when(has_both_labels, auc).alias("roc_area"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier_score"),
    )
