"""Corpus processing jobs, each applying one operator to full tables in a data directory.

The input tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding), each stored as `NAME.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.concurrency import repartition_across_cores
from fleettrail.llm.decontamination import build_continuation_items, find_contamination
from fleettrail.llm.jaccard_join import jaccard_join
from fleettrail.llm.language_id import identify_language, train_language_model
from fleettrail.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from fleettrail.llm.neighbours import nearest_neighbours
from fleettrail.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from fleettrail.llm.segmentation import sample_segmentations
from fleettrail.llm.substring_dedup import remove_duplicate_substrings
from fleettrail.llm.tasks import read_tokenizer
from fleettrail.llm.token_counts import count_tokens
from fleettrail.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3
BOILERPLATE_MIN_DOCUMENTS = 10
TOKEN_LIMIT = 512


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations of each document for subword regularization."""
    model = read_tokenizer(PIECE_MODEL, tokenizer_dir)
    return sample_segmentations(_read_documents(spark, data_dir), model)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 90% Jaccard similarity of their 3-word shingles."""
    return jaccard_join(
        _read_documents(spark, data_dir), shingle_words=3, percent=90
    ).members


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and hash each document's remaining text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    bitmaps = build_keep_bitmaps(
        docs, min_documents=BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return apply_bitmaps(docs, bitmaps).select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity_on_train_split(docs, read(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report their highest match scores."""
    items = build_continuation_items(read(spark, data_dir, "benchmark"))
    metrics = "bm25", "question_overlap", "answer_overlap"
    return find_contamination(_read_documents(spark, data_dir), items).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        *(
            F.coalesce(F.array_max(f"matches.{name}"), F.lit(0.0)).alias(name)
            for name in metrics
        ),
        F.col("matches.item_id").alias("item_ids"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a masked language model trained on the full corpus."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return score_pseudo_likelihood(docs, train_masked_model(docs), keep_text=False)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, and hash the remaining text."""
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, and flag documents that exceed a 512-token context window."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    return nearest_neighbours(
        read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    model = train_language_model(
        read(spark, data_dir, "documents").filter(~_is_held_out())
    )
    predictions = identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def fit_toxicity_on_train_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents and labels that are not held out."""
    binary_labels = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    return train_toxicity_model(
        docs.filter(~_is_held_out()), binary_labels.filter(~_is_held_out())
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    """Return a predicate for a deterministic 25% evaluation split; null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
