"""Preprocessing pipeline that turns raw documents into token sequences for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve the input columns, including any extra ones. Null and empty texts pass through
every stage, a null ID is treated as a regular ID, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.concurrency import repartition_across_cores
from fleettrail.llm.decontamination import build_continuation_items, find_contamination
from fleettrail.llm.jaccard_join import drop_near_duplicates
from fleettrail.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from fleettrail.llm.queries import (
    BOILERPLATE_MIN_DOCUMENTS,
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
    fit_toxicity_on_train_split,
    read,
)
from fleettrail.llm.segmentation import sample_segmentations
from fleettrail.llm.tasks import read_tokenizer
from fleettrail.llm.toxicity import score_toxicity
from fleettrail.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and `labels`, then drop the documents it flags."""
    docs = repartition_across_cores(docs, "doc_id")
    scored_df = score_toxicity(
        _pack_rows(docs),
        fit_toxicity_on_train_split(docs, read(spark, sf_dir, "labels")),
    )
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    Documents that become blank are dropped. `n_chars`, if present, is updated for changed texts.
    """
    bitmaps_df = build_keep_bitmaps(
        docs, min_documents=BOILERPLATE_MIN_DOCUMENTS, keep_first=True
    )
    is_unchanged = F.col("n_dropped") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    # Clear the struct's copy of the text to avoid shuffling it twice.
    packed_df = _pack_rows(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    return (
        apply_bitmaps(packed_df, bitmaps_df)
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster (80% Jaccard on 5-word shingles)."""
    return drop_near_duplicates(
        repartition_across_cores(docs, "doc_id"), shingle_words=5, percent=80
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    benchmark_items = build_continuation_items(read(spark, sf_dir, "benchmark"))
    matches_df = find_contamination(
        _pack_rows(repartition_across_cores(docs, "doc_id")), benchmark_items
    )
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two SentencePiece segmentations per document and verify each by decoding it."""
    return sample_segmentations(
        repartition_across_cores(docs, "doc_id"), read_tokenizer(PIECE_MODEL)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ID, text and a `row` struct of all columns, so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
