import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleettrail.llm.queries import PIECE_MODEL
from fleettrail.llm.segmentation import decode_pieces
from fleettrail.llm.tasks import read_tokenizer
from fleettrail.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_words,
    sort_rows,
    collect_sorted_tuples,
)

OUTPUT_COLUMNS = ["score", "toxic", "n_lines", "n_dropped", "matches", "piece_ids"]


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    docs_df = create_documents_df(spark, rows, *CONFLICTING_COLUMNS, *OUTPUT_COLUMNS)
    tables = {
        "documents": docs_df.withColumn("n_chars", F.length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = generate_words(rng, 3000)

    def generate_text(n_words=80):
        return " ".join(rng.choices(vocabulary, k=n_words))

    original = generate_text(200)
    benchmark_text = generate_text(30)
    footer = "\nAll rights reserved."
    clean = [
        *EDGE_CASE_ROWS,
        (99, original),
        *((doc_id, generate_text()) for doc_id in range(100, 300)),
    ]
    # A synthetic insult stands in for real toxic language.
    toxic = [
        (doc_id, f"{generate_text(40)} snarfhead {generate_text(40)}")
        for doc_id in range(300, 340)
    ]
    without_footer = [(doc_id, generate_text()) for doc_id in range(400, 412)]
    with_footer = [
        (doc_id, text + footer) for doc_id, text in [*without_footer, (412, "")]
    ]
    duplicates = [
        (500, original),
        (501, f"{original} {generate_text(5)}"),
        EDGE_CASE_ROWS[5],
    ]
    contaminated = [(600, f"{generate_text()} {benchmark_text} {generate_text()}")]
    clean.remove(EDGE_CASE_ROWS[5])
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 340, 2)]
    corpus = clean + toxic + with_footer + duplicates + contaminated
    corpus_dir = write_corpus(spark, tmp_path, corpus, labels, [(1, benchmark_text)])

    retained = clean + with_footer[:1] + without_footer[1:]
    expected_by_stage = [
        clean + with_footer + duplicates + contaminated,
        retained + duplicates + contaminated,
        retained + contaminated,
        retained,
    ]
    docs_df = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    passthrough_values = ["mine"] * len(CONFLICTING_COLUMNS + OUTPUT_COLUMNS)
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == source_df.dtypes, name
        expected_rows = [
            (doc_id, text, *passthrough_values, None if text is None else len(text))
            for doc_id, text in rows
        ]
        assert collect_sorted_tuples(docs_df) == sort_rows(expected_rows), name
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).filter(
        "sample_no = 1"
    )
    decoded_df = decode_pieces(encoded_df, read_tokenizer(PIECE_MODEL))
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in retained
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_all_null_corpus(spark, tmp_path, rows):
    corpus_dir = write_corpus(spark, tmp_path, rows, rows, rows)
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir), "n_pieces"
    ) == [(0,)] * len(rows)
