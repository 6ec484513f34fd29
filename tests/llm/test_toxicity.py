import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fleettrail.llm.queries import fit_toxicity_on_train_split, toxicity_scores
from fleettrail.llm.toxicity import minimize_risk, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    create_documents_df,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, toxic boolean"
# Synthetic insults stand in for real toxic language.
INSULTS = ["grubnix", "grubnixes", "snarfhead", "blorgish"]
VOCABULARY = generate_words(random.Random(0), 2000)


def generate_labeled_comments(seed, count):
    """Yield (text, is_toxic) pairs, where every fifth text is toxic."""
    rng = random.Random(seed)
    for i in range(count):
        words = rng.choices(VOCABULARY, k=rng.randint(5, 150))
        if is_toxic := i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), is_toxic


@pytest.fixture(scope="module")
def model(spark):
    """Train with labels for a third of the toxic texts and no clean ones; one text has 500 duplicates."""
    texts = [text for text, _ in generate_labeled_comments(1, 1500)]
    docs_df = create_documents_df(
        spark,
        [*enumerate(texts + texts[:1] * 500, 100), *EDGE_CASE_ROWS],
        *CONFLICTING_COLUMNS,
    )
    labels = [
        (doc_id, True)
        for doc_id in (*range(100, 1600, 15), *range(1600, 2100), 100, None)
    ]
    return train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), prior=0.2
    )


def test_learns_from_positive_and_unlabelled_examples(model):
    texts, true_labels = zip(*generate_labeled_comments(2, 1000))
    assert (
        np.mean((model.score(pa.array(texts)).to_numpy() >= 0.5) == true_labels) >= 0.99
    )


def test_detects_single_insult_in_long_text_and_unseen_variant(model):
    scores = model.score(
        pa.array([f"{LONG_TEXT} SNARFHEAD!", "so grubnixy", LONG_TEXT])
    )
    assert (scores.to_numpy() >= 0.5).tolist() == [True, True, False]


def test_estimated_risk_on_clean_text_stays_non_negative():
    # Each positive example has a unique feature, which encourages overfitting.
    presence = np.eye(901, 900)
    positive_counts = np.array([1] * 900 + [0])
    unlabelled_counts = np.array([0] * 900 + [100])
    weights, bias = minimize_risk(
        presence, positive_counts, unlabelled_counts, prior=0.3
    )
    scores = 1 / (1 + np.exp(-presence @ weights - bias))
    assert scores[-1] - 0.3 * scores[:-1].mean() > -0.05


def test_scores_edge_case_rows(spark, model):
    rows = score_toxicity(
        create_documents_df(spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS, "score"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 for row in rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "fine"), (4, "unknown")]]
)
def test_scores_are_zero_without_usable_positive_examples(spark, rows):
    labels_df = spark.createDataFrame(
        [(1, True), (2, True), (3, False), (4, None)], LABELS_SCHEMA
    )
    untrained_model = train_toxicity_model(create_documents_df(spark, rows), labels_df)
    assert untrained_model.score(pa.array(["fine", None])).to_pylist() == [0, 0]
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )


def test_held_out_labels_are_excluded_from_training(spark):
    texts, true_labels = zip(*generate_labeled_comments(3, 300))
    labels = [
        (doc_id, int(true_labels[doc_id]))
        for doc_id in range(300)
        if zlib.crc32(b"%d" % doc_id) % 4 == 2
    ]
    labels = spark.createDataFrame(
        [*labels, (None, 1), (1, None)], "doc_id long, toxic int"
    )
    assert (
        fit_toxicity_on_train_split(
            create_documents_df(spark, list(enumerate(texts))), labels
        ).cues.size
        == 0
    )


def test_job_is_accurate_on_held_out_documents(spark, large_corpus_data, sample_table):
    rows_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, large_corpus_data).collect()
    }
    assert len(rows_by_id) == len(sample_table("documents", large_corpus_data))
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    labels = sample_table("labels", large_corpus_data)
    held_out_labels = [
        label for label in labels if rows_by_id[label["doc_id"]].held_out
    ]
    for toxic, min_recall in ((1, 0.8), (0, 0.97)):
        class_rows = [
            rows_by_id[label["doc_id"]]
            for label in held_out_labels
            if label["toxic"] == toxic
        ]
        assert np.mean([row.predicted == toxic for row in class_rows]) >= min_recall


XFAIL_TOO_FEW_EXAMPLES = pytest.mark.xfail(
    reason="kinds of toxicity with two or three confirmed examples are not learned",
    raises=AssertionError,
    strict=True,
)


@pytest.mark.parametrize(
    "toxic, least", [pytest.param(1, 0.8, marks=XFAIL_TOO_FEW_EXAMPLES), (0, 0.97)]
)
def test_job_is_accurate_on_small_corpus(
    spark, corpus_data, sample_table, toxic, least
):
    true_labels = {label["doc_id"]: label["toxic"] for label in sample_table("labels")}
    rows = toxicity_scores(spark, corpus_data).filter("held_out").collect()
    class_rows = [row for row in rows if true_labels.get(row.doc_id) == toxic]
    assert np.mean([row.predicted == toxic for row in class_rows]) >= least
