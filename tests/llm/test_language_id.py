import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fleettrail.llm.language_id import (
    _cosine_kernel,
    _iter_presence_blocks,
    identify_language,
    train_language_model,
)
from fleettrail.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_words,
    collect_sorted_tuples,
)

EXAMPLES_SCHEMA = "text string, lang string"
# Alphabets of three synthetic languages.
ALPHABETS = {"aa": "aeiklmnt", "bb": "aeoprstu", "cc": "абвгдежз"}


def generate_text(rng, lang, n_words):
    return " ".join(generate_words(rng, n_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, lang, 40), lang)
        for lang in ["aa"] * 900 + ["bb"] * 60 + ["cc"] * 5
    ]
    rows += [
        (None, "dd"),
        ("123", "dd"),
        (generate_text(rng, "bb", 9), None),
        rows[0],
        rows[0],
    ]
    return train_language_model(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), 50, landmarks=48
    )


def test_cosine_kernel_counts_shared_ngrams():
    def get_byte_ngrams(text):
        data = f" {text.lower()}    ".encode()
        return {data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}

    texts = ["Banana band", "bandana", "xyz é"]
    (presence,) = _iter_presence_blocks(pa.array(texts))
    ngram_sets = [get_byte_ngrams(text) for text in texts]
    expected = [[len(a & b) / len(a) ** 0.5 for b in ngram_sets] for a in ngram_sets]
    assert _cosine_kernel(pa.array(texts), presence) == pytest.approx(
        np.array(expected), rel=1e-5
    )


def test_classifies_unseen_texts_including_rare_language(spark, model):
    rng = random.Random(1)
    true_langs = list(ALPHABETS) * 30
    rows = [
        (doc_id, generate_text(rng, lang, rng.randint(4, 300)))
        for doc_id, lang in enumerate(true_langs)
    ]
    predictions = dict(
        collect_sorted_tuples(
            identify_language(create_documents_df(spark, rows), model),
            "doc_id",
            "lang_pred",
        )
    )
    assert model.languages == list(ALPHABETS) and predictions == dict(
        enumerate(true_langs)
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (9, "12 + ½ 😀")],
        *CONFLICTING_COLUMNS,
        "score",
        "lang_pred",
    )
    rows = identify_language(docs_df, model).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_language(create_documents_df(spark, []), model).collect() == []
    untrained_model = train_language_model(spark.createDataFrame([], EXAMPLES_SCHEMA))
    predictions_df = identify_language(
        create_documents_df(spark, [(1, "a")]), untrained_model
    )
    assert collect_sorted_tuples(predictions_df) == [(1, "a", "und", 0)]


def test_job_is_accurate_on_held_out_documents(spark, corpus_data, sample_table):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in sample_table("documents")}
    rows = document_languages(spark, corpus_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
