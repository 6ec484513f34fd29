import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from fleettrail.llm.lattice import Vocabulary
from fleettrail.llm.queries import PIECE_MODEL, sampled_segmentations
from fleettrail.llm.segmentation import decode_pieces, sample_segmentations
from fleettrail.llm.tasks import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def model():
    return read_tokenizer(PIECE_MODEL)


def compute_segmentation_probabilities(model, text, alpha):
    """Return the probability of each segmentation of `text`. Every character must be a vocabulary piece."""
    processor = SentencePieceProcessor(model_proto=model)
    weights = Vocabulary(model, alpha).weights

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:end])) != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[end:])
                )

    path_weights = {
        path: math.exp(weights[list(path)].sum())
        for path in iter_segmentations(processor.normalize(text))
    }
    return {
        path: weight / sum(path_weights.values())
        for path, weight in path_weights.items()
    }


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, model
):
    expected = compute_segmentation_probabilities(model, "on tea 7", alpha=0.3)
    rows = sample_segmentations(
        create_documents_df(spark, [(1, "on tea 7")]), model, 99, 0.3
    ).collect()
    assert len(rows) == len(expected) > 20
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in rows
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_weights(spark, model):
    probs = compute_segmentation_probabilities(model, "the in", alpha=0.1)
    n_docs = 6000
    docs_df = create_documents_df(
        spark, [(doc_id, "the in") for doc_id in range(n_docs)]
    )
    frequencies = Counter()
    weights = defaultdict(float)
    for row in sample_segmentations(docs_df, model, samples=3, alpha=0.1).collect():
        frequencies[row.sample_no, tuple(row.piece_ids)] += 1 / n_docs
        weights[tuple(row.piece_ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / n_docs
        )
    for path, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for first_path, p in probs.items() if first_path != path
        )
        assert frequencies[1, path] == pytest.approx(prob, abs=0.02)
        assert frequencies[2, path] == pytest.approx(second_draw_prob, abs=0.02)
        assert weights[path] == pytest.approx(prob, abs=0.02)


def test_edge_case_texts_round_trip(spark, model):
    processor = SentencePieceProcessor(model_proto=model)
    docs_df = create_documents_df(
        spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS, "piece_ids"
    )
    rows = decode_pieces(sample_segmentations(docs_df, model), model).collect()
    assert all(
        row.round_trip and row.text == processor.decode(row.piece_ids) for row in rows
    )
    first_samples = Counter(
        (row.doc_id, row.text) for row in rows if row.sample_no == 1
    )
    assert first_samples == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert [(row.piece_ids, row.log_prob) for row in rows if row.doc_id == 1] == [
        ([], 0)
    ]


def test_samples_depend_on_doc_id_and_seed_but_not_partitioning(spark, model):
    docs_df = create_documents_df(
        spark,
        [(doc_id, f"text {doc_id % 3} about unlikely things") for doc_id in range(30)],
    )
    samples = collect_sorted_tuples(sample_segmentations(docs_df, model, alpha=0.1))
    assert samples == collect_sorted_tuples(
        sample_segmentations(docs_df.repartition(7), model, alpha=0.1)
    )
    assert samples != collect_sorted_tuples(
        sample_segmentations(docs_df, model, alpha=0.1, seed=1)
    )
    assert len({tuple(row[2]) for row in samples}) > 30


def test_decoding_skips_null_control_and_out_of_range_ids(spark, model):
    processor = SentencePieceProcessor(model_proto=model)
    utf8_lead_byte_id = processor.piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [1, *processor.encode("ok"), None, -5, 10**6, 2],
        [utf8_lead_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        [(piece_ids,) for piece_ids in id_sequences], "piece_ids array<int>"
    ).coalesce(1)
    assert [row.text for row in decode_pieces(encoded_df, model).collect()] == [
        "",
        "",
        "ok",
        "�",
    ]


def test_round_trip_is_false_when_normalization_changes_text(spark, model):
    rows = sample_segmentations(
        create_documents_df(spark, [(1, "a▁b")]), model
    ).collect()
    assert {row.round_trip for row in rows} == {False}


def test_empty_input_and_empty_texts(spark, model):
    assert sample_segmentations(create_documents_df(spark, []), model).count() == 0
    assert collect_sorted_tuples(
        sample_segmentations(create_documents_df(spark, [(1, "")]), model), "n_pieces"
    ) == [(0,)]


def test_job_returns_distinct_samples_for_every_document(
    spark, corpus_data, sample_table
):
    rows = sampled_segmentations(spark, corpus_data).collect()
    assert {row.doc_id for row in rows} == {
        doc["doc_id"] for doc in sample_table("documents")
    }
    assert len({(row.doc_id, *row.piece_ids) for row in rows}) == len(rows)
    assert all(row.round_trip for row in rows)
