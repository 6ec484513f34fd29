import copy
import math
import multiprocessing
import random
import re
import statistics
import tracemalloc
from concurrent.futures import ProcessPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from fleettrail.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from fleettrail.llm.queries import pseudo_likelihood_scores
from fleettrail.llm.window_network import AdaGrad, WindowNetwork
from fleettrail.session import build_session
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_rows,
)


@pytest.fixture
def network():
    network = WindowNetwork(np.arange(300, 0, -1), inputs=20, neighbours=4, seed=0)
    network.weights = np.random.default_rng(1).normal(network.weights, 0.3)
    return network


def test_word_probabilities_sum_to_one(network):
    log_probs = network.log_probs(np.tile([3, 1, 4, 1], (300, 1)), np.arange(300))
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_difference(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(20, size=(50, 4))
    words = rng.integers(300, size=50)
    perturbation = 1e-7 * rng.normal(size=len(network.weights))
    gradient = network.gradient(contexts, words)
    initial_log_prob = network.log_probs(contexts, words).sum()
    network.weights += perturbation
    loss_change = initial_log_prob - network.log_probs(contexts, words).sum()
    assert loss_change == pytest.approx(gradient @ perturbation, rel=1e-3)


def test_batch_log_probs_and_gradient_match_per_example_results(network):
    rng = np.random.default_rng(3)
    contexts = rng.integers(20, size=(512, 4))
    words = rng.integers(300, size=512)
    examples = list(zip(contexts[:, None], words[:, None]))
    log_probs = [network.log_probs(*example)[0] for example in examples]
    assert network.log_probs(contexts, words) == pytest.approx(log_probs)
    gradient = sum(network.gradient(*example) for example in examples)
    assert network.gradient(contexts, words) == pytest.approx(gradient)


@pytest.mark.parametrize("shift", [-1000, 1000])
def test_extreme_logits_do_not_overflow(network, shift):
    batch = np.tile([3, 1, 4, 1], (300, 1)), np.arange(300)
    log_probs = network.log_probs(*batch)
    gradient = network.gradient(*batch)
    layers = network.layers(network.weights)
    for layer in layers.classes, layers.words[2]:
        layer[-1] += shift
    assert network.log_probs(*batch) == pytest.approx(log_probs)
    assert network.gradient(*batch) == pytest.approx(gradient)


def test_in_place_updates_match_dense_adagrad():
    # The last class has a single word, and the small batches leave most classes out.
    network = WindowNetwork(np.arange(2701, 0, -1), inputs=500, neighbours=4, seed=0)
    rng = np.random.default_rng(4)
    network.weights = rng.normal(network.weights, 0.3)
    reference = copy.deepcopy(network)
    squared_grad_sum = np.ones_like(network.weights)
    optimizer = AdaGrad(network, rate=0.1)
    for words in (
        np.arange(2701),
        rng.integers(2701, size=1024),
        np.array([2700]),
        np.array([7, 7]),
    ):
        contexts = rng.integers(500, size=(len(words), 4))
        optimizer.step(contexts, words)
        gradient = reference.gradient(contexts, words)
        squared_grad_sum += gradient**2
        reference.weights -= 0.1 * gradient / np.sqrt(squared_grad_sum)
    np.testing.assert_allclose(network.weights, reference.weights, rtol=0, atol=1e-12)


def test_training_step_does_not_allocate_model_sized_arrays():
    network = WindowNetwork(
        np.arange(50_000, 0, -1), inputs=50_000, neighbours=4, seed=0
    )
    optimizer = AdaGrad(network, rate=0.1)
    rng = np.random.default_rng(5)
    contexts = rng.integers(50_000, size=(256, 4))
    words = rng.integers(50_000, size=256)
    tracemalloc.start()
    try:
        optimizer.step(contexts, words)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < network.weights.nbytes / 4


def generate_sentences(rng, count):
    """Generate three-word sentences where predicting the middle word requires both neighbours."""
    pairs = [(rng.randrange(4), rng.randrange(4)) for _ in range(count)]
    return " ".join(f"l{left} m{left}{right} r{right}" for left, right in pairs)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = create_documents_df(
        spark, [(doc_id, generate_sentences(rng, 100)) for doc_id in range(600)]
    )
    return train_masked_model(docs_df, window=1, mask_rate=1.0)


def test_model_uses_bidirectional_context(model):
    rng = random.Random(1)
    fluent = generate_sentences(rng, 200)
    shuffled = " ".join(rng.sample(fluent.split(), 600))
    scores = model.score(pa.array([fluent, shuffled, "zqxj kwvp " * 300])).to_pylist()
    perplexities = [math.exp(-score["total"] / score["n_tokens"]) for score in scores]
    # With one-sided context, two in three words have four candidates, giving a perplexity of 2.5.
    assert perplexities[0] < 1.5 and 20 < perplexities[1] < perplexities[2]


def test_score_is_independent_of_adjacent_rows(model):
    texts = ["l1 m12 r2", None, "r3 l0", "unknown"]
    batch_scores = [
        score["total"] for score in model.score(pa.array(texts)).to_pylist()
    ]
    per_row_scores = [
        model.score(pa.array([text], pa.string()))[0]["total"].as_py() for text in texts
    ]
    assert batch_scores == pytest.approx(per_row_scores, abs=1e-4)


def test_trains_on_and_scores_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS, "n_tokens"
    )
    rows = score_pseudo_likelihood(
        docs_df, train_masked_model(docs_df, 100, steps=1)
    ).collect()
    expected = [
        (doc_id, len((text or "").encode().split()), "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, row.n_tokens, row.row) for row in rows) == sort_rows(
        expected
    )
    for row in rows:
        if row.n_tokens:
            assert (
                -math.inf < row.pseudo_log_likelihood < 0 and row.pseudo_perplexity > 1
            )
        else:
            assert (row.pseudo_log_likelihood, row.pseudo_perplexity) == (0, None)


def test_repeated_words_are_scored_by_frequency_regardless_of_vocabulary_size(spark):
    # Synthetic words. Each pair in `rare_counts` has the same byte bigrams but different counts.
    frequent_counts = dict.fromkeys((f"w{i}" for i in range(9000)), 100)
    rare_counts = {"xaxbxcx": 8, "xaxcxbx": 5, "xaxbxcxaxbxcx": 4, "xaxcxbxaxbxcx": 1}
    rows = [
        (1, f"{word} " * n)
        for word, count in (frequent_counts | rare_counts).items()
        for n in (1, count - 1)
    ]
    model = train_masked_model(create_documents_df(spark, rows), steps=1)
    eval_df = create_documents_df(
        spark,
        [(None, word) for word in rare_counts] * 2 + EDGE_CASE_ROWS,
        *CONFLICTING_COLUMNS,
    )
    scored_rows = score_pseudo_likelihood(eval_df, model).collect()
    freq8_scores, freq5_scores, freq4_scores, freq1_scores = (
        np.array([row.pseudo_log_likelihood for row in scored_rows if row.text == word])
        for word in rare_counts
    )
    assert freq8_scores - freq5_scores == pytest.approx([math.log(8 / 5)] * 2, abs=1e-4)
    assert freq4_scores == pytest.approx(freq1_scores, abs=1e-4)
    assert model.tail.count() == 2 and len(scored_rows) == eval_df.count()


def test_repetition_within_one_document_does_not_inflate_likelihood(spark):
    # Compare a synthetic spam word with an unseen word that has the same byte bigrams.
    model = train_masked_model(
        create_documents_df(spark, [(1, "xaxbxcx " * 50)]), steps=1
    )
    eval_df = create_documents_df(spark, [(1, "xaxbxcx"), (2, "xaxcxbx")])
    repeated, unseen = score_pseudo_likelihood(eval_df, model).collect()
    assert repeated.pseudo_log_likelihood == pytest.approx(
        unseen.pseudo_log_likelihood, abs=1e-4
    )


def test_every_position_is_a_training_target(spark):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_sentences(random.Random(doc_id), 20))
            for doc_id in range(10)
        ],
    )
    default_model = train_masked_model(docs_df, steps=1)
    full_mask_model = train_masked_model(docs_df, mask_rate=1, steps=1)
    assert default_model.network.weights == pytest.approx(
        full_mask_model.network.weights, abs=1e-5
    )
    assert full_mask_model.learn(docs_df.toArrow().to_batches(), 1)[0] == 600


def train_and_score_with_event_log(folder):
    (folder / "log").mkdir()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder / "log"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("local[2]", spark_conf) as spark:
        # Synthetic words that all fall in the vocabulary's long tail.
        text = " ".join(f"w{i}" for i in range(5000))
        docs_df = create_documents_df(spark, [(doc_id, text) for doc_id in range(6)])
        model = train_masked_model(docs_df, steps=1, frequent_share=0.01)
        return model.tail.count(), len(
            score_pseudo_likelihood(docs_df, model).collect()
        )


def test_avoids_per_word_shuffle_when_tail_is_not_broadcast(tmp_path):
    # Event logging can only be enabled for a new Spark application, which needs its own process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        assert pool.submit(train_and_score_with_event_log, tmp_path).result() == (
            5000,
            6,
        )
    (event_log,) = tmp_path.glob("log/local-*")
    shuffle_record_counts = re.findall(
        r'"Shuffle Records Written":(\d+)', event_log.read_text()
    )
    assert 0 < sum(map(int, shuffle_record_counts)) < 1000


def test_dropping_text_column_does_not_change_scores(spark, model):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS)
    for input_df in docs_df, docs_df.select("text"):
        expected_df = score_pseudo_likelihood(input_df, model).drop("text")
        actual_df = score_pseudo_likelihood(input_df, model, keep_text=False)
        assert actual_df.schema == expected_df.schema
        assert sort_rows(actual_df.collect()) == sort_rows(expected_df.collect())


@pytest.mark.parametrize("text", [None, " "])
def test_null_or_blank_corpus(spark, text):
    docs_df = create_documents_df(spark, [(1, text)])
    rows = score_pseudo_likelihood(
        docs_df, train_masked_model(docs_df, steps=1)
    ).collect()
    assert rows == [(1, text, 0, 0, None)]


def test_training_treats_invalid_utf8_as_replacement_character(spark):
    # The invalid byte is injected deliberately for this test.
    invalid_df = spark.createDataFrame([(b"a\xffb c",)] * 5, "text binary")
    sanitized_df = spark.createDataFrame([("a\ufffdb c",)] * 5, "text string")
    raw_model, sanitized_model = (
        train_masked_model(docs_df, steps=1) for docs_df in (invalid_df, sanitized_df)
    )
    eval_texts = pa.array(["a\ufffdb c"])
    assert (
        raw_model.score(eval_texts).to_pylist()
        == sanitized_model.score(eval_texts).to_pylist()
    )


def test_training_step_is_unaffected_by_stale_buffers(network):
    reference = copy.deepcopy(network)
    squared_grad_sum = np.ones_like(network.weights)
    optimizer = AdaGrad(network, rate=0.1)
    rng = np.random.default_rng(6)
    for word_id_limit in 300, 2, 300, 40:
        contexts = rng.integers(20, size=(64, 4))
        words = rng.integers(word_id_limit, size=64)
        optimizer.step(contexts, words)
        gradient = reference.gradient(contexts, words)
        squared_grad_sum += gradient**2
        reference.weights -= 0.1 * gradient / np.sqrt(squared_grad_sum)
    np.testing.assert_allclose(network.weights, reference.weights, rtol=0, atol=1e-12)


def test_empty_input(spark):
    untrained_model = train_masked_model(
        docs_df := create_documents_df(spark, []), steps=1
    )
    assert score_pseudo_likelihood(docs_df, untrained_model).collect() == []
    (score,) = untrained_model.score(pa.array(["ab"])).to_pylist()
    assert score["total"] == pytest.approx(-3 * math.log(256))


def test_job_assigns_higher_perplexity_to_low_quality_documents(
    spark, corpus_data, sample_table
):
    rows = pseudo_likelihood_scores(spark, corpus_data).collect()
    perplexities = {row.doc_id: row.pseudo_perplexity for row in rows}
    assert len(perplexities) == len(sample_table("documents"))
    labels = sample_table("labels")
    low_quality_median, high_quality_median = (
        statistics.median(
            perplexities[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        )
        for quality in (0, 1)
    )
    assert low_quality_median > high_quality_median
