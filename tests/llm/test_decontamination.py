import random
import re

import numpy as np
import pytest

from fleettrail.llm.decontamination import build_continuation_items, find_contamination
from fleettrail.llm.queries import benchmark_contamination
from fleettrail.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    create_documents_df,
    generate_words,
    collect_sorted_tuples,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [1, 150, 600, 10**6])
def test_block_max_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    postings_mask = rng.random((60, 300)) < np.linspace(0.005, 0.6, 60)[:, None]
    postings_mask[np.arange(60), rng.integers(300, size=60)] = True
    impacts = postings_mask * np.ceil(
        10 * rng.pareto(1.5, postings_mask.shape) + 1
    ).astype(np.int64)
    query_mask = rng.random((200, 60)) < 0.15
    index = BlockMaxIndex(*np.nonzero(postings_mask), impacts[postings_mask])
    scores = query_mask @ impacts
    expected = zip(*np.nonzero(scores >= threshold), scores[scores >= threshold])
    assert sorted(zip(*index.search(*np.nonzero(query_mask), threshold))) == sorted(
        expected
    )


@pytest.fixture(scope="module")
def leaks(spark):
    rng = random.Random(0)
    vocabulary = generate_words(rng, 3000)

    def generate_text(word_count):
        return " ".join(rng.choices(vocabulary, k=word_count))

    items = [
        (item_id, generate_text(rng.randint(12, 40)), generate_text(6))
        for item_id in range(30)
    ]
    items += [
        (30, generate_text(300), generate_text(40)),
        (31, generate_text(20), None),
        (32, generate_text(15), "b"),
    ]
    items += [
        items[0],
        (33, None, None),
        (34, "", "?"),
        (None, generate_text(20), generate_text(5)),
    ]
    _, questions, answers = zip(*items)
    item_words = f"{questions[4]} {answers[4]}".split()
    perturbed_words = [
        word if i % 12 else "other" for i, word in enumerate(questions[30].split())
    ]
    rows = [
        (100, f"{generate_text(57)} {questions[0]} {answers[0]} {generate_text(90)}"),
        (101, f"{questions[1].upper().replace(' ', ', ')}?\n“{answers[1]}”"),
        (102, f"{generate_text(30)} {questions[2]} {generate_text(30)}"),
        (103, f"{generate_text(30)} {answers[3]} {generate_text(30)}"),
        (104, " ".join(reversed(item_words))),
        (105, " ".join(perturbed_words)),
        (106, f"{questions[31]} {LONG_TEXT} {questions[32]} B"),
        (107, f"{questions[-1]} {answers[-1]}"),
        *((doc_id, generate_text(200)) for doc_id in range(200, 260)),
        *EDGE_CASE_ROWS,
    ]
    return create_documents_df(
        spark, rows, *CONFLICTING_COLUMNS, "matches"
    ), spark.createDataFrame(items, ITEMS_SCHEMA)


def test_matches_only_contaminated_documents(leaks):
    rows = find_contamination(*leaks).collect()
    matches_by_doc = {
        row.doc_id: [
            (item_id, round(question_overlap, 1), answer_overlap)
            for item_id, _, question_overlap, answer_overlap in row.matches
        ]
        for row in rows
        if row.matches
    }
    assert matches_by_doc == {
        100: [(0, 1, 1)],
        101: [(1, 1, 1)],
        102: [(2, 1, 0)],
        105: [(30, 0.9, 0)],
        106: [(31, 1, None), (32, 1, 1)],
        107: [(None, 1, 1)],
    }
    assert len(rows) == leaks[0].count() and {row.row for row in rows} == {"mine"}


def test_long_excerpt_or_question_alone_counts_as_contamination(spark):
    def make_text(prefix, start, stop):
        return " ".join(f"{prefix}{i}" for i in range(start, stop))

    # Synthetic items: a long item, an answer longer than its question, and a common-word question.
    items = [
        (1, make_text("a", 0, 45), make_text("a", 45, 59)),
        (2, make_text("b", 0, 8), make_text("b", 8, 60)),
        (3, "why", make_text("c", 0, 20)),
    ]
    rows = [
        (
            1,
            f"{make_text('x', 0, 57)} {make_text('a', 17, 30)} {make_text('x', 0, 40)}",
        ),
        (2, make_text("a", 39, 52)),
        (3, f"{make_text('x', 0, 30)} {make_text('b', 0, 8)}"),
        (4, make_text("a", 0, 12)),
        (5, f"{make_text('a', 12, 20)} why"),
    ]
    input_dfs = create_documents_df(spark, rows).coalesce(1), spark.createDataFrame(
        items, ITEMS_SCHEMA
    )
    actual_rows = collect_sorted_tuples(
        find_contamination(*input_dfs), "doc_id", "matches"
    )
    assert [[match.item_id for match in matches] for _, matches in actual_rows] == [
        [1],
        [1],
        [2],
        [],
        [],
    ]
    assert actual_rows == collect_sorted_tuples(
        find_contamination(*input_dfs, min_score=0), "doc_id", "matches"
    )


def test_sharded_index_returns_same_matches_and_scores(leaks):
    sharded_df = find_contamination(*leaks, index_words=500)
    assert collect_sorted_tuples(sharded_df) == collect_sorted_tuples(
        find_contamination(*leaks)
    )


def test_handles_empty_items_or_documents(spark, leaks):
    unmatched_df = find_contamination(leaks[0], spark.createDataFrame([], ITEMS_SCHEMA))
    assert all(row.matches == [] for row in unmatched_df.collect())
    assert find_contamination(create_documents_df(spark, []), leaks[1]).collect() == []


def test_continuation_items_use_text_suffix_as_answer(spark):
    texts_df = create_documents_df(spark, [(1, "a b c d e"), (2, "a"), (3, None)]).toDF(
        "item_id", "text"
    )
    assert collect_sorted_tuples(build_continuation_items(texts_df)) == [
        (1, "a b c d", "e"),
        (2, "a", ""),
        (3, None, None),
    ]


def test_job_flags_only_documents_containing_benchmark_items(
    spark, corpus_data, sample_table
):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize_text(item["text"]) for item in sample_table("benchmark")]
    item_halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    texts = {
        doc["doc_id"]: normalize_text(doc["text"]) for doc in sample_table("documents")
    }
    expected = {
        doc_id: any(half in text for half in item_halves)
        for doc_id, text in texts.items()
    }
    assert sum(expected.values()) > 10
    result_df = benchmark_contamination(spark, corpus_data)
    assert dict(collect_sorted_tuples(result_df, "doc_id", "contaminated")) == expected
