import itertools
import math
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleettrail.llm.queries import repeated_substrings
from fleettrail.llm.substring_dedup import remove_duplicate_substrings
from fleettrail.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_words,
    sort_rows,
    collect_sorted_tuples,
)


def deduplicate_brute_force(rows, width):
    rows = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(rows, key=lambda row: row[1], reverse=True):
        min_rank_by_window.update(
            (text[i : i + width], rank) for i in range(len(text) - width + 1)
        )
    for doc_id, rank, text in rows:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if min_rank_by_window[text[i : i + width]] < rank:
                duplicate_mask[i : i + width] = b"\1" * width
        n_spans = sum(
            is_duplicate for is_duplicate, _ in itertools.groupby(duplicate_mask)
        )
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), sum(duplicate_mask), n_spans, deduplicated


def test_difference_cover_yields_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=5), st.integers(1, 90)),
        max_size=5,
    ),
    st.integers(20, 400),
)
def test_concatenated_buckets_form_suffix_array(repeats, bucket_size):
    text = "".join(pattern * count for pattern, count in repeats).encode()
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size
    )
    assert list(itertools.chain(*buckets)) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_bucket_size_is_bounded_when_all_suffixes_tie():
    buckets = list(
        SuffixSorter(np.full(50_000, 97, np.uint8)).buckets(np.arange(50_000), 2000)
    )
    assert max(map(len, buckets)) < 4000
    assert np.concatenate(buckets).tolist() == list(range(49_999, -1, -1))


@pytest.mark.parametrize(
    "width, settings",
    [(50, {}), (50, {"shard_bytes": 9000, "hot_documents": 3}), (13, {})],
)
def test_removed_bytes_match_brute_force(spark, width, settings):
    rng = random.Random(width)
    passage = " ".join(generate_words(rng, 80, "abcé"))

    def generate_fragment():
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.choice([30, 45, 60, 200])]
        return rng.choice(
            [excerpt, excerpt, "ab" * rng.randint(5, 60), *generate_words(rng, 2)]
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(1, 6))))
        for doc_id in range(100, 220)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (9, "x" * 49),
        (10, "x" * 50),
        (None, passage),
        (11, "y" * 500),
    ]
    rng.shuffle(rows)
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows, *CONFLICTING_COLUMNS), width, **settings
    ).collect()
    actual = [
        (doc_id, n_bytes, n_removed, len(spans), bytes(deduplicated))
        for doc_id, n_bytes, n_removed, spans, deduplicated in result
    ]
    assert sort_rows(actual) == sort_rows(deduplicate_brute_force(rows, width))


def test_spans_are_in_bytes_and_matches_do_not_cross_documents(spark):
    rows = [(1, "abcde"), (2, "fghij"), (3, "abcdefghij"), (4, "é-abcdefghij-")]
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), min_bytes=10
    ).collect()
    spans = {row.doc_id: [tuple(span) for span in row.spans] for row in result}
    assert spans == {1: [], 2: [], 3: [], 4: [(3, 10)]}


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force_and_shuffles_texts_once(
    spark, corpus_data, sample_table
):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_table("documents")]
    expected = [
        (*row, sha256(deduplicated).hexdigest())
        for *row, deduplicated in deduplicate_brute_force(rows, 50)
    ]
    result_df = repeated_substrings(spark, corpus_data)
    assert collect_sorted_tuples(result_df) == sort_rows(expected)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
