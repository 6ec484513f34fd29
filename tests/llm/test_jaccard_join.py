import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleettrail.llm import sql
from fleettrail.llm.count_tree import CountTree
from fleettrail.llm.jaccard_join import _Shingling, drop_near_duplicates, jaccard_join
from fleettrail.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    run_reference_sql,
    create_documents_df,
    generate_words,
    sort_rows,
    collect_sorted_tuples,
)


def get_shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def cluster_brute_force(rows, n, percent):
    shingle_sets, groups = [get_shingles(text, n) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in itertools.combinations(range(len(rows)), 2):
        if groups[a] != groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], percent
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    memberships = [
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups)
        if doc_id is not None
    ]
    min_id_by_group = {
        group: doc_id for doc_id, group in sorted(memberships, reverse=True)
    }
    return sort_rows(
        (doc_id, len(shingles), min_id_by_group.get(group))
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, 1)
    return words


def generate_near_duplicates(seed):
    """Generate texts by independent and cumulative edits, with many pairs on each side of the threshold."""
    rng, texts = random.Random(seed), []
    for length in (3, 12, 33, 66, 130, 400):
        words = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, words, rng.randint(0, 1 + length // 30))
            for _ in range(25)
        ]
        texts += [
            words := apply_random_edits(rng, words, rng.randint(1, 1 + length // 50))
            for _ in range(12)
        ]
    passage = generate_words(rng, 100)
    texts += [passage + generate_words(rng, rng.randint(3, 25)) for _ in range(300)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("n, percent, chunk_weight", [(3, 90, 100), (5, 80, 1 << 15)])
def test_components_match_brute_force(spark, n, percent, chunk_weight):
    rows = [
        *enumerate(generate_near_duplicates(n), 100),
        *EDGE_CASE_ROWS,
        (9, "ONE\n"),
        (10, LONG_TEXT + " more"),
    ]
    result = jaccard_join(
        create_documents_df(spark, rows, *CONFLICTING_COLUMNS), n, percent, chunk_weight
    )
    actual = collect_sorted_tuples(
        result.members, "doc_id", "n_shingles", "component_id"
    )
    assert actual == cluster_brute_force(rows, n, percent)
    shingles_by_id = {doc_id: get_shingles(text, n) for doc_id, text in rows}
    links = result.links.collect()
    assert len(links) > 50
    for left, right, similarity in links:
        assert similarity == len(shingles_by_id[left] & shingles_by_id[right]) / len(
            shingles_by_id[left] | shingles_by_id[right]
        )
        assert meets_jaccard_threshold(
            shingles_by_id[left], shingles_by_id[right], percent
        )


def test_every_link_option_returns_and_counts_all_links(spark):
    rows = [
        *enumerate(generate_near_duplicates(7), 100),
        *EDGE_CASE_ROWS,
        (9, "ONE\n"),
        (10, LONG_TEXT + " more"),
    ]
    shingle_sets = [frozenset(get_shingles(text, 3)) for _, text in rows]
    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
        and meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 90)
    ]
    link_counts = Counter(itertools.chain(*pairs))
    result = jaccard_join(
        create_documents_df(spark, rows, *CONFLICTING_COLUMNS),
        3,
        90,
        1 << 13,
        every_link=True,
    )
    expected = sort_rows((doc_id, link_counts[i]) for i, (doc_id, _) in enumerate(rows))
    assert collect_sorted_tuples(result.members, "doc_id", "n_links") == expected
    shingles_by_id = {
        doc_id: shingles for (doc_id, _), shingles in zip(rows, shingle_sets)
    }
    actual_links = Counter(
        frozenset((shingles_by_id[a], shingles_by_id[b]))
        for a, b, _ in result.links.collect()
    )
    assert actual_links == {
        frozenset((shingle_sets[a], shingle_sets[b])): 1
        for a, b in pairs
        if shingle_sets[a] != shingle_sets[b]
    }
    assert len(actual_links) > len(rows)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_pairs_share_more_signatures_than_can_be_dropped(percent):
    shingling = _Shingling(3, percent)
    texts = generate_near_duplicates(percent)[:250]
    signatures = [
        set(row["signatures"])
        for row in shingling.summarize(pa.array(texts)).to_pylist()
    ]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent):
            size_class = (
                min(len(shingle_sets[a]), len(shingle_sets[b])) - 1
            ).bit_length()
            shared_signatures = [
                sig for sig in signatures[a] & signatures[b] if sig % 64 == size_class
            ]
            assert len(shared_signatures) > shingling.spare(size_class)


def test_similarity_threshold_is_inclusive():
    words = generate_words(random.Random(0), 100)
    texts = [
        " ".join(words[start:end]) for start, end in ((0, 100), (0, 90), (11, 100))
    ]
    tree = CountTree(_Shingling(1, 90).sets(pa.array(texts)), 90)
    assert list(tree.join(np.arange(3))) == [(0, 1, 0.9)]


def test_count_tree_skips_verification_of_redundant_and_dissimilar_pairs():
    rng = random.Random(1)
    words = generate_words(rng, 300)
    texts = [apply_random_edits(rng, words, 1) for _ in range(400)]
    texts += [words[:150] + generate_words(rng, 150) for _ in range(400)]
    tree = CountTree(
        _Shingling(3, 90).sets(pa.array([" ".join(text) for text in texts])), 90
    )
    assert len(list(tree.join(np.arange(800)))) == tree.verified == 399


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    rows = [*EDGE_CASE_ROWS, (None, "one"), (20, "ONE")]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, *CONFLICTING_COLUMNS)
    )
    assert collect_sorted_tuples(deduplicated_df) == sort_rows(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in set(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("every_link", [False, True])
def test_empty_input(spark, every_link):
    assert (
        jaccard_join(
            create_documents_df(spark, []), every_link=every_link
        ).members.count()
        == 0
    )


def test_job_matches_reference_sql(spark, corpus_data):
    expected = run_reference_sql(sql.NEAR_DUPLICATE_GROUPS, corpus_data)
    assert collect_sorted_tuples(near_duplicate_groups(spark, corpus_data)) == expected
