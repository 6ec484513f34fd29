import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleettrail.llm.hilbert import hilbert_keys
from fleettrail.llm.neighbours import nearest_neighbours
from fleettrail.llm.queries import nearest_embeddings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(rows, vectors, query_stride, k):
    """Validate each query's scores and ranking, and return recall@k against exact search."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(unit_vectors), query_stride):
        similarities = unit_vectors @ unit_vectors[query_id]
        true_neighbours = [
            vec_id for vec_id in np.argsort(-similarities) if vec_id != query_id
        ][:k]
        retrieved = sorted(
            (row for row in rows if row.query_id == query_id), key=lambda row: row.rank
        )
        assert [row.rank for row in retrieved] == list(range(1, k + 1))
        assert retrieved == sorted(retrieved, key=lambda row: (-row.score, row.vec_id))
        assert all(
            abs(row.score - similarities[row.vec_id]) < 1e-12 for row in retrieved
        )
        hits += [row.vec_id in true_neighbours for row in retrieved]
    return np.mean(hits)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T.astype(np.uint8), bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_meet_recall_target_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 32))[rng.integers(300, size=6000)]
    vectors += rng.normal(0, 0.2, vectors.shape)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, F.col("vec_id") % 20 == 0, 5, curves=6, page_size=32, reach=1
    )
    assert validate_and_compute_recall(neighbours_df.collect(), vectors, 20, 5) >= 0.9


def test_query_sample_calibrates_windows_for_unclustered_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 48))
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, F.col("vec_id") % 20 == 0, 5, 16, 64, sample_size=50
    )
    assert validate_and_compute_recall(neighbours_df.collect(), vectors, 20, 5) >= 0.9


def test_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(20, 400)]
    rows += [
        (1, [0.0, 1e200]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (2, [-1.0, -1.0]),
        (21, [2.0]),
    ]
    rows += [(3, None), (4, []), (5, [0.0, -0.0]), (6, [1.0, None]), (None, [0.0, 1.0])]
    rows += [(7, [math.nan, 1.0]), (8, [-math.inf, 1.0]), (19, [4.0, 0.0])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"point": F.lit(0), "asked": F.lit(0)}
    )
    neighbours_df = nearest_neighbours(
        vectors_df, F.col("vec_id").isin(1, 3, 5, 7, 20, 399), k=3, curves=2
    )
    assert sorted(
        (*row[:3], round(row.score, 12)) for row in neighbours_df.collect()
    ) == [
        *[(1, 1, 2, 0.8), (1, 2, 19, 0), (1, 3, 20, 0)],
        *[(20, 1, 19, 1), (20, 2, 21, 1), (20, 3, 22, 1)],
        *[(399, 1, 19, 1), (399, 2, 20, 1), (399, 3, 21, 1)],
    ]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_fewer_than_k_candidates(spark, count):
    vectors_df = spark.createDataFrame(
        [(vec_id, [1.0, float(vec_id)]) for vec_id in range(count)], VECTORS_SCHEMA
    )
    assert len(
        nearest_neighbours(vectors_df, F.lit(True), curves=2).collect()
    ) == count * (count - 1)


def test_job_meets_recall_target(spark, corpus_data, sample_table):
    embedding_rows = sorted(sample_table("embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in embedding_rows])
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, corpus_data).collect(), vectors, 50, 5
        )
        >= 0.9
    )
