"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Spark range-partitions the vectors along each of several Hilbert curves, and each ordering is split
into fixed-size pages. On every curve, a query is compared in half precision with a window of pages
around its own. The top candidates from all windows are merged and reranked on the original vectors.

Identical vectors are deduplicated into one index point, so duplicates neither fill up a page nor
displace other candidates.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.llm.arrays import lengths_to_offsets, concat_ranges
from fleettrail.llm.hilbert import Curves
from fleettrail.llm.parcels import pack_messages, unpack_messages
from fleettrail.llm.tasks import lot, broadcast_model
from fleettrail.llm.texts import Texts
from fleettrail.scratch import materialize

_PAIRS_SCHEMA = "query long, point long, first_id long, score double"
_POINT_COLUMNS = ["point", "first_id", "embedding"]
_PAGE_RANGES_SCHEMA = (
    "to int, sender int, page array<long>, point array<long>, first_id array<long>, "
    "asks array<boolean>, code array<binary>"
)
# Number of consecutive pages of a curve that are shuffled and searched together.
_PAGES_PER_RANGE = 8
# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33

_log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    curves: int = 32,
    page_size: int = 256,
    recall: float = 0.96,
    reach: int | None = None,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find `k` approximate nearest neighbours for each `is_query` row, excluding its own id.

    `vectors` has `vec_id` and an array `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id`
    and the cosine similarity as `score`; ties go to the smaller id. Rows are skipped if their id is
    null or their vector is null, zero, or has a null or non-finite component. Shorter vectors are
    zero-padded. Duplicate ids count once, using their nearest vector. Other columns are ignored,
    and the result is empty if there are no queries.

    `reach` is the search window's radius in pages. By default it is the smallest radius that
    achieves the target `recall` on up to `sample_size` queries, measured against one brute-force
    scan. The curves are also scaled to a sample of up to `sample_size` points.
    """
    embedding = F.col("embedding")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < float("inf")) & F.exists(
        embedding, lambda x: x != 0
    )
    df = vectors.select(
        F.col("vec_id").cast("long"), embedding, is_query.alias("asked")
    )
    df = df.filter(F.col("vec_id").isNotNull() & is_valid)
    # A query can match itself, so keep k + 1 candidates throughout.
    points = materialize(_points(df, k + 1))
    num_points, has_queries, dim = points.agg(
        F.count("*"), F.max("asked"), F.max(F.size(embedding))
    ).first()
    if not has_queries:
        schema = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], schema)

    sample = _normalize_embeddings(
        _sample_points(points, sample_size)["embedding"], dim
    )
    pages = _assign_pages(
        points, Curves(sample, curves, seed), dim, num_points, page_size
    )
    if reach is None:
        query_sample = _sample_points(points.filter("asked"), sample_size)
        reach = _min_reach_for_recall(
            pages, _find_exact_neighbours(query_sample, points, k + 1, dim), recall
        )
    candidates = _search_windows(
        points, pages, reach, (num_points - 1) // page_size, k + 1, dim
    )
    return _rerank(candidates, points, df.filter("asked"), k, dim)


def _points(df: DataFrame, max_ids: int) -> DataFrame:
    """Deduplicate vectors, keeping the `max_ids` smallest ids of each; no others can win a tie."""
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = df.select("embedding", "vec_id").distinct().withColumn("place", id_rank)
    return (
        ranked.filter(F.col("place") <= max_ids)
        .unionByName(df.filter("asked").drop("vec_id"), allowMissingColumns=True)
        .groupBy("embedding")
        .agg(
            F.collect_set("vec_id").alias("ids"), (F.count("asked") > 0).alias("asked")
        )
        .withColumns(
            {"first_id": F.array_min("ids"), "point": F.monotonically_increasing_id()}
        )
    )


def _sample_points(points: DataFrame, sample_size: int) -> pa.Table:
    return (
        points.select(*_POINT_COLUMNS)
        .orderBy(lot("embedding"))
        .limit(sample_size)
        .toArrow()
    )


def _assign_pages(
    points: DataFrame, curves: Curves, dim: int, num_points: int, page_size: int
) -> DataFrame:
    """Assign each `point` to a `page` on each `curve`."""
    curves_bc = broadcast_model(points.sparkSession, curves)

    @F.arrow_udf("array<long>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        keys = curves_bc.value.keys(_normalize_embeddings(embeddings, dim))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    sort_cols = "curve", "key", "first_id", "point"
    sorted_points = materialize(
        points.select(
            "point",
            "first_id",
            F.posexplode(compute_keys("embedding")).alias("curve", "key"),
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("point", "curve", F.monotonically_increasing_id().alias("place"))
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_points.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes) + 1)]
    )
    global_pos = F.get(F.lit(offsets), partition_id) + F.col("place").bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    curve_pos = global_pos - F.col("curve").cast("long") * num_points
    return sorted_points.select(
        "point", "curve", F.floor(curve_pos / page_size).alias("page")
    )


def _find_exact_neighbours(
    queries: pa.Table, points: DataFrame, k: int, dim: int
) -> DataFrame:
    """Find the exact `k` nearest points for a small query set with a batched brute-force scan."""
    queries_bc = broadcast_model(points.sparkSession, queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_vectors = _normalize_embeddings(queries_bc.value["embedding"], dim)
        for batch in batches:
            scores = query_vectors @ _normalize_embeddings(batch["embedding"], dim).T
            id_cols = queries_bc.value["point"], batch["point"], batch["first_id"]
            yield from _top_k_from_scores(
                scores, *(col.to_numpy() for col in id_cols), k
            ).to_batches()

    return _top_k_pairs(
        points.select(*_POINT_COLUMNS).mapInArrow(scan_partition, _PAIRS_SCHEMA), k
    )


def _min_reach_for_recall(
    pages: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    pairs = [
        pair
        for pair in ground_truth.select("query", "point").collect()
        if pair[0] != pair[1]
    ]
    if not pairs:
        return 0
    point_ids, pair_idx = np.unique(pairs, return_inverse=True)
    point_ids_df = pages.sparkSession.createDataFrame(pa.table({"point": point_ids}))
    assignments = pages.join(point_ids_df, "point", "left_semi").toArrow()
    assignments = assignments.sort_by([("point", "ascending"), ("curve", "ascending")])
    pages_by_point = assignments["page"].to_numpy().reshape(len(point_ids), -1)
    distances = np.abs(
        pages_by_point[pair_idx[:, 0]] - pages_by_point[pair_idx[:, 1]]
    ).min(axis=1)
    reach = int(np.quantile(distances, recall, method="inverted_cdf"))
    _log.info(
        "a reach of %d pages has a recall of %.3f", reach, np.mean(distances <= reach)
    )
    return reach


def _search_windows(
    points: DataFrame, pages: DataFrame, reach: int, last_page: int, k: int, dim: int
) -> DataFrame:
    """Return each query's top `k` candidates from every page range its search windows overlap."""

    def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors_fp16 = _normalize_embeddings(batch["embedding"], dim).astype(
                np.float16
            )
            codes = pa.array([vector.tobytes() for vector in vectors_fp16], pa.binary())
            query_idx = np.flatnonzero(batch["asked"])
            pages_by_curve = (
                batch["pages"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            for curve, page in enumerate(pages_by_curve):
                first_range = np.maximum(page[query_idx] - reach, 0) // _PAGES_PER_RANGE
                num_ranges = (
                    np.minimum(page[query_idx] + reach, last_page) // _PAGES_PER_RANGE
                    - first_range
                    + 1
                )
                row_idx = np.append(
                    np.arange(len(batch)), np.repeat(query_idx, num_ranges)
                )
                yield from pack_messages(
                    curve,
                    np.append(
                        page // _PAGES_PER_RANGE, concat_ranges(first_range, num_ranges)
                    ),
                    page=page[row_idx],
                    point=batch["point"].take(row_idx),
                    first_id=batch["first_id"].take(row_idx),
                    asks=np.arange(len(row_idx)) >= len(batch),
                    code=codes.take(row_idx),
                ).to_batches()

    def search_page_range(page_range: pa.Table) -> pa.Table:
        _, page, point, first_id, is_query = unpack_messages(
            page_range, "page", "point", "first_id", "asks"
        )
        vectors_fp16 = Texts.of(pc.list_flatten(page_range["code"])).data.view(
            np.float16
        )
        unit_vectors = vectors_fp16.reshape(-1, dim).astype(np.float64)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        scores = unit_vectors[is_query] @ unit_vectors[~is_query].T
        scores[np.abs(page[is_query, None] - page[~is_query]) > reach] = -np.inf
        return _top_k_from_scores(
            scores, point[is_query], point[~is_query], first_id[~is_query], k
        )

    curve_pages = F.sort_array(
        F.collect_list(F.col("curve").cast("long") * 2**32 + F.col("page"))
    )
    pages_by_point = pages.groupBy("point").agg(
        F.transform(curve_pages, lambda x: x % 2**32).alias("pages")
    )
    messages = (
        points.drop("ids")
        .join(pages_by_point, "point")
        .mapInArrow(route_points, _PAGE_RANGES_SCHEMA)
    )
    return messages.groupBy("sender", "to").applyInArrow(
        search_page_range, _PAIRS_SCHEMA
    )


def _rerank(
    candidates: DataFrame, points: DataFrame, queries: DataFrame, k: int, dim: int
) -> DataFrame:
    """Deduplicate candidate pairs, rescore them at full precision and map points back to ids."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (_normalize_embeddings(left, dim) * _normalize_embeddings(right, dim)).sum(
                axis=1
            )
        )

    pairs = candidates.groupBy("query", "point", "first_id").agg(
        F.max("score").alias("score")
    )
    # Rounding in a matrix product depends on the block shape, so rerank extra candidates.
    scored = materialize(
        _top_k_pairs(pairs, 2 * (k + 1))
        .join(points.select("point", "ids", F.col("embedding").alias("other")), "point")
        .join(points.select(F.col("point").alias("query"), "embedding"), "query")
        .select(
            "embedding", "ids", cosine_similarity("embedding", "other").alias("score")
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        queries.select(F.col("vec_id").alias("query_id"), "embedding")
        .join(scored, "embedding")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .filter(F.col("vec_id") != F.col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    )
    return pairs.withColumn("place", rank).filter(F.col("place") <= k)


def _top_k_from_scores(
    scores: np.ndarray,
    query_ids: np.ndarray,
    point_ids: np.ndarray,
    first_ids: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the `k` highest finite scores in each row, breaking ties by the smaller id."""
    limit = min(k, len(point_ids))
    thresholds = np.partition(scores, -limit, axis=1)[:, -limit, None]
    row_idx, col_idx = np.nonzero((scores >= thresholds) & np.isfinite(scores))
    order = np.lexsort((first_ids[col_idx], -scores[row_idx, col_idx], row_idx))
    top_k = order[concat_ranges(0, np.bincount(row_idx)) < k]
    row_idx, col_idx = row_idx[top_k], col_idx[top_k]
    pairs = (
        query_ids[row_idx],
        point_ids[col_idx],
        first_ids[col_idx],
        scores[row_idx, col_idx],
    )
    return pa.table(list(pairs), ["query", "point", "first_id", "score"])


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dim: int
) -> np.ndarray:
    vectors = np.zeros((len(embeddings), dim))
    has_value = np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]
    vectors[has_value] = pc.list_flatten(embeddings).to_numpy()
    # Scaling by a power of two is exact, and keeps the squares within the range of a double.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
