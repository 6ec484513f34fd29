"""Cluster documents by the exact Jaccard similarity of their word shingles.

Count-vector R-trees find and verify links (similar pairs). A single tree over the corpus would not
fit in one task, so the same hash bucketing is first used for blocking, with no false negatives:
sets that differ in d shingles differ in at most d buckets. A bucket's hash is its signature.

1. Deduplicate identical sets into one node.
2. Assign nodes that share a signature to the same block. Signatures around the same node map to
   the same block, so near-duplicates are compared once rather than once per signature.
3. Split each block into chunks of bounded weight. Add the block's most representative node to each
   chunk as a pivot and self-join the chunk in an R-tree. This connects a large cluster of
   near-duplicates in linear time.
4. In blocks with multiple chunks, join the nodes outside the core (the nodes connected to the
   pivot) with all other nodes in the block, one pair of tiles at a time, again in R-trees.

When all links are requested, not just the clusters, pivots are skipped and all tile pairs are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from fleettrail.llm.count_tree import CountTree
from fleettrail.llm.hashing import combine, hash_ngrams, mix64
from fleettrail.llm.parcels import (
    deliver,
    pack_messages,
    get_shuffle_partitions,
    unpack_messages,
)
from fleettrail.llm.tasks import apply_text_kernel, shuffles_freed_early, sanitize_utf8
from fleettrail.llm.texts import slice_by_bytes, split_on_whitespace
from fleettrail.operators.components import connected_components
from fleettrail.scratch import materialize

# A signature's low bits encode its size class; class c holds sets of up to 2**c shingles.
_CLASS_BITS = 6
# Fixed overhead added to a node's shingle count, which caps the nodes per chunk or tile.
_NODE_WEIGHT = 128
_CHUNKS_PER_TILE = 32
_SIGNATURES_PER_BIN = 1 << 19
_LINKS_SCHEMA = pa.schema(
    {
        "block": "int64",
        "a": "int64",
        "b": "int64",
        "similarity": "float64",
        "in_core": "bool",
    }
)


class JaccardJoin(NamedTuple):
    """Join result: `members` has one row per input row; `links` connects each cluster's distinct sets.

    `members` has `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component)
    and `set_id` (the minimum id with the same shingle set). `links` has two set ids, `left_id` and
    `right_id`, and their `similarity`.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    chunk_weight: int = 1 << 15,
    every_link: bool = False,
) -> JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than `shingle_words` words is a single shingle. Null texts and texts
    with no words are never linked. Duplicate rows each get a result, and a component's id is null
    only if all its ids are null. Other columns are ignored, and empty input gives empty output.
    `chunk_weight`, measured in shingles, controls the work per task and does not affect the clusters.

    By default, the links only span each cluster. With `every_link`, all links between distinct
    sets are returned and `members` gains `n_links`: the number of other rows, including duplicates,
    directly linked to the row. Identical sets are never paired, but the cost is quadratic in the
    number of distinct sets in a cluster.
    """
    shingling = _Shingling(shingle_words, percent, every_link)
    with shuffles_freed_early(docs.sparkSession):
        members, nodes, links = _group_documents(docs, shingling, chunk_weight)
        if every_link:
            members = _with_link_counts(members, nodes, links)
    node_doc_ids = nodes.select("node", "document.doc_id")
    return JaccardJoin(
        members.select(
            "document.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("leader.doc_id").alias("component_id"),
            F.col("first_copy.doc_id").alias("set_id"),
            *(["n_links"] if every_link else []),
        ),
        links.join(node_doc_ids.toDF("a", "left_id"), "a")
        .join(node_doc_ids.toDF("b", "right_id"), "b")
        .select("left_id", "right_id", "similarity")
        .distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    chunk_weight: int = 1 << 15,
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` cluster, with all its columns."""
    with shuffles_freed_early(docs.sparkSession):
        members, _, _ = _group_documents(
            docs, _Shingling(shingle_words, percent), chunk_weight
        )
    leaders = (
        members.filter(F.col("document") == F.col("leader"))
        .select("document")
        .distinct()
    )
    rows = docs.select(_document_key(), F.struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return rows.join(leaders, "document", "left_semi").select("row.*")


@dataclass(frozen=True)
class _Shingling:
    words: int
    percent: int
    every_link: bool = False

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")

    def sets(self, column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        shingle_sets = []
        for row_slice in slice_by_bytes(column):
            words = split_on_whitespace(column[row_slice])
            hashes, bounds = words.hashes(), words.offsets.tolist()
            shingles = hash_ngrams(hashes, self.words)
            shingle_sets += [
                (
                    distinct(shingles[start : end - self.words + 1])
                    if end - start >= self.words
                    else hash_ngrams(hashes[start:end], end - start)
                )
                for start, end in zip(bounds, bounds[1:])
            ]
        return shingle_sets

    def slack(self, size):
        """Return the maximum symmetric difference between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def spare(self, size_class):
        """Return how many signatures beyond the first a linked pair is guaranteed to share."""
        return self.slack(1 << size_class) // 4

    def summarize(self, column: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and signatures of each text's shingle set.

        A pair is matched in the size class of its smaller set, so each set emits signatures for
        every class from that of its smallest possible match up to its own.
        """
        sets = self.sets(column)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets(sizes)
        max_class, min_class = (
            np.frexp(n - 1)[1] for n in (sizes, -(-sizes * self.percent // 100))
        )
        class_counts = np.where(sizes > 0, max_class - min_class + 1, 0)
        text_idx = parent_indices(class_counts)
        signatures, counts = self._sign(
            shingles[concat_ranges(offsets[text_idx], sizes[text_idx])],
            sizes[text_idx],
            concat_ranges(min_class, class_counts),
        )
        return to_struct_array(
            size=sizes,
            digest_high=segment_sums(shingles, offsets).view(np.int64),
            digest_low=segment_sums(mix64(shingles), offsets).view(np.int64),
            signatures=to_list_array(
                signatures, lengths_to_offsets(counts)[lengths_to_offsets(class_counts)]
            ),
        )

    def _sign(
        self, shingles: np.ndarray, sizes: np.ndarray, size_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute signatures for each set's largest buckets, which unrelated sets share least often.

        At most `slack` buckets differ, so the first `spare + 1` equal buckets are always selected.
        """
        bucket_counts = 3 * self.slack(1 << size_classes) // 2 + 1
        offsets = lengths_to_offsets(bucket_counts)
        bucket_idx = (shingles >> 32).view(np.int64) * np.repeat(
            bucket_counts, sizes
        ) >> 32
        bucket_idx += np.repeat(offsets[:-1], sizes)
        bucket_sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(bucket_sums, bucket_idx, shingles)
        set_idx = parent_indices(bucket_counts)
        hashes = (combine(bucket_sums, concat_ranges(0, bucket_counts)) >> 14).view(
            np.int64
        )
        order = np.lexsort(
            (hashes, -np.bincount(bucket_idx, minlength=offsets[-1]), set_idx)
        )
        counts = (
            self.slack(np.minimum(sizes, 1 << size_classes))
            + self.spare(size_classes)
            + 1
        )
        return (hashes << _CLASS_BITS | size_classes[set_idx])[
            order[concat_ranges(offsets[:-1], counts)]
        ], counts

    def join_cells(self, table: pa.Table) -> pa.Table:
        """Join the nodes in each cell: self-join a single tile, or join the `low` and `high` tiles."""
        table = table.sort_by(
            [(name, "ascending") for name in ("block", "low", "high", "node")]
        )
        sets, links = self.sets(table["text"]), []
        block, low, high, tile, node, in_core = (
            table[name].to_numpy()
            for name in ("block", "low", "high", "tile", "node", "in_core")
        )
        bounds = np.unique(
            np.concatenate([run_offsets(key) for key in (block, low, high)])
        )
        for start, end in zip(bounds, bounds[1:]):
            tree = CountTree(sets[start:end], self.percent, self.every_link)
            core_idx = np.flatnonzero(in_core[start:end])
            tree.classes[core_idx] = -1
            tiles = tile[start:end]
            sides = [
                np.flatnonzero(tiles == tile_id)
                for tile_id in {low[start], high[start]}
            ]
            matches = list(tree.join(*sides)) if all(map(len, sides)) else []
            core_class = tree.classes[core_idx[0]] if len(core_idx) else None
            for a, b, similarity in matches:
                endpoints = sorted((node[start + a], node[start + b]))
                links.append(
                    (
                        block[start],
                        *endpoints,
                        similarity,
                        tree.classes[a] == core_class,
                    )
                )
        return pa.Table.from_pylist(
            [dict(zip(_LINKS_SCHEMA.names, link)) for link in links], _LINKS_SCHEMA
        )


def _document_key() -> Column:
    """Build the key that identifies and orders documents; a struct, so null ids still join."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    fields = (
        F.isnull("doc_id").alias("unnumbered"),
        doc_id,
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("document")


def _group_documents(
    docs: DataFrame, shingling: _Shingling, chunk_weight: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members (each row with its `first_copy` and `leader`), nodes and node links."""
    digest_cols = ["digest_high", "digest_low"]
    summary = apply_text_kernel(
        shingling.summarize,
        "size long, digest_high long, digest_low long, signatures array<long>",
    )
    sets = materialize(
        docs.select(_document_key(), summary.alias("set")).select(
            "document", "set.*", F.monotonically_increasing_id().alias("node")
        )
    )
    nodes = materialize(
        sets.filter(F.col("size") > 0)
        .groupBy(*digest_cols)
        .agg(*(F.min(name).alias(name) for name in ("node", "document", "size")))
    )
    texts = docs.select(_document_key(), sanitize_utf8()).dropDuplicates(["document"])
    block_nodes = materialize(
        _blocks(sets, nodes, shingling).join(texts, "document").drop("document")
    )
    links = _link_within_blocks(block_nodes, shingling, chunk_weight)

    components = connected_components(
        links.select(*(F.col(name).cast("string") for name in "ab"))
    )
    linked_nodes = materialize(
        nodes.join(components.withColumn("node", F.col("node").cast("long")), "node")
    )
    leaders = materialize(
        linked_nodes.groupBy("component").agg(F.min("document").alias("leader"))
    )
    node_leaders = linked_nodes.join(leaders, "component").select("node", "leader")
    assignments = materialize(
        nodes.join(node_leaders, "node", "left").select(
            *digest_cols, F.col("document").alias("first_copy"), "leader"
        )
    )
    members = sets.join(assignments, digest_cols, "left").select(
        "document",
        "size",
        F.coalesce("first_copy", "document").alias("first_copy"),
        F.coalesce("leader", "first_copy", "document").alias("leader"),
    )
    return members, nodes, links


def _with_link_counts(
    members: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add `n_links`: the number of other rows with the same set or a directly linked set."""
    copy_counts = materialize(
        members.groupBy("first_copy")
        .agg(F.count("*").alias("copies"))
        .join(nodes.select("node", F.col("document").alias("first_copy")), "first_copy")
    )
    neighbors = links.select("a", "b").union(links.select("b", "a")).distinct()
    neighbor_counts = (
        neighbors.toDF("node", "partner")
        .join(copy_counts.select(F.col("node").alias("partner"), "copies"), "partner")
        .groupBy("node")
        .agg(F.sum("copies").alias("reached"))
    )
    n_links = (F.col("copies") - 1 + F.coalesce("reached", F.lit(0))).alias("n_links")
    link_counts = materialize(
        copy_counts.join(neighbor_counts, "node", "left").select("first_copy", n_links)
    )
    return members.join(link_counts, "first_copy", "left").fillna({"n_links": 0})


def _find_shared_signatures(sets: DataFrame) -> DataFrame:
    """Return a row per `node` of each shared `signature`; the `first_holder` row has the count.

    Each batch pre-aggregates its signatures, sending only the first occurrence, with a partial
    count, to be counted. The rest are known to be shared and are partitioned by node, so no
    signature becomes a hot key.
    """
    num_signatures = sets.agg(F.sum(F.size("signatures"))).first()[0] or 0
    num_bins = max(get_shuffle_partitions(sets), num_signatures // _SIGNATURES_PER_BIN)

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = batch["signatures"].flatten().to_numpy()
            nodes = np.repeat(
                batch["node"].to_numpy(), np.diff(batch["signatures"].offsets)
            )
            order = np.argsort(signatures)
            offsets = run_offsets(signatures[order])
            copies = np.zeros(len(order), np.int32)
            copies[np.minimum.reduceat(order, offsets[:-1])] = np.diff(offsets)
            bin_ids = np.where(copies > 0, signatures >> _CLASS_BITS, nodes) % num_bins
            yield from pack_messages(
                0, bin_ids, signature=signatures, node=nodes, copies=copies
            ).to_batches()

    def count_signatures(messages: pa.Table) -> pa.Table:
        _, signatures, nodes, copies = unpack_messages(
            messages, "signature", "node", "copies"
        )
        inverse = np.unique(signatures, return_inverse=True)[1]
        node_counts = np.bincount(inverse, copies).astype(np.int64)
        min_node = np.full(len(node_counts), np.iinfo(np.int64).max)
        np.minimum.at(min_node, inverse[copies > 0], nodes[copies > 0])
        stats = {
            "holders": node_counts[inverse],
            "first_holder": np.where(copies, min_node[inverse], -1),
        }
        postings = pa.table({"signature": signatures, "node": nodes, **stats})
        return postings.filter((copies == 0) | (node_counts[inverse] > 1))

    messages = sets.select("node", "signatures").mapInArrow(
        partition_signatures,
        "to int, sender int, signature array<long>, node array<long>, copies array<int>",
    )
    return deliver(messages).applyInArrow(
        count_signatures, "signature long, node long, holders long, first_holder long"
    )


def _blocks(sets: DataFrame, nodes: DataFrame, shingling: _Shingling) -> DataFrame:
    """Assign candidate nodes to `block`s, with a `weight` and a representativeness score, `typical`.

    Each node drops its `spare` most frequent signatures, so boilerplate shared by many documents
    does not put them all in one block.
    """
    postings = materialize(_find_shared_signatures(sets))
    signature_stats = postings.filter(F.col("node") == F.col("first_holder")).drop(
        "node"
    )
    size_class = F.col("signature").bitwiseAND((1 << _CLASS_BITS) - 1).cast("int")
    num_spare = F.get(
        F.array(*(F.lit(shingling.spare(class_id)) for class_id in range(32))),
        size_class,
    )
    frequency_window = Window.partitionBy("node", size_class).orderBy(
        F.desc("holders"), "signature"
    )
    node_window = Window.partitionBy("node")
    pruned_postings = materialize(
        postings.select("signature", "node")
        .join(signature_stats, "signature")
        .join(nodes, "node", "left_semi")
        .withColumn("popularity", F.sum("holders").over(node_window))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") > num_spare)
        .select(
            "signature",
            "node",
            "popularity",
            F.min("first_holder").over(node_window).alias("hub"),
        )
    )
    signature_blocks = materialize(
        pruned_postings.groupBy("signature")
        .agg(F.min("hub").alias("block"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return (
        pruned_postings.join(signature_blocks, "signature")
        .select("block", "node", "popularity")
        .distinct()
        .join(nodes, "node")
        .select(
            "block",
            "node",
            "document",
            (F.col("size") + _NODE_WEIGHT).alias("weight"),
            (F.col("popularity") / F.col("size")).alias("typical"),
        )
    )


def _link_within_blocks(
    block_nodes: DataFrame, shingling: _Shingling, chunk_weight: int
) -> DataFrame:
    """Return links between nodes `a` and `b` that span each connected component within a block."""
    if shingling.every_link:
        # Use chunk-sized tiles, because in this mode a cell can emit a link for every pair.
        return _join_tiles(
            block_nodes.withColumn("in_core", F.lit(False)), shingling, chunk_weight
        )
    tile_weight = chunk_weight * _CHUNKS_PER_TILE
    blocks = materialize(
        block_nodes.groupBy("block").agg(
            F.max_by("node", F.struct("typical", "node")).alias("pivot"),
            _parts(F.lit(True), chunk_weight).alias("chunks"),
        )
    )
    is_pivot = F.col("node") == F.col("pivot")
    num_chunks = F.col("chunks")
    chunk_ids = F.when(is_pivot, _index_sequence(num_chunks)).otherwise(
        F.array(_place(num_chunks))
    )
    chunked_nodes = (
        block_nodes.join(blocks, "block")
        .withColumn("tile", F.explode(chunk_ids))
        .withColumns({"low": F.col("tile"), "high": F.col("tile"), "in_core": is_pivot})
    )
    links = _join_cells(chunked_nodes, shingling, tile_weight)
    split_blocks = blocks.filter(num_chunks > 1)
    if split_blocks.isEmpty():
        return links

    core_nodes = links.filter("in_core").select(
        "block", F.explode(F.array("a", "b")).alias("node")
    )
    core_nodes = core_nodes.union(split_blocks.select("block", "pivot")).distinct()
    flagged_nodes = materialize(
        block_nodes.join(split_blocks, "block", "left_semi")
        .join(core_nodes.withColumn("in_core", F.lit(True)), ["block", "node"], "left")
        .fillna({"in_core": False})
    )
    return links.union(_join_tiles(flagged_nodes, shingling, tile_weight))


def _join_tiles(
    flagged_nodes: DataFrame, shingling: _Shingling, tile_weight: int
) -> DataFrame:
    """Join the nodes that are not `in_core` with all other nodes in their block."""
    in_core = F.col("in_core")
    tile_counts = materialize(
        flagged_nodes.groupBy("block")
        .agg(
            _parts(~in_core, tile_weight).alias("loose"),
            _parts(in_core, tile_weight).alias("core"),
        )
        .filter(F.col("loose") > 0)
        .fillna({"core": 0})
    )
    # Core tiles are numbered after non-core tiles and need not be joined with each other.
    num_non_core = F.col("loose")
    num_core = F.col("core")
    tiled_nodes = (
        flagged_nodes.join(tile_counts, "block")
        .withColumn(
            "tile",
            F.when(in_core, num_non_core + _place(num_core)).otherwise(
                _place(num_non_core)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                _index_sequence(
                    F.when(in_core, num_non_core).otherwise(num_non_core + num_core)
                )
            ),
        )
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )
    return _join_cells(tiled_nodes, shingling, tile_weight)


def _join_cells(cells: DataFrame, shingling: _Shingling, task_weight: int) -> DataFrame:
    """Join the nodes in each cell, batching cells because most hold only two or three nodes."""
    total_weight = cells.agg(F.sum("weight")).first()[0] or 0
    num_batches = 4 * get_shuffle_partitions(cells) + total_weight // task_weight
    batch_id = (
        F.pmod(F.xxhash64("block", "low", "high"), F.lit(num_batches))
        .cast("int")
        .alias("to")
    )
    cells = cells.select(
        "block", "low", "high", "tile", "node", "in_core", "text", batch_id
    )
    return materialize(
        deliver(cells).applyInArrow(
            lambda table: shingling.join_cells(table),
            "block long, a long, b long, similarity double, in_core boolean",
        )
    )


def _parts(condition: Column, partition_weight: int) -> Column:
    """Count the partitions needed for a group's matching nodes; each fits at least four nodes."""
    weight = F.when(condition, F.col("weight"))
    return F.ceil(
        F.sum(weight) / F.greatest(F.lit(partition_weight), 4 * F.max(weight))
    )


def _place(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_partitions)


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
