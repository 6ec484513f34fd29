"""Exact substring deduplication across documents, using suffix arrays.

Building a global suffix array would shuffle many times the corpus size. However, only suffixes
that start with the same byte window need to be co-located, and equal windows share an anchor: their
minimizer, the minimum hash of their shorter substrings. Suffixes are thus partitioned by anchor:

1. Group documents into shards of bounded size and emit each shard's anchors.
2. Count the anchors. An anchor found in only one document cannot belong to a duplicate window.
3. For the remaining anchors, emit fragments: the bytes of consecutive windows sharing an anchor.
4. Build a suffix array for each bin of fragments, which makes equal windows adjacent.
5. Send windows that also occur in an earlier document back to their shards for removal.

Fragments are deduplicated before the shuffle, so a common passage is sent only once per shard.
A hot anchor can still appear in any number of distinct fragments, so to avoid skew its windows
are partitioned individually by their own hash. Hashes are used only for routing; every match is
verified on the bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from fleettrail.llm.hashing import (
    GOLDEN_GAMMA,
    HashTable,
    sliding_uint64,
    hash_spans,
    mix64,
)
from fleettrail.llm.parcels import (
    deliver,
    pack_messages,
    get_shuffle_partitions,
    unpack_messages,
)
from fleettrail.llm.suffix_array import SuffixSorter
from fleettrail.llm.texts import Texts

_ANCHORS_SCHEMA = "to int, sender int, tag array<int>, documents array<int>"
_REPEATED_SCHEMA = "to int, sender int, tag array<int>, hot array<boolean>"
_FRAGMENTS_SCHEMA = (
    "to int, sender int, start array<int>, windows array<int>, doc_id array<long>, "
    "settled array<boolean>, bytes binary"
)
_REMOVALS_SCHEMA = "to int, sender int, start array<int>, windows array<int>"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, length: long>>, "
    "kept binary"
)
_MAX_DOC_ID = np.iinfo(np.int64).max
_SCAN_BYTES = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 4 << 20,
    hot_documents: int = 10_000,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that also occur under a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_bytes`, `n_removed`, the removed `spans`
    (`start` and `length`), and the `kept` bytes. Removal may split a multi-byte character.
    Matches are computed on the original input and never cross document boundaries. Rows with the
    same ID are not deduplicated against each other, and null IDs count as a single ID that sorts
    last. Null text is treated as empty. Other columns are ignored, and empty input produces
    empty output.

    Each task holds about `shard_bytes` of text at a time, and an anchor is hot when its count
    exceeds `hot_documents`. Neither setting affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    input_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    total_bytes = input_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_bins = max(get_shuffle_partitions(docs), -(-total_bytes // shard_bytes))
    stages = _DedupStages(min_bytes, num_bins, hot_documents)
    # All three consumers of the shards read the same columns, so Spark shuffles the texts once.
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_bins)).cast("int")
    shards = deliver(input_df.withColumn("shard", shard_id), "shard")
    anchors_df = shards.applyInArrow(
        lambda key, shard: stages.report(key[0].as_py(), shard), _ANCHORS_SCHEMA
    )
    repeated_df = deliver(anchors_df).applyInArrow(
        lambda key, messages: stages.count(key[0].as_py(), messages), _REPEATED_SCHEMA
    )
    fragments_df = shards.cogroup(deliver(repeated_df)).applyInArrow(
        lambda key, shard, messages: stages.send(key[0].as_py(), shard, messages),
        _FRAGMENTS_SCHEMA,
    )
    removals_df = deliver(fragments_df).applyInArrow(
        lambda key, messages: stages.match(key[0].as_py(), messages), _REMOVALS_SCHEMA
    )
    return shards.cogroup(deliver(removals_df)).applyInArrow(
        lambda shard, messages: stages.cut(shard, messages), _RESULT_SCHEMA
    )


class _Runs(NamedTuple):
    """Runs of consecutive windows in a shard's bytes. A run never crosses a row boundary."""

    start: np.ndarray
    windows: np.ndarray
    row: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> "_Runs":
        return _Runs(*(field[selection] for field in self))


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side stages. An anchor packs a bin ID (high 32 bits) and a tag (low 32 bits)."""

    width: int
    bins: int
    hot_documents: int

    def report(self, shard_id: int, shard: pa.Table) -> pa.Table:
        runs = self._runs(Texts.of(shard["text"]))
        order = np.argsort(runs.anchor)
        anchors = runs.anchor[order]
        rows = runs.row[order]
        offsets = run_offsets(anchors)
        # Overcounting is safe, and an anchor with many runs in few documents must also be hot.
        doc_counts = segment_sums(
            (run_start_mask(anchors) | run_start_mask(rows)).astype(np.int32), offsets
        )
        doc_counts += np.diff(offsets).astype(np.int32) // 8
        anchors = anchors[offsets[:-1]]
        return pack_messages(
            shard_id, anchors >> 32, tag=anchors.astype(np.int32), documents=doc_counts
        )

    def count(self, bin_id: int, messages: pa.Table) -> pa.Table:
        senders, tags, doc_counts = unpack_messages(messages, "tag", "documents")
        inverse = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(inverse, doc_counts)[inverse]
        repeated_idx = np.flatnonzero(totals > 1)
        is_hot = totals[repeated_idx] > self.hot_documents
        return pack_messages(
            bin_id, senders[repeated_idx], tag=tags[repeated_idx], hot=is_hot
        )

    def send(
        self, shard_id: int, shard: pa.Table, repeated_anchors: pa.Table
    ) -> pa.Table:
        """Emit the shard's fragments for repeated anchors.

        A fragment is marked `settled` if it also occurs in an earlier document of the same shard.
        As a known duplicate it needs no matching, so it goes to the shard's own bin without bytes.
        """
        shard = _sort_shard(shard)
        texts = Texts.of(shard["text"])
        doc_ids = shard["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        bin_ids, tags, is_hot = unpack_messages(repeated_anchors, "tag", "hot")
        runs = self._runs(texts)
        anchors = bin_ids.astype(np.uint64) << 32 | tags.view(np.uint32)
        anchor_idx = HashTable.numbering(anchors).get(runs.anchor)
        runs = runs.take(anchor_idx >= 0)
        is_hot = is_hot[anchor_idx[anchor_idx >= 0]]

        is_duplicate = _deduplicate_fragments(
            fragments := self._bytes(texts, runs), doc_ids[runs.row]
        )[2]
        unsplit_idx = np.flatnonzero(is_duplicate | ~is_hot)
        hot_windows = self._single_windows(texts, runs.take(is_hot & ~is_duplicate))
        window_bytes = self._bytes(texts, hot_windows)
        runs = _Runs(*map(np.concatenate, zip(runs.take(unsplit_idx), hot_windows)))
        is_duplicate = np.append(
            is_duplicate[unsplit_idx],
            _deduplicate_fragments(window_bytes, doc_ids[hot_windows.row])[2],
        )
        target_bins = np.where(
            is_duplicate, shard_id, (runs.anchor >> 32).view(np.int64)
        )
        order = np.argsort(target_bins, kind="stable")
        fragments = pa.concat_arrays([fragments.take(unsplit_idx), window_bytes]).take(
            order
        )
        runs = runs.take(order)
        target_bins = target_bins[order]
        is_duplicate = is_duplicate[order]
        messages = pack_messages(
            shard_id,
            target_bins,
            start=runs.start.astype(np.int32),
            windows=runs.windows.astype(np.int32),
            doc_id=doc_ids[runs.row],
            settled=is_duplicate,
        )
        data, offsets = Texts.of(pc.if_else(is_duplicate, None, fragments))
        bounds = offsets[run_offsets(target_bins)]
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(data[start:end]) for start, end in zip(bounds, bounds[1:])
        ]
        return messages.append_column("bytes", pa.array(compressed, pa.binary()))

    def match(self, bin_id: int, messages: pa.Table) -> pa.Table:
        senders, starts, window_counts, doc_ids, is_duplicate = unpack_messages(
            messages, "start", "windows", "doc_id", "settled"
        )
        candidate_idx = np.flatnonzero(~is_duplicate)
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, messages["bytes"].to_pylist())
        )
        offsets = lengths_to_offsets(window_counts[candidate_idx] + self.width - 1)
        fragments = Texts(np.frombuffer(data, np.uint8), offsets).to_arrow()
        encoded, min_ids, is_duplicate[candidate_idx] = _deduplicate_fragments(
            fragments, doc_ids[candidate_idx]
        )

        texts = Texts.of(encoded.dictionary)
        spans = texts.runs(self._late_windows(texts, min_ids))
        first_idx = candidate_idx[~is_duplicate[candidate_idx]]
        codes = encoded.indices.to_numpy()[~is_duplicate[candidate_idx]]
        span_counts = np.diff(spans.offsets)[codes]
        span_idx = concat_ranges(spans.offsets[codes], span_counts)
        fragment_idx = np.repeat(first_idx, span_counts)
        relative_starts = spans.starts[span_idx] - np.repeat(
            texts.offsets[codes], span_counts
        )
        return pack_messages(
            bin_id,
            np.append(senders[is_duplicate], senders[fragment_idx]),
            start=np.append(
                starts[is_duplicate], starts[fragment_idx] + relative_starts
            ).astype(np.int32),
            windows=np.append(
                window_counts[is_duplicate], spans.lengths[span_idx]
            ).astype(np.int32),
        )

    def cut(self, shard: pa.Table, removals: pa.Table) -> pa.Table:
        shard = _sort_shard(shard)
        texts = Texts.of(shard["text"])
        _, starts, window_counts = unpack_messages(removals, "start", "windows")
        removal_ends = np.zeros(len(texts.data), np.int32)
        removal_ends[starts] = starts + window_counts + self.width - 1
        is_removed = np.maximum.accumulate(removal_ends) > np.arange(
            len(removal_ends), dtype=np.int32
        )
        spans = texts.runs(is_removed)
        sizes = np.diff(texts.offsets)
        removed_sizes = segment_sums(spans.lengths, spans.offsets)
        span_structs = to_struct_array(
            start=spans.starts - texts.offsets[spans.owners()], length=spans.lengths
        )
        deduplicated = Texts(
            texts.data[~is_removed], lengths_to_offsets(sizes - removed_sizes)
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_bytes": sizes,
                "n_removed": removed_sizes,
                "spans": to_list_array(span_structs, spans.offsets),
                "kept": deduplicated.to_arrow().cast(pa.binary()),
            }
        )

    def _late_windows(self, texts: Texts, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the starts of windows that also occur in a text with a smaller ID."""
        window_counts = np.diff(texts.offsets) - self.width + 1
        starts = concat_ranges(texts.offsets[:-1], window_counts)
        sorter = SuffixSorter(texts.data)
        group_by_start = np.zeros(len(texts.data), np.int32)
        last_start = None
        for bucket in sorter.buckets(starts):
            predecessors = np.append(
                bucket[0] if last_start is None else last_start, bucket[:-1]
            )
            group_deltas = np.cumsum(
                sorter.compare(predecessors, bucket, self.width) != 0
            )
            group_by_start[bucket], last_start = (
                group_by_start[predecessors[0]] + group_deltas,
                bucket[-1],
            )
        group_ids = group_by_start[starts]
        window_doc_ids = np.repeat(doc_ids, window_counts)
        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[starts] = (
            window_doc_ids
            > _min_id_per_group(group_ids, window_doc_ids, len(starts))[group_ids]
        )
        return is_duplicate

    def _runs(self, texts: Texts) -> _Runs:
        """Find runs of consecutive windows that share an anchor.

        Long runs occur only in periodic text. They are split into short, mostly identical runs.
        """
        starts = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        is_text_start = np.zeros(len(texts.data) + 1, bool)
        is_text_start[texts.offsets] = True
        for offset in range(0, len(texts.data) - self.width + 1, _SCAN_BYTES):
            min_hashes = _window_minimizers(
                texts.data[offset : offset + _SCAN_BYTES + self.width - 1], self.width
            )
            run_starts = np.flatnonzero(
                run_start_mask(min_hashes)
                | is_text_start[offset : offset + len(min_hashes)]
            )
            starts.append(run_starts + offset)
            minimizers.append(min_hashes[run_starts])
        start = np.concatenate(starts)
        hashes = mix64(np.concatenate(minimizers))
        row = np.searchsorted(texts.offsets, start, "right") - 1
        next_start = np.append(start, len(texts.data))[1:]
        window_counts = (
            np.minimum(next_start, texts.offsets[row + 1] - self.width + 1) - start
        )
        split_counts = -(-np.maximum(window_counts, 0) // self.width)
        runs = _Runs(start, window_counts, row, self._anchors(hashes)).take(
            parent_indices(split_counts)
        )
        split_offsets = concat_ranges(0, split_counts) * self.width
        return runs._replace(
            start=runs.start + split_offsets,
            windows=np.minimum(runs.windows - split_offsets, self.width),
        )

    def _single_windows(self, texts: Texts, runs: _Runs) -> _Runs:
        start = concat_ranges(runs.start, runs.windows)
        row = np.repeat(runs.row, runs.windows)
        hashes = hash_spans(texts.data, start, np.full(len(start), self.width))
        return _Runs(start, np.ones_like(start), row, self._anchors(hashes))

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) % self.bins << 32 | hashes & 0xFFFFFFFF

    def _bytes(self, texts: Texts, runs: _Runs) -> pa.Array:
        lengths = runs.windows + self.width - 1
        batch_starts = range(0, len(lengths), 4096)
        batches = [
            texts.data[concat_ranges(runs.start[i : i + 4096], lengths[i : i + 4096])]
            for i in batch_starts
        ]
        return Texts(
            np.concatenate([texts.data[:0], *batches]), lengths_to_offsets(lengths)
        ).to_arrow()


def _window_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window width."""
    chunk_count = max(width // 16, 1)
    chunk_hashes = mix64(np.array(sliding_uint64(data)[: len(data) - 7]))
    hashes = chunk_hashes[: len(chunk_hashes) - 8 * (chunk_count - 1)]
    for i in range(1, chunk_count):
        hashes = hashes * GOLDEN_GAMMA + chunk_hashes[8 * i : 8 * i + len(hashes)]
    covered = 1
    hashes_per_window = width - 8 * chunk_count + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _deduplicate_fragments(
    fragments: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded fragments, the minimum ID per value, and a mask of larger IDs."""
    encoded = fragments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = _min_id_per_group(codes, doc_ids, len(encoded.dictionary))
    return encoded, min_ids, doc_ids > min_ids[codes]


def _min_id_per_group(
    group_ids: np.ndarray, doc_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    min_ids = np.full(num_groups, _MAX_DOC_ID)
    np.minimum.at(min_ids, group_ids, doc_ids)
    return min_ids


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard so that byte offsets are deterministic regardless of shuffle fetch order."""
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
