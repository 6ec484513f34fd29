"""Distributed word counts and word lookups, using tables with one row per word.

Both need a shuffle by word, where per-row overhead would far exceed the work on each word. So each
block of texts deduplicates its words and sends one message per hash bin of the vocabulary. The bin
count scales with the input, and even the most frequent word sends only one value per block, limiting skew.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.arrays import (
    to_list_array,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from fleettrail.llm.hashing import HashTable, hash_spans
from fleettrail.llm.parcels import deliver, pack_messages, get_shuffle_partitions
from fleettrail.llm.texts import Texts, slice_by_bytes

# Approximate maximum size of a block of text, and the target input size per bin.
_BLOCK_BYTES = 32 << 20
_HASH_BYTES = 8


def count_words(texts: DataFrame, total_bytes: int) -> DataFrame:
    """Return each word as `text`, with its total count `n` and its document frequency `holders`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. `total_bytes`, the total size
    of the texts, only determines the number of bins.
    """
    num_bins = _compute_bin_count(texts, total_bytes)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slice_by_bytes(batch["text"], _BLOCK_BYTES):
                words, counts, doc_freqs = _count_block_words(batch["text"][block])
                data, offsets = Texts.of(words)
                bin_ids = _hash_to_bin(
                    hash_spans(data, offsets[:-1], np.diff(offsets)), num_bins
                )
                yield from pack_messages(
                    0, bin_ids, text=words, n=counts, holders=doc_freqs
                ).to_batches()

    def merge_counts(messages: pa.Table) -> pa.Table:
        words = _values(messages, "text").dictionary_encode()
        ids = words.indices.to_numpy()
        totals = {"text": words.dictionary}
        for name in "n", "holders":
            totals[name] = np.bincount(ids, _values(messages, name).to_numpy()).astype(
                np.int64
            )
        return pa.table(totals).filter(pc.not_equal(words.dictionary, ""))

    schema = "to int, sender int, text array<string>, n array<int>, holders array<int>"
    messages = texts.select("text").mapInArrow(emit_partial_counts, schema)
    return deliver(messages).applyInArrow(
        merge_counts, "text string, n long, holders long"
    )


def pack_word_hashes(hashes: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each list of hashes into one binary value, which Spark copies in bulk."""
    return (
        Texts(hashes.view(np.uint8), offsets * _HASH_BYTES).to_arrow().cast(pa.binary())
    )


def position_in_block(size_bytes: Column) -> Column:
    """Number consecutive rows from 0, restarting whenever their cumulative size fills a block."""

    def compute_positions(sizes: pa.Array) -> pa.Array:
        block_ids = (
            lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // _BLOCK_BYTES
        )
        return pa.array(concat_ranges(0, np.diff(run_offsets(block_ids))))

    return F.arrow_udf(compute_positions, "long").asNondeterministic()(size_bytes)


def sum_word_values(
    word_lists: DataFrame, table: DataFrame, total_words: int
) -> DataFrame:
    """For each `row` of `word_lists`, look up its `words` in `table` and sum the values as `total`.

    `table` maps each `word` hash to a `value`; missing words count as 0. `words` is built by
    `pack_word_hashes`. Lookups are batched over adjacent rows of the same `block`; blocks should be
    large, but each must fit in memory. `word_lists` is read several times and must be deterministic.
    `total_words`, an upper bound on its word count, only determines the number of bins.
    """
    num_bins = _compute_bin_count(
        word_lists, _HASH_BYTES * (total_words + table.count())
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["to"].to_numpy()
            for start, end in itertools.pairwise(run_offsets(block_ids).tolist()):
                words = distinct(
                    Texts.of(batch["words"][start:end]).data.view(np.int64)
                )
                yield from pack_messages(
                    block_ids[start], _hash_to_bin(words, num_bins), word=words
                ).to_batches()

    def partition_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bin_ids = _hash_to_bin(batch["word"].to_numpy(), num_bins)
            yield from pack_messages(
                0, bin_ids, word=batch["word"], value=batch["value"]
            ).to_batches()

    word_lists = _assign_block_ids(word_lists)
    entry_schema = "word array<long>, value array<double>"
    requests = word_lists.select("to", "words").mapInArrow(
        emit_requests, "to int, sender int, word array<long>"
    )
    partitioned_table = table.mapInArrow(
        partition_table, f"to int, sender int, {entry_schema}"
    )
    responses = (
        deliver(requests)
        .cogroup(deliver(partitioned_table))
        .applyInArrow(_lookup_word_values, f"to int, {entry_schema}")
    )
    return (
        deliver(word_lists)
        .cogroup(deliver(responses))
        .applyInArrow(_sum_row_values, "row long, total double")
    )


def _assign_block_ids(word_lists: DataFrame) -> DataFrame:
    """Assign sequential block ids as `to`; hash partitioning so few blocks would cause skew."""
    blocks = word_lists.select("block").distinct().toArrow().sort_by("block")
    block_ids = blocks.append_column("to", pa.array(range(len(blocks)), pa.int32()))
    block_ids = F.broadcast(word_lists.sparkSession.createDataFrame(block_ids))
    return word_lists.join(block_ids, "block").select("to", "row", "words")


def _count_block_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words (including the empty string), their counts and document frequencies."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    ids = words.indices.to_numpy()
    rows = word_lists.value_parent_indices().to_numpy()
    doc_freqs = np.bincount(distinct(rows << 32 | ids) & 0xFFFFFFFF)
    return (
        words.dictionary,
        np.bincount(ids).astype(np.int32),
        doc_freqs.astype(np.int32),
    )


def _lookup_word_values(asked: pa.Table, table: pa.Table) -> pa.Table:
    """For each block, return the requested words found in this bin of the table, with their values."""
    words = _values(asked, "word").to_numpy()
    keys = _values(table, "word").to_numpy()
    table_indices = HashTable.numbering(keys.view(np.uint64)).get(words.view(np.uint64))
    matched = np.flatnonzero(table_indices >= 0)
    offsets = np.searchsorted(
        matched, lengths_to_offsets(pc.list_value_length(asked["word"]).to_numpy())
    )
    return pa.table(
        {
            "to": asked["sender"],
            "word": to_list_array(words[matched], offsets),
            "value": to_list_array(
                _values(table, "value").take(table_indices[matched]), offsets
            ),
        }
    )


def _sum_row_values(own: pa.Table, answers: pa.Table) -> pa.Table:
    # Deduplicate, since a block that spans several batches may request the same word in each.
    words, inverse = np.unique(_values(answers, "word").to_numpy(), return_inverse=True)
    word_index = HashTable.numbering(words.view(np.uint64))
    totals = np.zeros(len(own))
    # The last element stays 0 as the default for missing words, whose lookup returns -1.
    values = np.zeros(len(words) + 1)
    values[inverse] = _values(answers, "value").to_numpy()
    for rows in slice_by_bytes(own["words"]):
        data, offsets = Texts.of(own["words"][rows])
        totals[rows] = segment_sums(
            values[word_index.get(data.view(np.uint64))], offsets // _HASH_BYTES
        )
    return pa.table({"row": own["row"], "total": totals})


def _values(messages: pa.Table, name: str) -> pa.Array:
    return messages[name].combine_chunks().flatten()


def _compute_bin_count(df: DataFrame, total_bytes: int) -> int:
    """Return the bin count for `total_bytes`, rounded up to a multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(df)
    return num_partitions * (1 + total_bytes // (num_partitions * _BLOCK_BYTES))


def _hash_to_bin(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign bins by the high bits, since the low bits select the slot in a bin's `HashTable`."""
    return (hashes.view(np.int64) >> 32) % num_bins
