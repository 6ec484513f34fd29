"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap.

Full items and their questions are indexed separately, in segments of at most 32 words. Documents
are split into 64-word query passages with 50% overlap, so a copied segment is fully contained in
one passage. A long verbatim match can account for any fraction of a segment's score, so these
matches are found by n-gram hash lookup. The index is broadcast, so documents are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.arrays import (
    to_list_array,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from fleettrail.llm.hashing import HashTable, hash_ngrams
from fleettrail.llm.tasks import apply_text_kernel, broadcast_model
from fleettrail.llm.texts import split_alphanumeric_words
from fleettrail.llm.wand import BlockMaxIndex
from fleettrail.scratch import materialize

SEGMENT_WORDS = 32
# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# A segment's score against itself; integer impacts keep the search bounds exact.
_FULL_SCORE = 1 << 20
# Search batch size, measured in passages times index ranges.
_SEARCH_BATCH_SIZE = 1 << 15
_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "bm25": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
}
_MATCHES_SCHEMA = "array<struct<item_id: long, bm25: double, question_overlap: double, answer_overlap: double>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    min_overlap: float = 0.5,
    ngram: int = 4,
    index_words: int = 1_000_000,
    min_run: int = 13,
) -> DataFrame:
    """Add or replace a `matches` column listing the benchmark `items` found in each document.

    Items have an integer `item_id`, a `question` and an `answer`. Case and punctuation are ignored.
    A passage retrieves every segment whose BM25 score, normalized by the segment's score against
    itself, is at least `min_score`. The item then matches if at least `min_overlap` of its words, or
    of its question's words, are covered by n-grams of length `ngram` shared with the document. A
    question or answer shorter than `ngram` must match in full and counts only towards the overlap of
    the whole item. An item also matches, regardless of score, if the document contains `min_run`
    consecutive words from it. Matches are sorted and contain `item_id`, the best normalized `bm25`
    score, `question_overlap` and `answer_overlap`.

    Null texts are treated as empty and never match; an empty question or answer has null overlap.
    Items are deduplicated, each document row is evaluated independently, and empty `items` yields
    no matches. A benchmark with more than `index_words` words is indexed in shards of about that
    size. Each shard uses the global statistics and requires a separate pass over the documents.
    """
    words = F.concat("question", "answer")
    hashed_items = items.select(
        F.col("item_id").cast("long"),
        _word_hashes_column("question"),
        _word_hashes_column("answer"),
    )
    items = materialize(hashed_items.distinct()).filter(F.size(words) > 0)
    item_count, word_count, segment_count = items.agg(
        F.count("*"), F.sum(F.size(words)), F.sum(F.ceil(F.size(words) / SEGMENT_WORDS))
    ).first()
    term = F.explode(F.array_distinct(words)).alias("term")
    doc_freq = F.count("*")
    idf = F.log1p((item_count - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = items.select(term).groupBy("term").agg(idf.alias("idf"))

    result = docs.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    num_shards = -(-(word_count or 0) // index_words)
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", words), F.lit(num_shards)) == shard
        )
        shard_weights = weights.join(
            shard_items.select(term).distinct(), "term"
        ).toArrow()
        if shard_weights.num_rows:
            index = _ItemIndex(
                shard_items.toArrow(),
                shard_weights,
                word_count / segment_count,
                min_run,
            )
            matches = _match_items(
                broadcast_model(docs.sparkSession, index), min_score, min_overlap, ngram
            )
            # Materialize between shards so that a task needs only one index at a time.
            result = materialize(result) if shard else result
            result = result.withColumn(
                "matches", F.sort_array(F.concat("matches", matches))
            )
    return result


def build_continuation_items(benchmark: DataFrame) -> DataFrame:
    """Build items from `item_id` and `text`, using the last quarter of the words as the answer."""
    words = F.split("text", " ")
    question_length = F.size(words) - F.floor(F.size(words) / 4).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def _word_hashes_column(name: str) -> Column:
    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_alphanumeric_words(texts)
        return to_list_array(words.hashes().view(np.int64), words.offsets)

    return apply_text_kernel(hash_words, "array<long>", name).alias(name)


def _match_items(index, min_score: float, min_overlap: float, ngram: int) -> Column:
    return apply_text_kernel(
        lambda texts: index.value.match(texts, min_score, min_overlap, ngram),
        _MATCHES_SCHEMA,
    )


class _ItemIndex:
    def __init__(
        self, items: pa.Table, weights: pa.Table, mean_length: float, min_run: int
    ):
        self._ids = items["item_id"].to_pylist()
        parts = [
            part.values.to_numpy().view(np.uint64)
            for pair in zip(items["question"], items["answer"])
            for part in pair
        ]
        # Parts 2i and 2i + 1 of the word array are the question and answer of item i.
        self._words = np.concatenate(parts)
        self._parts = lengths_to_offsets([len(p) for p in parts])
        self._terms = HashTable.numbering(weights["term"].to_numpy().view(np.uint64))

        starts = self._parts[:-1:2]
        lengths = np.diff(self._parts[::2])
        self._runs = _ItemNgramIndex(self._words, self._parts[::2], min_run)

        # Span 2i is all of item i; span 2i + 1 is its question, or empty if the two are identical.
        question_lengths = np.diff(self._parts)[::2]
        lengths = np.column_stack(
            [lengths, np.where(question_lengths < lengths, question_lengths, 0)]
        ).ravel()
        segment_counts = -(-lengths // SEGMENT_WORDS)
        span_ids = parent_indices(lengths)
        self._item_of = parent_indices(segment_counts) // 2
        word_segments = (
            lengths_to_offsets(segment_counts)[span_ids]
            + concat_ranges(0, lengths) * segment_counts[span_ids] // lengths[span_ids]
        )
        occurrences = (
            self._terms.get(self._words)[concat_ranges(starts.repeat(2), lengths)] << 32
            | word_segments
        )
        postings, term_freqs = np.unique(occurrences, return_counts=True)
        term_ids = postings >> 32
        segment_ids = postings & 0xFFFFFFFF
        length_norm = _K1 * (
            1 - _B + _B * np.bincount(word_segments)[segment_ids] / mean_length
        )
        bm25 = (
            weights["idf"].to_numpy()[term_ids]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm)
        )
        impacts = np.ceil(
            _FULL_SCORE * bm25 / np.bincount(segment_ids, bm25)[segment_ids]
        )
        self._index = BlockMaxIndex(term_ids, segment_ids, impacts.astype(np.int64))
        self._by_item = np.array([term_ids, segment_ids, impacts], np.int32)[
            :, np.argsort(segment_ids)
        ]
        self._item_offsets = lengths_to_offsets(np.bincount(self._item_of[segment_ids]))

    def match(
        self, texts: pa.Array, min_score: float, min_overlap: float, ngram: int
    ) -> pa.Array:
        words = split_alphanumeric_words(texts)
        hashes = words.hashes()
        matches = [[] for _ in range(len(texts))]
        terms = self._terms.get(hashes)
        verbatim_pairs = self._runs.shared(hashes, words.offsets)
        candidates = self._retrieve(terms, words.offsets, min_score)
        for doc_idx, item_idx in verbatim_pairs:
            if item_idx not in (scores := candidates.setdefault(doc_idx, {})):
                scores[item_idx] = self._score(
                    terms[slice(*words.offsets[doc_idx : doc_idx + 2])], item_idx
                )
        for doc_idx, scores in candidates.items():
            doc_ngrams = _DocumentNgrams(
                hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]], ngram
            )
            for item_idx, score in scores.items():
                bounds = self._parts[2 * item_idx : 2 * item_idx + 3]
                parts = [
                    self._words[start:end] for start, end in zip(bounds, bounds[1:])
                ]
                overlap_counts = [doc_ngrams.covered(part) for part in parts]
                has_item = sum(overlap_counts) >= min_overlap * (bounds[2] - bounds[0])
                has_question = len(parts[0]) >= ngram and overlap_counts[
                    0
                ] >= min_overlap * len(parts[0])
                if has_item or has_question or (doc_idx, item_idx) in verbatim_pairs:
                    overlap_ratios = [
                        n / len(part) if len(part) else None
                        for n, part in zip(overlap_counts, parts)
                    ]
                    matches[doc_idx].append(
                        (
                            self._ids[item_idx],
                            min(score / _FULL_SCORE, 1.0),
                            *overlap_ratios,
                        )
                    )
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _score(self, doc_terms: np.ndarray, item_idx: int) -> int:
        """Return the item's best segment score over one document's passages, with no threshold."""
        term_ids, segment_ids, impacts = self._by_item[
            :, slice(*self._item_offsets[item_idx : item_idx + 2])
        ]
        item_terms = distinct(term_ids)
        positions = np.flatnonzero(np.isin(doc_terms, term_ids))
        half_passage_hits = np.zeros(
            (len(doc_terms) // SEGMENT_WORDS + 2, len(item_terms)), bool
        )
        half_passage_hits[
            positions // SEGMENT_WORDS,
            np.searchsorted(item_terms, doc_terms[positions]),
        ] = True
        term_scores = (half_passage_hits[:-1] | half_passage_hits[1:])[
            :, np.searchsorted(item_terms, term_ids)
        ] * impacts
        return int(
            np.add.reduceat(term_scores, run_offsets(segment_ids)[:-1], axis=1).max()
        )

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray, min_score: float
    ) -> dict[int, dict[int, int]]:
        """Return, per document, the best score of each item retrieved by any of its passages."""
        passage_counts = np.maximum(-(-np.diff(offsets) // SEGMENT_WORDS) - 1, 1)
        passage_to_doc = parent_indices(passage_counts)
        starts = offsets[passage_to_doc] + SEGMENT_WORDS * concat_ranges(
            0, passage_counts
        )
        lengths = np.minimum(2 * SEGMENT_WORDS, offsets[passage_to_doc + 1] - starts)
        threshold = max(int(min_score * _FULL_SCORE), 1)
        best_scores = {}
        batch_size = -(-_SEARCH_BATCH_SIZE // self._index.range_count)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            query_terms = terms[concat_ranges(starts[batch], lengths[batch])]
            pairs = distinct(
                (parent_indices(lengths[batch]) << 32 | query_terms)[query_terms >= 0]
            )
            passage_ids, segment_ids, hit_scores = self._index.search(
                pairs >> 32, pairs & 0xFFFFFFFF, threshold
            )
            for doc_idx, item_idx, score in zip(
                passage_to_doc[batch_start + passage_ids],
                self._item_of[segment_ids],
                hit_scores,
            ):
                scores = best_scores.setdefault(doc_idx, {})
                scores[item_idx] = max(scores.get(item_idx, 0), score)
        return best_scores


class _ItemNgramIndex:
    """An inverted index from word n-grams to the items that contain them."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, n: int):
        ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
        ngrams = hash_ngrams(words, n)[concat_ranges(offsets[:-1], ngram_counts)]
        keys, posting_counts = np.unique(ngrams, return_counts=True)
        self._items = parent_indices(ngram_counts)[np.argsort(ngrams)]
        self._offsets = lengths_to_offsets(posting_counts)
        self._numbers, self._n = HashTable(len(keys)), n
        self._numbers.add(keys, np.arange(len(keys)))

    def shared(self, words: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Return the (document index, item index) pairs that share an n-gram."""
        ngram_ids = self._numbers.get(hash_ngrams(words, self._n))
        positions = np.flatnonzero(ngram_ids >= 0)
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        pairs = distinct(
            (doc_indices << 32 | ngram_ids[positions])[
                positions + self._n <= offsets[doc_indices + 1]
            ]
        )
        doc_indices = pairs >> 32
        ngram_ids = pairs & 0xFFFFFFFF
        posting_counts = self._offsets[ngram_ids + 1] - self._offsets[ngram_ids]
        item_indices = self._items[
            concat_ranges(self._offsets[ngram_ids], posting_counts)
        ]
        return set(
            zip(doc_indices.repeat(posting_counts).tolist(), item_indices.tolist())
        )


class _DocumentNgrams:
    """The word n-grams of one document, computed lazily and cached by length."""

    def __init__(self, words: np.ndarray, n: int):
        self._words = words
        self._n = n
        self._by_length = {}

    def covered(self, words: np.ndarray) -> int:
        """Count the `words` covered by an n-gram that also occurs in the document."""
        n = min(self._n, len(words))
        if not 0 < n <= len(self._words):
            return 0
        if n not in self._by_length:
            self._by_length[n] = distinct(hash_ngrams(self._words, n))
        doc_ngrams = self._by_length[n]
        query_ngrams = hash_ngrams(words, n)
        is_shared = (
            doc_ngrams.take(np.searchsorted(doc_ngrams, query_ngrams), mode="clip")
            == query_ngrams
        )
        return int(np.count_nonzero(np.convolve(is_shared, np.ones(n))))
