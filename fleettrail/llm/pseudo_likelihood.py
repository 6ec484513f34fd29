"""Score documents by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020).

Each word is masked in turn and predicted from its left and right context; the sum of the
log-probabilities measures how closely a document resembles the corpus. Text is tokenized on ASCII
whitespace, with A to Z lowercased.

The vocabulary holds every word that meets a minimum count and occurs in multiple documents, so it
grows with the corpus. The network predicts frequent words directly. For any other word it predicts
a prefix group, determined by the first two bytes. Within its group, a word in the vocabulary's long
tail has a probability proportional to its count; the tail stays in a DataFrame that is joined to
the documents' words. Only out-of-vocabulary (OOV) words fall back to a byte-bigram spelling model,
which penalizes gibberish.
"""

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from fleettrail.llm.hashing import HashTable, combine, hash_spans, uniform
from fleettrail.llm.tasks import (
    apply_text_kernel,
    broadcast_model,
    shuffles_freed_early,
    sum_partition_vectors,
    iter_text_slices,
    sanitize_utf8,
)
from fleettrail.llm.texts import Spans, split_on_whitespace
from fleettrail.llm.window_network import AdaGrad, WindowNetwork
from fleettrail.llm.word_tables import (
    pack_word_hashes,
    count_words,
    position_in_block,
    sum_word_values,
)
from fleettrail.scratch import materialize

# Number of prefix groups used as targets for infrequent words; frequent word ids start after them.
_NUM_GROUPS = 32 * 32
# Number of hash buckets for infrequent context words, which are hashed by their last three bytes.
_ENDINGS = _NUM_GROUPS
_NUM_BYTE_PAIRS = 256 * 256
_TRAINING_BATCH = 1024
_LEARNING_RATE = 0.1


class MaskedModel:
    """Masked language model: a network over frequent words, a spelling model and a `tail` table.

    `counts` holds the prefix group counts followed by the frequent word counts. `tail` has one row
    per remaining vocabulary word: its hash (`word`) and the correction (`gain`) to add to its
    log-probability under the spelling model.
    """

    def __init__(
        self,
        word_hashes: np.ndarray,
        counts: np.ndarray,
        spelling: "_Spelling",
        tail: DataFrame,
        window: int,
        seed: int,
    ):
        self._frequent = HashTable.numbering(word_hashes)
        self._spelling = spelling
        self.tail = tail
        self._edge, self._window = len(counts), window
        self._sides = np.delete(np.arange(2 * window + 1), window)
        ids_by_count = np.argsort(-counts, kind="stable")
        self._ranks = np.argsort(ids_by_count)
        self.network = WindowNetwork(
            counts[ids_by_count], self._edge + 1, 2 * window, seed
        )

    def __getstate__(self) -> dict:
        """Exclude the `tail` DataFrame when pickling the model for executors."""
        return self.__dict__ | {"tail": None}

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's uncorrected `total` and `infrequent` words to look up in `tail`."""
        words = split_on_whitespace(texts)
        ids, contexts = self._read(words, hashes := words.hashes())
        log_probs = self.network.log_probs(contexts, self._ranks[ids])
        infrequent_idx = np.flatnonzero(ids < _NUM_GROUPS)
        log_probs[infrequent_idx] += self._spelling.log_probs(words, infrequent_idx)
        return to_struct_array(
            n_tokens=np.diff(words.offsets),
            total=segment_sums(log_probs, words.offsets),
            infrequent=pack_word_hashes(
                hashes[infrequent_idx], np.searchsorted(infrequent_idx, words.offsets)
            ),
        )

    def learn(self, batches: Iterator[pa.RecordBatch], mask_rate: float) -> np.ndarray:
        """Run AdaGrad on a copy of the network over one partition.

        Returns one vector: the number of masked words, followed by the weight deltas multiplied by
        that number.
        """
        network = copy.deepcopy(self.network)
        masked_count = 0
        optimizer = AdaGrad(network, _LEARNING_RATE)
        for batch in iter_text_slices(batches):
            words = split_on_whitespace(batch["text"])
            ids, contexts = self._read(words, hashes := words.hashes())
            draws = uniform(combine(hashes, np.arange(len(ids))))
            masked_idx = np.flatnonzero(draws < mask_rate)
            masked_idx = masked_idx[np.argsort(draws[masked_idx])]
            masked_count += len(masked_idx)
            contexts = contexts.take(masked_idx, axis=0)
            targets = self._ranks[ids[masked_idx]]
            for start in range(0, len(masked_idx), _TRAINING_BATCH):
                minibatch = slice(start, start + _TRAINING_BATCH)
                optimizer.step(contexts[minibatch], targets[minibatch])
        weighted_delta = (network.weights - self.network.weights) * masked_count
        return np.append(masked_count, weighted_delta)

    def _read(self, words: Spans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as target ids and context windows, padded at text boundaries."""
        ids = self._frequent.get(hashes) + _NUM_GROUPS
        positions = np.arange(len(ids)) + self._window * (words.owners() + 1)
        padded_ids = np.full(
            len(ids) + self._window * len(words.offsets), self._edge, np.int32
        )
        padded_ids[positions] = ids
        infrequent_idx = np.flatnonzero(ids < _NUM_GROUPS)
        suffix_lens = np.minimum(words.lengths[infrequent_idx], 3)
        suffix_hashes = hash_spans(
            words.data,
            (words.starts + words.lengths)[infrequent_idx] - suffix_lens,
            suffix_lens,
        )
        padded_ids[positions[infrequent_idx]] = (suffix_hashes % _ENDINGS).view(
            np.int64
        )
        ids[infrequent_idx] = _word_groups(words, infrequent_idx)
        positions -= self._window
        return ids, np.stack(
            [padded_ids[shift:].take(positions) for shift in self._sides], axis=1
        )


class _Spelling:
    """Byte-bigram model for OOV words, weighted by the OOV rate of each prefix group."""

    def __init__(self, oov_rates: np.ndarray, bigram_counts: np.ndarray):
        smoothed_counts = bigram_counts.reshape(256, 256) + 0.1
        transition_probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        prefix_probs = transition_probs[ord(" "), :, None] * transition_probs
        group_probs = np.bincount(
            _prefix_group(*np.indices(transition_probs.shape)).ravel(),
            prefix_probs.ravel(),
        )
        self._by_pair = np.log(transition_probs).ravel()
        self._by_group = np.log(oov_rates / group_probs)

    def log_probs(self, words: Spans, indices: np.ndarray) -> np.ndarray:
        """Return the log-probability of each selected word given its prefix group."""
        bigrams, offsets = _byte_pairs(words, indices)
        return (
            segment_sums(self._by_pair[bigrams], offsets)
            + self._by_group[_word_groups(words, indices)]
        )


def train_masked_model(
    docs: DataFrame,
    min_count: int = 5,
    window: int = 2,
    mask_rate: float = 1.0,
    steps: int = 4,
    epochs: int = 1,
    seed: int = 0,
    frequent_share: float = 1e-5,
) -> MaskedModel:
    """Train a masked language model on the `text` column; no labels are required.

    The vocabulary is every word that occurs at least `min_count` times and in more than one row;
    otherwise spam could make its own words likely by repeating them. Words that make up at least
    `frequent_share` of the corpus get their own weights, and the rest form the tail. This bounds
    both the broadcast size and key skew in the tail join, regardless of vocabulary size.

    An epoch visits every document once and masks a `mask_rate` fraction of its words (all by
    default) one at a time, with `window` context words on each side. Each epoch is split into
    `steps` rounds, in which every task trains on a subset of its rows and the weights are averaged.
    The weights therefore depend slightly on the partitioning. A corpus without words produces a
    model that treats every word as OOV.
    """
    text = F.col("text").cast("string")
    word_count = F.col("n")
    total_bytes, num_invalid = docs.agg(
        F.sum(F.octet_length(text)), F.count_if(~F.is_valid_utf8(text))
    ).first()
    # Every step scans all texts, so skip UTF-8 sanitization when they are all valid.
    texts = docs.select(sanitize_utf8() if num_invalid else text.alias("text"))
    counts = count_words(texts, total_bytes or 0)
    in_vocab = (word_count >= min_count) & (F.col("holders") > 1)
    with shuffles_freed_early(docs.sparkSession):
        counts = materialize(counts.select("text", in_vocab.alias("known"), word_count))
    is_frequent = F.col("known") & (
        word_count >= frequent_share * _sum_column(counts, word_count)
    )
    frequent = counts.filter(is_frequent).toArrow().sort_by("text")
    infrequent = counts.filter(~is_frequent)
    totals = sum_partition_vectors(
        infrequent, _count_groups, 2 * _NUM_GROUPS + _NUM_BYTE_PAIRS
    )
    # Add-one smoothing of each group's OOV count reserves probability mass for unseen words.
    group_counts, oov_counts = totals[: 2 * _NUM_GROUPS].reshape(2, _NUM_GROUPS) + 1
    spelling = _Spelling(oov_counts / group_counts, totals[2 * _NUM_GROUPS :])
    tail = _tail_log_prob_corrections(
        infrequent.filter("known"), group_counts, spelling
    )
    word_hashes = split_on_whitespace(frequent["text"]).hashes()
    frequent_counts = frequent["n"].to_numpy()
    model = MaskedModel(
        word_hashes,
        np.append(group_counts, frequent_counts),
        spelling,
        tail,
        window,
        seed,
    )
    for epoch in range(epochs):
        assigned_step = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(epoch), "text"), F.lit(steps)
        )
        for step in range(steps):
            _train_step(model, texts.filter(assigned_step == step), mask_rate)
    return model


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, keep_text: bool = True
) -> DataFrame:
    """Add `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` columns to `docs`.

    Existing columns with those names are replaced. A text that is null or has no words gets 0
    tokens, a log-likelihood of 0 and a null perplexity. Rows are scored independently, regardless
    of their ids, and empty input gives empty output. Set `keep_text=False` to drop `text` from the
    result and avoid writing a copy of the corpus.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    score = apply_text_kernel(
        lambda texts: model_bc.value.score(texts),
        "n_tokens long, total double, infrequent binary",
    )
    doc, col_names = F.struct("*"), docs.columns
    if not keep_text:
        doc, col_names = doc.withField("text", F.lit("")), docs.drop("text").columns
    # Materialize so that all downstream reads see the same generated row ids.
    scored = materialize(
        docs.select(
            doc.alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            position_in_block(F.octet_length(F.col("text").cast("string"))).alias(
                "place"
            ),
            score.alias("score"),
        )
    )
    num_tokens = F.col("score.n_tokens")
    block_id = F.col("row") - F.col("place")
    word_lists = scored.select(
        "row", block_id.alias("block"), F.col("score.infrequent").alias("words")
    )
    tail = model.tail.withColumnRenamed("gain", "value")
    corrections = sum_word_values(word_lists, tail, _sum_column(scored, num_tokens))
    log_likelihood = F.col("score.total") + F.col("total")
    output_cols = {name: F.col("doc")[name] for name in col_names} | {
        "n_tokens": num_tokens,
        "pseudo_log_likelihood": log_likelihood,
        "pseudo_perplexity": F.exp(-F.try_divide(log_likelihood, num_tokens)),
    }
    return scored.join(corrections, "row", "left").select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _count_groups(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return token counts per group, OOV counts per group and OOV bigram counts as one vector."""
    group_counts = np.zeros(_NUM_GROUPS)
    oov_counts = np.zeros(_NUM_GROUPS)
    bigram_counts = np.zeros(_NUM_BYTE_PAIRS)
    for batch in iter_text_slices(batches):
        words = split_on_whitespace(batch["text"])
        counts = batch["n"].to_numpy()
        groups = _word_groups(words, np.arange(len(batch)))
        is_oov = ~batch["known"].to_numpy(zero_copy_only=False)
        bigrams, offsets = _byte_pairs(words, is_oov)
        group_counts += np.bincount(groups, counts, _NUM_GROUPS)
        oov_counts += np.bincount(groups[is_oov], counts[is_oov], _NUM_GROUPS)
        bigram_counts += np.bincount(
            bigrams, np.repeat(counts[is_oov], np.diff(offsets)), _NUM_BYTE_PAIRS
        )
    return np.concatenate([group_counts, oov_counts, bigram_counts])


def _tail_log_prob_corrections(
    counts: DataFrame, group_counts: np.ndarray, spelling: _Spelling
) -> DataFrame:
    """Compute each word's count-based log-probability in its group minus its spelling score."""

    def compute_corrections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = split_on_whitespace(batch["text"])
            indices = np.arange(len(batch))
            log_probs = np.log(
                batch["n"].to_numpy() / group_counts[_word_groups(words, indices)]
            )
            corrections = log_probs - spelling.log_probs(words, indices)
            yield pa.record_batch(
                {"word": words.hashes().view(np.int64), "gain": corrections}
            )

    return materialize(counts.mapInArrow(compute_corrections, "word long, gain double"))


def _train_step(model: MaskedModel, texts: DataFrame, mask_rate: float) -> None:
    model_bc = broadcast_model(texts.sparkSession, model)
    num_weights = len(model.network.weights)
    totals = sum_partition_vectors(
        texts, lambda batches: model_bc.value.learn(batches, mask_rate), 1 + num_weights
    )
    model_bc.destroy()
    model.network.weights += totals[1:] / max(totals[0], 1)


def _word_groups(words: Spans, indices: np.ndarray) -> np.ndarray:
    """Return the prefix group of each selected word, padding single-byte words with a space."""
    starts = words.starts[indices]
    second_byte = np.where(
        words.lengths[indices] > 1, words.data.take(starts + 1, mode="clip"), ord(" ")
    )
    return _prefix_group(words.data[starts].astype(np.int64), second_byte)


def _prefix_group(first_byte: np.ndarray, second_byte: np.ndarray) -> np.ndarray:
    """Build a group id from the low five bits of each byte, enough to distinguish a to z."""
    return (first_byte & 31) << 5 | second_byte & 31


def _byte_pairs(words: Spans, selection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams and offsets of the selected words, space-padded on both sides."""
    lengths = words.lengths[selection] + 1
    offsets = lengths_to_offsets(lengths)
    word_bytes = words.data.take(
        concat_ranges(words.starts[selection], lengths), mode="clip"
    )
    word_bytes[offsets[1:] - 1] = ord(" ")
    return np.roll(word_bytes, 1).astype(np.int64) << 8 | word_bytes, offsets
