"""Toxicity classifier trained by positive-unlabelled (PU) learning, without negative examples.

Unlabelled text is a mixture of toxic text, in proportion `prior`, and clean text. The risk on clean
text can therefore be estimated as the risk on the mixture minus `prior` times the risk on the
confirmed positives. Overfitting drives this estimate below zero, which triggers the non-negative
risk correction (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The classifier is linear in binary features: words, their stems, and stems shared by two words of
the text. Its weights are non-negative, so adding harmless text cannot mask toxic content.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.arrays import run_start_mask, distinct
from fleettrail.llm.hashing import HashTable, combine, hash_ngrams, hash_spans
from fleettrail.llm.tasks import (
    lot,
    apply_text_kernel,
    broadcast_model,
    iter_text_slices,
    sanitize_utf8,
)
from fleettrail.llm.texts import Texts, split_alphanumeric_words
from fleettrail.scratch import materialize

_STEM_BYTES = (4, 5, 6, 7)
_STEPS, _LEARNING_RATE = 300, 0.1
# Log-likelihood ratios: the minimum to select a feature, and where signal and noise are equally likely.
_MIN_EVIDENCE, _EVEN_EVIDENCE = 4.0, 6.0
# A feature must raise P(toxic) this fraction of the way from the prior to 1; common words never do.
_MIN_PURITY = 0.2
# Initial log-odds: negative for a text without features, positive for one with a reliable feature.
_INITIAL_ODDS = 4.0


class ToxicityModel(NamedTuple):
    """Linear model: `cues` maps feature hashes to indices in `weights`; `bias` is the base log-odds."""

    cues: HashTable
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        rows, columns = _find_present_features(texts, self.cues)
        return pa.array(
            _sigmoid(self.bias + np.bincount(rows, self.weights[columns], len(texts)))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 30_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Fit the model to `docs`, given `labels` (`doc_id` and a boolean `toxic`) for some of them.

    A document with any true label is a confirmed positive, and all documents form the unlabelled
    set. False labels are only used to estimate `prior` as the toxic fraction of labelled documents,
    so pass `prior` if those are not a representative sample. At most `max_confirmed` ids and about
    `max_unlabelled` texts are sampled, then exact duplicates and most near-duplicates are removed.
    The `max_features` features most significantly over-represented among the positives are selected.

    Texts without words are ignored. If there is no usable training data, every text scores 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    sample = materialize(
        _sample_training_texts(docs, labels, max_confirmed, max_unlabelled)
    )
    sampled_label = F.when(F.col("unlabelled"), F.col("toxic"))
    num_confirmed, num_unlabelled, estimated_prior = sample.agg(
        F.count_if("confirmed"),
        F.count_if("unlabelled"),
        (F.count_if(sampled_label) + 0.5) / (F.count(sampled_label) + 1),
    ).first()
    prior, selected = prior or estimated_prior, {}
    if num_confirmed and num_unlabelled:
        selected = _select_features(
            sample, num_confirmed, num_unlabelled, prior, max_features
        )
    feature_index = HashTable.numbering(
        np.array(list(selected), np.int64).view(np.uint64)
    )
    if not selected:
        return ToxicityModel(feature_index, np.empty(0), -np.inf)

    index_bc = broadcast_model(docs.sparkSession, feature_index)
    bits = apply_text_kernel(
        lambda texts: _packed_presence(texts, index_bc.value), "binary"
    ).alias("bits")
    # Aggregate texts with identical features into one weighted row; the limit far exceeds the sample size.
    patterns = (
        sample.select("confirmed", "unlabelled", bits)
        .groupBy("bits")
        .agg(*(F.count_if(name).alias(name) for name in ("confirmed", "unlabelled")))
        .orderBy("bits")
        .limit(2 * (max_confirmed + max_unlabelled) + 100)
        .toArrow()
    )
    packed = Texts.of(patterns["bits"]).data.reshape(patterns.num_rows, -1)
    weights, bias = minimize_risk(
        np.unpackbits(packed, axis=1, count=feature_index.size),
        patterns["confirmed"].to_numpy(),
        patterns["unlabelled"].to_numpy(),
        prior,
        trust=_sigmoid(np.array(list(selected.values())) - _EVEN_EVIDENCE),
    )
    return ToxicityModel(feature_index, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 to `docs` as `output_column`, replacing it if it exists.

    Null and empty texts get the minimum score, that of a text without features. Each row is scored
    independently on its full text, and an empty input gives an empty result.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return docs.withColumn(
        output_column,
        apply_text_kernel(lambda texts: model_bc.value.score(texts), "double"),
    )


def minimize_risk(
    presence: np.ndarray,
    confirmed_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
    trust: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam to minimize the non-negative PU risk under the sigmoid loss.

    `confirmed_counts` and `unlabelled_counts` give the number of examples per row of `presence`.
    Each weight is initialized from the feature's `trust` and the toxic fraction of texts containing
    it, so a feature can flag a text on its own even if it only co-occurs with others in training.
    """
    rows, columns = np.nonzero(presence)
    toxic_weights = prior * confirmed_counts / confirmed_counts.sum()
    unlabelled_weights = unlabelled_counts / unlabelled_counts.sum()
    clean_weights = unlabelled_weights - toxic_weights
    # Standard error of the risk estimate: negative values within it do not indicate overfitting.
    tolerance = prior / np.sqrt(confirmed_counts.sum())
    toxic_mass, unlabelled_mass = (
        np.bincount(columns, w[rows], presence.shape[1])
        for w in (toxic_weights, unlabelled_weights)
    )
    purity = np.clip(
        (toxic_mass / np.maximum(unlabelled_mass, 1e-12) - prior) / (1 - prior), 0, 1
    )
    parameters = _INITIAL_ODDS * np.append(2 * trust * purity, -1)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        scores = _sigmoid(
            parameters[-1] + np.bincount(rows, parameters[columns], len(presence))
        )
        is_overfitting = clean_weights @ scores < -tolerance
        logit_grads = (
            (-clean_weights if is_overfitting else clean_weights - toxic_weights)
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            np.bincount(columns, logit_grads[rows], presence.shape[1]),
            logit_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    """Sample one text per near-duplicate group, flagged as `confirmed`, `unlabelled` or both."""
    candidates = docs.select("doc_id", sanitize_utf8(), lot("text").alias("lot"))
    (num_distinct,) = candidates.agg(F.approx_count_distinct("lot")).first()
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_positives = (
        doc_labels.filter("toxic").orderBy(lot("doc_id")).limit(max_confirmed)
    )
    sample_flags = {
        "confirmed": F.col("confirmed").isNotNull(),
        "unlabelled": F.col("lot") * num_distinct < max_unlabelled,
    }
    # The limit bounds the broadcast size, and only the sampled texts are shuffled.
    return (
        candidates.join(
            F.broadcast(sampled_positives.toDF("doc_id", "confirmed")), "doc_id", "left"
        )
        .withColumns(sample_flags)
        .filter(F.col("confirmed") | F.col("unlabelled"))
        .withColumn("family", apply_text_kernel(_minhash_fingerprints, "long"))
        .filter(F.col("family").isNotNull())
        .join(doc_labels, "doc_id", "left")
        .groupBy("family")
        .agg(
            F.min_by("text", F.struct(~F.col("confirmed"), "lot")).alias("text"),
            *(F.max(name).alias(name) for name in ("toxic", *sample_flags)),
        )
    )


def _minhash_fingerprints(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over word 5-grams, which near-duplicates usually share."""
    words = split_alphanumeric_words(texts)
    hashes_per_text = np.split(words.hashes(), words.offsets[1:-1])
    min_hashes = [
        hash_ngrams(hashes, min(len(hashes), 5)).min() >> 1 if len(hashes) else None
        for hashes in hashes_per_text
    ]
    return pa.array(min_hashes, pa.uint64()).cast(pa.int64())


def _select_features(
    sample: DataFrame,
    num_confirmed: int,
    num_unlabelled: int,
    prior: float,
    max_features: int,
) -> dict[int, float]:
    """Return the top features in 2+ confirmed texts, with their log-likelihood ratio against equal rates."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            rows, hashes = _extract_features(batch["text"])
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            pairs = distinct(rows << 32 | encoded.indices.to_numpy())
            counts = {
                name: np.bincount(
                    pairs & 0xFFFFFFFF, np.asarray(batch[name])[pairs >> 32]
                )
                for name in ("confirmed", "unlabelled")
            }
            yield pa.record_batch({"cue": encoded.dictionary, **counts})

    def log_likelihood_term(observed: Column, texts: int) -> Column:
        expected = (
            (confirmed_freq + unlabelled_freq)
            * texts
            / (num_confirmed + num_unlabelled)
        )
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    confirmed_freq = F.col("confirmed")
    unlabelled_freq = F.col("unlabelled")
    log_likelihood_ratio = log_likelihood_term(
        confirmed_freq, num_confirmed
    ) + log_likelihood_term(unlabelled_freq, num_unlabelled)
    min_precision = prior + _MIN_PURITY * (1 - prior)
    candidates = (
        sample.select("text", "confirmed", "unlabelled")
        .mapInArrow(count_features, "cue long, confirmed double, unlabelled double")
        .groupBy("cue")
        .agg(
            F.sum(confirmed_freq).alias("confirmed"),
            F.sum(unlabelled_freq).alias("unlabelled"),
        )
        .filter(
            (confirmed_freq >= 2)
            & (
                prior * confirmed_freq / num_confirmed
                >= min_precision * unlabelled_freq / num_unlabelled
            )
        )
        .select("cue", log_likelihood_ratio.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    return dict(
        candidates.orderBy(F.desc("evidence"), "cue").limit(max_features).collect()
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, its stems, and each stem shared by two words."""
    words = split_alphanumeric_words(texts)
    word_rows = words.owners()
    word_hashes = words.hashes()
    unique_words = np.flatnonzero(_first_occurrence_mask(word_rows, word_hashes))
    rows = [word_rows[unique_words]]
    hashes = [word_hashes[unique_words]]
    for length in _STEM_BYTES:
        long_words = unique_words[words.lengths[unique_words] > length]
        stems = hash_spans(
            words.data, words.starts[long_words], np.full(len(long_words), length)
        )
        rows.append(word_rows[long_words])
        hashes.append(
            combine(stems, _first_occurrence_mask(word_rows[long_words], stems))
        )
    return np.concatenate(rows), np.concatenate(hashes)


def _first_occurrence_mask(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each hash within its row."""
    codes = pa.array(combine(hashes, rows)).dictionary_encode().indices.to_numpy()
    return run_start_mask(np.maximum.accumulate(codes))


def _find_present_features(
    texts: pa.Array, feature_index: HashTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) index pairs for the known features in `texts`."""
    rows, hashes = _extract_features(texts)
    columns = feature_index.get(hashes)
    pairs = distinct((rows << 32 | columns)[columns >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _packed_presence(texts: pa.Array, feature_index: HashTable) -> pa.Array:
    presence = np.zeros((len(texts), feature_index.size), bool)
    presence[_find_present_features(texts, feature_index)] = True
    return pa.array(
        [row.tobytes() for row in np.packbits(presence, axis=1)], pa.binary()
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
