"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2016).

The blended-spectrum presence kernel counts the byte n-grams (n = 1 to 4) that two texts share,
normalized so that a text's self-similarity is 1. Kernel ridge regression fits a one-vs-rest
classifier per language, with the solution restricted to the span of a few landmark texts
(the Nyström method). All kernels are computed as products of presence matrices.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.arrays import to_struct_array, concat_ranges
from fleettrail.llm.hashing import sliding_uint64
from fleettrail.llm.tasks import (
    lot,
    apply_text_kernel,
    broadcast_model,
    sum_partition_vectors,
    iter_text_slices,
    sanitize_utf8,
)
from fleettrail.llm.texts import Texts
from fleettrail.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Byte n-grams are hashed to the columns of the presence matrix, so a few will collide.
_COLUMN_BITS = 16
# Fibonacci hashing: 2**32 divided by the golden ratio distributes short n-grams most evenly.
_MULTIPLIER = np.uint32(0x9E3779B9)
_TEXT_BATCH_SIZE = 32


class LanguageModel(NamedTuple):
    """Language classifier with one row of `weights` per language.

    `weights` is the product of the landmark coefficients and presence matrix. Precomputing it gives
    the same outputs as evaluating each text's kernel with every landmark, at a fraction of the cost.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        outputs = _cosine_kernel(texts, self.weights)
        scores = outputs.clip(0) / np.maximum(
            outputs.clip(0).sum(axis=1, keepdims=True), 1
        )
        predictions = pa.array(self.languages).take(outputs.argmax(axis=1))
        return to_struct_array(language=predictions, score=scores.max(axis=1))


def train_language_model(
    examples: DataFrame,
    samples_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit the model on `text` and `lang`, using about `samples_per_language` rows per language.

    Rows with no language or no letters are dropped, and duplicate rows count once. A short excerpt
    of each text is added as an extra example, so that short texts are also recognized. With no
    training examples, the model always predicts `und`.
    """
    rows = examples.select(sanitize_utf8(), F.col("lang").cast("string"))
    rows = rows.filter(F.col("lang").isNotNull() & _has_letter())
    counts = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    class_sizes = dict(counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not class_sizes:
        return LanguageModel(
            [UNDETERMINED], np.zeros((1, 1 << _COLUMN_BITS), np.float32)
        )

    languages = list(class_sizes)
    label = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    fraction = F.get(
        F.lit([samples_per_language / size for size in class_sizes.values()]), label
    )
    length = F.pow(2, 3 + 4 * lot("label", "text")).cast("int")
    start = 1 + (
        F.greatest(F.length("text") - length, F.lit(0)) * lot("text", "label")
    ).cast("int")
    sample = materialize(
        rows.filter(lot("text") < fraction)
        .select(label.alias("label"), "text")
        .distinct()
        .withColumn(
            "text", F.explode(F.array("text", F.substring("text", start, length)))
        )
        .repartition(examples.sparkSession.sparkContext.defaultParallelism, "text")
    )
    landmark_bits = _choose_landmarks(
        sample, [min(n, samples_per_language) for n in class_sizes.values()], landmarks
    )
    coefficients = _solve_kernel_ridge(sample, landmark_bits, len(languages), ridge)
    return LanguageModel(
        languages,
        coefficients.T.astype(np.float32) @ _unpack_normalized_rows(landmark_bits),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to `docs`, replacing any columns with those names.

    Null texts and texts with no letters get `und` and 0. Ties go to the language that sorts
    first. Each row is classified independently on its full text. Empty input gives empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    prediction = apply_text_kernel(
        lambda texts: model_bc.value.predict(texts), "language string, score double"
    )
    return docs.withColumn("lang_pred", prediction).withColumns(
        {
            "lang_pred": F.when(_has_letter(), F.col("lang_pred.language")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), F.col("lang_pred.score")).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _choose_landmarks(
    sample: DataFrame, class_sizes: list[int], num_landmarks: int
) -> np.ndarray:
    """Return the packed presence bits of `num_landmarks` examples, roughly balanced by language."""

    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for block in _iter_presence_blocks(texts)
            for row in np.packbits(block > 0, axis=1)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    sort_key = lot(F.lit(1), "text") * F.get(F.lit(class_sizes), F.col("label"))
    packed_rows = (
        sample.orderBy(sort_key)
        .limit(num_landmarks)
        .select(apply_text_kernel(pack_presence_bits, "binary"))
        .collect()
    )
    return np.array([np.frombuffer(row[0], np.uint8) for row in packed_rows])


def _solve_kernel_ridge(
    sample: DataFrame, landmark_bits: np.ndarray, num_languages: int, ridge: float
) -> np.ndarray:
    """Minimize |Ka - y|² + ridge a'La, for example-landmark kernel K and landmark kernel L."""
    landmarks_bc = broadcast_model(sample.sparkSession, landmark_bits)
    shape = (len(landmark_bits), len(landmark_bits) + num_languages)

    def sum_kernel_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        basis = _unpack_normalized_rows(landmarks_bc.value)
        total = np.zeros(shape)
        for batch in iter_text_slices(batches):
            kernels = _cosine_kernel(batch["text"], basis)
            total += kernels.T @ np.hstack(
                [kernels, np.eye(num_languages)[batch["label"].to_numpy()]]
            )
        return total.ravel()

    total = sum_partition_vectors(
        sample, sum_kernel_products, shape[0] * shape[1]
    ).reshape(shape)
    gram, targets = np.hsplit(total, [len(landmark_bits)])
    basis = _unpack_normalized_rows(landmark_bits)
    # Diagonal jitter keeps the system nonsingular when two landmarks are nearly identical.
    return np.linalg.solve(
        gram + ridge * (basis @ basis.T + 1e-3 * np.eye(len(basis))), targets
    )


def _cosine_kernel(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return the dot products of the texts' L2-normalized presence vectors with each of `vectors`."""
    blocks = [
        block @ vectors.T / np.sqrt(np.einsum("ij,ij->i", block, block))[:, None]
        for block in _iter_presence_blocks(texts)
    ]
    return np.concatenate(blocks, dtype=np.float64)


def _unpack_normalized_rows(packed: np.ndarray) -> np.ndarray:
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows


def _iter_presence_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield blocks of the presence matrix, with each text lowercased and padded with spaces."""
    lowercased = pc.utf8_lower(texts).cast(pa.string()).fill_null("")
    padded = pc.binary_join_element_wise(" ", lowercased, "   ", "")
    for start in range(0, len(padded), _TEXT_BATCH_SIZE):
        data, offsets = Texts.of(padded[start : start + _TEXT_BATCH_SIZE])
        four_grams = sliding_uint64(data, beyond=0).astype(np.uint32)
        four_grams[concat_ranges(offsets[1:] - 3, np.full(len(offsets) - 1, 3))] = (
            0x20202020
        )
        block = np.zeros((len(offsets) - 1, 1 << _COLUMN_BITS), np.float32)
        row_starts = np.repeat(np.arange(len(block)) << _COLUMN_BITS, np.diff(offsets))
        for length in range(1, 5):
            ngrams = four_grams & np.uint32((1 << 8 * length) - 1)
            block.ravel()[row_starts + (ngrams * _MULTIPLIER >> 32 - _COLUMN_BITS)] = 1
        yield block
