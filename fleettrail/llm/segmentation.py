"""Sample and decode distinct SentencePiece segmentations of whole texts.

Adding Gumbel noise to the log-probability of every path through a text's lattice and taking the
top k samples k paths without replacement (Kool, van Hoof and Welling, 2019). The noise is drawn
top-down (Maddison, Tarlow and Minka, 2014): an A* search keeps a priority queue of path sets,
keyed by each set's maximum perturbed log-probability, and expands only the best set.
"""

import heapq
import itertools
import math
import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from fleettrail.llm.hashing import combine
from fleettrail.llm.lattice import END, Lattice, Vocabulary
from fleettrail.llm.tasks import broadcast_model, sanitize_utf8
from fleettrail.llm.texts import Texts, slice_by_bytes

_SCHEMA = (
    "doc_id long, sample_no int, piece_ids array<int>, n_pieces long, log_prob double, "
    "log_inclusion double, round_trip boolean"
)
# Word lattices are built once per slice and reused across its texts.
_SLICE_BYTES = 1 << 20


def sample_segmentations(
    docs: DataFrame, model: bytes, samples: int = 2, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Draw `samples` distinct segmentations of each row's text, or all of them if there are fewer.

    Returns one row per sample: `doc_id`; `sample_no`, 1-based in draw order; `piece_ids` and
    `n_pieces`; `log_prob` under the text's segmentation distribution, which a lower `alpha`
    flattens; `log_inclusion`, the log inclusion probability given the other paths' noise, so that
    `exp(log_prob - log_inclusion)` is an unbiased importance weight; and `round_trip`, whether the
    sample decodes to the input. That holds unless the model normalizes the text, e.g. for U+2581.

    Sampling depends only on `seed`, `doc_id` and the text, so retries and duplicate rows give the
    same samples; a null id is treated like any other key. A null or empty text yields one sample
    with no pieces. Other columns are ignored, and empty input gives empty output.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    vocabulary_bc = broadcast_model(docs.sparkSession, Vocabulary(model, alpha))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                yield _sample_rows(vocabulary_bc.value, batch[row_slice], samples)

    doc_id = F.col("doc_id").cast("long")
    seeded = docs.select(
        doc_id, sanitize_utf8(), F.xxhash64(F.lit(seed), doc_id).alias("seed")
    )
    return seeded.mapInArrow(encode, _SCHEMA)


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Decode `piece_ids` into a `text` column, replacing any existing column with that name.

    Null and empty lists decode to the empty string. Null, control and unknown ids are skipped, and
    invalid UTF-8 sequences become U+FFFD.
    """
    vocabulary_bc = broadcast_model(df.sparkSession, Vocabulary(model))

    @F.arrow_udf("binary")
    def decode(sequences: pa.Array) -> pa.Array:
        return vocabulary_bc.value.decode(sequences).cast(pa.binary())

    return df.withColumn("text", F.make_valid_utf8(decode("piece_ids").cast("string")))


def _sample_rows(
    vocabulary: Vocabulary, batch: pa.RecordBatch, samples: int
) -> pa.RecordBatch:
    words, offsets = vocabulary.words(batch["text"])
    encoded = words.to_arrow().dictionary_encode()
    lattice = Lattice(vocabulary, Texts.of(encoded.dictionary))
    seeds = batch["seed"].to_numpy().view(np.uint64)
    word_counts = np.diff(offsets)
    word_seeds = combine(np.repeat(seeds, word_counts), concat_ranges(0, word_counts))
    walks = [
        lattice.walk(encoded.indices.to_numpy(), combine(word_seeds, i))
        for i in range(samples)
    ]

    samples_by_doc = [
        _sample_top_k_paths(
            lattice,
            [(edges, edge_offsets[start : end + 1]) for edges, edge_offsets in walks],
            random.Random(seed),
        )
        for seed, start, end in zip(
            seeds.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()
        )
    ]
    sample_counts = np.array([len(doc_samples) for doc_samples in samples_by_doc])
    paths, log_probs, log_inclusions = zip(
        *itertools.chain.from_iterable(samples_by_doc)
    )
    lengths = np.array([len(path) for path in paths])
    piece_ids = to_list_array(
        lattice.piece[np.concatenate(paths)], lengths_to_offsets(lengths)
    )
    source_rows = batch.take(parent_indices(sample_counts))
    return pa.record_batch(
        {
            "doc_id": source_rows["doc_id"],
            "sample_no": concat_ranges(1, sample_counts).astype(np.int32),
            "piece_ids": piece_ids,
            "n_pieces": lengths,
            "log_prob": np.array(log_probs),
            "log_inclusion": np.array(log_inclusions),
            "round_trip": pc.equal(
                vocabulary.decode(piece_ids), Texts.of(source_rows["text"]).to_arrow()
            ),
        }
    )


class _Branch(NamedTuple):
    """The set of paths with prefix `shared` followed by edge `turn` (None only for the root)."""

    shared: np.ndarray
    turn: int | None


class _Detours(NamedTuple):
    """The set of paths that share at least the first `step` edges of `path` and then diverge.

    `rest[i]` is the log-probability of the suffix `path[i:]`.
    """

    path: np.ndarray
    rest: np.ndarray
    step: int

    def log_mass(self) -> float:
        suffix_log_prob = float(self.rest[self.step])
        return (
            self.rest[0] - suffix_log_prob + math.log(-math.expm1(suffix_log_prob))
            if suffix_log_prob < 0
            else -math.inf
        )


def _sample_top_k_paths(
    lattice: Lattice, walks: Sequence[tuple[np.ndarray, np.ndarray]], rng: random.Random
) -> list[tuple[np.ndarray, float, float]]:
    """Return the Gumbel-top-k paths with their log-probabilities and log inclusion probabilities.

    The best path of a branch is distributed as a plain random walk through it. Each descent from a
    branch to a leaf therefore uses one of `walks`, which are presampled for all words at once.
    Noise for sibling branches is drawn lazily, only if the search expands them.
    """
    frontier = []
    tiebreaker = itertools.count()
    sampled = []

    def push(path_set: _Branch | _Detours, priority: float) -> None:
        if priority > -math.inf:
            heapq.heappush(frontier, (-priority, next(tiebreaker), path_set))

    push(_Branch(np.empty(0, np.int64), None), _sample_truncated_gumbel(0.0, rng))
    while frontier and len(sampled) < len(walks):
        neg_priority, _, best = heapq.heappop(frontier)
        if isinstance(best, _Branch):
            path = _descend(lattice, best, *walks[len(sampled)], rng)
            suffix_log_probs = np.zeros(len(path) + 1)
            lattice.log_prob[path][::-1].cumsum(out=suffix_log_probs[:-1][::-1])
            sampled.append((path, float(suffix_log_probs[0])))
            deviations = _Detours(
                path, suffix_log_probs, len(best.shared) + (best.turn is not None)
            )
            push(
                deviations,
                _sample_truncated_gumbel(
                    deviations.log_mass(), rng, below=-neg_priority
                ),
            )
        else:
            children = _split(lattice, best)
            best_child = max(
                children, key=lambda child: _sample_truncated_gumbel(child[1], rng)
            )[0]
            for path_set, log_mass in children:
                push(
                    path_set,
                    (
                        -neg_priority
                        if path_set is best_child
                        else _sample_truncated_gumbel(
                            log_mass, rng, below=-neg_priority
                        )
                    ),
                )
    threshold = -frontier[0][0] if frontier else -math.inf
    return [
        (path, log_prob, _gumbel_log_survival(log_prob - threshold))
        for path, log_prob in sampled
    ]


def _descend(
    lattice: Lattice,
    branch: _Branch,
    walk: np.ndarray,
    offsets: np.ndarray,
    rng: random.Random,
) -> np.ndarray:
    """Sample the rest of the branch's current word, then follow `walk` for the remaining words."""
    if branch.turn is None:
        return walk[offsets[0] : offsets[-1]]
    edges = [branch.turn]
    while (node := lattice.target[edges[-1]]) != END:
        edges.append(lattice.choose(node, rng.random()))
    next_word_idx = np.count_nonzero(lattice.target[branch.shared] == END) + 1
    return np.concatenate(
        [branch.shared, edges, walk[offsets[next_word_idx] : offsets[-1]]]
    )


def _split(
    lattice: Lattice, deviations: _Detours
) -> list[tuple[_Branch | _Detours, float]]:
    """Return the branches at the next node and the paths diverging later, with their log-masses."""
    path, suffix_log_probs, step = deviations
    node = lattice.source[path[step]]
    prefix_log_prob = suffix_log_probs[0] - suffix_log_probs[step]
    remaining = _Detours(path, suffix_log_probs, step + 1)
    return [(remaining, remaining.log_mass())] + [
        (_Branch(path[:step], edge), prefix_log_prob + lattice.log_prob[edge])
        for edge in range(lattice.first[node], lattice.first[node + 1])
        if edge != path[step]
    ]


def _sample_truncated_gumbel(
    location: float, rng: random.Random, below: float = math.inf
) -> float:
    """Sample from a Gumbel distribution at `location`, truncated to values less than `below`."""
    untruncated = float(location) - math.log(rng.expovariate(1.0) or math.ulp(0.0))
    return min(untruncated, below) - math.log1p(math.exp(-abs(untruncated - below)))


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a Gumbel variable with location `margin` is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
