"""Lattices of all SentencePiece segmentations of a text, with their probabilities."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fleettrail.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from fleettrail.llm.hashing import combine, uniform
from fleettrail.llm.texts import Texts

# Terminal node shared by the paths of all words.
END = 0
_SPACE_MARK = "▁"


class Vocabulary:
    """The pieces of a model with byte fallback, and a log-weight for each.

    A BPE model has no probabilities, only pieces ranked by frequency. Probabilities are therefore
    derived from rank using Zipf's law, and raised to the power `alpha`.
    """

    def __init__(self, model: bytes, alpha: float = 1.0):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self.byte_piece = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if processor.unk_id() in self.byte_piece:
            raise ValueError("the model needs byte fallback to spell every text")
        vocab_size = processor.get_piece_size()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ordinary = [
            i
            for i in range(vocab_size)
            if not any(check(i) for check in special_checks)
        ]
        self._spellings = [b""] * vocab_size
        for piece in self._ordinary:
            self._spellings[piece] = (
                processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            )
        for byte, piece in enumerate(self.byte_piece):
            self._spellings[piece] = bytes([byte])
        ranks = np.full(vocab_size, float(vocab_size))
        ranks[self._ordinary] = np.arange(1, len(self._ordinary) + 1)
        self.weights = -alpha * np.log(ranks * np.sum(1 / ranks))
        self.lengths = np.array([len(piece_bytes) for piece_bytes in self._spellings])

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transitions, indexed by `256 * state + byte` (0 if none), and each state's piece (or -1)."""
        transitions, final_states = {}, []
        for piece in self._ordinary:
            state = 0
            for byte in self._spellings[piece]:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            final_states.append(state)
        next_state = np.zeros(
            256 * (len(transitions) + 1), np.min_scalar_type(len(transitions))
        )
        next_state[list(transitions)] = list(transitions.values())
        state_to_piece = np.full(len(transitions) + 1, -1)
        state_to_piece[final_states] = self._ordinary
        return next_state, state_to_piece

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of byte pairs (`256 * left + right`) that never occur within a piece or character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pairs = {
            pair
            for piece_bytes in self._spellings
            for pair in zip(piece_bytes, piece_bytes[1:])
        }
        can_split[tuple(zip(*pairs))] = False
        return can_split.ravel()

    @cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array(self._spellings, pa.large_binary())

    def words(self, column: pa.Array) -> tuple[Texts, np.ndarray]:
        """Split normalized texts where no piece can span; return the words and per-text offsets."""
        normalized = map(self._processor.normalize, column.fill_null("").to_pylist())
        texts = Texts.of(
            pa.array([text.replace(_SPACE_MARK, " ") for text in normalized])
        )
        split_before = np.ones(len(texts.data), bool)
        split_before[1:] = self._never_joined.take(
            texts.data[:-1] * np.uint16(256) + texts.data[1:]
        )
        return texts.cut(split_before)

    def decode(self, sequences: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of ids to bytes, skipping ids that do not represent text."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.lengths)), ids, self._processor.unk_id()
        )
        data, offsets = Texts.of(self._spelling_table.take(ids))
        counts = pc.list_value_length(sequences).fill_null(0).to_numpy()
        decoded = Texts(data, offsets[lengths_to_offsets(counts)]).to_arrow()
        if not self._processor.normalize("a").startswith(_SPACE_MARK):
            return decoded
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


class Lattice:
    """Segmentation lattices for distinct words, with each edge's probability given its source node.

    A node is a position in a word. Nodes are numbered by their distance from the word's end, so
    that one backward pass normalizes all words at once. The edges of node `n` are `first[n]` to
    `first[n + 1]`; each has a `source`, a `target`, a `piece` and a `log_prob`.
    """

    def __init__(self, vocabulary: Vocabulary, words: Texts):
        lengths = np.diff(words.offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        level_sizes[END] = 1
        level_offsets = lengths_to_offsets(level_sizes)
        distance = parent_indices(level_sizes)
        word_idx = concat_ranges(0, level_sizes)
        position = np.append(
            0, words.offsets[longest_first + 1][word_idx[1:]] - distance[1:]
        )
        self.start = np.empty(len(lengths), np.int64)
        self.start[longest_first] = level_offsets[lengths[longest_first]] + np.arange(
            len(lengths)
        )

        self.source, self.piece = _build_edges(
            vocabulary, words.data, position, distance
        )
        remaining = distance[self.source] - vocabulary.lengths[self.piece]
        self.target = np.where(
            remaining > 0, level_offsets[remaining] + word_idx[self.source], END
        )
        self.first = np.append(0, run_offsets(self.source))

        self.log_prob = vocabulary.weights[self.piece]
        backward_scores = np.zeros(len(distance))
        for low, high in zip(level_offsets[1:-1], level_offsets[2:]):
            edges = slice(self.first[low], self.first[high])
            self.log_prob[edges] += backward_scores[self.target[edges]]
            edge_offsets = self.first[low:high] - edges.start
            backward_scores[low:high] = np.logaddexp.reduceat(
                self.log_prob[edges], edge_offsets
            )
        self.log_prob -= backward_scores[self.source]
        self._chance = np.exp(self.log_prob)
        self._chance[self.first[2:] - 1] = np.inf

    def choose(self, node: int, draw: float) -> int:
        """Sample an outgoing edge of `node` using a uniform random draw."""
        edge = self.first[node]
        while (draw := draw - self._chance[edge]) >= 0:
            edge += 1
        return edge

    def walk(
        self, words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path for each of `words`, determined by its seed; return the edges and offsets."""
        active = np.arange(len(words))
        nodes = self.start[words]
        steps = []
        path_lengths = np.zeros(len(words), np.int64)
        while len(active):
            edges = self.first[nodes]
            draws = uniform(combine(seeds[active], len(steps))) - self._chance[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= self._chance[edges[pending]]
                pending = pending[draws[pending] >= 0]
            steps.append((active, edges))
            path_lengths[active] = len(steps)
            nodes = self.target[edges]
            unfinished = np.flatnonzero(nodes != END)
            active = active[unfinished]
            nodes = nodes[unfinished]
        offsets = lengths_to_offsets(path_lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (active, edges) in enumerate(steps):
            path[offsets[active] + step] = edges
        return path, offsets


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, position: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's source node and piece, sorted by node; unknown characters use byte fallback."""
    next_state, state_to_piece = vocabulary.trie
    nodes = np.arange(1, len(position))
    lead_byte = np.append(np.uint8(0), data[position[1:]])
    character_length = (
        1
        + (lead_byte >= 0xC0).astype(np.uint8)
        + (lead_byte >= 0xE0)
        + (lead_byte >= 0xF0)
    )
    needs_fallback = distance > 0
    states = np.zeros(len(nodes), np.int64)
    length = 0
    matched_edges = []
    while len(nodes):
        states = next_state[256 * states + data[position[nodes] + length]].astype(
            np.int64
        )
        length += 1
        pieces = state_to_piece[states]
        matches = np.flatnonzero(pieces >= 0)
        sources = nodes[matches]
        matched_edges.append(sources << 32 | pieces[matches])
        needs_fallback[sources[character_length[sources] == length]] = False
        active = np.flatnonzero((states > 0) & (distance[nodes] > length))
        nodes, states = nodes[active], states[active]
    sources = np.flatnonzero(needs_fallback)
    edges = np.sort(
        np.concatenate(
            [*matched_edges, sources << 32 | vocabulary.byte_piece[lead_byte[sources]]]
        )
    )
    return edges >> 32, edges.astype(np.int32)
