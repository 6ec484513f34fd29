"""Map-side counting of byte-level BPE tokens that avoids encoding most of the text.

Merges never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
Counts are looked up in two tiers: a broadcast table of frequent pre-tokens, then a per-worker
cache that calls the tokenizer on a miss. Pre-tokens are never shuffled, and the tiers affect
only performance.
"""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleettrail.llm.arrays import segment_sums
from fleettrail.llm.hashing import HashTable, hash_spans
from fleettrail.llm.tasks import apply_text_kernel, broadcast_model, sanitize_utf8
from fleettrail.llm.texts import Texts

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_MAX_SAMPLED_TEXT_BYTES = 8192


def count_tokens(
    docs: DataFrame,
    tokenizer_json: bytes,
    table_size: int = 1 << 16,
    cache_size: int = 1 << 21,
    sample_documents: int = 2000,
) -> DataFrame:
    """Add an `n_tokens` column to `docs`, replacing any existing column of that name.

    Counts match the tokenizer's output for the full text, with no tokens added or truncated.
    A special token in the text counts as one token. Null and empty texts have 0 tokens. Rows are
    counted independently, regardless of IDs or duplicates, and empty input produces empty output.

    The broadcast table holds the `table_size` most frequent pre-tokens from at most
    `sample_documents` short texts. Each worker caches up to `cache_size` more, at 24 bytes each,
    and clears its cache when full.
    """
    counter = TokenCounter(tokenizer_json, cache_size)
    sample_df = (
        docs.select(sanitize_utf8())
        .sample(min(1.0, sample_documents / max(docs.count(), 1)), seed=0)
        .filter(F.octet_length("text") <= _MAX_SAMPLED_TEXT_BYTES)
        .limit(sample_documents)
    )
    lookup_table = counter.frequent_lengths(
        sample_df.toArrow()["text"].combine_chunks(), table_size
    )
    broadcast = broadcast_model(
        docs.sparkSession, (TokenCounter(tokenizer_json, cache_size), lookup_table)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        worker_counter, table = broadcast.value
        return pa.array(worker_counter.count(texts, table))

    return docs.withColumn("n_tokens", apply_text_kernel(count_batch, "long"))


class TokenCounter:
    """A per-worker tokenizer with cached character classes and token counts per pre-token."""

    def __init__(self, tokenizer_json: bytes, cache_size: int):
        self._json = tokenizer_json
        self._cache_size = cache_size
        self._special = _special_tokens_pattern(json.loads(tokenizer_json))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> HashTable:
        return HashTable(self._cache_size)

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)

    def frequent_lengths(self, texts: pa.Array, size: int) -> HashTable:
        """Build a token count table for the `size` most frequent pre-tokens seen more than once."""
        pre_tokens, hashes, _ = self._pre_tokens(
            self._between_specials(texts).flatten()
        )
        keys, first_idx, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        top_idx = np.argsort(-counts)[: min(size, np.count_nonzero(counts > 1))]
        table = HashTable(2 * size)
        table.add(keys[top_idx], self._encode(pre_tokens, first_idx[top_idx]))
        return table

    def count(self, texts: pa.Array, lookup_table: HashTable) -> np.ndarray:
        segments = self._between_specials(texts)
        pre_tokens, hashes, offsets = self._pre_tokens(segments.flatten())
        token_counts = lookup_table.get(hashes)
        miss_idx = np.flatnonzero(token_counts < 0)
        token_counts[miss_idx] = self._cache.get(hashes[miss_idx])
        miss_idx = miss_idx[token_counts[miss_idx] < 0]
        keys, first_idx, inverse = np.unique(
            hashes[miss_idx], return_index=True, return_inverse=True
        )
        new_counts = self._encode(pre_tokens, miss_idx[first_idx])
        token_counts[miss_idx] = new_counts[inverse]
        if self._cache.size + len(keys) > self._cache_size:
            del self._cache
        self._cache.add(keys[: self._cache_size], new_counts[: self._cache_size])
        # Every segment of a text except the last is followed by one special token.
        return (
            segment_sums(
                segment_sums(token_counts, offsets) + 1, segments.offsets.to_numpy()
            )
            - 1
        )

    def _between_specials(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.fill_null("")
        if not self._special:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        return pc.split_pattern_regex(texts, self._special)

    def _pre_tokens(self, column: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray]:
        """Return the pre-tokens, their hashes, and each text's offset into them.

        Pre-tokens are runs of letters, numbers, symbols or whitespace. The last whitespace
        character before non-whitespace is its own pre-token, or prefixes the next one if it is a
        plain space. Letters stay attached to a preceding apostrophe so that the tokenizer handles
        contractions.
        """
        texts = Texts.of(column)
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
        char_classes = self._kinds_of(code_points)
        is_boundary = np.ones(len(code_points), bool)
        is_boundary[1:] = (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[1:] &= (code_points[:-1] != ord("'")) | (
            char_classes[1:] != _LETTER
        )
        is_inner_non_space = np.append(char_classes != _SPACE, False)
        is_inner_non_space[np.searchsorted(char_starts, texts.offsets)] = False
        is_boundary |= (char_classes == _SPACE) & is_inner_non_space[1:]
        split_mask = np.zeros(len(texts.data), bool)
        split_mask[char_starts[np.flatnonzero(is_boundary)]] = True
        pre_tokens, offsets = texts.cut(split_mask)
        hashes = hash_spans(
            pre_tokens.data, pre_tokens.offsets[:-1], np.diff(pre_tokens.offsets)
        )
        return pre_tokens, hashes, offsets

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizer on new ones to match its Unicode version."""
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _SIGN))
            matches = (
                char_class
                for probe, char_class in probes
                if len(split(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds.take(code_points)

    def _encode(self, pre_tokens: Texts, indices: np.ndarray) -> np.ndarray:
        strings = (
            pre_tokens.to_arrow().take(indices).cast(pa.large_string()).to_pylist()
        )
        encode = self._tokenizer.encode
        return np.array(
            [len(encode(text, add_special_tokens=False)) for text in strings], np.int64
        )


def _special_tokens_pattern(config: dict) -> str:
    """Build a regex for the added tokens, longest first. Reject unsupported tokenizer configs."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level tokenizers without a normalizer can be counted"
        )
    strings = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in text) for text in strings
    )
