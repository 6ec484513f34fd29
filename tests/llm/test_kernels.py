import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleettrail.llm import tasks
from fleettrail.llm.hashing import HashTable, mix64
from fleettrail.llm.texts import (
    split_alphanumeric_words,
    slice_by_bytes,
    split_on_whitespace,
)


def unpack_words(words):
    decoded = [
        bytes(words.data[start : start + length]).decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aBÄ \t\n\x0b\x00\x1f 😀")))
def test_split_on_whitespace_matches_regex(texts):
    lowercased = [(text or "").encode().lower().decode() for text in texts]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in lowercased]
    assert (
        unpack_words(
            split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
        )
        == expected
    )


def test_split_alphanumeric_words_ignores_case_and_punctuation():
    words = split_alphanumeric_words(pa.array(["“Ünï-code”—¿IS it_2€?", None, "end"]))
    assert unpack_words(words) == [["ünï", "code", "is", "it", "2€"], [], ["end"]]


def test_word_hashes_are_consistent_and_collision_free():
    rng = random.Random(0)
    words = ["".join(rng.choices("a\x00", k=rng.randint(1, 26))) for _ in range(20_000)]
    hashes = split_on_whitespace(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_full_hash_table_supports_lookups_and_rejects_inserts():
    keys = mix64(np.arange(2048, dtype=np.uint64))
    table = HashTable(1024)
    table.add(keys[:500], np.arange(500))
    table.add(keys[500:1024], np.arange(500, 1024))
    assert table.get(keys).tolist() == [*range(1024), *[-1] * 1024]
    with pytest.raises(ValueError):
        table.add(keys[-1:], np.zeros(1))


def test_slice_by_bytes_covers_all_rows_in_bounded_slices():
    column = pa.array(["abc", None, "x" * 50, "", "de", "f"])
    assert [len(column[row_slice]) for row_slice in slice_by_bytes(column, 10)] == [
        3,
        2,
        1,
    ]


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_SHARED_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        tasks.broadcast_model(spark, np.zeros(1000))
