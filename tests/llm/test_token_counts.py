import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleettrail.llm.queries import BYTE_TOKENIZER, token_counts
from fleettrail.llm.tasks import read_tokenizer
from fleettrail.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_rows,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85  '.!stdé世½7😀́",
    "  ",
    "\n\n",
    "'ll",
    "'re",
    "the",
    "00",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "endoftext"]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_count(tokenizer):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer)
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def small_tiers(tokenizer):
    counter = TokenCounter(tokenizer, cache_size=16)
    return counter, counter.frequent_lengths(
        pa.array(["the the the.\n\n\n00'll"] * 2), 4
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer(small_tiers, library_count, texts):
    counter, frequent_lengths = small_tiers
    counts = counter.count(pa.array(texts, pa.string()), frequent_lengths)
    assert counts.tolist() == [library_count(text) for text in texts]


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, tokenizer, library_count
):
    result_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS, "n_tokens"),
        tokenizer,
    )
    expected = [
        (doc_id, library_count(text), "mine") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "n_tokens", "row") == sort_rows(
        expected
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_invalid_utf8_counts_as_replacement_character(spark, tokenizer, library_count):
    # The invalid byte is injected deliberately for this test.
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert collect_sorted_tuples(count_tokens(docs_df, tokenizer), "n_tokens") == [
        (library_count("a�b"),)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(read_tokenizer("word_bpe_49k.json"), cache_size=16)


def test_empty_input(spark, tokenizer):
    assert count_tokens(create_documents_df(spark, []), tokenizer).collect() == []


def test_job_counts_tokens_for_every_document(
    spark, corpus_data, sample_table, library_count
):
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            n_tokens := library_count(doc["text"]),
            n_tokens > 512,
        )
        for doc in sample_table("documents")
    ]
    assert collect_sorted_tuples(token_counts(spark, corpus_data)) == sort_rows(
        expected
    )
