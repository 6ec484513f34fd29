from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleettrail.llm.word_tables import (
    pack_word_hashes,
    count_words,
    position_in_block,
    sum_word_values,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


@pytest.mark.parametrize("total_bytes", [0, 1 << 33])
def test_word_counts_are_exact_for_any_bin_count(spark, total_bytes):
    rows = EDGE_CASE_ROWS + [
        (key, f"The w{key} the\tW{key % 7} ") for key in range(100)
    ]
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    word_counts = Counter(word for words in tokenized_docs for word in words)
    doc_frequencies = Counter(word for words in tokenized_docs for word in set(words))
    expected = [
        (word.decode(), n, doc_frequencies[word]) for word, n in word_counts.items()
    ]
    actual = count_words(create_documents_df(spark, rows), total_bytes).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("total_words, known", [(0, 0), (0, 60), (1 << 30, 60)])
def test_sums_are_exact_when_block_spans_multiple_arrow_batches(
    spark, total_words, known
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = np.random.default_rng(0)
    word_hashes = rng.integers(-(1 << 63), 1 << 63, size=100)
    word_values = {
        word: float(index + 1)
        for index, word in enumerate(word_hashes[:known].tolist())
    }
    # The first block has no words, and the first ten words in the lookup table are never used.
    hashes_per_row = [
        rng.choice(word_hashes[10:], 0 if row < 20 else row % 9) for row in range(100)
    ]
    packed = pack_word_hashes(
        np.concatenate(hashes_per_row), np.cumsum([0, *map(len, hashes_per_row)])
    ).to_pylist()
    rows = [(row // 20 << 33, row, hashes) for row, hashes in enumerate(packed)]
    totals_df = sum_word_values(
        session.createDataFrame(rows, "block long, row long, words binary"),
        session.createDataFrame(list(word_values.items()), "word long, value double"),
        total_words,
    )
    expected = [
        sum(word_values.get(word, 0) for word in hashes.tolist())
        for hashes in hashes_per_row
    ]
    assert sorted(map(tuple, totals_df.collect())) == list(enumerate(expected))


def test_blocks_are_distributed_evenly_across_partitions(spark):
    row_id = F.col("id")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    word_lists_df = spark.range(2 * num_partitions).select(
        row_id.alias("row"),
        F.shiftleft(row_id, 33).alias("block"),
        F.lit(bytes(8)).alias("words"),
    )
    totals_df = sum_word_values(
        word_lists_df, spark.createDataFrame([(0, 1.0)], "word long, value double"), 0
    )
    partition_counts = Counter(
        totals_df.select(F.spark_partition_id(), "total").collect()
    )
    assert partition_counts == {
        (partition_id, 1.0): 2 for partition_id in range(num_partitions)
    }


def test_long_texts_reduce_rows_per_block(spark):
    sizes = F.when(F.col("id") > 1, 16 << 20)
    positions = (
        spark.range(8, numPartitions=1).select(position_in_block(sizes)).collect()
    )
    assert [position for (position,) in positions] == [0, 1, 2, 3, 0, 1, 0, 1]
