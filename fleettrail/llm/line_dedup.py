"""Removing lines that recur across documents, with built-in functions only.

Only hashes of lines are sorted and counted. The outcome is a run-length coded bitmap per document,
which can be stored on its own and applied to the texts later.

A document is a distinct pair of `doc_id` and text: repeated rows count once and get the same
bitmap, and a null id is an id like any other, which sorts first. A null or empty text is one
blank line. Blank lines always stay. An empty table gives an empty result.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.scratch import materialize

_LINE_HASH_COLUMNS = ["key_high", "key_low"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LINE_POSITION_KEY = [*_DOCUMENT_KEY, "position"]


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Decide which lines of each document stay.

    Lines are equal if they are so without the ASCII white space at their ends and with A to Z in
    lower case; 128-bit hashes stand in for them. A line found in at least `min_documents`
    documents goes everywhere, except, with `keep_first`, at its first position in the document
    of the smallest id. The defaults thus keep exactly the first occurrence of every line.

    Returns `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep_runs`: the bitmap's runs of
    ones, each with its `start`, from 0, and `length`.
    """
    lines = materialize(_hash_lines(docs))
    common = F.col("documents") >= min_documents
    dropped = F.col("documents").isNotNull()
    if keep_first:
        common &= F.col("occurrences") > 1
        dropped &= F.struct(*_LINE_POSITION_KEY) != F.col("first_place")
    recurring = materialize(_find_first_occurrences(lines).filter(common))
    return (
        lines.join(recurring, _LINE_HASH_COLUMNS, "left")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            (F.max("position") + 1).alias("n_lines"),
            F.sort_array(F.collect_set(F.when(dropped, F.col("position")))).alias(
                "zeros"
            ),
        )
        .select(
            *_DOCUMENT_KEY,
            F.col("n_lines").cast("long"),
            F.size("zeros").cast("long").alias("n_dropped"),
            _runs_between_zeros(F.col("zeros"), F.col("n_lines")).alias("keep_runs"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row of `docs`, with only the kept lines in `text`; a null text stays null.

    `n_lines` and `n_dropped` are added, or replace columns of those names. A document without a
    bitmap stays whole, with nulls in both.
    """
    packed = docs.select(
        F.struct(*(docs[name] for name in docs.columns if name != "text")).alias("row"),
        F.xxhash64("text").alias("hash"),
        F.split("text", "\n").alias("lines"),
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("hash") == F.col("text_hash")
    )
    kept = F.transform(
        "keep_runs", lambda run: F.slice("lines", run.start + 1, run.length)
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.array_join(F.coalesce(F.flatten(kept), "lines"), "\n"),
        "n_lines": F.col("n_lines"),
        "n_dropped": F.col("n_dropped"),
    }
    return packed.join(bitmaps, same, "left").select(
        *(column.alias(name) for name, column in columns.items())
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """One row per line, with its place and the two halves of its hash."""
    stripped = F.btrim("line", F.lit(string.whitespace))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .select(*_DOCUMENT_KEY, F.posexplode(lines).alias("position", "line"))
        .select(*_LINE_POSITION_KEY, key.alias("key"))
        .select(
            F.xxhash64("key").alias("key_high"),
            F.xxhash64(F.lit(1), "key").alias("key_low"),
            (F.col("key") == "").alias("blank"),
            *_LINE_POSITION_KEY,
        )
    )


def _find_first_occurrences(lines: DataFrame) -> DataFrame:
    """For each line, its `first_place` and its numbers of `occurrences` and `documents`.

    The ranges are cut by hash and document, so a line that is everywhere spans many tasks. The
    window needs no shuffle of its own: it streams along each range in the secondary order.
    """
    in_document = Window.partitionBy(*_LINE_HASH_COLUMNS, *_DOCUMENT_KEY).orderBy(
        "position"
    )
    return (
        lines.filter(~F.col("blank"))
        .repartitionByRange(*_LINE_HASH_COLUMNS, *_DOCUMENT_KEY)
        .sortWithinPartitions(*_LINE_HASH_COLUMNS, *_LINE_POSITION_KEY)
        .withColumn("is_first", F.row_number().over(in_document) == 1)
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("is_first").alias("documents"),
            F.min(F.when(F.col("is_first"), F.struct(*_LINE_POSITION_KEY))).alias(
                "first_place"
            ),
        )
    )


def _runs_between_zeros(zeros: Column, length: Column) -> Column:
    """The runs of ones of a bitmap, from the sorted positions of its zeros."""
    gaps = F.zip_with(
        F.array_prepend(zeros, -1),
        F.array_append(zeros, length),
        lambda left, right: F.struct(
            (left + 1).alias("start"), (right - left - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda gap: gap.length > 0)
