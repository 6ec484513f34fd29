"""Small test corpora. All text is synthetic."""

import random
import string

import duckdb
import pyarrow as pa

LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(30_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "Grüße aus KÖLN, 世界 😀\x00 und so weiter"),
    (6, "a row that is in the table twice, with just the same id and text"),
    (6, "a row that is in the table twice, with just the same id and text"),
    (6, "another text under an id that is taken"),
    (None, "a text whose id is missing, and which is long enough to be matched"),
    (None, None),
    (-7, LONG_TEXT),
    (8, "x" * 3000),
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row hash lines line key position node document set seed shard bits lot label family point"
).split()


def create_documents_df(spark, rows, *extra_columns):
    """Create a (doc_id, text) DataFrame in up to three partitions, with extra columns set to "mine"."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_arrays = {
        name: pa.array(["mine"] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns | extra_arrays)).coalesce(3)


def generate_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (default: all) as tuples, sorted to be independent of partitioning."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def run_reference_sql(statement: str, data_dir: str):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return sort_rows(conn.sql(statement).fetchall())
