"""Helpers for building small test corpora. All text in this directory is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table, frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two\tTHREE",
    "É é   \U0001f600 \x00 İ",
    "\n\n",
    "x" * 5000,
]


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, texts):
    """Build a documents DataFrame. IDs are the keys if `texts` is a dict, otherwise sequential from 0."""
    return frame(
        spark,
        "doc_id bigint, text string",
        texts.items() if isinstance(texts, dict) else enumerate(texts),
    )


def tokenize(text):
    return (text or "").encode().lower().split()


def write_tables(folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_documents_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        result = connection.sql(sql)
        return result.columns, result.fetchall()
