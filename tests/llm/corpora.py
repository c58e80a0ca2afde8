"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "  Padded   with\twhite\x0bspace \n",
    "ÉTÉ été İstanbul ΟΔΟΣ 漢字かな 🙂 e\u0301",
    "no\u00a0break\u2003em\x1cseparator\x00nul",
    "it's 'S we'll 12345 3.14 ?! <|endoftext|><|startoftext|> <|endoftext",
    "x" * 20_000,
    "la " * 3000,
]


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_dataframe(spark, rows, "doc_id long, text string")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 10**6) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), 20
        ).split()
    return " ".join(words)


def create_corpus_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages"):
        connection.from_arrow(pq.read_table(f"{data_dir}/{table_name}.parquet")).create(
            table_name
        )
    return connection


def read_column_by_key(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )
