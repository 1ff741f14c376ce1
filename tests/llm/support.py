"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "exactly five words stand here",
    "\n Exactly\tfive\r\nwords  stand\x0bhere ",
    "É é İ ß \N{KELVIN SIGN} no\N{NO-BREAK SPACE}break \x00 \x1c \x85 😀",
    "é é İ ß k no\N{NO-BREAK SPACE}break \x00 \x1c \x85 😀",
    "again " * 300,
    "x" * 200_000,
)
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "rank",
    "words",
    "hash",
    "document",
    "digest",
    "piece",
    "seed",
    "rate",
    "_salt",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new words."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_conflicting_columns(df: DataFrame) -> None:
    actual_df = df.select(
        *(col(f"`{name}`") for name in CONFLICTING_COLUMN_NAMES)
    ).distinct()
    assert_same_rows(
        actual_df, [tuple(f"my {name}" for name in CONFLICTING_COLUMN_NAMES)]
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def get_shingles(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_table_rows(corpus: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{corpus}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def assert_matches_sql(df: DataFrame, corpus: str, query: str) -> None:
    """Assert that the DataFrame's leading columns match a DuckDB query over the corpus tables."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    expected = connection.sql(query).to_arrow_table()
    assert df.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(df.select(*expected.column_names), expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_execution(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_executed_plan(df))


def write_edge_case_corpus(folder: Path) -> str:
    """Write an edge-case corpus and return its path.

    Covers unusual texts, sparse and negative IDs, null sources, duplicates, benchmark leaks and license names.
    """
    benchmark_item = generate_text(1, 30)
    base_text = generate_text(2, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 + 7 * seed) for seed in range(10, 50)),
        *(mutate_text(base_text, seed, seed % 6) for seed in range(20)),
        f"{generate_text(3, 30_000)} {benchmark_item.upper()}! {generate_text(4, 10)}",
        "CC BY cc-by cc by-sa; the MIT license, (Apache)License gnu general public\nlicense",
    ]
    doc_ids = [(i - 7) ** 3 for i in range(len(texts))]
    source_names = [None, "", "b", "B", "é", "\N{REPLACEMENT CHARACTER}", "😀"]
    sources = [source_names[i % len(source_names)] for i in range(len(texts))]
    urls = [
        None,
        "",
        "example.org/es/1",
        "http://example.org",
        "http://EXAMPLE.org/es/?a=://b",
        "x://a.b.example.org/en/10#/es/",
        "http://notexample.org/es/",
        "http://example.org/ES/",
        "http://example.org:80/es/",
        "http://com/de/",
        "http://shop.com?/de/",
        "://É.com/fr/\r\nnext",
    ]
    bodies = [
        None,
        "",
        "<p>é</p>",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1",
        "<p>é</p>",
        "x" * 300_000,
        *map(str, range(5)),
    ]
    tables = {
        "documents": {"doc_id": doc_ids, "text": texts, "source": sources},
        "labels": {"doc_id": doc_ids[:3], "quality": [1, None, 1]},
        "benchmark": {
            "item_id": [0, 0, None, 2, 3, 4],
            "text": [
                benchmark_item,
                benchmark_item,
                benchmark_item,
                None,
                "",
                "Two words.",
            ],
        },
        "pages": {"page_id": range(-2, len(urls) - 2), "url": urls, "html": bodies},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
