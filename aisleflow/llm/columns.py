"""Column expressions for text, and helpers to avoid name collisions between input and intermediate columns."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster than ``translate``, but equivalent only for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("bigint")


def slice_words(words: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` words from the zero-based index ``start``. Positions past the end are null."""
    return [get(words, start + offset) for offset in range(count)]


def is_held_out(n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to the first fold. Null IDs are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unnest_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``added_cols``, which replace any fields with the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *added_cols)
