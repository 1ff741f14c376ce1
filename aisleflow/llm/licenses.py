"""Find licence names and notices in texts by diagonal voting.

Each word n-gram in a text is joined on its hash to the positions of the same n-gram in the templates. Each match votes
for a *diagonal*: the word offset at which the template would start. An exact copy puts all its votes on one diagonal,
and each insertion or deletion shifts later votes to an adjacent one. Neighbouring diagonals are therefore merged, and
the text around each peak with enough votes is aligned with the template word by word.

Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. Word positions are zero-based.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aisleflow.llm.columns import ascii_lower, word_count, slice_words, extract_words
from aisleflow.llm.license_templates import TEMPLATES, Template
from aisleflow.operators.joins import lookup_join, materialize_with_join_hint
from aisleflow.operators.spreading import prevent_inlining
from aisleflow.session import materialize

# List the separators individually: Java's regex engine matches them several times faster than character ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
GRAM_WORDS = 3


@dataclass(frozen=True)
class TokenizedTemplate:
    """A template's words and the maximum edit distance allowed for a match."""

    words: tuple[str, ...]
    edits: int

    @classmethod
    def of(cls, template: Template) -> TokenizedTemplate:
        words = tuple(re.findall(WORD_PATTERN, template.text.encode().lower().decode()))
        if not words or not 0 <= template.tolerance < 1:
            raise ValueError(
                f"A template needs words and a tolerance below 1: {template}"
            )
        return cls(words, int(len(words) * template.tolerance))

    @property
    def width(self) -> int:
        """The n-gram length used for voting, short enough that the allowed edits leave at least one n-gram intact."""
        return min(GRAM_WORDS, len(self.words) // (self.edits + 1))

    @property
    def grams(self) -> list[tuple[str, ...]]:
        return [
            self.words[start : start + self.width]
            for start in range(len(self.words) - self.width + 1)
        ]

    @property
    def least_votes(self) -> int:
        """The minimum number of votes for a match, given that each edit affects at most ``width`` n-grams."""
        return len(self.words) - self.width + 1 - self.edits * self.width


def find_license_spans(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per template match.

    The columns are ``doc_id``, ``template`` (its index), ``label``, ``first_word``, ``n_words`` and ``similarity``,
    defined as 1 - edit distance / template word count. Spans of different templates may overlap. Null and empty texts
    have no spans. Duplicate rows count once, and a null id is treated like any other id.
    """
    patterns = [TokenizedTemplate.of(template) for template in templates]
    if not patterns:
        raise ValueError("There has to be a template")
    texts = documents.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("document"), "text"
    )
    peaks = materialize(
        _find_candidate_passages(_count_diagonal_votes(texts, patterns)), "peaks"
    )

    candidate_docs = _with_words(
        texts.join(
            materialize_with_join_hint(peaks.select("document").distinct()),
            "document",
            "semi",
        )
    )
    passages = candidate_docs.join(
        materialize_with_join_hint(peaks), "document"
    ).select(
        "document.doc_id",
        "template",
        "start",
        F.slice("words", col("start") + 1, col("length")).alias("words"),
    )

    @arrow_udf("struct<start: long, n_words: long, similarity: double>")
    def verify_matches(template_ids: pa.Array, words: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"start": pa.int64(), "n_words": pa.int64(), "similarity": pa.float64()}
        )
        return pa.array(
            _verify_passages(patterns, template_ids.to_pylist(), words),
            span_type,
            size=len(template_ids),
        )

    spans = passages.withColumn(
        "span", prevent_inlining(verify_matches("template", "words"))
    ).filter("span IS NOT NULL")
    return spans.select(
        "doc_id",
        "template",
        get(lit([template.label for template in templates]), "template").alias("label"),
        (col("start") + col("span.start")).alias("first_word"),
        "span.n_words",
        "span.similarity",
    ).distinct()


def summarize_spans(
    documents: DataFrame, spans: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, sorted span ``labels`` and maximum span similarity as ``score``.

    Rows without spans get empty labels, a score of 0 and null for the ``extra_aggs`` aggregates.
    Rows with the same id share their spans.
    """
    document_key = struct("doc_id").alias("document")
    span_summary = spans.groupBy(document_key).agg(
        sort_array(collect_set("label")).alias("labels"),
        F.max("similarity").alias("score"),
        *(value.alias(name) for name, value in extra_aggs.items()),
    )
    rows = documents.select(
        document_key, word_count(col("text"), WORD_PATTERN).alias("n_words")
    ).join(span_summary, "document", "left")
    labels = coalesce("labels", array())
    score = coalesce("score", lit(0.0))
    return rows.select(
        "document.doc_id",
        "n_words",
        labels.alias("labels"),
        score.alias("score"),
        *extra_aggs,
    )


def align(template: Sequence[str], words: Sequence[str]) -> tuple[int, int, int]:
    """Return the start, length and edit distance of the span of ``words`` that best matches the template."""
    word_ids = {word: word_id for word_id, word in enumerate(template)}
    encoded = np.array([word_ids.get(word, -1) for word in words])
    # Each DP cell stores edits * edit_cost + span start, so the start propagates along the optimal path.
    edit_cost = len(words) + 1
    best = np.arange(edit_cost)
    insertions = np.arange(edit_cost) * edit_cost
    for word in template:
        row = best + edit_cost
        row[1:] = np.minimum(
            row[1:], best[:-1] + edit_cost * (encoded != word_ids[word])
        )
        best = np.minimum.accumulate(row - insertions) + insertions
    end = int(np.argmin(best))
    edits, start = divmod(int(best[end]), edit_cost)
    return start, end - start, edits


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.select(
        "document",
        prevent_inlining(extract_words(ascii_lower(col("text")), WORD_PATTERN)).alias(
            "words"
        ),
    )


def _gram_hash(start: Column, width: int) -> Column:
    return xxhash64(*slice_words(col("words"), start, width), lit(width))


def _count_diagonal_votes(
    texts: DataFrame, patterns: Sequence[TokenizedTemplate]
) -> DataFrame:
    """Count the ``votes`` per document, template and ``diagonal``."""
    index_rows = [
        (
            template_id,
            len(pattern.words),
            pattern.edits,
            pattern.least_votes,
            offset,
            list(ngram),
        )
        for template_id, pattern in enumerate(patterns)
        for offset, ngram in enumerate(pattern.grams)
    ]
    template_cols = ["template", "size", "edits", "least_votes"]
    schema = ", ".join(
        [*(f"{name} int" for name in (*template_cols, "place")), "words array<string>"]
    )
    widths = sorted({pattern.width for pattern in patterns})
    ngram_hash = coalesce(
        *(when(size("words") == width, _gram_hash(lit(0), width)) for width in widths)
    )
    index = texts.sparkSession.createDataFrame(index_rows, schema).select(
        *template_cols, "place", ngram_hash.alias("hash")
    )

    positions = _with_words(texts).select(
        "*", explode(sequence(lit(0), size("words"))).alias("position")
    )
    hashes = array(*(_gram_hash(col("position"), width) for width in widths))
    ngrams = positions.select("document", "position", explode(hashes).alias("hash"))
    diagonal = (col("position") - col("place")).alias("diagonal")
    matches = lookup_join(ngrams, index, ["hash"], "document")
    return matches.groupBy("document", *template_cols, diagonal).agg(
        count("*").alias("votes")
    )


def _find_candidate_passages(votes: DataFrame) -> DataFrame:
    """Return the ``start`` and ``length`` of the passage around each locally maximal diagonal with enough votes."""
    # Window frame bounds must be constant, so scale the diagonals to make the allowed edits span just under 1.
    scaled_diagonal = col("diagonal") / (col("edits") + 0.5)
    neighbour_window = (
        Window.partitionBy("document", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    merged = votes.withColumn("merged", F.sum("votes").over(neighbour_window)).filter(
        "merged >= least_votes"
    )
    rank_key = struct("merged", "votes", "diagonal")
    peaks = merged.withColumn(
        "is_peak", rank_key == F.max(rank_key).over(neighbour_window)
    ).filter("is_peak")
    start = greatest(col("diagonal") - 2 * col("edits"), lit(0))
    length = col("size") + 4 * col("edits")
    return peaks.select(
        "document", "template", start.alias("start"), length.alias("length")
    )


def _verify_passages(
    patterns: Sequence[TokenizedTemplate],
    template_ids: Sequence[int],
    passages: pa.Array,
) -> Iterator[tuple | None]:
    for template_id, passage in zip(template_ids, passages):
        pattern = patterns[template_id]
        words = tuple(passage.as_py())
        start, length, edits = (
            (0, len(words), 0)
            if words == pattern.words
            else align(pattern.words, words)
        )
        yield (
            (start, length, 1 - edits / len(pattern.words))
            if edits <= pattern.edits
            else None
        )
