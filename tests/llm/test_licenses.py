from __future__ import annotations

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aisleflow.llm import queries
from aisleflow.llm.definitions import LICENSE_NAME_PLACES_SQL
from aisleflow.llm.license_templates import NOTICE_TEXTS, Template
from aisleflow.llm.licenses import align, find_license_spans, summarize_spans
from tests.llm.support import (
    assert_matches_sql,
    documents,
    create_df,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def test_license_name_positions_match_reference_sql(spark, any_corpus):
    report_df = queries.license_labels(spark, any_corpus)
    assert_matches_sql(report_df, any_corpus, LICENSE_NAME_PLACES_SQL)
    rows = report_df.collect()
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(0.8 <= row.score <= 1 if row.labels else row.score == 0 for row in rows)
    assert any(row.labels != row.base_labels for row in rows)


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=6), st.text("abcd", max_size=9))
def test_align_finds_substring_with_minimum_edit_distance(template, text):
    start, length, edits = align(template, text)
    substrings = [text[i:j] for j in range(len(text) + 1) for i in range(j + 1)]
    assert edits == min(edit_distance(template, substring) for substring in substrings)
    assert edits == edit_distance(template, text[start : start + length])


def test_finds_edited_notices_across_diagonals_within_tolerance(spark, as_if_large):
    words = [f"t{i}" for i in range(40)]
    notice = " ".join(words)
    shifted_notice = " ".join(
        [*words[:10], "x", *words[10:20], "x", "x", *words[20:30], *words[31:]]
    )
    split_notice = (
        f"{' '.join(words[:20])} {generate_text(0, 30)} {' '.join(words[20:])}"
    )
    passages = [
        notice,
        shifted_notice,
        mutate_text(notice, 1, 8),
        mutate_text(notice, 1, 9),
        split_notice,
        f"{notice} {notice}",
    ]
    texts = [
        f"{generate_text(1, 7)} {passage} {generate_text(2, 3)}" for passage in passages
    ] + [" ".join(words[4:])]
    spans_df = find_license_spans(
        documents(spark, texts), [Template("made-up", notice, tolerance=0.2)]
    )
    expected = [
        (0, 7, 40, 1.0),
        (1, 7, 42, 0.9),
        (2, 7, 40, 0.8),
        (5, 7, 40, 1.0),
        (5, 47, 40, 1.0),
        (6, 0, 36, 0.9),
    ]
    assert_same_rows(
        spans_df.select("doc_id", "first_word", "n_words", "similarity"), expected
    )


def test_labels_edge_case_rows(spark):
    edited_notice = "# " + NOTICE_TEXTS["bsd"].replace(
        "are permitted", "is\n# permitted"
    )
    input_df = with_conflicting_columns(
        create_df(
            spark,
            [
                (1, edited_notice),
                (1, edited_notice),
                (None, "cc by"),
                (2, None),
                (3, "cc"),
            ],
        )
    )
    bsd_row = (1, 21, ["bsd"], 20 / 21)
    expected = [
        bsd_row,
        bsd_row,
        (None, 2, ["cc-by"], 1.0),
        (2, 0, [], 0.0),
        (3, 1, [], 0.0),
    ]
    assert_same_rows(summarize_spans(input_df, find_license_spans(input_df)), expected)


def test_handles_empty_input_and_rejects_template_without_words(spark):
    empty_df = documents(spark, [])
    assert summarize_spans(empty_df, find_license_spans(empty_df)).collect() == []
    with pytest.raises(ValueError, match="needs words"):
        find_license_spans(empty_df, [Template("none", "...")])
