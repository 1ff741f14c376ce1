from __future__ import annotations

import random

from pyspark.sql.functions import array, col, inline, lit

from aisleflow.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_sketches,
    compare_versions,
    fingerprint_documents,
    from_fingerprint,
    paragraph_digests,
    find_paragraphs_by_digest,
    sketch,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    assert_no_python_execution,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)


def lines(paragraph_ids) -> str:
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def get_unique_paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n")} - {""}


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        tuple(lines(rng.sample(range(200), rng.randrange(150))) for _ in "ab")
        for _ in range(60)
    ]
    pairs += [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]), (None, None), (None, None)]
    pairs.append((lines(range(9_000)), lines(range(3_000, 9_900))))
    diff_df = compare_versions(
        with_conflicting_columns(spark.createDataFrame(pairs, "a string, b string")),
        "a",
        "b",
    )
    rows = diff_df.collect()
    for row in rows:
        old = get_unique_paragraphs(row.a)
        new = get_unique_paragraphs(row.b)
        assert (sorted(row.removed), sorted(row.added)) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)
    assert len(rows) == len(pairs) and len({row.width for row in rows}) >= 3
    assert_preserves_conflicting_columns(diff_df)


def test_decodes_small_diff_in_long_text_from_stored_fingerprints(spark):
    texts = [lines(range(5_000)), lines(range(2, 5_001)), lines(range(1_000, 6_000))]
    original, small_edit, large_edit = (
        row.fingerprint
        for row in fingerprint_documents(documents(spark, texts)).collect()
    )
    [narrow] = (
        row.fingerprint
        for row in fingerprint_documents(documents(spark, texts[:1]), width=8).collect()
    )
    assert len(original) < 3 * DEFAULT_WIDTH * 40
    fingerprints_df = spark.createDataFrame(
        [(original, small_edit), (original, large_edit), (original, narrow)],
        "old string, new string",
    )
    comparison = compare_sketches(
        from_fingerprint(col("old")), from_fingerprint(col("new"))
    )
    diff_df = fingerprints_df.select(inline(array(comparison)))
    decoded, *undecoded = diff_df.withColumn(
        "lost", find_paragraphs_by_digest(lit(texts[0]), col("removed"))
    ).collect()
    assert (decoded.lost, len(decoded.added), decoded.likeness) == (
        ["paragraph 0", "paragraph 1"],
        1,
        4_998 / 5_001,
    )
    assert [(row.decoded, row.likeness, row.removed) for row in undecoded] == [
        (False, None, None)
    ] * 2


def test_fingerprint_depends_only_on_paragraph_set_and_round_trips(spark):
    texts = ["a\nb", " b\r\n\na\na", "a\nc", None, "", *EDGE_CASE_TEXTS]
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, texts))
    )
    original, reordered, changed, null, empty, *_ = (
        row.fingerprint for row in fingerprints_df.collect()
    )
    assert original == reordered != changed and null == empty == "20:0:"
    assert fingerprints_df.filter(
        from_fingerprint(col("fingerprint")) != sketch(paragraph_digests(col("text")))
    ).isEmpty()
    assert_preserves_conflicting_columns(fingerprints_df)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_compare_versions_avoids_python_execution_and_shuffle(spark, corpus):
    diff_df = compare_versions(
        spark.read.parquet(f"{corpus}/documents.parquet"), "text", "source"
    )
    assert_no_python_execution(diff_df)
    assert "Exchange" not in get_executed_plan(diff_df)
