from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from aisleflow.llm import queries
from aisleflow.llm.decontamination import (
    ContainmentSearchConfig,
    decontaminate,
    find_benchmark_items,
)
from aisleflow.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    assert_matches_sql,
    assert_no_python_execution,
    documents,
    create_df,
    mutate_text,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def benchmark(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def test_contamination_matches_reference_sql(spark, any_corpus):
    matches_df = queries.benchmark_contamination(spark, any_corpus)
    assert_matches_sql(matches_df, any_corpus, BENCHMARK_CONTAMINATION_SQL)
    assert_no_python_execution(matches_df)
    assert not matches_df.isEmpty()


def test_finds_matches_across_item_and_document_sizes(spark, as_if_large):
    instruction = generate_text(0, 30)
    items = [generate_text(size, size) for size in (5, 9, 40, 300)] + [
        f"{instruction} {generate_text(n, n)}" for n in range(1, 24, 2)
    ]
    texts = [
        f"{generate_text(size + edits, size)} {mutate_text(item, size, edits)} {generate_text(1, size // 3)}"
        for item in (*items, instruction)
        for size, edits in ((0, 0), (50, 1), (200, 3), (5_000, 0), (5_000, 2))
    ]
    shingles_by_doc = [get_shingles(text.split()) for text in texts]
    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for item_id, item_shingles in enumerate(
            get_shingles(item.split()) for item in items
        )
        for doc_id, doc_shingles in enumerate(shingles_by_doc)
        if 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles)
    ]
    assert_same_rows(
        find_benchmark_items(documents(spark, texts), benchmark(spark, items)), expected
    )


def test_signature_false_negative_rate_is_bounded(spark):
    items = [generate_text(seed, 24, vocabulary=10**9) for seed in range(400)]
    # Each document contains exactly 75% of its item's 20 shingles.
    texts = [
        f"{generate_text(-1 - seed, 500)} {' '.join(item.split()[:19])}"
        for seed, item in enumerate(items)
    ]
    tables = documents(spark, texts), benchmark(spark, items)
    assert (
        find_benchmark_items(*tables).filter(col("containment") == 0.75).count() == 400
    )
    assert (
        300
        < find_benchmark_items(
            *tables, ContainmentSearchConfig(miss_probability=0.2)
        ).count()
        < 400
    )


def test_removes_only_contaminated_rows(spark):
    item = "What is the capital of the made-up land of Ur?"
    leaked_text = "Quiz: WHAT is the capital\nof the made up land of Ur"
    clean_rows = [
        (2, None),
        (3, ""),
        (4, "What is the capital of the"),
        (4, "What is the capital of the"),
    ]
    input_df = with_conflicting_columns(
        create_df(
            spark,
            [(1, leaked_text), (1, leaked_text), (None, leaked_text), *clean_rows],
        )
    )
    clean_df = decontaminate(
        input_df, with_conflicting_columns(benchmark(spark, [item, None, "?"]))
    )
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_preserves_conflicting_columns(clean_df)


def test_handles_empty_tables_and_rejects_invalid_threshold(spark):
    assert_same_rows(
        decontaminate(documents(spark, ["a"]), benchmark(spark, [])), [(0, "a")]
    )
    assert (
        find_benchmark_items(documents(spark, []), benchmark(spark, ["a"])).collect()
        == []
    )
    with pytest.raises(ValueError, match="Impossible"):
        ContainmentSearchConfig(threshold=1.5)
