from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import col

import corpus_pipeline
from aisleflow.llm.decontamination import find_benchmark_items
from aisleflow.llm.queries import read_table
from aisleflow.session import materialize
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

DOCUMENT_WITH_SOURCE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def test_shards_contain_only_clean_documents(spark, corpus):
    shards_df = corpus_pipeline.run(spark, corpus)
    input_df = read_table(spark, corpus, "documents")
    assert shards_df.columns == [*input_df.columns, "shard", "slot"]
    clean_df = shards_df.select(*input_df.columns).distinct()
    assert (
        clean_df.subtract(input_df).isEmpty()
        and 0.5 * input_df.count() < clean_df.count() < shards_df.count()
    )
    assert clean_df.count() == clean_df.select("text").distinct().count()
    assert find_benchmark_items(
        clean_df, read_table(spark, corpus, "benchmark")
    ).isEmpty()
    low_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(corpus, "labels", "doc_id", "quality")
        if quality == 0
    }
    assert clean_df.filter(col("doc_id").isin(low_quality_ids)).count() <= 0.05 * len(
        low_quality_ids
    )


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_corpus):
    edge_case_df = create_df(
        spark,
        [
            (None, None, None),
            (None, generate_text(90, 9), "b"),
            *[(5, generate_text(91, 9), None)] * 2,
        ],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        read_table(spark, odd_corpus, "documents").union(edge_case_df)
    )
    columns = docs_df.columns
    counts = [docs_df.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, odd_corpus), name)
        assert docs_df.columns == (
            columns + ["shard", "slot"] if name == "sharding" else columns
        )
        counts.append(docs_df.count())
    (
        num_input,
        num_filtered,
        num_deduplicated,
        num_decontaminated,
        num_mixed,
        num_sharded,
    ) = counts
    assert (
        num_input == num_filtered > num_deduplicated > num_decontaminated
        and num_mixed == num_sharded
    )
    assert_preserves_conflicting_columns(docs_df)


def test_stages_handle_empty_input(spark, odd_corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, create_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA), odd_corpus
            ).collect()
            == []
        )
