from __future__ import annotations

from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit, xxhash64

from aisleflow.llm import hypergeometric, queries
from aisleflow.llm.columns import nest_row
from aisleflow.llm.hypergeometric import sample_hypergeometric, sample_contingency_rows
from aisleflow.llm.sharding import (
    assign_source_partitions,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    documents,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def get_round_robin_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


def test_assigns_each_document_a_unique_slot(spark, any_corpus):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_table_rows(any_corpus, "documents", "doc_id", "text")
    }
    report_df = queries.shuffled_shards(spark, any_corpus)
    expected = [
        (doc_id, len(text) + 1, crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(report_df.drop("shard", "slot"), expected)
    assert_same_rows(
        report_df.select("shard", "slot"), get_round_robin_positions(len(texts), 8)
    )


@pytest.mark.parametrize("largest_urn", [hypergeometric.LARGEST_URN, 2])
def test_sampled_matrices_match_permutation_distribution(monkeypatch, largest_urn):
    monkeypatch.setattr(hypergeometric, "LARGEST_URN", largest_urn)
    row_sums = np.array([2, 1, 3])
    column_sums = np.array([3, 2, 1])
    num_samples = 3_000
    sources = np.repeat(range(3), row_sums)
    destinations = np.repeat(range(3), column_sums)
    exact_counts = Counter(
        tuple(np.bincount(3 * sources + order, minlength=9))
        for order in permutations(destinations)
    )
    sampled_counts = Counter(
        tuple(
            np.concatenate(
                list(sample_contingency_rows(row_sums, column_sums, range(3), seed))
            )
        )
        for seed in range(num_samples)
    )
    assert sampled_counts.keys() == exact_counts.keys()
    assert (
        max(
            abs(
                sampled_counts[matrix] / num_samples
                - exact_counts[matrix] / exact_counts.total()
            )
            for matrix in exact_counts
        )
        < 0.025
    )


def test_matrix_sampling_is_consistent_across_tasks_for_trillions_of_rows():
    row_sums = np.full(11, 7 * 10**11)
    column_sums = np.full(7, 11 * 10**11)
    matrix = np.array(
        list(sample_contingency_rows(row_sums, column_sums, range(11), seed=1))
    )
    task_rows = [
        row
        for row_range in (range(4), range(4, 5), range(5, 11))
        for row in sample_contingency_rows(row_sums, column_sums, row_range, 1)
    ]
    assert (
        (matrix == task_rows).all()
        and (matrix.sum(axis=1) == row_sums).all()
        and (matrix.sum(axis=0) == column_sums).all()
    )
    counts = np.full(4_000, 2 * 10**12)
    assert sample_hypergeometric(
        np.random.default_rng(0), counts, counts, counts
    ).std() == pytest.approx(500_000, rel=0.05)


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    input_df = spark.range(3_001).toDF("doc_id")
    sharded_df = shuffle_into_shards(input_df, 3, partition_rows=100)
    assert_same_rows(
        sharded_df.select("shard", "slot"), get_round_robin_positions(3_001, 3)
    )
    assert_same_rows(
        sharded_df, shuffle_into_shards(input_df.repartition(5), 3, partition_rows=100)
    )
    seed_0_rows, seed_1_rows = (
        sorted(
            collect_sorted_rows(
                shuffle_into_shards(input_df, 3, seed, partition_rows=100)
            )
        )
        for seed in (0, 1)
    )
    correlations = np.corrcoef(
        np.column_stack([seed_0_rows, np.array(seed_1_rows)[:, 1:]]).T
    )
    assert np.abs(correlations - np.eye(5)).max() < 0.07


def test_distributes_duplicate_and_null_rows_and_preserves_columns(spark, tmp_path):
    input_df = with_conflicting_columns(
        create_df(spark, [(1, "same")] * 200 + [(None, None)] * 200)
    )
    sharded_df = shuffle_into_shards(
        input_df.withColumns({"shard": lit("old"), "tags": create_map("key", "row")}), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("shard", "slot"), get_round_robin_positions(400, 4)
    )
    assert all(
        35 <= row["count"] <= 65
        for row in written_df.groupBy("doc_id", "shard").count().collect()
    )
    assert_preserves_conflicting_columns(written_df)


def test_spreads_skewed_key_across_sources_regardless_of_partitioning(spark):
    rows = (
        [(1, "same")] * 1_000
        + [(None, f"text {n}") for n in range(1_000)]
        + [(n, "") for n in range(1_000)]
    )
    input_df = with_conflicting_columns(create_df(spark, rows))
    _, partition_sizes = assign_source_partitions(
        nest_row(input_df, key=xxhash64("doc_id")), sources=30, most_rows=400
    )
    assert partition_sizes.sum() == 3_000 and partition_sizes.max() < 150
    sharded_table = shuffle_into_shards(input_df, 3, partition_rows=100).toArrow()
    assert_same_rows(
        sharded_table.select(["shard", "slot"]), get_round_robin_positions(3_000, 3)
    )
    assert_same_rows(sharded_table.drop_columns(["shard", "slot"]), input_df)
    assert_same_rows(
        sharded_table,
        shuffle_into_shards(input_df.repartition(5), 3, partition_rows=100),
    )


def test_fewer_rows_than_shards(spark):
    assert_same_rows(
        shuffle_into_shards(documents(spark, "ab"), 8).select("shard", "slot"),
        get_round_robin_positions(2, 8),
    )
    assert shuffle_into_shards(documents(spark, []), 8).collect() == []
