"""Test approximate aggregations and sampling against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from aisleflow.sales import queries
from aisleflow.sales.stores import audit_sample
from aisleflow.silver.queries import clean_sales
from tests.support import collect_sorted_rows, sql


def test_distinct_customers_are_within_five_percent(spark, any_archive):
    exact = sql(any_archive, "FROM {{exact_distinct_customers}}")
    estimates = collect_sorted_rows(
        queries.approx_distinct_customers(spark, any_archive)
    )
    for estimated_row, exact_row in zip(
        estimates, collect_sorted_rows(exact), strict=True
    ):
        assert estimated_row[:4] == exact_row[:4]
        assert estimated_row[4] == pytest.approx(exact_row[4], rel=0.05)


def test_basket_quantiles_are_within_one_percent_by_rank(spark, any_archive):
    values = dict(
        collect_sorted_rows(sql(any_archive, "FROM {{sorted_basket_values}}"))
    )
    estimates = collect_sorted_rows(
        queries.approx_basket_value_quantiles(spark, any_archive)
    )
    expected_counts = {
        store: len(store_values) for store, store_values in values.items()
    }
    assert {
        store: basket_count for store, basket_count, *_ in estimates
    } == expected_counts
    for store, basket_count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values[store], estimate - 1e-6) + 1
            max_rank = bisect_right(values[store], estimate + 1e-6)
            tolerance = 0.01 * basket_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * basket_count
                <= max_rank + tolerance
            )


def test_audit_sample_is_stratified_by_store(spark, any_archive):
    query = "SELECT store_id, list(DISTINCT transaction_id) FROM {{clean_sales}} WHERE store_id NOT NULL GROUP BY 1"
    sample = collect_sorted_rows(queries.audit_sample(spark, any_archive))
    populations = dict(collect_sorted_rows(sql(any_archive, query)))
    assert {row[0] for row in sample} == set(populations)
    for store, population in populations.items():
        _, ranks, sampled_ids, population_sizes, weights = zip(
            *(row for row in sample if row[0] == store)
        )
        assert sorted(ranks) == list(range(1, min(20, len(population)) + 1))
        assert len(set(sampled_ids) & set(population)) == len(sampled_ids)
        assert set(population_sizes) == {len(population)} and sum(
            weights
        ) == pytest.approx(len(population))


def test_audit_sample_is_unbiased_and_deterministic_per_seed(spark, archive):
    sales_df = clean_sales(spark, archive)
    sample = collect_sorted_rows(audit_sample(sales_df))
    assert (
        sample
        == collect_sorted_rows(audit_sample(sales_df.union(sales_df).repartition(5)))
        != collect_sorted_rows(audit_sample(sales_df, seed=1))
    )

    query = """
        SELECT store_id, transaction_id, cume_dist() OVER (PARTITION BY store_id ORDER BY transaction_id) <= 0.5
        FROM {{clean_sales}} GROUP BY 1, 2 QUALIFY count(*) OVER (PARTITION BY store_id) >= 40
    """
    in_first_half = {
        (store, transaction): is_first_half
        for store, transaction, is_first_half in collect_sorted_rows(
            sql(archive, query)
        )
    }
    first_half_flags = [
        in_first_half[store, transaction]
        for store, _, transaction, population_size, _ in sample
        if population_size >= 40
    ]
    assert 0.4 <= sum(first_half_flags) / len(first_half_flags) <= 0.6
