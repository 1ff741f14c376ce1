"""Tests for holdout accuracy against simple baselines, future data leakage and output validity on edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from aisleflow.models import demand, queries, stock_risk
from aisleflow.models.loss_prevention import suspicious_baskets
from aisleflow.models.segments import FEATURE_COLUMNS, customer_segments
from aisleflow.silver import sales
from aisleflow.silver.queries import clean_inventory, clean_sales, reportable_lines
from tests.builders import basket, baskets, item
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
    sql,
)


@pytest.mark.parametrize(
    ("query", "estimate", "highest", "stated_part"),
    [
        (queries.forecast_store_units, "predicted_units", 1e6, "store_backtest_days"),
        (queries.forecast_shelf_demand, "predicted_units", 1e6, "shelf_backtest_weeks"),
        (queries.predict_low_stock, "risk", 1, "low_stock_outcomes"),
        (queries.customer_segments, "segment", 4, "customer_traits"),
    ],
    ids=["stores", "shelves", "risk", "segments"],
)
def test_edge_cases_produce_expected_rows_and_in_range_predictions(
    spark, odd_archive, tiny_blocks, query, estimate, highest, stated_part
):
    result_df = query(spark, odd_archive)
    assert_matches_definition(result_df.drop(estimate), odd_archive, stated_part)
    assert all(
        0 <= value <= highest
        for (value,) in collect_sorted_rows(result_df.select(estimate))
    )


def test_store_forecast_beats_naive_baseline(spark, archive):
    daily = queries.forecast_store_units(spark, archive).toArrow().to_pandas()
    error, naive_error = (
        (daily[name] - daily.actual_units).abs().sum()
        for name in ("predicted_units", "naive_units")
    )
    assert error <= 0.95 * naive_error


def test_shelf_forecast_beats_naive_baseline(spark, archive):
    weekly = queries.forecast_shelf_demand(spark, archive).toArrow().to_pandas()
    squared_error = ((weekly.predicted_units - weekly.actual_units) ** 2).sum()
    assert (
        squared_error
        <= 0.9 * ((weekly.last_week_units - weekly.actual_units) ** 2).sum()
    )


@pytest.mark.parametrize("forecast", [demand.store_forecast, demand.shelf_forecast])
def test_forecasts_do_not_leak_future_data(spark, odd_archive, forecast):
    sales_df = reportable_lines(spark, odd_archive)
    cutoff = queries.LAST_FOUR_WEEKS_START.date()
    expected_df = forecast(sales_df.where(col("sale_date") < lit(cutoff)), cutoff)
    assert_same_rows(
        forecast(sales_df, cutoff).drop("actual_units"),
        expected_df.drop("actual_units"),
    )


def test_low_stock_risk_meets_auc_and_calibration_thresholds(spark, archive):
    scored = queries.predict_low_stock(spark, archive).toArrow().to_pandas()
    positives = scored.went_low.sum()
    negatives = (~scored.went_low).sum()
    auc = (
        scored.risk.rank()[scored.went_low].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.72
    assert scored.risk.mean() == pytest.approx(scored.went_low.mean(), abs=0.05)


def test_risk_features_do_not_leak_future_data(spark, odd_archive):
    sales_df = clean_sales(spark, odd_archive)
    inventory_df = clean_inventory(spark, odd_archive)
    cutoff = lit(queries.LAST_FOUR_WEEKS_START)
    past_sales_df = sales_df.where(col("sale_timestamp") <= cutoff)
    perturbed_level = when(col("latest_snapshot_time") > cutoff, 77).otherwise(
        col("stock_level")
    )
    example_dfs = [
        stock_risk.build_risk_examples(sales_df, inventory_df),
        stock_risk.build_risk_examples(
            past_sales_df, inventory_df.withColumn("stock_level", perturbed_level)
        ),
    ]
    assert_same_rows(
        *(df.where(col("counted_at") <= cutoff).drop("went_low") for df in example_dfs)
    )


def test_segments_are_compact_ordered_by_spend_and_deterministic(spark, archive):
    result_df = queries.customer_segments(spark, archive)
    customers = result_df.toArrow().to_pandas()
    log_features = np.log1p(customers[list(FEATURE_COLUMNS)])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((scaled - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert customers.groupby("segment").spend.mean().is_monotonic_increasing
    assert (distances.idxmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances.to_numpy()[customers.index, customers.segment].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )
    assert_same_rows(
        result_df, customer_segments(reportable_lines(spark, archive).repartition(3))
    )


@pytest.mark.parametrize(
    ("prices", "segments"), [([2.0, 2.0], [0, 0]), ([9.0, 2.0, 9.0], [1, 0, 1])]
)
def test_segmentation_handles_fewer_distinct_profiles_than_segments(
    spark, prices, segments
):
    rows = [
        basket(f"t{i}", [item(price=price)], customer=f"c{i}")
        for i, price in enumerate(prices)
    ]
    raw_df = baskets(spark, *rows)
    assert [
        row[-1]
        for row in collect_sorted_rows(
            customer_segments(sales.reportable_lines(sales.clean_sales(raw_df)))
        )
    ] == segments


def test_recommendations_match_full_catalogue_scoring(spark, odd_archive, tiny_blocks):
    assert_matches_definition(
        queries.recommend_skus(spark, odd_archive), odd_archive, "neighbourhood_picks"
    )


def test_recommendations_beat_best_seller_baseline(spark, archive):
    holdout_query = (
        "SELECT customer_id, sku FROM {{dated_lines}} WHERE sale_date >= '2025-03-24'"
    )
    holdout_purchases = set(collect_sorted_rows(sql(archive, holdout_query)))
    recommendations = collect_sorted_rows(queries.recommend_skus(spark, archive))
    baseline = collect_sorted_rows(sql(archive, "FROM {{best_selling_picks}}"))

    def count_hits(rows: list[tuple]) -> int:
        return sum((customer, sku) in holdout_purchases for customer, _, sku in rows)

    assert [row[:2] for row in recommendations] == [row[:2] for row in baseline]
    assert count_hits(recommendations) > count_hits(baseline)


def test_injected_anomalies_rank_highest_within_their_store(spark):
    normal = [basket(f"u{i}", [item(qty=1 + i % 2)]) for i in range(300)]
    wholesale = [basket(f"w{i}", [item(qty=40)], store="depot") for i in range(300)]
    anomalies = [
        basket("refund", [item(qty=-1)], customer=None),
        basket("underpriced", [item(price=0.1)]),
        basket("overpriced", [item(price=20.0)]),
        basket("quantity", [item(qty=40)]),
    ]
    raw_df = baskets(spark, *normal, *wholesale, *anomalies, *anomalies)
    ranked = suspicious_baskets(raw_df).toArrow().to_pandas()
    assert len(ranked) == len(normal + wholesale + anomalies)
    ranked = ranked[ranked.store_rank <= 4]
    shop = ranked[ranked.store_id == "s1"].set_index("transaction_id")
    depot = ranked[ranked.store_id == "depot"]
    assert shop.reason.to_dict() == {
        row["transaction_id"]: row["transaction_id"] for row in anomalies
    }
    assert shop.refund_value["refund"] == 2.0
    assert depot.score.max() < shop.score["quantity"] / 5


def test_suspicious_basket_ranking_handles_edge_cases(spark, odd_archive, tiny_blocks):
    ranked = (
        queries.suspicious_baskets(spark, odd_archive)
        .toArrow()
        .to_pandas()
        .sort_values("store_rank")
    )
    assert (
        np.isfinite(ranked.score).all()
        and (ranked.reason.isna() == (ranked.score == 0)).all()
    )
    assert (
        ranked.store_rank == ranked.groupby("store_id").cumcount() + 1
    ).all() and ranked.store_rank.max() > 20
    assert ranked.groupby("store_id").score.is_monotonic_decreasing.all()
