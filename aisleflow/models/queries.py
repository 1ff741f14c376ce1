"""Fit the models on an archive. Forecasts are backtests: they start before the archive ends and include actuals."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aisleflow.models import (
    demand,
    loss_prevention,
    recommendations,
    segments,
    stock_risk,
)
from aisleflow.silver.queries import reportable_lines
from aisleflow.sources.archive import read_feed
from aisleflow.stock.queries import materialize_sales_and_counts

LAST_FOUR_WEEKS_START = datetime(2025, 3, 10, tzinfo=UTC)
LAST_TWO_WEEKS_START = date(2025, 3, 24)
LAST_WEEK_START = date(2025, 3, 31)


def intermittent_demand_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each shelf's daily demand from intermittent sales with Croston's method."""
    return demand.intermittent_rates(reportable_lines(spark, archive))


def sku_price_elasticity(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the price elasticity of demand for each SKU."""
    return demand.price_elasticity(reportable_lines(spark, archive))


def forecast_store_units(
    spark: SparkSession, archive: str, start: date = LAST_TWO_WEEKS_START
) -> DataFrame:
    """Forecast two weeks of daily units for each store from its level and weekly seasonality."""
    return demand.store_forecast(reportable_lines(spark, archive), start)


def forecast_shelf_demand(
    spark: SparkSession, archive: str, start: date = LAST_WEEK_START
) -> DataFrame:
    """Forecast next week's units for each store and SKU, as input to replenishment."""
    return demand.shelf_forecast(reportable_lines(spark, archive), start)


def predict_low_stock(
    spark: SparkSession, archive: str, start: datetime = LAST_FOUR_WEEKS_START
) -> DataFrame:
    """Predict each well-stocked shelf's risk of being below ten units at its next count, ahead of the alert."""
    return stock_risk.low_stock_risk(
        *materialize_sales_and_counts(spark, archive), start
    )


def customer_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend; segment 4 has the highest mean spend."""
    return segments.customer_segments(reportable_lines(spark, archive))


def recommend_skus(
    spark: SparkSession, archive: str, start: date = LAST_TWO_WEEKS_START
) -> DataFrame:
    """Recommend five SKUs per customer that they had not purchased before ``start``."""
    return recommendations.recommend(
        reportable_lines(spark, archive).filter(col("sale_date") < lit(start))
    )


def suspicious_baskets(spark: SparkSession, archive: str) -> DataFrame:
    """Rank every basket within its store by how anomalous its refunds, prices and quantities are."""
    return loss_prevention.suspicious_baskets(read_feed(spark, archive, "sales"))
