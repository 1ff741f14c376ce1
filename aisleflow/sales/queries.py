"""Sales reports over an archive. Inputs that a report reads more than once are cleaned once and materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aisleflow.sales import baskets, customers, products, stores
from aisleflow.session import materialize
from aisleflow.silver.queries import clean_sales, reportable_lines
from aisleflow.tables import Warehouse


def sales_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Rebuild the serving table of revenue, units and transactions by store, week and payment, with all subtotals."""
    table = Warehouse.scratch(spark).snapshot_table("gold_sales_cube")
    table.replace(stores.sales_cube(reportable_lines(spark, archive)))
    return table.read()


def top_skus_per_store(spark: SparkSession, archive: str) -> DataFrame:
    """Return each store's five best-selling products per week."""
    return stores.top_skus(reportable_lines(spark, archive))


def store_revenue_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each store's trailing seven-day revenue with the previous seven days."""
    return stores.revenue_trend(reportable_lines(spark, archive))


def store_day_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Return the days on which a store's unit sales are outliers relative to its median."""
    return stores.day_anomalies(reportable_lines(spark, archive))


def audit_sample(spark: SparkSession, archive: str) -> DataFrame:
    """Return a reproducible random sample of twenty transactions per store for manual audit."""
    return stores.audit_sample(clean_sales(spark, archive))


def sku_abc_classes(spark: SparkSession, archive: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of chain-wide revenue."""
    return products.abc_classes(reportable_lines(spark, archive))


def price_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Return valid lines priced at more than twice or less than half their product's median."""
    return products.price_outliers(
        _materialize_lines(
            spark, archive, "transaction_id", "sku", "store_id", "unit_price"
        )
    )


def approx_heavy_skus(spark: SparkSession, archive: str) -> DataFrame:
    """Find products with at least 0.5% of a week's units. Memory use is independent of catalogue size."""
    return products.heavy_hitter_skus(
        _materialize_lines(spark, archive, "sale_date", "sku", "sales_qty")
    )


def customer_cohorts(spark: SparkSession, archive: str) -> DataFrame:
    """Compute customer retention by week of first purchase."""
    return customers.cohorts(reportable_lines(spark, archive))


def approx_distinct_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Write a customer sketch per store and day, then merge them to estimate distinct customers at four grains."""
    return customers.refresh_customer_sketches(
        Warehouse.scratch(spark), reportable_lines(spark, archive)
    )


def approx_basket_value_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the p50, p90 and p99 basket value per store and chain-wide."""
    return baskets.value_quantiles(reportable_lines(spark, archive))


def sku_pair_affinity(spark: SparkSession, archive: str) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets, with confidence and lift."""
    return baskets.pair_affinity(clean_sales(spark, archive))


def frequent_sku_sets(spark: SparkSession, archive: str) -> DataFrame:
    """Find all frequent itemsets of two or more products."""
    return baskets.frequent_sku_sets(clean_sales(spark, archive))


def sku_affinity_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group products transitively linked by strong co-purchase affinity, so that they can be stocked together."""
    return baskets.affinity_groups(clean_sales(spark, archive))


def _materialize_lines(spark: SparkSession, archive: str, *columns: str) -> DataFrame:
    return materialize(reportable_lines(spark, archive).select(*columns), "lines")
