"""Run a report or model against warehouse tables and publish the result as a serving table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame

from aisleflow.gold.jobs import publish
from aisleflow.gold.measures import channel_sales
from aisleflow.models import (
    demand,
    loss_prevention,
    recommendations,
    segments,
    stock_risk,
)
from aisleflow.plans.layers import rows_by_run
from aisleflow.quality import feed_health, lateness, sales_checks, spellings
from aisleflow.sales import baskets, customers, products, stores
from aisleflow.session import materialize, temporary_tables
from aisleflow.silver.inventory import clean_inventory
from aisleflow.silver.jobs import bronze_table, sales_table, stock_table
from aisleflow.silver.sales import reportable_lines
from aisleflow.stock import availability, history, movements, replenishment
from aisleflow.tables import SnapshotTable, Warehouse


@dataclass(frozen=True)
class ReportInputs:
    """Input datasets for reports. Forecasts begin at ``start`` and are trained on earlier data."""

    warehouse: Warehouse
    start: date

    @property
    def raw_sales(self) -> DataFrame:
        return bronze_table(self.warehouse, "sales").read()

    @property
    def raw_counts(self) -> DataFrame:
        return bronze_table(self.warehouse, "inventory").read()

    @property
    def sales(self) -> DataFrame:
        return sales_table(self.warehouse).read()

    @property
    def lines(self) -> DataFrame:
        return reportable_lines(self.sales)

    @property
    def stock(self) -> DataFrame:
        return stock_table(self.warehouse).read()

    @property
    def counts(self) -> DataFrame:
        return materialize(clean_inventory(self.raw_counts), "counts")

    @property
    def start_instant(self) -> datetime:
        return datetime.combine(self.start, time(), UTC)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "rows_by_run": lambda inputs: rows_by_run(inputs.warehouse),
    "sales_reconciliation": lambda inputs: sales_checks.reconcile_sales(
        inputs.raw_sales
    ),
    "conflicting_sales_copies": lambda inputs: sales_checks.find_conflicting_duplicates(
        inputs.raw_sales
    ),
    "basket_total_mismatches": lambda inputs: sales_checks.find_total_mismatches(
        inputs.raw_sales
    ),
    "raw_column_profile": lambda inputs: feed_health.column_profile(
        inputs.raw_sales, inputs.raw_counts
    ),
    "arrival_lag_by_store": lambda inputs: feed_health.arrival_lag(
        inputs.raw_sales, inputs.raw_counts
    ),
    "sales_feed_gaps": lambda inputs: feed_health.feed_gaps(inputs.raw_sales),
    "sales_completeness_by_delay": lambda inputs: lateness.completeness_by_delay(
        inputs.raw_sales
    ),
    "sales_copies_by_delay": lambda inputs: lateness.duplicates_by_delay(
        inputs.raw_sales
    ),
    "id_spelling_variants": lambda inputs: spellings.find_id_variants(
        inputs.raw_sales, inputs.raw_counts
    ),
    "inventory_history": lambda inputs: history.stock_versions(inputs.counts),
    "daily_closing_stock": lambda inputs: history.closing_stock(inputs.counts),
    "low_stock_episodes": lambda inputs: history.low_stock_episodes(inputs.counts),
    "stock_at_sale": lambda inputs: movements.stock_at_sale(
        inputs.sales, inputs.counts
    ),
    "stock_movements": lambda inputs: movements.stock_movements(
        inputs.sales, inputs.counts
    ),
    "stockout_lost_demand": lambda inputs: movements.estimate_lost_demand(
        inputs.sales, inputs.counts
    ),
    "reorder_points": lambda inputs: replenishment.reorder_points(
        inputs.stock, inputs.sales
    ),
    "idle_stock": lambda inputs: replenishment.idle_stock(inputs.stock, inputs.lines),
    "stock_status_audit": lambda inputs: replenishment.status_audit(inputs.stock),
    "stock_transfers": lambda inputs: replenishment.plan_transfers(inputs.stock),
    "shelf_availability": lambda inputs: availability.weekly_availability(
        inputs.counts
    ),
    "phantom_stock": lambda inputs: availability.phantom_stock(
        inputs.stock, inputs.lines
    ),
    "inventory_turnover": lambda inputs: movements.turnover(
        inputs.sales, inputs.counts
    ),
    "channel_coupon_sales": lambda inputs: channel_sales(inputs.raw_sales),
    "sales_cube": lambda inputs: stores.sales_cube(inputs.lines),
    "top_skus_per_store": lambda inputs: stores.top_skus(inputs.lines),
    "store_revenue_trend": lambda inputs: stores.revenue_trend(inputs.lines),
    "store_day_anomalies": lambda inputs: stores.day_anomalies(inputs.lines),
    "audit_sample": lambda inputs: stores.audit_sample(inputs.sales),
    "sku_abc_classes": lambda inputs: products.abc_classes(inputs.lines),
    "price_outliers": lambda inputs: products.price_outliers(inputs.lines),
    "approx_heavy_skus": lambda inputs: products.heavy_hitter_skus(inputs.lines),
    "customer_cohorts": lambda inputs: customers.cohorts(inputs.lines),
    "approx_distinct_customers": lambda inputs: customers.refresh_customer_sketches(
        inputs.warehouse, inputs.lines
    ),
    "approx_basket_value_quantiles": lambda inputs: baskets.value_quantiles(
        inputs.lines
    ),
    "sku_pair_affinity": lambda inputs: baskets.pair_affinity(inputs.sales),
    "frequent_sku_sets": lambda inputs: baskets.frequent_sku_sets(inputs.sales),
    "sku_affinity_groups": lambda inputs: baskets.affinity_groups(inputs.sales),
    "intermittent_demand_rates": lambda inputs: demand.intermittent_rates(inputs.lines),
    "sku_price_elasticity": lambda inputs: demand.price_elasticity(inputs.lines),
    "forecast_store_units": lambda inputs: demand.store_forecast(
        inputs.lines, inputs.start
    ),
    "forecast_shelf_demand": lambda inputs: demand.shelf_forecast(
        inputs.lines, inputs.start
    ),
    "predict_low_stock": lambda inputs: stock_risk.low_stock_risk(
        inputs.sales, inputs.counts, inputs.start_instant
    ),
    "customer_segments": lambda inputs: segments.customer_segments(inputs.lines),
    "recommend_skus": lambda inputs: recommendations.recommend(inputs.lines),
    "suspicious_baskets": lambda inputs: loss_prevention.suspicious_baskets(
        inputs.raw_sales
    ),
}


def run_report(
    warehouse: Warehouse,
    name: str,
    run_id: str | None = None,
    start: date | None = None,
) -> SnapshotTable:
    """Run the named report and overwrite ``gold_<name>`` with the result. Forecasts start today (UTC) by default."""
    if name not in REPORTS:
        raise ValueError(
            f"There is no report {name!r}; there are: {', '.join(sorted(REPORTS))}"
        )
    with temporary_tables(warehouse.spark):
        report_df = REPORTS[name](
            ReportInputs(warehouse, start or datetime.now(UTC).date())
        )
        return publish(warehouse, f"gold_{name}", report_df, run_id)
