"""Build the streaming tables from an archive.

Archived deliveries are replayed into a new warehouse in two loads. The query is restarted for each load, so the second
run must resume from the checkpoint and tables alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aisleflow.gold.queries import split_sales_at_cutoff
from aisleflow.silver.jobs import bronze_table, sales_table
from aisleflow.sources.archive import replay_deliveries, read_feed, split_at_cut_off
from aisleflow.streaming import alerts, sales, visits
from aisleflow.tables import Warehouse


def stream_daily_sales(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate daily sales incrementally from the basket stream, without waiting for a gold rebuild."""
    return (
        _run_streaming_job(spark, archive, "sales", sales.start_daily_sales)
        .snapshot_table(sales.LIVE_DAILY_SALES_TABLE)
        .read()
    )


def stream_sales_dedupe_bounded(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the sales stream within a seven-day horizon to keep its state bounded."""
    return (
        _run_streaming_job(spark, archive, "sales", sales.start_bounded_dedupe)
        .append_table(sales.BOUNDED_SALES_TABLE)
        .read()
    )


def stream_customer_visits(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize baskets into visits per customer and store. A gap of more than 30 minutes ends a visit."""
    return (
        _run_streaming_job(spark, archive, "sales", visits.start_visits)
        .snapshot_table(visits.VISITS_TABLE)
        .read()
    )


def stream_low_stock_transitions(spark: SparkSession, archive: str) -> DataFrame:
    """Return an event for each delivery after which a shelf's current stock has fallen below ten or has recovered."""
    return (
        _run_streaming_job(spark, archive, "inventory", alerts.start_transitions)
        .append_table(alerts.TRANSITIONS_TABLE)
        .read()
    )


def stream_sku_demand_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Compute chain-wide demand per SKU over 24-hour windows that slide every six hours."""
    warehouse = Warehouse.scratch(spark)
    for _ in replay_deliveries(
        sales_table(warehouse), *split_sales_at_cutoff(spark, archive)
    ):
        sales.start_demand_windows(warehouse).awaitTermination()
    return warehouse.snapshot_table(sales.DEMAND_WINDOWS_TABLE).read()


def stream_sales_after_stockout(spark: SparkSession, archive: str) -> DataFrame:
    """Return sales made within 24 hours after a stockout on the same shelf, regardless of which feed arrives first."""
    warehouse = Warehouse.scratch(spark)
    counts = split_at_cut_off(read_feed(spark, archive, "inventory"))
    for _ in zip(
        replay_deliveries(
            sales_table(warehouse), *split_sales_at_cutoff(spark, archive)
        ),
        replay_deliveries(bronze_table(warehouse, "inventory"), *counts),
    ):
        alerts.start_stockout_sales(warehouse).awaitTermination()
    return warehouse.append_table(alerts.STOCKOUT_SALES_TABLE).read()


def _run_streaming_job(
    spark: SparkSession,
    archive: str,
    entity: str,
    start_fn: Callable[[Warehouse], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    raw = read_feed(spark, archive, entity)
    for _ in replay_deliveries(bronze_table(warehouse, entity), *split_at_cut_off(raw)):
        start_fn(warehouse).awaitTermination()
    return warehouse
