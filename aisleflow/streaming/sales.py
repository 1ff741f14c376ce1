"""Streaming sales tables. Running totals are stored in the target tables, so late data is never dropped."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from aisleflow.functions.lineage import LANDED_AT
from aisleflow.gold.jobs import BY_SALE_WEEK
from aisleflow.gold.measures import STORE_DAY_KEYS, daily_sales
from aisleflow.operators.merge import merge_totals
from aisleflow.operators.survivors import first_per_key
from aisleflow.session import cached
from aisleflow.silver.jobs import bronze_feed, sales_table
from aisleflow.silver.sales import LINE_KEY, surviving_lines, valid_lines
from aisleflow.streaming.days import collect_days_in_window, shift_timestamp
from aisleflow.streaming.feed import Feed
from aisleflow.streaming.runner import RunOptions, follow, merge_stream
from aisleflow.tables import BatchId, Warehouse
from aisleflow.tables.snapshot import weekly_partition_expr

LIVE_DAILY_SALES_TABLE = "live_daily_sales"
DEMAND_WINDOWS_TABLE = "live_sku_demand"
BOUNDED_SALES_TABLE = "silver_sales_bounded"


def start_daily_sales(
    warehouse: Warehouse, **options: Unpack[RunOptions]
) -> StreamingQuery:
    """Incrementally update daily sales directly from bronze, counting exactly the lines that silver keeps."""
    return merge_stream(
        bronze_feed(warehouse, "sales").transform(surviving_lines),
        warehouse.snapshot_table(LIVE_DAILY_SALES_TABLE, slice_by=BY_SALE_WEEK),
        lambda lines: daily_sales(lines, F.max(LANDED_AT).alias("last_landed_at")),
        partial(merge_totals, keys=STORE_DAY_KEYS, greatest=["last_landed_at"]),
        warehouse.checkpoint(LIVE_DAILY_SALES_TABLE),
        output_mode="update",
        **options,
    )


def demand_windows(
    sales: DataFrame, length: str = "24 hours", step: str = "6 hours"
) -> DataFrame:
    """Aggregate line counts and units per SKU over sliding windows. ``length`` must be a multiple of ``step``."""
    # Pre-aggregate each slide interval so only its totals, not every line, are copied to the overlapping windows.
    step_totals = sales.groupBy(
        "sku", window("sale_timestamp", step)["start"].alias("step_start")
    ).agg(count("*").alias("line_count"), F.sum("sales_qty").alias("units"))
    windows = step_totals.groupBy(
        "sku", window("step_start", length, step)["start"].alias("window_start")
    )
    return windows.agg(
        F.sum("line_count").alias("line_count"), F.sum("units").alias("units")
    )


def start_demand_windows(
    warehouse: Warehouse, **options: Unpack[RunOptions]
) -> StreamingQuery:
    """Incrementally update :func:`demand_windows` from the silver sales table."""
    return merge_stream(
        Feed.of(sales_table(warehouse)).transform(
            lambda sales: sales.select("sku", "sale_timestamp", "sales_qty")
        ),
        warehouse.snapshot_table(
            DEMAND_WINDOWS_TABLE, slice_by=weekly_partition_expr("window_start")
        ),
        demand_windows,
        partial(merge_totals, keys=["sku", "window_start"]),
        warehouse.checkpoint(DEMAND_WINDOWS_TABLE),
        **options,
    )


def start_bounded_dedupe(
    warehouse: Warehouse,
    horizon: timedelta = timedelta(days=7),
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    """Append valid sales lines, dropping duplicates that land within ``horizon`` of a previously written line.

    The target table, partitioned by landing day, is the job's only state. Each batch is compared only with days within
    the horizon, so a duplicate that lands outside it is written again. Lines are never dropped for being late.
    """
    value_cols = ["landed_at", "sale_timestamp", "store_id", "sales_qty", "unit_price"]
    feed = bronze_feed(warehouse, "sales").transform(
        lambda raw: valid_lines(raw)
        .withColumnRenamed(LANDED_AT, "landed_at")
        .select(*LINE_KEY, *value_cols)
    )
    table = warehouse.append_table(BOUNDED_SALES_TABLE)
    table.create(feed.stream().schema)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(first_per_key(batch_df, LINE_KEY, value_cols)) as deduplicated:
            existing = table.read_days(
                collect_days_in_window(deduplicated, "landed_at", horizon, horizon)
            )
            key_conditions = [deduplicated[name] == existing[name] for name in LINE_KEY]
            lower_bound, upper_bound = (
                shift_timestamp(existing.landed_at, offset)
                for offset in (-horizon, horizon)
            )
            new_lines = deduplicated.join(
                existing,
                [
                    *key_conditions,
                    lower_bound < deduplicated.landed_at,
                    deduplicated.landed_at < upper_bound,
                ],
                "anti",
            )
            table.append(new_lines, batch, by_day="landed_at")

    return follow(
        feed, table, write_batch, warehouse.checkpoint(BOUNDED_SALES_TABLE), **options
    )
