"""Streaming stock alerts: low-stock threshold transitions and sales recorded shortly after a stockout."""

from __future__ import annotations

from datetime import timedelta
from typing import Unpack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    isnull,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aisleflow.functions.lineage import LANDED_AT
from aisleflow.functions.times import micros_between, utc_day_number
from aisleflow.gold.measures import LOW_STOCK_THRESHOLD, is_low
from aisleflow.operators.joins import lookup_join
from aisleflow.operators.ordered import running_max, group_and_sort
from aisleflow.operators.survivors import first_per_key
from aisleflow.session import cached, temporary_tables
from aisleflow.silver.inventory import (
    COUNTED_AT,
    SHELF_KEY,
    STOCK_COLUMNS,
    valid_counts,
    deduplicate_counts,
)
from aisleflow.silver.jobs import bronze_feed, sales_table, stock_table
from aisleflow.streaming.days import expand_days, collect_days_in_window
from aisleflow.streaming.feed import Feed
from aisleflow.streaming.runner import RunOptions, follow
from aisleflow.tables import BatchId, Warehouse

TRANSITIONS_TABLE = "low_stock_transitions"
TRANSITION_SCHEMA = f"""
    store_id string, sku string, landed_at timestamp, event string, {COUNTED_AT} timestamp, stock_level int
"""
STOCKOUT_SALES_TABLE = "sales_after_stockout"
STOCKOUT_KEY = (*SHELF_KEY, "stockout_at")
SALE_LINE_COLUMNS = ("transaction_id", *SHELF_KEY, "sale_timestamp", "sales_qty")
MATCH_COLUMNS = (
    "transaction_id",
    "sku",
    "store_id",
    "sale_timestamp",
    "stockout_at",
    "sales_qty",
)
STOCKOUT_WINDOW = timedelta(hours=24)


def detect_transitions(
    stock: DataFrame, deliveries: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return ``opened`` and ``cleared`` events from applying each delivery's deduplicated counts to ``stock``."""
    # Existing stock rows have a null landing time, so they sort before every delivery.
    history = deliveries.unionByName(stock, allowMissingColumns=True)
    latest_count = running_max(struct(COUNTED_AT, LANDED_AT, "stock_level"))
    history = (
        group_and_sort(history, SHELF_KEY, [LANDED_AT])
        .before(current=latest_count)
        .rows.filter(col(LANDED_AT).isNotNull())
    )

    is_latest = isnull("current") | (col(COUNTED_AT) >= col("current")[COUNTED_AT])
    was_low = is_low("current.stock_level", threshold).eqNullSafe(True)
    now_low = is_low("stock_level", threshold)
    event = when(now_low, "opened").otherwise("cleared").alias("event")
    transitions = history.filter(is_latest & (was_low != now_low))
    return transitions.select(
        *SHELF_KEY, col(LANDED_AT).alias("landed_at"), event, COUNTED_AT, "stock_level"
    )


def start_transitions(
    warehouse: Warehouse,
    threshold: int = LOW_STOCK_THRESHOLD,
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    """Append an event whenever a delivery moves a shelf's stock level across the threshold in either direction.

    The job maintains its own current-stock table as state, so it doesn't depend on the silver job's progress.
    """
    bronze = bronze_feed(warehouse, "inventory")
    events = warehouse.append_table(TRANSITIONS_TABLE)
    stock = stock_table(warehouse, f"{TRANSITIONS_TABLE}_stock")
    events.create(StructType.fromDDL(TRANSITION_SCHEMA))
    stock.create(valid_counts(bronze.stream()).select(*STOCK_COLUMNS).schema)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(
            deduplicate_counts(batch_df, [*SHELF_KEY, LANDED_AT])
        ) as deliveries:
            with cached(stock.read_keys(deliveries)) as current_stock:
                events.append(
                    detect_transitions(current_stock, deliveries, threshold), batch
                )
            latest_counts = first_per_key(
                deliveries, SHELF_KEY, [desc(COUNTED_AT), desc(LANDED_AT)]
            )
            stock.upsert(latest_counts.drop(LANDED_AT), batch)

    return follow(
        bronze, stock, write_batch, warehouse.checkpoint(TRANSITIONS_TABLE), **options
    )


def stockouts_in(raw_counts: DataFrame) -> DataFrame:
    """Return the shelf key and timestamp of each valid zero count, keeping duplicates. Works on batches and streams."""
    return (
        valid_counts(raw_counts)
        .filter(col("stock_level") == 0)
        .select(*SHELF_KEY, COUNTED_AT)
        .toDF(*STOCKOUT_KEY)
    )


def sales_after_stockout(
    sales: DataFrame, stockouts: DataFrame, within: timedelta = STOCKOUT_WINDOW
) -> DataFrame:
    """Join each sales line to its shelf's stockouts in the preceding time window. ``stockouts`` must be distinct."""
    window_micros = within // timedelta(microseconds=1)
    # Adding a time bucket to the join key compares each line with two buckets of stockouts instead of the full history.
    first_period = floor(unix_micros("stockout_at") / window_micros)
    bucketed_stockouts = stockouts.withColumn(
        "period", explode(array(first_period, first_period + 1))
    )
    lines = sales.select(
        *SALE_LINE_COLUMNS,
        floor(unix_micros("sale_timestamp") / window_micros).alias("period"),
    )
    matches = lookup_join(
        lines, bucketed_stockouts, [*SHELF_KEY, "period"], "transaction_id"
    )
    matches_in_window = matches.filter(
        micros_between("stockout_at", "sale_timestamp").between(1, window_micros)
    )
    return matches_in_window.select(*MATCH_COLUMNS)


def start_stockout_sales(
    warehouse: Warehouse,
    within: timedelta = STOCKOUT_WINDOW,
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    """Append :func:`sales_after_stockout` matches from two streams, allowing arbitrarily late data on either side.

    Each side is stored once, partitioned by day. New rows on each side are joined to nearby days of the other. The
    current batch's sales lines are joined directly; only lines from earlier batches are read from their table.
    """
    sales_feed = Feed.of(sales_table(warehouse)).transform(
        lambda sales: sales.select(*SALE_LINE_COLUMNS)
    )
    feed = sales_feed.union(bronze_feed(warehouse, "inventory").transform(stockouts_in))
    matches, lines, stockouts = (
        warehouse.append_table(STOCKOUT_SALES_TABLE + suffix)
        for suffix in ("", "_lines", "_zeros")
    )
    stream = feed.stream()
    matches.create(stream.select(*MATCH_COLUMNS).schema)
    lines.create(stream.select(*SALE_LINE_COLUMNS).schema)
    stockouts.create(stream.select(*STOCKOUT_KEY).schema)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df), temporary_tables(warehouse.spark):
            new_lines = batch_df.select(*SALE_LINE_COLUMNS).dropna()
            batch_stockouts = batch_df.select(*STOCKOUT_KEY).dropna()
            lines.append(new_lines, batch, by_day="sale_timestamp")
            existing_stockouts = stockouts.read_days(
                collect_days_in_window(batch_stockouts, "stockout_at")
            )
            stockouts.append(
                batch_stockouts.distinct().join(
                    existing_stockouts, list(STOCKOUT_KEY), "anti"
                ),
                batch,
                by_day="stockout_at",
            )

            sale_days = expand_days(stockouts.days_of(batch), after=within)
            stockout_days = expand_days(lines.days_of(batch), before=within)
            old_lines = lines.read_days(sale_days).filter(~lines.came_with(batch))
            old_stockouts = stockouts.read_days(stockout_days).filter(
                ~stockouts.came_with(batch)
            )
            candidate_lines = old_lines.unionByName(
                new_lines.filter(utc_day_number("sale_timestamp").isin(sale_days))
            )
            new_stockout_matches = sales_after_stockout(
                candidate_lines, stockouts.read_batch(batch), within
            )
            matches.append(
                new_stockout_matches.union(
                    sales_after_stockout(new_lines, old_stockouts, within)
                ),
                batch,
            )

    return follow(
        feed,
        matches,
        write_batch,
        warehouse.checkpoint(STOCKOUT_SALES_TABLE),
        **options,
    )
