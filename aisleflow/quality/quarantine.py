"""Quarantine records rejected by silver, with their raw values, source file and first failed validation rule."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Unpack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from aisleflow.functions.conform import conform_to_schema
from aisleflow.functions.lineage import LANDED_AT, SOURCE_FILE, with_run_id
from aisleflow.silver.inventory import count_rules, latest_inventory, typed_counts
from aisleflow.silver.jobs import bronze_feed, stock_table
from aisleflow.silver.sales import line_rules, sales_lines
from aisleflow.silver.short_times import with_short_times
from aisleflow.sources.records import validate_entity
from aisleflow.streaming.feed import Feed
from aisleflow.streaming.runner import RunOptions, append_stream, follow
from aisleflow.tables import AppendTable, BatchId, Warehouse


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all rules pass."""
    return coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def rejected_lines(raw_sales: DataFrame) -> DataFrame:
    lines = sales_lines(raw_sales).select(
        col(SOURCE_FILE).alias("source_file"),
        "transaction_id",
        "customer_id",
        "store_id",
        "sku",
        "qty",
        col("unit_price").alias("price"),
        first_failed_rule(line_rules()).alias("reason"),
    )
    return lines.filter(col("reason").isNotNull())


def rejected_counts(raw_inventory: DataFrame, *extra_cols: str) -> DataFrame:
    raw_values = struct(
        *conform_to_schema(raw_inventory, "snapshot_time string, stock_level bigint")
    ).alias("raw")
    counts = typed_counts(raw_inventory, raw_values).select(
        col(SOURCE_FILE).alias("source_file"),
        "raw.snapshot_time",
        "store_id",
        "sku",
        "raw.stock_level",
        "status",
        first_failed_rule(count_rules()).alias("reason"),
        *extra_cols,
    )
    return counts.filter(col("reason").isNotNull())


def quarantine_table(warehouse: Warehouse, entity: str) -> AppendTable:
    return warehouse.append_table(f"quarantine_{validate_entity(entity)}")


def start_quarantine(
    warehouse: Warehouse,
    entity: str,
    run_id: str | None = None,
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    """Start a stream that appends new rejected rows from ``bronze_<entity>`` to ``quarantine_<entity>`` exactly once."""

    def select_rejected(raw_df: DataFrame) -> DataFrame:
        # Keep the landing time: a replay uses it to break ties between counts with the same timestamp.
        return with_run_id(
            (
                rejected_lines(raw_df)
                if entity == "sales"
                else rejected_counts(raw_df, LANDED_AT)
            ),
            run_id,
        )

    table = quarantine_table(warehouse, entity)
    checkpoint = warehouse.checkpoint(f"quarantine_{entity}")
    return append_stream(
        bronze_feed(warehouse, entity).transform(select_rejected),
        table,
        checkpoint,
        **options,
    )


def start_count_replay(
    warehouse: Warehouse, run_id: str | None = None, **options: Unpack[RunOptions]
) -> StreamingQuery:
    """Upsert quarantined counts into current stock if they are valid after parsing short-format timestamps.

    Each quarantined row is retried once. The quarantine table is left unchanged as an audit trail of rejected rows.
    """

    def replay_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        stock.upsert(
            with_run_id(
                latest_inventory(with_short_times(batch_df, "inventory")), run_id
            ),
            batch_id,
        )

    stock = stock_table(warehouse)
    quarantine_feed = Feed.of(quarantine_table(warehouse, "inventory"))
    return follow(
        quarantine_feed,
        stock,
        replay_batch,
        warehouse.checkpoint("quarantine_inventory_replay"),
        **options,
    )
