"""Streaming jobs that load the silver tables from bronze."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aisleflow.functions.lineage import LANDED_AT, SOURCE_FILE, with_run_id
from aisleflow.operators.joins import AdaptiveLookup
from aisleflow.operators.spreading import prevent_inlining
from aisleflow.silver.inventory import COUNTED_AT, SHELF_KEY, latest_inventory
from aisleflow.silver.sales import LINE_KEY, deduplicate_lines, valid_lines
from aisleflow.silver.short_times import with_short_times
from aisleflow.sources.records import RECORD_SCHEMAS, validate_entity
from aisleflow.streaming.feed import Feed
from aisleflow.streaming.runner import RunOptions, follow
from aisleflow.tables import AppendTable, BatchId, SnapshotTable, UpsertTable, Warehouse

RELEASES = "releases"


def bronze_table(warehouse: Warehouse, entity: str) -> AppendTable:
    return warehouse.append_table(f"bronze_{validate_entity(entity)}")


def bronze_feed(warehouse: Warehouse, entity: str) -> Feed:
    """Return an entity's bronze feed with its full record schema, including fields not yet seen in any file."""
    return Feed.of(
        bronze_table(warehouse, entity), StructType.fromDDL(RECORD_SCHEMAS[entity])
    )


def sales_table(warehouse: Warehouse) -> AppendTable:
    return warehouse.append_table("silver_sales")


def released_keys_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table counting how often each sales key's line was retracted with no duplicate to replace it.

    The count is part of the deduplication state key, so the stream treats a released key as new.
    """
    return warehouse.snapshot_table("silver_sales_released")


def stock_table(warehouse: Warehouse, name: str = "silver_inventory") -> UpsertTable:
    """Return the table of latest counts per shelf. Upserts are idempotent, and late counts never replace newer ones."""
    return warehouse.upsert_table(name, SHELF_KEY, COUNTED_AT)


def start_silver(
    warehouse: Warehouse,
    entity: str,
    checkpoint: str | None = None,
    run_id: str | None = None,
    *,
    short_times: bool = False,
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    """Start a stream that incrementally loads ``bronze_<entity>`` into ``silver_<entity>``.

    Sales lines are deduplicated by key across all runs and appended. Shelf counts are upserted into current stock.
    With ``short_times``, timestamps without seconds and date-only values are also parsed.
    """
    bronze = bronze_feed(warehouse, entity)
    if short_times:
        bronze = bronze.transform(lambda raw: with_short_times(raw, entity))
    checkpoint = checkpoint or warehouse.checkpoint(f"silver_{entity}")
    start_stream = _start_sales_stream if entity == "sales" else _start_stock_stream
    return start_stream(warehouse, bronze, checkpoint, run_id, **options)


def run_silver(
    warehouse: Warehouse,
    entity: str,
    checkpoint: str | None = None,
    run_id: str | None = None,
) -> None:
    """Run :func:`start_silver` until all available rows are processed."""
    start_silver(warehouse, entity, checkpoint, run_id).awaitTermination()
    if entity == "sales":
        sales_table(warehouse).refresh()


def _start_sales_stream(
    warehouse: Warehouse,
    bronze: Feed,
    checkpoint: str,
    run_id: str | None,
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    released_keys = released_keys_table(warehouse)
    release_lookup = (
        AdaptiveLookup(released_keys.read()) if released_keys.exists() else None
    )

    def build_silver_lines(raw: DataFrame) -> DataFrame:
        valid_df = valid_lines(raw)
        release_count = lit(0).cast("bigint")
        if release_lookup:
            valid_df = release_lookup.join(valid_df, LINE_KEY, SOURCE_FILE, "left")
            release_count = coalesce(RELEASES, release_count)
        # Spark would optimize a plain literal out of the state key, so the count could never change in later runs.
        with_releases = valid_df.withColumn(RELEASES, prevent_inlining(release_count))
        return with_run_id(
            deduplicate_lines(with_releases, [*LINE_KEY, RELEASES]).drop(LANDED_AT),
            run_id,
        )

    lines = bronze.transform(build_silver_lines)
    table = sales_table(warehouse)
    table.create(lines.stream().schema)

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Rebalance to avoid writing one file per state partition, even for small batches.
        table.append(batch_df.hint("rebalance"), batch_id)

    return follow(
        lines, table, append_batch, checkpoint, output_mode="update", **options
    )


def _start_stock_stream(
    warehouse: Warehouse,
    bronze: Feed,
    checkpoint: str,
    run_id: str | None,
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    def get_latest_counts(df: DataFrame) -> DataFrame:
        return with_run_id(latest_inventory(df), run_id)

    table = stock_table(warehouse)
    table.create(get_latest_counts(bronze.stream()).schema)
    return follow(
        bronze,
        table,
        lambda df, batch_id: table.upsert(get_latest_counts(df), batch_id),
        checkpoint,
        **options,
    )
