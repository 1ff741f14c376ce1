"""Multi-layer jobs that process an archive in a new warehouse."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aisleflow.bronze.replay import ArchiveReplay
from aisleflow.functions.lineage import JOB_RUN_ID, with_run_id
from aisleflow.gold.measures import channel_sales, daily_sales, low_stock_alerts
from aisleflow.quality.quarantine import start_count_replay, start_quarantine
from aisleflow.session import run_concurrently
from aisleflow.silver.inventory import COUNTED_AT, SHELF_KEY, STOCK_COLUMNS
from aisleflow.silver.jobs import bronze_table, run_silver, stock_table
from aisleflow.silver.sales import clean_sales
from aisleflow.sources.archive import (
    FIRST_RUN,
    REPLAY_CUT_OFF,
    SECOND_RUN,
    THIRD_RUN,
    append_delivery,
    read_archive,
    read_feed,
    split_at_cut_off,
)
from aisleflow.sources.records import ENTITIES
from aisleflow.tables import Warehouse
from aisleflow.tables.table import quote_sql_string

LEGACY_RUN_ID = "legacy"


def replay_rejected_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Build current stock from handheld scanner files, then replay quarantined counts with short-format timestamps.

    The result includes each shelf's stock level before the replay as ``previous_level``.
    """
    replay = ArchiveReplay(spark, archive).land_feeds("scanner_lines")
    warehouse = replay.warehouse
    replay.files("bronze_inventory", "json", "feeds/scanner_raw*.jsonl").run()
    quarantine_query = start_quarantine(warehouse, "inventory", FIRST_RUN)
    run_silver(warehouse, "inventory", run_id=FIRST_RUN)
    quarantine_query.awaitTermination()
    stock_before = (
        stock_table(warehouse)
        .read()
        .select(*SHELF_KEY, col("stock_level").alias("previous_level"))
    )
    start_count_replay(warehouse, SECOND_RUN).awaitTermination()
    stock_after = stock_table(warehouse).read()
    return stock_after.join(stock_before, list(SHELF_KEY), "left").select(
        *STOCK_COLUMNS, "previous_level", JOB_RUN_ID
    )
