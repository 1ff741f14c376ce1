"""Build the serving tables from an archive: each job backfills silver in a new warehouse and reads the gold output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aisleflow.functions.lineage import JOB_RUN_ID, LANDED_AT
from aisleflow.gold.measures import STORE_DAY_KEYS, alert_changes, classify_restatements
from aisleflow.session import materialize
from aisleflow.silver import queries as silver
from aisleflow.silver.inventory import latest_inventory
from aisleflow.silver.jobs import sales_table, stock_table
from aisleflow.silver.sales import surviving_lines
from aisleflow.sources.archive import (
    FIRST_RUN,
    SECOND_RUN,
    append_delivery,
    read_feed,
    split_at_cut_off,
)
from aisleflow.tables import Warehouse

BUSINESS_ZONE = "America/New_York"


def low_stock_alert_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the alerts that opened, cleared or continued between the replay cutoff and the end of the archive."""
    raw_df = read_feed(spark, archive, "inventory")
    before_cutoff_df, _ = split_at_cut_off(raw_df)
    return alert_changes(latest_inventory(before_cutoff_df), latest_inventory(raw_df))


def split_sales_at_cutoff(spark: SparkSession, archive: str) -> list[DataFrame]:
    """Split silver sales into the rows that landed before the replay cutoff and the rest."""
    lines_df = materialize(surviving_lines(read_feed(spark, archive, "sales")), "sales")
    return [split_df.drop(LANDED_AT) for split_df in split_at_cut_off(lines_df)]


def _build_silver_sales_warehouse(spark: SparkSession, archive: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    append_delivery(sales_table(warehouse), silver.clean_sales(spark, archive))
    return warehouse
