"""Data quality reports that run against an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aisleflow.bronze.replay import ArchiveReplay
from aisleflow.functions.lineage import JOB_RUN_ID, LANDED_AT, SOURCE_FILE
from aisleflow.quality import (
    feed_health,
    landing_audit,
    lateness,
    sales_checks,
    spellings,
)
from aisleflow.quality.quarantine import quarantine_table, start_quarantine
from aisleflow.silver.jobs import bronze_table
from aisleflow.sources.archive import FIRST_RUN, append_delivery, read_feed
from aisleflow.sources.records import ENTITIES
from aisleflow.tables import Warehouse


def sales_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine sales lines that fail silver validation, with their rejection reason and source file."""
    return _run_quarantine(spark, archive, "sales")


def inventory_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine shelf counts that fail silver validation, with their rejection reason and source file."""
    return _run_quarantine(spark, archive, "inventory")


def sales_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile raw sales lines into invalid, duplicate and kept counts, per store and landing date."""
    return sales_checks.reconcile_sales(read_feed(spark, archive, "sales"))


def conflicting_sales_copies(spark: SparkSession, archive: str) -> DataFrame:
    """Find transaction and SKU pairs whose duplicates have conflicting values."""
    return sales_checks.find_conflicting_duplicates(read_feed(spark, archive, "sales"))


def basket_total_mismatches(spark: SparkSession, archive: str) -> DataFrame:
    """Find baskets whose reported total differs from the sum of their items by more than half a cent."""
    return sales_checks.find_total_mismatches(read_feed(spark, archive, "sales"))


def raw_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile both feeds' string columns by week to detect drift before silver cleaning hides it."""
    return feed_health.column_profile(*_read_both_feeds(spark, archive))


def arrival_lag_by_store(spark: SparkSession, archive: str) -> DataFrame:
    """Report arrival lag in seconds and the number of records over a day late, per feed and store."""
    return feed_health.arrival_lag(*_read_both_feeds(spark, archive))


def sales_feed_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find date ranges for which a store sent no sales."""
    return feed_health.feed_gaps(read_feed(spark, archive, "sales"))


def sales_completeness_by_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Report each store's sales completeness by days since the sale, to show when a daily total is final."""
    return lateness.completeness_by_delay(read_feed(spark, archive, "sales"))


def sales_copies_by_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Count duplicate lines by days since the original landed, to help size the deduplication window."""
    return lateness.duplicates_by_delay(read_feed(spark, archive, "sales"))


def id_spelling_variants(spark: SparkSession, archive: str) -> DataFrame:
    """Find store, customer and SKU IDs that differ from a more common ID only in case, padding or dash type."""
    return spellings.find_id_variants(*_read_both_feeds(spark, archive))


def _read_both_feeds(spark: SparkSession, archive: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, archive, "sales"), read_feed(spark, archive, "inventory")


def _run_quarantine(spark: SparkSession, archive: str, entity: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    append_delivery(bronze_table(warehouse, entity), read_feed(spark, archive, entity))
    start_quarantine(warehouse, entity, FIRST_RUN).awaitTermination()
    return quarantine_table(warehouse, entity).read().drop(JOB_RUN_ID, LANDED_AT)
