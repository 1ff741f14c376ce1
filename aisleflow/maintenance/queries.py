"""Queries that run the maintenance jobs against an archive, each in a new scratch warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from aisleflow.functions.lineage import with_run_id
from aisleflow.maintenance.retention import (
    CUSTOMER_ID_COLUMN,
    DEFAULT_RETENTION,
    erase_lapsed,
)
from aisleflow.silver.jobs import bronze_table, sales_table
from aisleflow.silver.sales import clean_sales
from aisleflow.sources.archive import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    append_delivery,
    read_feed,
)
from aisleflow.sources.records import ENTITIES
from aisleflow.tables import Warehouse

FAULTY_DAY = date(2025, 4, 3)


def erase_lapsed_customers(
    spark: SparkSession, archive: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Load bronze and silver sales, erase lapsed customers, and return row counts and units per table and customer id.

    The superseded data files were written by this same run, so it also deletes them and no file retains an erased id.
    """
    with Warehouse.scratch_without_history(spark) as warehouse:
        bronze = bronze_table(warehouse, "sales")
        silver = sales_table(warehouse)
        append_delivery(bronze, read_feed(spark, archive, "sales"))
        append_delivery(silver, with_run_id(clean_sales(bronze.read()), FIRST_RUN))
        erase_lapsed(warehouse, retention)
    baskets = spark.table(bronze.name).select(
        lit("bronze_sales"), CUSTOMER_ID_COLUMN, lit(None)
    )
    line_items = spark.table(silver.name).select(
        lit("silver_sales").alias("table_name"), CUSTOMER_ID_COLUMN, "sales_qty"
    )
    by_customer = line_items.union(baskets).groupBy("table_name", CUSTOMER_ID_COLUMN)
    return by_customer.agg(
        count("*").alias("row_count"), F.sum("sales_qty").alias("units")
    )
