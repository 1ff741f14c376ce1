"""Transform raw shelf counts into current stock. A shelf is one SKU in one store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, desc

from aisleflow.functions.conform import conform_to_schema
from aisleflow.functions.lineage import LANDED_AT, get_source_columns
from aisleflow.operators.merge import upsert_by_version
from aisleflow.operators.spreading import prevent_inlining
from aisleflow.operators.survivors import first_per_key

TYPED_COUNT_SCHEMA = "snapshot_time timestamp, store_id string, sku string, stock_level bigint, status string"
COUNTED_AT = "latest_snapshot_time"
SHELF_KEY = ("store_id", "sku")
# Columns of the silver inventory table, excluding lineage columns.
STOCK_COLUMNS = (COUNTED_AT, "store_id", "sku", "stock_level", "status")


def typed_counts(raw: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Cast all counts to the silver schema, with source lineage. A stock level that overflows 32 bits becomes null."""
    counts = raw.select(
        *conform_to_schema(raw, TYPED_COUNT_SCHEMA),
        *get_source_columns(raw),
        *passthrough_cols,
    )
    renamed = counts.select(
        prevent_inlining(col("snapshot_time")).alias(COUNTED_AT), "*"
    ).drop("snapshot_time")
    return renamed.withColumn("stock_level", col("stock_level").try_cast("int"))


def count_rules() -> dict[str, Column]:
    """Return the validation rules for shelf counts, keyed by rejection reason."""
    return {
        "no_sku": col("sku").isNotNull(),
        "no_store": col("store_id").isNotNull(),
        "bad_time": col(COUNTED_AT).isNotNull(),
        "bad_level": col("stock_level") >= 0,
    }


def valid_counts(raw: DataFrame) -> DataFrame:
    """Return the :func:`typed_counts` that pass all rules, including duplicates. Supports batch and streaming."""
    return typed_counts(raw).filter(reduce(and_, count_rules().values()))


def count_order() -> list[Column]:
    """Return the latest-first sort order. For equal snapshot times, a later delivery supersedes an earlier one."""
    return [
        desc(COUNTED_AT),
        desc(LANDED_AT),
        asc("stock_level"),
        asc_nulls_last("status"),
    ]


def deduplicate_counts(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first valid count per key, ordered by :func:`count_order`."""
    return first_per_key(
        valid_counts(raw).select(*STOCK_COLUMNS, LANDED_AT), keys, count_order()
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Return one valid count per shelf and snapshot time."""
    return deduplicate_counts(raw, [*SHELF_KEY, COUNTED_AT]).drop(LANDED_AT)


def latest_inventory(raw: DataFrame) -> DataFrame:
    """Return the latest valid count for each shelf."""
    return deduplicate_counts(raw, SHELF_KEY).drop(LANDED_AT)


def merge_stock(stock: DataFrame, counts: DataFrame) -> DataFrame:
    """Upsert one count per shelf into ``stock``, adding the ``action`` taken. Late counts never replace newer ones."""
    return upsert_by_version(stock, counts, SHELF_KEY, COUNTED_AT)
