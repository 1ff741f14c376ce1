"""Transform raw baskets into sales lines. Malformed values become null before validation instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, posexplode_outer, struct

from aisleflow.functions.conform import conform_to_schema
from aisleflow.functions.lineage import LANDED_AT, get_source_columns
from aisleflow.functions.numbers import is_finite
from aisleflow.functions.schemas import column
from aisleflow.functions.times import utc_date
from aisleflow.operators.spreading import prevent_inlining
from aisleflow.operators.survivors import first_per_key
from aisleflow.sources.records import PAYLOAD_SCHEMA
from aisleflow.streaming.dedupe import deduplicate_unordered, deduplicate_ordered

TYPED_BASKET_SCHEMA = f"transaction_id string, customer_id string, store_id string, timestamp timestamp, payload {PAYLOAD_SCHEMA}"
# Columns of the silver sales table, excluding lineage columns.
SALES_COLUMNS = (
    "transaction_id",
    "sale_timestamp",
    "store_id",
    "customer_id",
    "sku",
    "payment_method",
    "sales_qty",
    "sales_retail",
    "unit_price",
)
LINE_KEY = ("transaction_id", "sku")
LINE_VALUES = (
    "sales_qty",
    "unit_price",
    "sale_timestamp",
    "store_id",
    "customer_id",
    "payment_method",
)
# Keep the duplicate that landed first. Value columns break ties, so the result is independent of row order.
DEDUPE_ORDER = (LANDED_AT, *LINE_VALUES)


def typed_baskets(raw: DataFrame, *carried: Column) -> DataFrame:
    """Conform raw or bronze baskets to a fixed schema, keeping source file, landing time and ``carried`` columns."""
    baskets = raw.select(
        *conform_to_schema(raw, TYPED_BASKET_SCHEMA), *get_source_columns(raw), *carried
    )
    return baskets.withColumnRenamed("timestamp", "sale_timestamp")


def timestamped_baskets(raw: DataFrame) -> DataFrame:
    """Return the :func:`typed_baskets` that have a parseable timestamp."""
    baskets = typed_baskets(raw).withColumn(
        "sale_timestamp", prevent_inlining(col("sale_timestamp"))
    )
    return baskets.filter(col("sale_timestamp").isNotNull())


def sales_lines(raw: DataFrame, *carried: Column) -> DataFrame:
    """Explode baskets into lines with the silver columns, source lineage, raw ``qty`` and item ``position``.

    An empty basket produces one line with null item fields, so that no basket is silently dropped.
    """
    baskets = (
        typed_baskets(raw, *carried)
        .select("*", "payload.payment_method", "payload.items")
        .drop("payload")
    )
    lines = baskets.select("*", posexplode_outer("items").alias("position", "item"))
    measures = {
        "sales_qty": col("item.qty").try_cast("int"),
        "unit_price": col("item.price"),
    }
    return _with_sales_retail(
        lines.withColumns(measures)
        .select("*", "item.sku", "item.qty")
        .drop("item", "items")
    )


def unnest_sales_items(raw: DataFrame, keep_others: bool = False) -> DataFrame:
    """Flatten baskets into typed lines without filtering or deduplicating. Supports batch and streaming.

    With ``keep_others``, input columns whose names don't match a silver column are appended unchanged. That includes
    the whole ``payload``, so select only the fields you need before writing the lines.
    """
    if not keep_others:
        return sales_lines(raw).select(*SALES_COLUMNS)
    passthrough = struct(
        *(column(name) for name in raw.columns if name.lower() not in SALES_COLUMNS)
    ).alias("others")
    return sales_lines(raw, passthrough).select(*SALES_COLUMNS, "others.*")


def line_rules() -> dict[str, Column]:
    """Return the validation rules for sales lines, keyed by rejection reason.

    Store, timestamp and payment method may be null. A NaN price passes because Spark orders NaN above all numbers.
    """
    return {
        "no_transaction": col("transaction_id").isNotNull(),
        "no_customer": col("customer_id").isNotNull(),
        "no_sku": col("sku").isNotNull(),
        "bad_qty": col("sales_qty") > 0,
        "bad_price": col("unit_price") >= 0,
    }


def valid_lines(raw: DataFrame, *carried: Column) -> DataFrame:
    """Return the :func:`sales_lines` that pass all rules, including duplicates."""
    return sales_lines(raw, *carried).filter(reduce(and_, line_rules().values()))


def surviving_lines(raw: DataFrame, **carried: Column) -> DataFrame:
    """Return one valid line per transaction and SKU, with the landing time and ``carried`` columns of its basket.

    The ``carried`` columns are the final tiebreakers, in the order given. In streaming, state is kept indefinitely and
    each key is emitted once, in ``update`` output mode.
    """
    lines = valid_lines(raw, *(value.alias(name) for name, value in carried.items()))
    return deduplicate_lines(lines, LINE_KEY, list(carried))


def deduplicate_lines(
    valid_df: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate :func:`valid_lines` by ``keys``, as described in :func:`surviving_lines`."""
    order_by = [*DEDUPE_ORDER, *carried]
    lines = valid_df.select(*keys, *order_by)
    if lines.isStreaming:
        return _to_silver_schema(deduplicate_ordered(lines, keys, order_by), carried)
    return _to_silver_schema(
        first_per_key(lines, keys, [asc_nulls_last(name) for name in order_by]), carried
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Return validated, deduplicated rows for the silver sales table.

    Streaming supports ``append`` output mode, but keeps an arbitrary duplicate from the key's first micro-batch.
    Use :func:`surviving_lines` for a deterministic result.
    """
    if not raw.isStreaming:
        return surviving_lines(raw).drop(LANDED_AT)
    return deduplicate_unordered(valid_lines(raw).select(*SALES_COLUMNS), LINE_KEY)


def reportable_lines(sales: DataFrame) -> DataFrame:
    """Keep silver lines with a store, a timestamp and a finite price, and add the UTC ``sale_date``."""
    has_store_and_time = col("store_id").isNotNull() & col("sale_timestamp").isNotNull()
    return sales.filter(has_store_and_time & is_finite("unit_price")).withColumn(
        "sale_date", utc_date("sale_timestamp")
    )


def _to_silver_schema(deduplicated_df: DataFrame, carried: Sequence[str]) -> DataFrame:
    return _with_sales_retail(deduplicated_df).select(
        *SALES_COLUMNS, LANDED_AT, *carried
    )


def _with_sales_retail(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sales_retail", col("sales_qty") * col("unit_price"))
