"""Detect ID spelling variants. Silver matches IDs exactly, so each variant splits a total or a shelf across keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    min_by,
    regexp_replace,
    struct,
    upper,
)

from aisleflow.functions.conform import conform_to_schema
from aisleflow.operators.joins import salted_join
from aisleflow.session import materialize
from aisleflow.sources.records import BASKET_RECORD_SCHEMA, COUNT_RECORD_SCHEMA


def normalize_id(raw_id: Column) -> Column:
    """Uppercase an ID, trim surrounding whitespace and replace Unicode dashes with hyphens."""
    trimmed = regexp_replace(raw_id, r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")
    return upper(regexp_replace(trimmed, r"\p{Pd}", "-"))


def find_id_variants(raw_sales: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Find store, customer and SKU IDs across both feeds that normalize to the same value as a more frequent ID.

    The most frequent spelling is canonical. Ties go to the normalized spelling, then to the one that sorts first.
    """
    baskets = raw_sales.select(*conform_to_schema(raw_sales, BASKET_RECORD_SCHEMA))
    id_dfs = [
        baskets.select("store_id", "customer_id"),
        baskets.select(explode("payload.items.sku").alias("sku")),
        raw_inventory.select(
            *conform_to_schema(raw_inventory, COUNT_RECORD_SCHEMA)
        ).select("store_id", "sku"),
    ]
    header_ids, item_ids, inventory_ids = (
        df.unpivot([], None, "column_name", "spelling") for df in id_dfs
    )
    spellings = (
        header_ids.union(item_ids)
        .union(inventory_ids)
        .dropna()
        .groupBy("column_name", "spelling")
    )
    spellings = spellings.agg(count("*").alias("uses")).withColumn(
        "plain", normalize_id(col("spelling"))
    )
    spellings = materialize(spellings, "spellings")

    sort_key = struct(-col("uses"), col("spelling") != col("plain"), "spelling")
    canonical_ids = spellings.groupBy("column_name", "plain").agg(
        min_by("spelling", sort_key).alias("usual_spelling"),
        F.max("uses").alias("usual_uses"),
        count("*").alias("spellings"),
    )
    joined = salted_join(
        spellings,
        canonical_ids.filter(col("spellings") > 1),
        ["column_name", "plain"],
        "spelling",
    )
    variants = joined.filter(col("spelling") != col("usual_spelling"))
    return variants.select(
        "column_name", "spelling", "uses", "usual_spelling", "usual_uses"
    )
