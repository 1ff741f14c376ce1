"""Erase the IDs of customers who have been inactive beyond the retention period, keeping their sales records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    regexp_extract,
    regexp_replace,
    to_json,
    try_parse_json,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType

from aisleflow.functions.conform import conform_to_schema, get_rescue_columns
from aisleflow.functions.lineage import IS_MALFORMED, LANDED_AT
from aisleflow.functions.schemas import column, get_field_types
from aisleflow.maintenance.rewrite import FILE, located_rows, rewrite
from aisleflow.operators.joins import AdaptiveLookup
from aisleflow.session import temporary_tables
from aisleflow.silver.jobs import bronze_table, sales_table
from aisleflow.tables import AppendTable, Warehouse

DEFAULT_RETENTION = timedelta(days=60)
CUSTOMER_ID_COLUMN = "customer_id"
ERASED = "ERASED"
# Matches the customer_id key and its JSON string or number value in the raw text of a malformed record.
CUSTOMER_ID_PATTERN = r'("customer_id"\s*:\s*)("(?:[^"\\]|\\.)*+"|-?\d[\d.eE+-]*)'


def find_lapsed_customers(
    bronze: DataFrame, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Return the IDs whose latest row, valid or not, landed more than ``retention`` before the latest row overall."""
    latest_landed = F.max(unix_micros(LANDED_AT)).alias("landed")
    cutoff = lit(bronze.agg(latest_landed).first()[0]).cast(
        "bigint"
    ) - retention // timedelta(microseconds=1)
    customers = bronze.groupBy(_customer(bronze).alias(CUSTOMER_ID_COLUMN)).agg(
        latest_landed
    )
    return customers.filter(
        (col("landed") < cutoff) & (col(CUSTOMER_ID_COLUMN) != ERASED)
    ).select(CUSTOMER_ID_COLUMN)


def erase_lapsed(
    warehouse: Warehouse, retention: timedelta = DEFAULT_RETENTION
) -> list[str]:
    """Run :func:`erase_customers` on the IDs returned by :func:`find_lapsed_customers`."""
    return erase_customers(
        warehouse,
        find_lapsed_customers(
            located_rows(bronze_table(warehouse, "sales")), retention
        ),
    )


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> list[str]:
    """Replace each given ``customer_id`` with ``ERASED`` in bronze and silver sales, leaving other data unchanged.

    Returns the folders that the two tables no longer use. These still contain the original files, so erasure is only
    complete once their owner deletes them. Landed files, streaming checkpoints and other tables are not modified.

    Must not run concurrently with any other job. Bronze is rewritten last, so retrying a failed call completes it.
    """
    silver = sales_table(warehouse)
    bronze = bronze_table(warehouse, "sales")
    tables = [
        table
        for table in (silver, bronze)
        if not isinstance(table, AppendTable) or table.exists()
    ]
    with temporary_tables(warehouse.spark):
        ids = customers.select(
            col(CUSTOMER_ID_COLUMN).cast("string").alias("_customer")
        ).filter(col("_customer") != ERASED)
        erasure_lookup = AdaptiveLookup(
            ids.distinct().withColumn("_is_listed", lit(True))
        )
        for table in tables:
            _erase_from_table(table, erasure_lookup)
    return [folder for table in tables for folder in table.unused_folders()]


def _erase_from_table(table: AppendTable, erasure_lookup: AdaptiveLookup) -> None:
    def join_erasure_lookup(df: DataFrame, how: str) -> DataFrame:
        return erasure_lookup.join(
            df.withColumn("_customer", _customer(df)), ["_customer"], FILE, how
        )

    def redact_customer_ids(df: DataFrame) -> DataFrame:
        updates = {
            name: when(col("_is_listed"), redacted).otherwise(column(name))
            for name, redacted in _build_redacted_columns(df).items()
        }
        return (
            join_erasure_lookup(df, "left")
            .withColumns(updates)
            .select(*map(column, df.columns))
        )

    rewrite(
        table,
        join_erasure_lookup(located_rows(table), "left_semi"),
        redact_customer_ids,
    )


def _customer(df: DataFrame) -> Column:
    """Return the customer ID as silver parses it, falling back to the raw text for malformed records."""
    tokens = (
        regexp_extract(column(name), CUSTOMER_ID_PATTERN, 2)
        for name in get_rescue_columns(df)
    )
    raw_ids = (
        get(from_json(concat(lit("["), token, lit("]")), "array<string>"), 0)
        for token in tokens
    )
    return coalesce(
        *conform_to_schema(df, f"{CUSTOMER_ID_COLUMN} string"),
        *(when(_is_malformed(df), raw_id) for raw_id in raw_ids),
    )


def _build_redacted_columns(df: DataFrame) -> dict[str, Column]:
    """Redact each column that may hold the ID. Without a string ID column, the marker goes in the rescue column."""
    id_type = get_field_types(df.schema).get(CUSTOMER_ID_COLUMN)
    is_string = isinstance(id_type, StringType)
    redacted = (
        {}
        if id_type is None
        else {CUSTOMER_ID_COLUMN: lit(ERASED if is_string else None).cast(id_type)}
    )
    for name in get_rescue_columns(df):
        rescued = try_parse_json(coalesce(column(name), lit("{}"))).try_cast(
            "map<string, variant>"
        )
        marker = create_map(lit(CUSTOMER_ID_COLUMN), lit(ERASED).cast("variant"))
        redacted_json = to_json(
            map_concat(
                map_filter(rescued, lambda key, _: key != CUSTOMER_ID_COLUMN), marker
            )
        )
        redacted[name] = (
            when(
                _is_malformed(df),
                regexp_replace(column(name), CUSTOMER_ID_PATTERN, f'$1"{ERASED}"'),
            )
            .when(
                lit(not is_string) | map_contains_key(rescued, CUSTOMER_ID_COLUMN),
                redacted_json,
            )
            .otherwise(column(name))
        )
    return redacted


def _is_malformed(df: DataFrame) -> Column:
    return col(IS_MALFORMED) if IS_MALFORMED in df.columns else lit(False)
