"""Reconcile the landing folders with bronze to find data that ingestion silently skips."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from aisleflow.functions.lineage import IS_MALFORMED, LANDED_AT, SOURCE_FILE
from aisleflow.sources.discovery import list_files
from aisleflow.sources.spec import IngestSpec
from aisleflow.tables import Warehouse


def file_audit(warehouse: Warehouse, specs: Sequence[IngestSpec]) -> DataFrame:
    """Return one row per file found in the specs' source folders or target tables, without opening landed files.

    ``outcome`` is one of:

    - ``ingested``;
    - ``overwritten``: modified after ingestion, and the new content will never be read;
    - ``removed``: ingested, but no longer in the source folder;
    - ``no_rows``: pending the next run, or has no records that could be stored;
    - ``unmatched``: its name doesn't match any spec's file pattern.
    """
    outcome = (
        when(
            isnull("stored_rows"),
            when(col("is_wanted"), "no_rows").otherwise("unmatched"),
        )
        .when(isnull("modified_at"), "removed")
        .when(col("modified_at") != col("ingested_version"), "overwritten")
        .otherwise("ingested")
    )
    files = _list_landed_files(warehouse.spark, specs).join(
        _list_ingested_files(warehouse, specs), SOURCE_FILE, "full"
    )
    count_cols = [
        zeroifnull(name).alias(name) for name in ("stored_rows", "malformed_rows")
    ]
    return files.select(
        SOURCE_FILE, outcome.alias("outcome"), "modified_at", "bytes", *count_cols
    )


def _list_landed_files(spark: SparkSession, specs: Sequence[IngestSpec]) -> DataFrame:
    globs = {(spec.source_path, "*"): False for spec in specs}
    globs |= {(spec.source_path, spec.file_pattern): True for spec in specs}
    listings = (
        list_files(spark, *glob).withColumn("is_wanted", lit(in_spec))
        for glob, in_spec in globs.items()
    )
    by_file = reduce(DataFrame.union, listings).groupBy(col("path").alias(SOURCE_FILE))
    return by_file.agg(
        F.max("modificationTime").alias("modified_at"),
        F.max("length").alias("bytes"),
        bool_or("is_wanted").alias("is_wanted"),
    )


def _list_ingested_files(
    warehouse: Warehouse, specs: Sequence[IngestSpec]
) -> DataFrame:
    tables = {
        (warehouse.within(spec.catalog, spec.schema), spec.table) for spec in specs
    }
    dfs = (
        namespace.append_table(name).read().select(SOURCE_FILE, LANDED_AT, IS_MALFORMED)
        for namespace, name in tables
    )
    by_file = reduce(DataFrame.union, dfs).groupBy(SOURCE_FILE)
    return by_file.agg(
        F.max(LANDED_AT).alias("ingested_version"),
        count("*").alias("stored_rows"),
        count_if(IS_MALFORMED).alias("malformed_rows"),
    )
