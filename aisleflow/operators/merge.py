"""Merge a batch into a keyed table, either by versioned upsert or by accumulating totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

ACTION = "action"


def upsert_by_version(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Upsert by key, replacing the whole target row unless the source row's ``version_col`` is lower.

    Keys must be unique on each side, and keys and versions must not be null. The ``action`` column records the outcome:
    ``inserted``, ``updated``, ``stale`` (the source row was older) or ``untouched``.
    """
    value_cols = [name for name in target.columns if name not in keys]
    joined = target.select(*keys, struct(*value_cols).alias("old")).join(
        source.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(new[version_col] >= old[version_col], "updated")
        .otherwise("stale")
    )
    merged_row = when(action.isin("inserted", "updated"), new).otherwise(old)
    columns = [
        col(name) if name in keys else merged_row[name].alias(name)
        for name in target.columns
    ]
    return joined.select(*columns, action.alias(ACTION))


def merge_totals(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    greatest: Sequence[str] = (),
    newest: Sequence[str] = (),
) -> DataFrame:
    """Add the source's totals to the target's, using null-safe key matching.

    Columns in ``greatest`` take the maximum, columns in ``newest`` take the source value if the source has the key, and
    all others are summed.
    """
    combined = target.withColumn("_side", lit(0)).unionByName(
        source.withColumn("_side", lit(1))
    )
    agg_overrides = {name: F.max(name) for name in greatest} | {
        name: max_by(name, "_side") for name in newest
    }
    aggregates = [
        agg_overrides.get(name, F.sum(name)).alias(name)
        for name in target.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*aggregates).select(*target.columns)
