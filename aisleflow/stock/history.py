"""Inventory history built from cleaned counts, which are unique per shelf and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
)

from aisleflow.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from aisleflow.gold.measures import LOW_STOCK_THRESHOLD, is_low
from aisleflow.operators.timeline import runs
from aisleflow.silver.inventory import COUNTED_AT, SHELF_KEY


def stock_versions(counts_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each shelf's stock level and status. The current version is open-ended."""
    versions_df = runs(
        counts_df,
        SHELF_KEY,
        COUNTED_AT,
        ["stock_level", "status"],
        count("*").alias("snapshots"),
    )
    return versions_df.select(
        *SHELF_KEY,
        col("started_at").alias("valid_from"),
        col("ended_at").alias("valid_to"),
        "stock_level",
        "status",
        "snapshots",
        isnull("ended_at").alias("is_current"),
    )


def low_stock_episodes(
    counts_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return one row per low-stock episode, from the first count below the threshold to the next at or above it."""
    measures = count("*").alias("snapshots"), F.min("stock_level").alias("lowest_level")
    flagged_df = counts_df.withColumn("is_low", is_low("stock_level", threshold))
    episodes_df = runs(flagged_df, SHELF_KEY, COUNTED_AT, ["is_low"], *measures)
    hours = (micros_between("started_at", "ended_at") / MICROS_PER_HOUR).alias("hours")
    return episodes_df.filter("is_low").select(
        *SHELF_KEY, "started_at", "ended_at", hours, "snapshots", "lowest_level"
    )


def closing_stock(
    counts_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return each shelf's forward-filled closing stock level and its age for every UTC date.

    Dates range from the shelf's first count to the latest count across all stores.
    """
    last_date = counts_df.agg(F.max(utc_date(COUNTED_AT))).scalar()
    by_shelf_day = counts_df.groupBy(
        *SHELF_KEY, utc_date(COUNTED_AT).alias("counted_on")
    )
    daily_df = by_shelf_day.agg(max_by("stock_level", COUNTED_AT).alias("stock_level"))
    next_date = lead("counted_on").over(
        Window.partitionBy(*SHELF_KEY).orderBy("counted_on")
    )
    spans_df = daily_df.withColumn("until", date_sub(next_date, 1)).withColumn(
        "until", coalesce("until", last_date)
    )
    filled_df = spans_df.select(
        "*",
        explode(sequence(lit(0), datediff("until", "counted_on"))).alias("age_days"),
    )
    return filled_df.select(
        *SHELF_KEY,
        date_add("counted_on", "age_days").alias("stock_date"),
        "stock_level",
        "age_days",
        is_low("stock_level", threshold).alias("is_low"),
    )
