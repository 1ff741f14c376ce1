"""On-shelf availability from inventory counts, and phantom stock detection from sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
)

from aisleflow.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    utc_date,
    week_start,
)
from aisleflow.gold.measures import LOW_STOCK_THRESHOLD, is_low
from aisleflow.operators.joins import salted_join
from aisleflow.operators.ordered import nearest_non_null, group_and_sort
from aisleflow.session import materialize
from aisleflow.silver.inventory import COUNTED_AT, SHELF_KEY


def weekly_availability(
    counts_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Compute total, out-of-stock and low-stock shelf hours, and the in-stock rate, per store and UTC week.

    Each count is valid until the shelf's next one, and its last until the latest count across all stores. Weighting by
    time avoids a bias toward frequently counted shelves.
    """
    spans_df = (
        group_and_sort(counts_df, SHELF_KEY, [COUNTED_AT])
        .after(until=nearest_non_null(col(COUNTED_AT)))
        .rows
    )
    spans_df = spans_df.withColumn(
        "until", coalesce("until", counts_df.agg(F.max(COUNTED_AT)).scalar())
    )
    first_monday, last_monday = (
        unix_date(week_start(utc_date(name))) for name in (COUNTED_AT, "until")
    )
    weeks_df = spans_df.withColumn(
        "monday", explode(sequence(first_monday, last_monday, lit(7)))
    )
    start = greatest(unix_micros(COUNTED_AT), col("monday") * MICROS_PER_DAY)
    end = least(unix_micros("until"), (col("monday") + 7) * MICROS_PER_DAY)

    def sum_hours(condition: Column) -> Column:
        return F.sum(when(condition, (end - start) / MICROS_PER_HOUR).otherwise(0.0))

    by_store_week = weeks_df.filter(end > start).groupBy(
        "store_id", date_from_unix_date("monday").alias("week_start")
    )
    return by_store_week.agg(
        sum_hours(lit(True)).alias("shelf_hours"),
        sum_hours(col("stock_level") == 0).alias("empty_hours"),
        sum_hours(is_low("stock_level", threshold)).alias("low_hours"),
        (sum_hours(col("stock_level") > 0) / sum_hours(lit(True))).alias(
            "availability"
        ),
    )


def phantom_stock(
    stock_df: DataFrame, sales_df: DataFrame, significance: float = 0.01
) -> DataFrame:
    """Find shelves that report stock but have stopped selling, which suggests lost or misplaced goods.

    ``selling_chance`` is the fraction of days with a sale, from the store's first sale to the day after the shelf's
    last. A shelf is flagged if, at that rate, the probability of no further sales up to the store's last sale is below
    ``significance``. Fast-moving items are therefore flagged after days and slow-moving ones after months.
    """
    stats_df = sales_df.groupBy(*SHELF_KEY).agg(
        count_distinct("sale_date").alias("selling_days"),
        F.min("sale_date").alias("first_sold_on"),
        F.max("sale_date").alias("last_sold_on"),
    )
    stats_df = materialize(stats_df, "selling-days")
    stores_df = stats_df.groupBy("store_id").agg(
        F.min("first_sold_on").alias("opened"), F.max("last_sold_on").alias("today")
    )
    in_stock_df = stock_df.filter(col("stock_level") > 0).join(
        stats_df, list(SHELF_KEY)
    )
    days_since_sale = datediff("today", "last_sold_on")
    sale_probability = col("selling_days") / (datediff("last_sold_on", "opened") + 2)
    scored_df = salted_join(in_stock_df, stores_df, ["store_id"], "sku").select(
        *SHELF_KEY,
        "stock_level",
        "last_sold_on",
        days_since_sale.alias("silent_days"),
        sale_probability.alias("selling_chance"),
        F.pow(1 - sale_probability, days_since_sale).alias("silence_chance"),
    )
    return scored_df.filter(col("silence_chance") < significance)
