"""Late-arriving sales metrics: how long until daily totals are complete and duplicates stop arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, greatest, lit, zeroifnull

from aisleflow.functions.lineage import LANDED_AT
from aisleflow.functions.times import MICROS_PER_DAY, micros_between, utc_day_number
from aisleflow.operators.joins import salted_join
from aisleflow.operators.ordered import group_and_sort, total
from aisleflow.session import materialize
from aisleflow.silver.sales import LINE_KEY, surviving_lines, valid_lines


def completeness_by_delay(raw_sales: DataFrame) -> DataFrame:
    """Count silver lines per store and arrival delay in UTC calendar days, with the cumulative share landed.

    A line that landed before its sale date, due to POS clock skew, counts as on time.
    """
    delay = greatest(
        utc_day_number(LANDED_AT) - utc_day_number("sale_timestamp"), lit(0)
    ).alias("delay_days")
    lines = surviving_lines(raw_sales).filter(col("sale_timestamp").isNotNull())
    delays = lines.groupBy("store_id", delay).agg(
        count("*").alias("line_count"), F.sum("sales_qty").alias("units")
    )
    store_window = Window.partitionBy("store_id")
    landed_share = F.sum("line_count").over(store_window.orderBy("delay_days")) / F.sum(
        "line_count"
    ).over(store_window)
    return delays.withColumn("landed_share", landed_share)


def duplicates_by_delay(raw_sales: DataFrame) -> DataFrame:
    """Count valid lines that duplicate a key from an earlier delivery, by whole days since the key first landed.

    ``this_late_or_later`` is an upper bound on the duplicates that a deduplication window of that many days would miss.
    """
    deliveries = valid_lines(raw_sales).groupBy(*LINE_KEY, LANDED_AT).count()
    arrival_times = (
        valid_lines(raw_sales)
        .groupBy(*LINE_KEY)
        .agg(F.min(LANDED_AT).alias("first"), F.max(LANDED_AT).alias("last"))
    )
    redelivered = salted_join(
        deliveries,
        arrival_times.filter(col("first") < col("last")),
        LINE_KEY,
        LANDED_AT,
        salts=4,
    )
    delay = call_function(
        "div", micros_between("first", LANDED_AT), lit(MICROS_PER_DAY)
    ).alias("delay_days")
    delays = (
        redelivered.filter(col("first") < col(LANDED_AT))
        .groupBy(delay)
        .agg(F.sum("count").alias("copies"))
    )
    cumulative_df = (
        group_and_sort(materialize(delays, "delays"), [], ["delay_days"])
        .after(later=total(col("copies")))
        .rows
    )
    return cumulative_df.select(
        "delay_days",
        "copies",
        (col("copies") + zeroifnull("later")).alias("this_late_or_later"),
    )
