"""Product reports built from reportable sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from aisleflow.functions.times import week_start
from aisleflow.operators.heavy_hitters import heavy_hitters
from aisleflow.operators.joins import lookup_join
from aisleflow.operators.ordered import group_and_sort, total
from aisleflow.operators.quantiles import exact_percentiles
from aisleflow.session import materialize


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs by revenue. A SKU is class A or B if the share of higher-ranked SKUs is below that class's cutoff."""
    revenues = materialize(
        lines.groupBy("sku").agg(F.round(F.sum("sales_retail"), 2).alias("revenue")),
        "revenues",
    )
    # Use decimals so that summation order can't change the class of a SKU exactly on a boundary.
    amount = col("revenue").try_cast("decimal(24, 2)")
    ranked = group_and_sort(
        revenues.withColumn("descending", -col("revenue")), [], ["descending", "sku"]
    ).before(skus_ahead=total(lit(1)), amount_ahead=total(amount))
    prior_sum = zeroifnull("amount_ahead")
    grand_total = col("whole")
    abc_class = (
        when(100 * prior_sum < a_percent * grand_total, "A")
        .when(100 * prior_sum < b_percent * grand_total, "B")
        .otherwise("C")
    )
    return ranked.rows.withColumn("whole", revenues.agg(F.sum(amount)).scalar()).select(
        "sku",
        "revenue",
        (zeroifnull("skus_ahead") + 1).alias("revenue_rank"),
        try_divide(
            (prior_sum + amount).cast("double"), grand_total.cast("double")
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def median_prices(lines: DataFrame) -> DataFrame:
    """Compute each SKU's exact ``median_price``, using the lower middle value for an even number of lines."""
    return exact_percentiles(lines, ["sku"], "unit_price", {"median_price": 50}).drop(
        "records"
    )


def price_outliers(lines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return lines priced above ``median * factor`` or below ``median / factor`` for their SKU."""
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    flagged = lookup_join(
        lines, median_prices(lines), ["sku"], "transaction_id"
    ).withColumn("direction", direction)
    outliers = flagged.filter(col("direction").isNotNull())
    return outliers.select(
        "transaction_id", "sku", "store_id", "unit_price", "median_price", "direction"
    )


def heavy_hitter_skus(lines: DataFrame, share_divisor: int = 200) -> DataFrame:
    """Find SKUs with at least ``1 / share_divisor`` of a week's units, without aggregating every SKU."""
    weekly = lines.select(
        week_start("sale_date").alias("week_start"), "sku", "sales_qty"
    )
    heavy_skus = heavy_hitters(weekly, "week_start", "sku", "sales_qty", share_divisor)
    return heavy_skus.select(
        "week_start",
        "sku",
        col("item_weight").alias("estimated_units"),
        col("group_weight").alias("week_units"),
    )
