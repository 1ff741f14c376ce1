"""Demand rates and forecasts from reportable sales lines.

Each model is a weighted sum or a median of daily totals, so all stores and shelves are fitted at once with standard
aggregations, and window partitions are bounded by the number of calendar days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    log,
    median,
    pmod,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from aisleflow.functions.numbers import sum_or_zero
from aisleflow.operators.joins import salted_join
from aisleflow.session import materialize
from aisleflow.silver.inventory import SHELF_KEY

# Units sold at which a store's own weekly seasonality has the same weight as the chain-wide prior.
SEASONALITY_PRIOR_UNITS = 2_000
# When estimating seasonality, cap daily units at this multiple of the store's median over days with sales.
SPIKE_LIMIT = 3


def intermittent_rates(lines: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate daily demand per shelf with Croston's method: smoothed demand size over smoothed demand interval."""
    daily = materialize(
        lines.groupBy(*SHELF_KEY, "sale_date").agg(F.sum("sales_qty").alias("size")),
        "selling-days",
    )
    day_before_first_sale = daily.agg(date_sub(F.min("sale_date"), 1)).scalar()
    newest_first = Window.partitionBy(*SHELF_KEY).orderBy(desc("sale_date"))
    days = daily.withColumns(
        {
            "previous": lead("sale_date").over(newest_first),
            "later_days": row_number().over(newest_first) - 1,
        }
    )
    # Closed-form exponential smoothing: weights decay with each later selling day; the first starts at 1, not alpha.
    weight = F.pow(1 - alpha, "later_days") * when(isnull("previous"), 1.0).otherwise(
        alpha
    )
    gaps = days.withColumn(
        "gap", datediff("sale_date", coalesce("previous", day_before_first_sale))
    )
    smoothed = gaps.groupBy(*SHELF_KEY).agg(
        count("*").alias("selling_days"),
        F.sum(weight * col("size")).alias("smoothed_size"),
        F.sum(weight * col("gap")).alias("smoothed_gap"),
    )
    return smoothed.withColumn(
        "daily_demand", col("smoothed_size") / col("smoothed_gap")
    )


def price_elasticity(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Regress log quantity on log price for each SKU with at least ``min_lines`` lines and two distinct prices."""
    log_quantity = log("sales_qty")
    log_price = log("unit_price")
    fits = (
        lines.filter(col("unit_price") > 0)
        .groupBy("sku")
        .agg(
            count("*").alias("line_count"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
    )
    return fits.filter(col("price_varies") & (col("line_count") >= min_lines)).drop(
        "price_varies"
    )


def store_forecast(
    lines: DataFrame, start: date, days: int = 14, level_days: int = 42
) -> DataFrame:
    """Forecast each store's daily units from ``start``, training only on earlier lines.

    The forecast is the store's level times the weekday's share of weekly units. The level is a median over the last
    ``level_days``, so it is robust to promotions and closures. ``naive_units`` repeats the week before ``start``.
    """
    offset = datediff("sale_date", lit(start)).alias("offset")
    daily = materialize(
        lines.groupBy("store_id", offset).agg(F.sum("sales_qty").alias("units")),
        "store-days",
    )
    is_training = col("offset") < 0
    weekday = pmod("offset", 7)

    store_window = Window.partitionBy("store_id")
    weekday_window = Window.partitionBy("store_id", weekday)
    capped = least("units", SPIKE_LIMIT * median("units").over(store_window))
    training = daily.filter(is_training).withColumn("capped", capped)
    first_sale_offsets = training.groupBy("store_id").agg(
        F.min("offset").alias("opened")
    )
    date_spine = first_sale_offsets.withColumn(
        "offset", explode(sequence("opened", lit(days - 1)))
    )
    selling_days = training.unionByName(
        daily.filter(~is_training), allowMissingColumns=True
    )
    series = date_spine.join(selling_days, ["store_id", "offset"], "left")

    prior_units = SEASONALITY_PRIOR_UNITS * _chain_weekday_share(training, weekday)
    weekday_units = zeroifnull(F.sum("capped").over(weekday_window))
    share = (weekday_units + prior_units) / (
        F.sum("capped").over(store_window) + SEASONALITY_PRIOR_UNITS
    )
    units = zeroifnull("units")
    level = median(
        when(col("offset").between(-level_days, -1), units / col("share"))
    ).over(store_window)
    naive_units = F.sum(when(col("offset").between(-7, -1), units).otherwise(0)).over(
        weekday_window
    )
    fitted = series.withColumns(
        {"share": share, "naive_units": naive_units}
    ).withColumn("level", level)
    return fitted.filter(~is_training).select(
        "store_id",
        date_add(lit(start), "offset").alias("sale_date"),
        units.alias("actual_units"),
        "naive_units",
        (col("level") * col("share")).alias("predicted_units"),
    )


def shelf_forecast(
    lines: DataFrame, start: date, half_life_days: float = 42.0
) -> DataFrame:
    """Forecast each shelf's units for the week beginning at ``start``, training only on earlier lines.

    The daily rate is an exponentially weighted mean over all days since the store's first sale.
    """
    age = datediff(lit(start), "sale_date")
    quantity = col("sales_qty")
    decay = 0.5 ** (1 / half_life_days)
    shelves = lines.groupBy(*SHELF_KEY).agg(
        sum_or_zero(when(age.between(-6, 0), quantity)).alias("actual_units"),
        sum_or_zero(when(age.between(1, 7), quantity)).alias("last_week_units"),
        F.sum(when(age > 0, quantity * F.pow(decay, age - 1))).alias("faded_units"),
        F.max(age).alias("oldest_age"),
    )
    shelves = materialize(shelves.filter(col("oldest_age") > 0), "shelf-units")
    stores = shelves.groupBy("store_id").agg(
        greatest(F.max("oldest_age"), lit(7)).alias("trading_days")
    )
    total_weight = (1 - F.pow(decay, "trading_days")) / (1 - decay)
    predicted = (7 * col("faded_units") / total_weight).alias("predicted_units")
    fitted = salted_join(shelves, stores, ["store_id"], "sku")
    return fitted.select(*SHELF_KEY, "actual_units", "last_week_units", predicted)


def _chain_weekday_share(training: DataFrame, weekday: Column) -> Column:
    """Return the chain-wide share of units for each row's weekday. Add-one smoothing keeps it above zero."""
    units_by_weekday = dict(training.groupBy(weekday).sum("capped").collect())
    smoothed = [units_by_weekday.get(day, 0.0) + 1 for day in range(7)]
    return get(lit([day_units / sum(smoothed) for day_units in smoothed]), weekday)
