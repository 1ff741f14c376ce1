"""Logistic regression for the probability that a well-stocked shelf will be low at its next stock count."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from aisleflow.gold.measures import LOW_STOCK_THRESHOLD, is_low
from aisleflow.operators.ordered import group_and_sort, total
from aisleflow.session import materialize
from aisleflow.silver.inventory import SHELF_KEY
from aisleflow.stock.movements import stock_movements


def build_risk_examples(
    sales: DataFrame, counts: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Build ``features`` and a ``went_low`` label for each stock count at or above the threshold with a next count.

    Features are the margin above the threshold and the shelf's averages over previous intervals: units sold, stock
    decrease and low-stock rate. They use no data from after the count, which avoids leakage.
    """
    intervals = materialize(stock_movements(sales, counts), "intervals")
    went_low = is_low("closing_level", threshold)
    with_history = group_and_sort(intervals, SHELF_KEY, ["from_time"]).before(
        intervals=total(lit(1)),
        sold=total(log1p("units_sold")),
        fallen=total(
            log1p(greatest(col("opening_level") - col("closing_level"), lit(0)))
        ),
        lows=total(went_low.cast("int")),
    )
    # Means shrink towards zero for shelves with little history; the shrinkage feature lets the model compensate.
    shrinkage = 1 / (zeroifnull("intervals") + 1)
    margin = log1p(least(col("opening_level") - threshold, lit(10 * threshold)))
    means = [zeroifnull(name) * shrinkage for name in ("sold", "fallen", "lows")]
    features = array(margin, margin**2, shrinkage, *means)
    return with_history.rows.filter(~is_low("opening_level", threshold)).select(
        *SHELF_KEY,
        col("from_time").alias("counted_at"),
        col("opening_level").alias("stock_level"),
        went_low.alias("went_low"),
        col("to_time").alias("next_counted_at"),
        features.alias("features"),
    )


def low_stock_risk(
    sales: DataFrame,
    counts: DataFrame,
    start: datetime,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Score the examples counted at or after ``start``, training only on those whose label was known before it."""
    examples = materialize(
        build_risk_examples(sales, counts, threshold), "examples"
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("went_low").cast("double"),
        }
    )
    training = examples.filter(col("next_counted_at") < lit(start))
    holdout = examples.filter(col("counted_at") >= lit(start))
    num_training, num_positive = training.agg(count("*"), count_if("went_low")).first()
    if 0 < num_positive < num_training:
        holdout = (
            LogisticRegression(regParam=1 / num_training, tol=1e-4)
            .fit(training)
            .transform(holdout)
        )
        risk = vector_to_array(col("probability"))[1]
    else:
        risk = lit((num_positive + 1) / (num_training + 2))
    return holdout.select(
        *SHELF_KEY, "counted_at", "stock_level", "went_low", risk.alias("risk")
    )
