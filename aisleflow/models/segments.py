"""Cluster customers by recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
    transform,
)

from aisleflow.session import cached, materialize

FEATURE_COLUMNS = ("recency_days", "transactions", "spend")
# Centres are fitted to a grid with this many cells per standard deviation, each weighted by its customers.
GRID_STEPS = 100
# The grid doesn't grow with the customers, and a fixed layout gives the same centres on any cluster.
GRID_PARTITIONS = 8


def customer_traits(lines: DataFrame) -> DataFrame:
    """Per customer of the reportable lines: days since the last purchase, distinct transactions, and spend."""
    totals = lines.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_date"),
        count_distinct("transaction_id").alias("transactions"),
        F.sum("sales_retail").alias("spend"),
    )
    totals = materialize(totals, "customers")
    today = lit(totals.agg(F.max("last_date")).first()[0])
    return totals.select(
        "customer_id",
        datediff(today, "last_date").alias("recency_days"),
        "transactions",
        "spend",
    )


def customer_segments(lines: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """The traits with a ``segment`` from k-means on their standardised logarithms, numbered by rising mean spend."""
    customers = customer_traits(lines)
    point = _standardised_log_features(customers)
    cell = transform(
        point, lambda coordinate: rint(coordinate * GRID_STEPS) / GRID_STEPS
    ).alias("cell")
    grid = (
        customers.groupBy(cell)
        .count()
        .repartition(GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
    )
    with cached(grid.withColumn("features", array_to_vector(col("cell")))) as grid:
        clusters = min(segments, grid.count())
        if clusters < 2:
            return customers.withColumn("segment", lit(0))
        model = KMeans(
            k=clusters, seed=seed, weightCol="count", maxIter=100, tol=1 / GRID_STEPS
        ).fit(grid)

    clustered = model.transform(
        customers.withColumn("features", array_to_vector(point))
    )
    means = clustered.groupBy("prediction").agg(avg("spend").alias("spend")).collect()
    by_spend = [
        row.prediction
        for row in sorted(means, key=lambda row: (row.spend, row.prediction))
    ]
    segment = array_position(lit(by_spend), col("prediction")) - 1
    return clustered.select(*customers.columns, segment.cast("int").alias("segment"))


def _standardised_log_features(customers: DataFrame) -> Column:
    """A customer's point. A trait that varies by no more than floating-point noise is 0 for all."""
    logs = [log1p(name) for name in FEATURE_COLUMNS]
    moments = customers.agg(
        *(struct(avg(value), stddev_pop(value)) for value in logs)
    ).first()
    return array(
        *(
            (log - mean) / sd if sd and sd > 1e-9 else lit(0.0)
            for log, (mean, sd) in zip(logs, moments)
        )
    )
