"""Sales feed consistency checks: line reconciliation, conflicting duplicates and basket total mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    forall,
    lit,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from aisleflow.functions.lineage import LANDED_AT, SOURCE_FILE
from aisleflow.functions.numbers import is_finite, sum_or_zero
from aisleflow.functions.times import utc_date
from aisleflow.quality.quarantine import first_failed_rule
from aisleflow.silver.sales import (
    LINE_KEY,
    LINE_VALUES,
    line_rules,
    sales_lines,
    surviving_lines,
    typed_baskets,
    valid_lines,
)

# Differences of up to half a cent are treated as POS rounding.
TOTAL_TOLERANCE = 0.005


def reconcile_sales(raw_sales: DataFrame) -> DataFrame:
    """Reconcile raw sales lines into invalid, duplicate and kept counts, per store and landing date.

    ``anonymous_revenue`` is the value of the lines that silver rejects only because they have no customer.
    """
    rules = line_rules()
    is_valid = first_failed_rule(rules).isNull()
    has_customer = rules.pop("no_customer")
    is_anonymous = (
        ~has_customer & first_failed_rule(rules).isNull() & is_finite("unit_price")
    )
    group_cols = ["store_id", utc_date(LANDED_AT).alias("landed_date")]

    raw_lines = sales_lines(raw_sales).select(
        *group_cols,
        (zeroifnull("position") == 0).alias("opens_basket"),
        is_valid.alias("is_valid"),
        when(is_anonymous, col("sales_retail")).alias("anonymous"),
    )
    deduplicated_lines = surviving_lines(raw_sales).select(
        *group_cols, col("sales_qty").alias("kept_qty")
    )
    return (
        raw_lines.unionByName(deduplicated_lines, allowMissingColumns=True)
        .groupBy("store_id", "landed_date")
        .agg(
            count_if("opens_basket").alias("baskets"),
            count("is_valid").alias("raw_lines"),
            count_if(~col("is_valid")).alias("invalid_lines"),
            (count_if("is_valid") - count("kept_qty")).alias("duplicate_lines"),
            count("kept_qty").alias("kept_lines"),
            sum_or_zero("kept_qty").alias("kept_units"),
            sum_or_zero("anonymous").alias("anonymous_revenue"),
        )
    )


def find_conflicting_duplicates(raw_sales: DataFrame) -> DataFrame:
    """Find sales keys whose valid duplicates have conflicting values, where deduplication loses information."""
    # Grouping sets give one row per version and one per delivery of each key, which avoids distinct counts.
    grouping_sets = [[*LINE_KEY, *LINE_VALUES], [*LINE_KEY, LANDED_AT]]
    group_counts = (
        valid_lines(raw_sales)
        .groupingSets(grouping_sets, *LINE_KEY, *LINE_VALUES, LANDED_AT)
        .count()
    )
    is_version = col("sales_qty").isNotNull()
    key_stats = group_counts.groupBy(*LINE_KEY).agg(
        F.sum(when(is_version, col("count"))).alias("copies"),
        count_if(is_version).alias("versions"),
        count_if(~is_version).alias("deliveries"),
        F.min("sales_qty").alias("min_qty"),
        F.max("sales_qty").alias("max_qty"),
        F.min(LANDED_AT).alias("first_landed_at"),
        F.max(LANDED_AT).alias("last_landed_at"),
    )
    return key_stats.filter(col("versions") > 1)


def find_total_mismatches(
    raw_sales: DataFrame, tolerance: float = TOTAL_TOLERANCE
) -> DataFrame:
    """Find baskets whose reported total differs from the sum of their raw items by more than ``tolerance``.

    Baskets with missing or non-finite values in their total or items are skipped.
    """
    baskets = typed_baskets(raw_sales).select(
        SOURCE_FILE, "transaction_id", "store_id", "payload.*"
    )
    is_complete = forall(
        "items", lambda item: item["qty"].isNotNull() & is_finite(item["price"])
    )
    # Adding in sorted order makes the floating-point sum independent of the order of the items.
    amounts = sort_array(transform("items", lambda item: item["qty"] * item["price"]))
    basket_totals = baskets.filter(
        is_finite("total") & (size("items") > 0) & is_complete
    ).withColumn(
        "item_sum", aggregate(amounts, lit(0.0), lambda acc, amount: acc + amount)
    )
    difference = col("total") - col("item_sum")
    return basket_totals.filter(F.abs(difference) > tolerance).select(
        col(SOURCE_FILE).alias("source_file"),
        "transaction_id",
        "store_id",
        "total",
        F.round("item_sum", 2).alias("item_sum"),
        F.round(difference, 2).alias("difference"),
    )
