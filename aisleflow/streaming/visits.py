"""Sessionize streaming baskets into visits per customer and store.

Spark's session windows need a watermark, which would drop late baskets and delay the most recent visits. Instead, each
batch recomputes only the stored visits that its baskets can affect. Baskets are partitioned by day, so a late basket
requires reading only the surrounding days.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Unpack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aisleflow.functions.times import SECONDS_PER_DAY, micros_between, utc_day_number
from aisleflow.operators.joins import salted_join
from aisleflow.operators.ordered import nearest_non_null, group_and_sort
from aisleflow.session import cached
from aisleflow.silver.jobs import bronze_feed
from aisleflow.silver.sales import timestamped_baskets
from aisleflow.streaming.days import (
    collect_distinct_days,
    collect_days_in_window,
    explode_epoch_days,
    shift_timestamp,
)
from aisleflow.streaming.runner import RunOptions, follow
from aisleflow.tables import BatchId, Warehouse
from aisleflow.tables.snapshot import weekly_partition_expr

VISITS_TABLE = "customer_visits"
VISITOR_KEY = ["customer_id", "store_id"]
VISIT_SCHEMA = "customer_id string, store_id string, visit_start timestamp, visit_end timestamp, transactions bigint"
SESSION_GAP = timedelta(minutes=30)
# Maximum number of day ranges in the filter on stored visits.
MAX_DAY_RANGES = 16


def sessionize_baskets(
    baskets: DataFrame, longest_pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per visit with its distinct transaction count. A gap over ``longest_pause`` starts a new visit."""
    within_gap = micros_between(
        "previous", "sale_timestamp"
    ) <= longest_pause // timedelta(microseconds=1)
    new_visit_start = when(~within_gap.eqNullSafe(True), col("sale_timestamp"))
    ordered_baskets = (
        group_and_sort(baskets, VISITOR_KEY, ["sale_timestamp", "transaction_id"])
        .before(previous=nearest_non_null(col("sale_timestamp")))
        .before(earlier_start=nearest_non_null(new_visit_start))
    )
    visits = ordered_baskets.rows.groupBy(
        *VISITOR_KEY, coalesce(new_visit_start, "earlier_start").alias("visit_start")
    )
    return visits.agg(
        F.max("sale_timestamp").alias("visit_end"),
        count_distinct("transaction_id").alias("transactions"),
    )


def start_visits(
    warehouse: Warehouse,
    longest_pause: timedelta = SESSION_GAP,
    **options: Unpack[RunOptions],
) -> StreamingQuery:
    """Incrementally update the visits table. A late basket is assigned by event time and may merge two visits."""
    feed = bronze_feed(warehouse, "sales").transform(
        lambda raw: timestamped_baskets(raw)
        .select(*VISITOR_KEY, "sale_timestamp", "transaction_id")
        .dropna()
    )
    basket_table = warehouse.append_table(f"{VISITS_TABLE}_baskets")
    visits = warehouse.snapshot_table(
        VISITS_TABLE, slice_by=weekly_partition_expr("visit_start")
    )
    visits.create(StructType.fromDDL(VISIT_SCHEMA))

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df.distinct()) as new_baskets:
            basket_table.append(new_baskets, batch, by_day="sale_timestamp")
            days = collect_days_in_window(
                new_baskets, "sale_timestamp", longest_pause, longest_pause
            )
            batch_intervals = _affected_intervals(
                basket_table.read_batch(batch), longest_pause
            )
            with cached(
                _find_overlapping_visits(visits.read(), batch_intervals, days)
            ) as affected_visits:
                # Every earlier basket belongs to a stored visit, so the affected visits cover all baskets to reprocess.
                visit_intervals = _explode_intervals_by_day(
                    affected_visits, "visit_start", "visit_end"
                )
                candidate_baskets = basket_table.read_days(
                    sorted({*days, *collect_distinct_days(visit_intervals)})
                ).filter(~basket_table.came_with(batch))
                with cached(
                    _find_overlapping_baskets(candidate_baskets, visit_intervals)
                ) as old_baskets:
                    recomputed_visits = sessionize_baskets(
                        new_baskets.unionByName(old_baskets), longest_pause
                    ).withColumn("is_new", lit(True))
                    visits.merge(
                        recomputed_visits.unionByName(
                            affected_visits.withColumn("is_new", lit(False))
                        ),
                        _apply_changes,
                        batch,
                    )

    return follow(
        feed, visits, write_batch, warehouse.checkpoint(VISITS_TABLE), **options
    )


def _explode_intervals_by_day(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each visitor interval into one row per ``day``, with its full bounds as ``earliest`` and ``latest``."""
    return df.select(
        *VISITOR_KEY, explode_epoch_days(start_col, end_col), start_col, end_col
    ).toDF(*VISITOR_KEY, "day", "earliest", "latest")


def _affected_intervals(baskets: DataFrame, gap: timedelta) -> DataFrame:
    """Return one interval per visitor and day, covering all timestamps within ``gap`` of their baskets."""
    intervals = baskets.withColumns(
        {
            "from": shift_timestamp("sale_timestamp", -gap),
            "to": shift_timestamp("sale_timestamp", gap),
        }
    )
    grouped = _explode_intervals_by_day(intervals, "from", "to").groupBy(
        *VISITOR_KEY, "day"
    )
    return grouped.agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def _find_overlapping_visits(
    visits: DataFrame, intervals: DataFrame, days: list[int]
) -> DataFrame:
    """Return visits that overlap an interval. Filtering on ``days`` lets the scan skip other weeks' files."""
    range_predicates = [
        (col("visit_end") >= timestamp_seconds(lit(first_day * SECONDS_PER_DAY)))
        & (
            col("visit_start")
            < timestamp_seconds(lit((last_day + 1) * SECONDS_PER_DAY))
        )
        for first_day, last_day in _day_ranges(days)
    ]
    candidate_visits = visits.filter(
        reduce(or_, range_predicates, lit(False))
    ).withColumn("day", explode_epoch_days("visit_start", "visit_end"))
    # The session gap limits the number of visits per visitor and day, so the join key is not skewed.
    return _filter_overlapping(
        candidate_visits, "visit_start", "visit_end", intervals, salts=1
    )


def _find_overlapping_baskets(baskets: DataFrame, intervals: DataFrame) -> DataFrame:
    baskets_with_day = baskets.withColumn("day", utc_day_number("sale_timestamp"))
    return _filter_overlapping(
        baskets_with_day, "sale_timestamp", "sale_timestamp", intervals, salts=4
    )


def _day_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Group sorted days into at most ``MAX_DAY_RANGES`` inclusive ranges, splitting at the largest gaps."""
    gaps = sorted(
        (gap for gap in pairwise(days) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *days[:1],
            *days[-1:],
            *(day for gap in gaps[: MAX_DAY_RANGES - 1] for day in gap),
        ]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _filter_overlapping(
    df: DataFrame, start_col: str, end_col: str, intervals: DataFrame, salts: int
) -> DataFrame:
    """Return the distinct rows that overlap an interval for the same visitor and day, dropping the ``day`` column."""
    joined = salted_join(df, intervals, [*VISITOR_KEY, "day"], start_col, salts=salts)
    overlaps = (col(end_col) >= col("earliest")) & (col(start_col) <= col("latest"))
    return joined.filter(overlaps).select(*df.columns).drop("day").distinct()


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged = stored.join(
        changes.filter(~col("is_new")), [*VISITOR_KEY, "visit_start"], "left_anti"
    )
    return unchanged.unionByName(changes.filter("is_new").drop("is_new"))
