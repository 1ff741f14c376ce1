"""Time series operators: as-of joins, runs of equal values (gaps and islands), and totals between observations.

They avoid range joins by sorting each key's rows into one timeline, so the work is linear in the input. The keys
are scanned an extra time to detect large groups, so the input should come from materialized tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from aisleflow.functions.numbers import sum_or_zero
from aisleflow.operators.ordered import nearest_non_null, group_and_sort


def as_of_join(
    events: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    observed_at_col: str,
) -> DataFrame:
    """Left join each event to the latest observation with the same key at or before the event time.

    Observations must be unique by key and time, with no nulls in those columns.
    """
    value_cols = [name for name in observations.columns if name not in keys]
    event_cols = [name for name in events.columns if name not in keys]
    # Nulls sort first, so an observation precedes events with the same timestamp. The hash tiebreaker lets those
    # events be split across blocks.
    timeline = observations.select(
        *keys, col(observed_at_col).alias("_time"), struct(*value_cols).alias("_seen")
    )
    timeline = timeline.unionByName(
        events.select(
            *keys,
            col(event_time_col).alias("_time"),
            F.hash(*event_cols).alias("_tie"),
            *event_cols,
        ),
        allowMissingColumns=True,
    )
    matched = (
        group_and_sort(timeline, keys, ["_time", "_tie"])
        .before(_match=nearest_non_null(col("_seen")))
        .rows
    )
    return matched.filter(col("_seen").isNull()).select(*events.columns, "_match.*")


def runs(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Collapse each run of a key's consecutive observations with equal ``state_cols`` (null-safe) into one row.

    The result has the keys, the state columns, ``started_at``, ``ended_at`` (the next run's start, or null) and the
    aggregates in ``aggs``. Observations must be unique by key and time.
    """
    current_state = struct(*state_cols)
    change_time = when(~current_state.eqNullSafe(col("_next_state")), col("_next_time"))
    lookahead_df = (
        group_and_sort(observations, keys, [time_col])
        .after(
            _next_time=nearest_non_null(col(time_col)),
            _next_state=nearest_non_null(current_state),
        )
        .after(_later_end=nearest_non_null(change_time))
        .rows
    )
    by_run = lookahead_df.withColumn(
        "_end", coalesce(change_time, "_later_end")
    ).groupBy(*keys, *state_cols, "_end")
    return by_run.agg(
        F.min(time_col).alias("started_at"), col("_end").alias("ended_at"), *aggs
    ).drop("_end")


def totals_between(
    observations: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    level_col: str,
    amount_col: str,
) -> DataFrame:
    """Sum the events' ``amount_col`` over each interval between consecutive observations of a key.

    Both DataFrames must have the keys and ``time_col``. Intervals exclude their start and include their end. The
    result has the keys, ``from_time``, ``to_time``, ``opening_level``, ``closing_level`` and ``amount_col``. Any other
    event columns are only used to break ties between events with the same timestamp.
    """
    # A signed 32-bit hash is below 2**31, so events at an observation's timestamp fall in the interval it closes.
    timeline = events.select(
        *keys, time_col, amount_col, F.hash(*events.columns).alias("_tie")
    ).unionByName(
        observations.select(*keys, time_col, level_col, lit(2**31).alias("_tie")),
        allowMissingColumns=True,
    )
    observed_at = when(col(level_col).isNotNull(), col(time_col))
    with_interval_start = group_and_sort(timeline, keys, [time_col, "_tie"]).before(
        from_time=nearest_non_null(observed_at),
        opening_level=nearest_non_null(col(level_col)),
    )
    return (
        with_interval_start.rows.filter(col("from_time").isNotNull())
        .groupBy(*keys, "from_time", "opening_level")
        .agg(
            F.max(observed_at).alias("to_time"),
            F.max(level_col).alias("closing_level"),
            sum_or_zero(amount_col).alias(amount_col),
        )
        .filter(col("to_time").isNotNull())
        .select(
            *keys, "from_time", "to_time", "opening_level", "closing_level", amount_col
        )
    )
