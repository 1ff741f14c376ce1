"""Mix sources to target weights by upsampling or downsampling their documents.

A source's sampling *rate* is its target divided by its total token count. Each document is emitted floor(rate) times,
plus once more with probability equal to the fractional part, determined by a hash of its id. Texts aren't shuffled
unless there are too many sources to broadcast, and the table of sources is never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from aisleflow.llm.columns import unnest_row, word_count, nest_row
from aisleflow.operators.joins import lookup_join
from aisleflow.operators.ordered import group_and_sort, total
from aisleflow.session import materialize, temporary_tables

MAX_REPEATS = 3
# A small source can miss its target by chance. Try up to this many draws and use the first within tolerance.
MAX_DRAWS = 128
TARGET_TOLERANCE = 0.02

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cycling_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sorted_sources = group_and_sort(
            sources.withColumn("is_null", col("source").isNull()),
            [],
            ["is_null", "source"],
        )
        cycle_index = coalesce("earlier", lit(0)) % len(cycle)
        weight = get(lit([float(weight) for weight in cycle]), cycle_index.cast("int"))
        return sorted_sources.before(earlier=total(lit(1))).rows.select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def measure_documents(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size``. Size defaults to the word count; null becomes 0."""
    size = (
        word_count(col("text"))
        if size is None
        else coalesce(size.cast("bigint"), lit(0))
    )
    return materialize(
        documents.select("doc_id", "source", size.alias("size")), "sizes"
    )


def plan_mixture(
    sizes: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    max_draws: int = MAX_DRAWS,
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` for each ``source`` in ``sizes``.

    ``budget`` times the total token count is allocated by weight. Targets are capped at ``max_repeats`` times the source
    size, and the excess is redistributed until none exceeds its cap; if all are capped, the mixture stays under budget.
    A null source is treated like any other. Sources with no tokens or no positive weight get a rate of 0.
    """
    if budget < 0 or max_repeats < 1 or max_draws < 1:
        raise ValueError(
            "The budget can't be negative, and there has to be a repeat and a draw"
        )
    with temporary_tables(sizes.sparkSession) as persist_result:
        sources = materialize(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
        )
        weighted = materialize(
            weighting(sources).withColumn("weight", greatest("weight", lit(0.0))),
            "weights",
        )
        cap = max_repeats * col("source_size")
        targets = weighted.withColumn(
            "target", _allocate_capped_budget(weighted, budget, cap)
        )
        rates = targets.withColumn(
            "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
        )
        return persist_result(_select_seeds(rates, sizes, seed, max_draws), "mixture")


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each row's source, and the number of ``copies`` to emit."""
    return unnest_row(_join_plan(documents, plan), "source_size", "target", "copies")


def mix_sources(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row unchanged as many times as planned. The result is deterministic regardless of partitioning.

    Rows whose source isn't in the plan are dropped. Rows with the same source and id, even a null id, get the same draw.
    """
    planned = _join_plan(documents, plan)
    return unnest_row(
        planned.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _allocate_capped_budget(sources: DataFrame, budget: float, cap: Column) -> Column:
    """Allocate by water-filling: raise the tokens per unit weight until uncapped sources use the remaining budget."""
    token_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    tokens_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= tokens_per_weight * weight
        aggs = [
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ]
        n_capped, capped_tokens, uncapped_weight = (
            sources.filter(weight > 0).agg(*aggs).first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return least(cap, tokens_per_weight * weight)
        tokens_per_weight = max(
            tokens_per_weight, (token_budget - (capped_tokens or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _select_seeds(
    rates: DataFrame, sizes: DataFrame, seed: int, max_draws: int
) -> DataFrame:
    """Select each source's seed from its first draw within tolerance of the target, falling back to the closest."""

    def select_best_draws(sources: DataFrame, n_draws: int) -> DataFrame:
        rows = lookup_join(
            _with_join_key(sizes).drop("source"),
            _with_join_key(sources.select(*rates.columns)),
            ["key"],
            "doc_id",
        )
        draws = rows.withColumn("draw", explode(sequence(lit(1), lit(n_draws))))
        by_draw = draws.withColumn("seed", xxhash64(lit(seed), "draw")).groupBy(
            *rates.columns, "draw", "seed"
        )
        sample_sizes = by_draw.agg(F.sum(col("size") * _copy_count()).alias("taken"))
        excess_error = greatest(
            F.abs(col("taken") - col("target")) - TARGET_TOLERANCE * col("target"),
            lit(0.0),
        )
        return sample_sizes.groupBy(*rates.columns).agg(
            F.min(struct(excess_error.alias("miss"), "draw", "seed")).alias("best")
        )

    first_draws = materialize(select_best_draws(rates, 1), "first-draws")
    within_tolerance = col("best.miss") == 0
    return (
        first_draws.filter(within_tolerance)
        .union(select_best_draws(first_draws.filter(~within_tolerance), max_draws))
        .select(*rates.columns, "best.seed")
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    """Wrap the source in a struct to add a null-safe join ``key``."""
    return df.withColumn("key", struct("source"))


def _join_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    rows = nest_row(documents, doc_id=col("doc_id"), key=struct("source"))
    planned = lookup_join(rows, _with_join_key(plan), ["key"], "doc_id", "left")
    return planned.withColumn("copies", coalesce(_copy_count(), lit(0)))


def _copy_count() -> Column:
    """Return the number of copies to emit for a ``doc_id``, given its source's ``rate`` and ``seed``."""
    uniform = shiftrightunsigned(xxhash64("seed", "doc_id"), 11) / 2**53
    base_copies = floor("rate")
    return (base_copies + (uniform < col("rate") - base_copies).cast("int")).cast("int")
