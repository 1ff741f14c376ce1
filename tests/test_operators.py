"""Tests comparing generic operators with brute-force results. Small block and chunk sizes exercise every split path."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aisleflow.operators.components import connected_components
from aisleflow.operators.cooccurrence import frequent_pairs, frequent_sets
from aisleflow.operators.heavy_hitters import heavy_hitters
from aisleflow.operators.joins import BROADCAST_BYTES_SETTING, lookup_join, salted_join
from aisleflow.operators.merge import upsert_by_version, merge_totals
from aisleflow.operators.ordered import (
    running_max,
    nearest_non_null,
    group_and_sort,
    total,
)
from aisleflow.operators.quantiles import exact_percentiles
from aisleflow.operators.spreading import explode_range
from aisleflow.operators.timeline import as_of_join, runs, totals_between
from aisleflow.session import default_settings
from tests.builders import create_df
from tests.support import assert_same_rows

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + list("abcdefg")


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_span_block_boundaries(spark, tiny_blocks, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), position, rng.choice([None] * 9 + [1, 5, -3]))
        for position in range(400)
    ]
    value = col("value")
    groups = group_and_sort(
        create_df(spark, "key place value", rng.sample(rows, len(rows))),
        keys,
        ["place"],
    )
    result_df = (
        groups.before(
            sum=total(value), top=running_max(value), last=nearest_non_null(value)
        )
        .after(next=nearest_non_null(value))
        .rows
    )

    expected = []
    for key, position, current_value in rows:
        group = [
            (pos, val)
            for other_key, pos, val in rows
            if val is not None and (other_key == key or not keys)
        ]
        preceding = [val for pos, val in group if pos < position]
        following = [val for pos, val in group if pos > position]
        aggregates = (
            (sum(preceding), max(preceding), preceding[-1])
            if preceding
            else (None, None, None)
        )
        expected.append(
            (
                key,
                position,
                current_value,
                *aggregates,
                following[0] if following else None,
            )
        )
    assert_same_rows(result_df, expected)


def test_as_of_join_includes_exact_timestamp_matches(spark):
    events_df = create_df(
        spark,
        "key at",
        [("a", 0), ("a", 1), ("a", 1), ("a", 9), ("a", None), ("b", 5), (None, 5)],
    )
    observations_df = create_df(
        spark, "key seen level", [("a", 1, 10), ("a", 4, None), ("a", 10, 30)]
    )
    nulls = (None, None)
    matches = [("a", 1, 1, 10), ("a", 1, 1, 10), ("a", 9, 4, None)]
    unmatched = [
        ("a", 0, *nulls),
        ("a", None, *nulls),
        ("b", 5, *nulls),
        (None, 5, *nulls),
    ]
    assert_same_rows(
        as_of_join(events_df, observations_df, ["key"], "at", "seen"),
        matches + unmatched,
    )


def test_runs_treat_null_as_a_state(spark):
    observations_df = create_df(
        spark,
        "key at state",
        [("a", 1, None), ("a", 2, None), ("a", 3, "x"), ("a", 4, None)],
    )
    expected = [("a", None, 1, 3, 2), ("a", "x", 3, 4, 1), ("a", None, 4, None, 1)]
    assert_same_rows(
        runs(observations_df, ["key"], "at", ["state"], F.count("*")), expected
    )


def test_intervals_exclude_their_start_and_include_their_end(spark):
    observations_df = create_df(
        spark, "key at level", [("a", 2, 20), ("a", 5, 10), ("a", 7, 0), ("b", 1, 1)]
    )
    events_df = create_df(
        spark, "key at sold", [("a", ts, 2**ts) for ts in (1, 2, 3, 5, 8)]
    )
    expected = [("a", 2, 5, 20, 10, 8 + 32), ("a", 5, 7, 10, 0, 0)]
    assert_same_rows(
        totals_between(observations_df, events_df, ["key"], "at", "level", "sold"),
        expected,
    )


def test_percentiles_are_exact(spark, tiny_blocks):
    rng = random.Random(2)
    rows = [(rng.choice(SKEWED_KEYS), rng.randrange(-40, 40)) for _ in range(500)]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(pct * len(values) / 100) - 1]
                for pct in percentiles.values()
            ),
        )
        for key, values in group_by_key(rows).items()
    ]
    with_null_df = create_df(spark, "key value", [*rows, ("a", None)])
    assert_same_rows(
        exact_percentiles(with_null_df, ["key"], "value", percentiles), expected
    )


@pytest.mark.parametrize(
    ("join", "limit"), [(salted_join, "0"), (lookup_join, "0"), (lookup_join, "1000")]
)
def test_salted_and_lookup_joins_match_standard_join(spark, join, limit):
    skewed_df = create_df(
        spark, "key id", [(SKEWED_KEYS[i % len(SKEWED_KEYS)], i) for i in range(200)]
    )
    lookup_df = create_df(
        spark, "key name", [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "none")]
    )
    with default_settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        for how in ("inner", "left"):
            assert_same_rows(
                join(skewed_df, lookup_df, ["key"], "id", how),
                skewed_df.join(lookup_df, "key", how),
            )


def test_explode_range_is_contiguous_across_chunks(spark):
    lengths = [("a", 1), ("b", 4), ("c", 9)]
    expected = [(key, length, i) for key, length in lengths for i in range(length)]
    assert_same_rows(
        explode_range(
            create_df(spark, "key length", lengths), "length", "number", piece_size=4
        ),
        expected,
    )


def test_upsert_by_version_reports_outcome_per_row(spark):
    target_df = create_df(
        spark,
        "key version value",
        [("old", 2, "t"), ("same", 2, "t"), ("new", 2, "t"), ("alone", 2, "t")],
    )
    source_df = create_df(
        spark,
        "key version value",
        [("old", 1, "s"), ("same", 2, None), ("new", 3, "s"), ("first", 1, "s")],
    )
    assert_same_rows(
        upsert_by_version(target_df, source_df, ["key"], "version"),
        [
            ("old", 2, "t", "stale"),
            ("same", 2, None, "updated"),
            ("new", 3, "s", "updated"),
            ("alone", 2, "t", "untouched"),
            ("first", 1, "s", "inserted"),
        ],
    )


def test_merge_totals_matches_null_keys(spark):
    target_df = create_df(
        spark, "key units last run", [(None, 1, 9, "old"), ("a", 2, 1, "old")]
    )
    source_df = create_df(
        spark, "key units last run", [(None, 10, 3, None), ("b", 20, 2, "new")]
    )
    expected = [(None, 11, 9, None), ("a", 2, 1, "old"), ("b", 20, 2, "new")]
    assert_same_rows(
        merge_totals(target_df, source_df, ["key"], greatest=["last"], newest=["run"]),
        expected,
    )


def generate_basket_items(
    seed: int, num_items: int, basket_sizes: list[int]
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    baskets = [rng.sample(range(num_items), size) for size in basket_sizes]
    return [
        (f"b{i}", f"i{item}") for i, basket in enumerate(baskets) for item in basket
    ]


def count_itemsets(basket_items: list[tuple[str, str]], size: int) -> Counter:
    return Counter(
        itemset
        for items in group_by_key(basket_items).values()
        for itemset in combinations(sorted(items), size)
    )


@pytest.mark.parametrize("min_count", [1, 2, 5, 20])
def test_pair_counts_are_exact_with_large_baskets(spark, min_count):
    basket_items = generate_basket_items(
        min_count, 25, [1, 2, 3, 4] * 20 + [5, 9, 9, 16, 24] * 10
    )
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(basket_items, 2).items()
        if count >= min_count
    ]
    assert expected
    assert_same_rows(
        frequent_pairs(
            create_df(spark, "basket item", basket_items), min_count, chunk_items=4
        ),
        expected,
    )


def test_oversized_basket_is_counted_without_generating_all_pairs(spark):
    oversized_df = spark.range(200_000).select(
        lit("huge").alias("basket"), col("id").cast("string").alias("item")
    )
    normal_df = create_df(
        spark,
        "basket item",
        [(f"b{i}", item) for i in range(4) for item in ("1", "2", "3")],
    )
    expected = [
        (list(items), 5) for size in (2, 3) for items in combinations("123", size)
    ]
    assert_same_rows(
        frequent_pairs(oversized_df.union(normal_df), 5),
        [("1", "2", 5), ("1", "3", 5), ("2", "3", 5)],
    )
    assert_same_rows(frequent_sets(oversized_df.union(normal_df), 5), expected)


def test_frequent_itemsets_of_every_size_are_found(spark):
    basket_items = generate_basket_items(3, 9, [1, 2, 4, 6, 8] * 8)
    counts = [
        (list(items), count)
        for size in range(2, 10)
        for items, count in count_itemsets(basket_items, size).items()
    ]
    expected = [(items, count) for items, count in counts if count >= 5]
    assert max(len(items) for items, _ in expected) >= 5
    assert_same_rows(
        frequent_sets(create_df(spark, "basket item", basket_items), 5), expected
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:350]
    cycle = nodes[350:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a b", edges + edges[:5])), expected
    )


def test_heavy_hitters_are_exact_despite_counter_collisions(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("xy"), int(rng.paretovariate(0.6)), rng.randrange(1, 4))
        for _ in range(2_000)
    ]
    expected = []
    for group, weighted_items in group_by_key(rows).items():
        weights = {
            item: sum(values) for item, values in group_by_key(weighted_items).items()
        }
        total_weight = sum(weights.values())
        expected += [
            (group, item, total_weight, weight)
            for item, weight in weights.items()
            if 50 * weight >= total_weight
        ]
    sales_df = create_df(spark, "week item units", rows)
    assert_same_rows(
        heavy_hitters(sales_df, "week", "item", "units", 50, counters=64), expected
    )
