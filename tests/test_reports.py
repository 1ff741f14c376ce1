"""Test each report's boundary conditions on small inputs against hand-calculated results.

Day numbers are relative to February 2025; the 3rd and 10th are Mondays. Rows land at 00:00 on the 2nd by default.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from itertools import count as numbers
from types import SimpleNamespace

import pytest

from aisleflow.plans.reports import REPORTS
from aisleflow.quality.quarantine import rejected_counts, rejected_lines
from aisleflow.silver.inventory import clean_inventory, latest_inventory
from aisleflow.silver.sales import clean_sales, reportable_lines
from tests.builders import at, basket, baskets, count, counts, item, landing_time
from tests.support import assert_same_rows

MICROSECOND = timedelta(microseconds=1)
TRANSACTION_IDS = numbers()


def day(day_number: int) -> date:
    return date(2025, 1, 31) + timedelta(days=day_number)


def noon(day_number: float) -> datetime:
    return at("2025-01-31 12:00") + timedelta(days=day_number)


def make_sale(
    sold_at: datetime,
    qty: int = 1,
    price: float = 2.0,
    sku: str = "milk",
    name: str = "",
    **kwargs,
) -> dict:
    return basket(
        name or f"t{next(TRANSACTION_IDS)}",
        [item(sku, qty, price)],
        sold_at.isoformat(),
        **kwargs,
    )


def make_stock_count(counted_at: datetime, level: int, **kwargs) -> dict:
    return count(level, counted_at.isoformat(), **kwargs)


def together(num_baskets: int, skus: str) -> list[dict]:
    return [
        basket(f"t{next(TRANSACTION_IDS)}", [item(sku) for sku in skus])
        for _ in range(num_baskets)
    ]


@pytest.fixture
def report(spark):
    def run_report(name: str, *rows: dict):
        raw_sales = baskets(spark, *(row for row in rows if "payload" in row))
        raw_counts = counts(spark, *(row for row in rows if "payload" not in row))
        sales = clean_sales(raw_sales)
        stock = latest_inventory(raw_counts)
        cleaned = {
            "lines": reportable_lines(sales),
            "stock": stock,
            "counts": clean_inventory(raw_counts),
        }
        return REPORTS[name](
            SimpleNamespace(
                raw_sales=raw_sales, raw_counts=raw_counts, sales=sales, **cleaned
            )
        )

    return run_report


def test_quarantined_line_reports_first_failed_rule(spark):
    items = [
        item("a", 0, -1.0),
        item("b", 2**31),
        item("c", 2**31 - 1, 0.0),
        item("d", 1, -0.01),
    ]
    items.append(item("", 1, math.nan))
    raw_df = baskets(
        spark,
        basket("t", items),
        basket(None, customer=None),
        basket("u", customer=None),
        basket("v", []),
    )
    expected = [
        ("a", "bad_qty"),
        ("b", "bad_qty"),
        ("d", "bad_price"),
        (None, "no_sku"),
    ]
    expected += [("milk", "no_transaction"), ("milk", "no_customer")]
    assert_same_rows(rejected_lines(raw_df).select("sku", "reason"), expected)


def test_quarantined_stock_count_reports_first_failed_rule(spark):
    rows = [
        count(1, sku=None, store=None),
        count(2, "n/a", store=None),
        count(-3, "2025-02-30T10:00:00"),
    ]
    raw_df = counts(spark, *rows, count(2**31), count(0, sku="", status="?"))
    expected = [(1, "no_sku"), (2, "no_store"), (-3, "bad_time"), (2**31, "bad_level")]
    assert_same_rows(rejected_counts(raw_df).select("stock_level", "reason"), expected)


def test_reconciliation_accounts_for_every_line_by_landing_date(report):
    anonymous = basket(
        "b", [item(qty=3), item("tea", 0), item("jam", 1, math.nan)], customer=None
    )
    rows = (
        basket("a", [item(qty=2), item(qty=5)]),
        anonymous,
        basket("c", None),
        basket("a", landed=2),
    )
    expected = [
        ("s1", day(2), 3, 6, 4, 1, 1, 2, 6.0),
        ("s1", day(3), 1, 1, 0, 1, 0, 0, 0.0),
    ]
    assert_same_rows(report("sales_reconciliation", *rows), expected)


def test_duplicate_conflicts_compare_parsed_values(report):
    equivalent = basket("a"), basket("a", time="2025-02-01 11:00:00+01:00", landed=2)
    conflicting = basket("b", [item(), item()]), basket("b", [item(qty=4)], landed=3)
    expected = [("b", "milk", 3, 2, 2, 1, 4, landing_time(1), landing_time(3))]
    assert_same_rows(
        report("conflicting_sales_copies", *equivalent, *conflicting), expected
    )


def test_basket_total_tolerance_is_half_a_cent(report):
    items = [item(qty=3), item(None, -1)]
    rows = [
        basket(name, items, total=total)
        for name, total in (("near", 4.004), ("off", 3.994), ("none", None))
    ]
    null_qty_basket = basket("open", [item(), item(qty=None)], total=9.0)
    result_df = report("basket_total_mismatches", *rows, null_qty_basket)
    assert_same_rows(result_df, [("sales.jsonl", "off", "s1", 3.994, 4.0, -0.01)])


def test_column_profile_distinguishes_null_from_empty_and_starts_weeks_on_monday(
    report,
):
    rows = [count(1, sku=sku, landed=1.99) for sku in (None, "", "a", "a", "A😀")] + [
        count(1, sku=None, landed=2)
    ]
    sku_profile_df = (
        report("raw_column_profile", *rows)
        .filter("column_name = 'sku'")
        .drop("feed", "column_name")
    )
    assert_same_rows(
        sku_profile_df, [(day(-4), 5, 1, 1, 3, 2), (day(3), 1, 1, 0, 0, None)]
    )


def test_arrival_lag_of_exactly_one_day_is_not_late(report):
    rows = [
        make_sale(at("2025-02-02") - timedelta(seconds=lag))
        for lag in (-0.5, -0.25, 86_400.9, 86_401)
    ]
    assert_same_rows(
        report("arrival_lag_by_store", *rows),
        [("sales", "s1", 4, -1, 86_401, 86_401, 1)],
    )


def test_feed_gaps_use_utc_dates_and_include_invalid_baskets(report):
    rows = (
        make_sale(noon(1)),
        basket(None, None, "2025-02-03T00:30:00+01:00"),
        make_sale(noon(5)),
        make_sale(noon(3), store="s2"),
    )
    assert_same_rows(report("sales_feed_gaps", *rows), [("s1", day(3), day(4), 2)])


def test_completeness_uses_calendar_days_and_treats_early_lines_as_on_time(report):
    rows = (
        make_sale(noon(2)),
        make_sale(noon(9), 2),
        make_sale(at("2025-02-01 23:59"), 4),
        make_sale(noon(-1), 8),
    )
    expected = [("s1", 0, 2, 3, 0.5), ("s1", 1, 1, 4, 0.75), ("s1", 3, 1, 8, 1.0)]
    assert_same_rows(report("sales_completeness_by_delay", *rows), expected)


def test_duplicate_delay_is_whole_days_since_first_delivery(report):
    rows = [basket("a", landed=landed) for landed in (1, 1, 1.99, 2, 2, 8)]
    assert_same_rows(
        report("sales_copies_by_delay", *rows), [(0, 1, 4), (1, 2, 3), (7, 1, 1)]
    )


def test_canonical_spelling_is_most_frequent_and_ties_prefer_normalized_form(report):
    rows = [count(1, sku=sku) for sku in ("a-1", "a-1", "A\N{HYPHEN}1", " B", "B", "C")]
    expected = [("sku", "A\N{HYPHEN}1", 1, "a-1", 2), ("sku", " B", 1, "B", 1)]
    assert_same_rows(report("id_spelling_variants", *rows), expected)


def test_late_arriving_count_splits_inventory_history_version(report):
    rows = [
        make_stock_count(noon(day_number), 5, status=None) for day_number in (1, 2, 4)
    ] + [make_stock_count(noon(3), 5, landed=9)]
    expected = [
        (noon(1), noon(3), 5, None, 2, False),
        (noon(3), noon(4), 5, "IN_STOCK", 1, False),
        (noon(4), None, 5, None, 1, True),
    ]
    assert_same_rows(
        report("inventory_history", *rows).drop("store_id", "sku"), expected
    )


def test_closing_stock_forward_fills_to_latest_date_across_stores(report):
    rows = (
        make_stock_count(noon(1), 3),
        make_stock_count(at("2025-02-02") - MICROSECOND, 10),
        make_stock_count(noon(3), 9, sku="tea"),
    )
    expected = [
        *(("milk", day(1 + age), 10, age, False) for age in range(3)),
        ("tea", day(3), 9, 0, True),
    ]
    assert_same_rows(report("daily_closing_stock", *rows).drop("store_id"), expected)


def test_stock_level_of_exactly_ten_ends_low_stock_episode(report):
    rows = [
        make_stock_count(noon(day_number), level)
        for day_number, level in ((1, 9), (2, 0), (2.5, 10), (4, 9))
    ]
    expected = [(noon(1), noon(2.5), 36.0, 2, 0), (noon(4), None, None, 1, 9)]
    assert_same_rows(
        report("low_stock_episodes", *rows).drop("store_id", "sku"), expected
    )


def test_stock_at_sale_matches_count_with_same_timestamp(report):
    sales = (
        make_sale(noon(1) - MICROSECOND, name="before"),
        make_sale(noon(1), 3, name="all"),
        make_sale(noon(9), 4, name="more"),
    )
    result_df = report("stock_at_sale", make_stock_count(noon(1), 3), *sales).select(
        "transaction_id", "counted_at", "exceeds_stock"
    )
    assert_same_rows(
        result_df,
        [("before", None, None), ("all", noon(1), False), ("more", noon(1), True)],
    )


def test_stock_interval_is_start_exclusive_and_end_inclusive(report):
    rows = (
        make_stock_count(noon(1), 10),
        make_stock_count(noon(3), 4),
        make_sale(noon(1), 1),
        make_sale(noon(3), 2),
        make_sale(noon(3) + MICROSECOND, 4),
    )
    assert_same_rows(
        report("stock_movements", *rows),
        [("s1", "milk", noon(1), noon(3), 10, 4, 2, -4)],
    )
    assert_same_rows(
        report("inventory_turnover", *rows), [("milk", 2, 14.0, 7.0, 365 / 7)]
    )


def test_stockout_lost_demand_uses_in_stock_sales_rate(report):
    milk_rows = (
        make_stock_count(noon(1), 1),
        make_stock_count(noon(5), 0),
        make_stock_count(noon(7), 0),
        make_sale(noon(5), 6),
        make_sale(noon(7)),
        make_sale(noon(8)),
    )
    other_rows = (
        make_stock_count(noon(1), 0, sku="tea"),
        make_stock_count(noon(1.5), 5, sku="tea"),
        make_stock_count(noon(1), 0, sku="jam"),
    )
    expected = [
        ("s1", "milk", 2.0, 4.0, 1, 6, 3.0),
        ("s1", "tea", 0.5, 0.0, 0, 0, None),
    ]
    assert_same_rows(report("stockout_lost_demand", *milk_rows, *other_rows), expected)


def test_reorder_points_use_28_day_lookback(report):
    stock = make_stock_count(noon(1), 23), make_stock_count(noon(1), 0, sku="tea")
    rows = (
        *stock,
        make_sale(noon(0), 99),
        make_sale(noon(1), 14),
        make_sale(noon(28), 14),
    )
    stddev = math.sqrt((2 * 13**2 + 26) / 27)
    expected_milk = (
        "s1",
        "milk",
        23,
        1.0,
        stddev,
        23.0,
        7 + 1.65 * stddev * math.sqrt(7),
        True,
    )
    assert_same_rows(
        report("reorder_points", *rows),
        [expected_milk, ("s1", "tea", 0, 0.0, 0.0, None, 0.0, False)],
    )


def test_stock_is_idle_after_28_days_and_valued_at_lowest_latest_price(report):
    stock = [
        make_stock_count(noon(1), level, sku=sku)
        for sku, level in (("milk", 4), ("tea", 4), ("jam", 1), ("oil", 0))
    ]
    other_store_sales = [
        make_sale(noon(28), 1, price, store="s2") for price in (5.0, 3.0)
    ]
    result_df = report(
        "idle_stock",
        *stock,
        make_sale(noon(0)),
        make_sale(at("2025-02-01"), sku="tea"),
        *other_store_sales,
    )
    assert_same_rows(
        result_df,
        [("s1", "milk", 4, noon(0), 3.0, 12.0), ("s1", "jam", 1, None, None, None)],
    )


def test_stock_count_exactly_336_hours_old_is_not_stale(report):
    rows = [
        make_stock_count(noon(15), 10, sku="a"),
        make_stock_count(noon(1), 9, sku="b"),
        make_stock_count(noon(1) - MICROSECOND, 0, sku="c", status="OUT_OF_STOCK"),
        make_stock_count(noon(2), 1, sku="d", status="DAMAGED"),
        make_stock_count(noon(2), 20, sku="e", status="in_stock"),
        make_stock_count(noon(30), 1, store="s2", status=None),
    ]
    assert_same_rows(
        report("stock_status_audit", *rows),
        [("s1", 5, 3, 1, 2, 1, 1, 1), ("s2", 1, 1, 0, 0, 0, 0, 1)],
    )


def test_transfers_match_largest_shortfall_with_largest_surplus_first(report):
    rows = [
        count(level, store=store)
        for store, level in zip("abcdefg", (6, 0, 6, 10, 30, 34, 38))
    ]
    assert_same_rows(
        report("stock_transfers", *rows).drop("sku"),
        [("g", "b", 8), ("f", "b", 2), ("f", "a", 2)],
    )


def test_shelf_availability_is_split_at_week_boundaries(report):
    rows = (
        make_stock_count(noon(1), 9),
        make_stock_count(noon(2), 0),
        make_stock_count(noon(3), 10),
        make_stock_count(noon(4.5), 0),
    )
    expected = [
        ("s1", day(-4), 36.0, 12.0, 36.0, 2 / 3),
        ("s1", day(3), 48.0, 12.0, 12.0, 0.75),
    ]
    assert_same_rows(report("shelf_availability", *rows), expected)


def test_phantom_stock_flags_daily_seller_only_after_three_days_without_sales(report):
    sales = [
        make_sale(noon(day_number), sku=sku)
        for sku, last_day in (("milk", 4), ("tea", 5), ("jam", 7))
        for day_number in range(1, last_day + 1)
    ]
    result_df = report("phantom_stock", count(5), count(5, sku="tea"), *sales)
    assert_same_rows(result_df, [("s1", "milk", 5, day(4), 3, 0.8, 0.2**3)])


def test_sales_cube_distinguishes_null_payment_from_subtotal(report):
    rows = (
        make_sale(noon(3), name="a", payment=None),
        make_sale(noon(9), 2, sku="tea", name="a"),
        make_sale(noon(3), store=None),
    )
    result_df = report("sales_cube", *rows).filter("total_level IN (0, 1, 7)")
    expected_weekly = [
        (0, "s1", day(3), None, 2.0, 1, 1),
        (0, "s1", day(3), "card", 4.0, 2, 1),
    ]
    assert_same_rows(
        result_df,
        [
            *expected_weekly,
            (1, "s1", day(3), None, 6.0, 3, 1),
            (7, None, None, None, 6.0, 3, 1),
        ],
    )


def test_top_skus_break_ties_by_code_point_and_compute_share_over_all_skus(report):
    rows = [
        make_sale(noon(3), qty, sku=sku)
        for sku, qty in zip("zabcdE", (5, 1, 1, 1, 1, 1))
    ]
    result_df = report("top_skus_per_store", *rows).select(
        "sales_rank", "sku", "unit_share"
    )
    assert_same_rows(
        result_df,
        [(1, "z", 0.5), (2, "E", 0.1), (3, "a", 0.1), (4, "b", 0.1), (5, "c", 0.1)],
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(report):
    rows = [
        make_sale(noon(3), 1, price, sku)
        for sku, price in zip("abcd", (0.4, 0.4, 0.15, 0.05))
    ]
    expected = [
        ("a", 0.4, 1, 0.4, "A"),
        ("b", 0.4, 2, 0.8, "A"),
        ("c", 0.15, 3, 0.95, "B"),
        ("d", 0.05, 4, 1.0, "C"),
    ]
    assert_same_rows(report("sku_abc_classes", *rows), expected)
    assert_same_rows(
        report("sku_abc_classes", make_sale(noon(3), 1, 0.0)),
        [("milk", 0.0, 1, None, "C")],
    )


def test_revenue_trend_moves_sale_to_previous_week_on_eighth_day(report):
    no_sales_days = [
        ("s1", day(day_number), 0.0, 2.0, 0.0, None) for day_number in range(2, 8)
    ]
    expected = [
        ("s1", day(1), 2.0, 2.0, 0.0, None),
        *no_sales_days,
        ("s1", day(8), 6.0, 6.0, 2.0, 3.0),
    ]
    assert_same_rows(
        report("store_revenue_trend", make_sale(noon(1)), make_sale(noon(8), 3)),
        expected,
    )


def test_anomaly_requires_over_five_median_absolute_deviations_and_14_days_of_data(
    report,
):
    daily_units = [9, 30, *[18, 22] * 6]
    rows = [
        make_sale(noon(day_number), qty) for day_number, qty in enumerate(daily_units)
    ]
    rows += [
        make_sale(noon(day_number), qty, store="s2")
        for day_number, qty in enumerate(daily_units[:13])
    ]
    assert_same_rows(
        report("store_day_anomalies", *rows), [("s1", day(0), 9, 20.0, 2.0, -5.5)]
    )


def test_price_at_exactly_twice_or_half_lower_median_is_not_outlier(report):
    rows = [make_sale(noon(1), 1, price) for price in (1.99, 2.0, 4.0, 5.0, 8.0, 8.01)]
    result_df = report("price_outliers", *rows).select(
        "unit_price", "median_price", "direction"
    )
    assert_same_rows(result_df, [(1.99, 4.0, "low"), (8.01, 4.0, "high")])


def test_cohort_retention_uses_calendar_weeks(report):
    rows = (
        make_sale(noon(3), customer="a"),
        make_sale(noon(9), customer=""),
        make_sale(noon(10), 2, customer=""),
        make_sale(noon(10)),
    )
    expected = [
        (day(3), 0, 2, 2, 1.0, 4.0),
        (day(3), 1, 1, 2, 0.5, 4.0),
        (day(10), 0, 1, 1, 1.0, 2.0),
    ]
    assert_same_rows(report("customer_cohorts", *rows), expected)


def test_sku_pair_requires_five_baskets_and_basket_count_includes_rare_skus(report):
    rows = (
        *together(4, "abc"),
        *together(1, "ab"),
        *together(3, "a"),
        *together(1, "c"),
        *together(1, "z"),
    )
    assert_same_rows(
        report("sku_pair_affinity", *rows), [("a", "b", 5, 8, 5, 5 / 8, 1.25)]
    )
    assert_same_rows(report("frequent_sku_sets", *rows), [("a|b", 2, 5, 0.5)])


def test_affinity_groups_link_skus_at_exactly_ten_percent_cooccurrence(report):
    rows = (
        *together(5, "ab"),
        *together(5, "bc"),
        *together(40, "b"),
        *together(5, "de"),
        *together(46, "d"),
    )
    expected = [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]
    assert_same_rows(report("sku_affinity_groups", *rows), expected)


def test_sku_with_exactly_half_a_percent_of_units_is_heavy_hitter(report):
    rows = [make_sale(noon(3), qty, sku=sku) for sku, qty in zip("abc", (992, 5, 3))]
    assert_same_rows(
        report("approx_heavy_skus", *rows),
        [(day(3), "a", 992, 1_000), (day(3), "b", 5, 1_000)],
    )
