"""Streaming table tests. Each micro-batch is written, interrupted before its checkpoint and then replayed."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from aisleflow.session import default_settings
from aisleflow.silver.jobs import sales_table, start_silver
from aisleflow.silver.sales import clean_sales
from aisleflow.sources.archive import append_delivery, replay_deliveries
from aisleflow.streaming import alerts, queries, sales, visits
from aisleflow.streaming.drills import stop_after_first_batch
from aisleflow.streaming.feed import STEP_BYTES_SETTING
from aisleflow.tables import AppendTable, BatchId
from tests.builders import at, basket, baskets, count, counts, item, landing_time
from tests.support import assert_same_rows, collect_sorted_rows, sql


def run_with_replays(start_query, table, *deliveries) -> None:
    for _ in replay_deliveries(table, *deliveries):
        stop_after_first_batch(start_query)
        start_query().awaitTermination()


def corrupt_batch_files(table: AppendTable, batch_number: int) -> None:
    """Simulate corruption of the batch's Parquet files so that any later read of its rows fails."""
    files = list(
        Path(table.folder.path.removeprefix("file:")).glob(
            f"batch-*-{batch_number:010d}/*/*.parquet"
        )
    )
    assert files
    for file in files:
        file.write_bytes(b"no longer Parquet")


def test_daily_sales_include_late_lines_and_exclude_duplicates(spark, warehouse):
    run_with_replays(
        partial(sales.start_daily_sales, warehouse),
        warehouse.append_table("bronze_sales"),
        baskets(spark, basket("a", landed=1)),
        baskets(spark, basket("a", [item(qty=9)], landed=2)),
        baskets(spark, basket("b", landed=300), basket("a", landed=400)),
    )
    expected = [("s1", date(2025, 2, 1), 4.0, 2, landing_time(300))]
    assert_same_rows(
        warehouse.snapshot_table(sales.LIVE_DAILY_SALES_TABLE).read(), expected
    )


def test_each_line_is_in_four_demand_windows(spark, warehouse):
    run_with_replays(
        partial(sales.start_demand_windows, warehouse),
        sales_table(warehouse),
        clean_sales(
            baskets(
                spark,
                basket("a", time="2025-02-02T00:00:00"),
                basket("untimed", time=None),
            )
        ),
        clean_sales(
            baskets(spark, basket("b", [item(qty=5)], "2025-02-01T23:59:59.999999"))
        ),
    )
    totals = {
        "01 00": (1, 5),
        "01 06": (2, 6),
        "01 12": (2, 6),
        "01 18": (2, 6),
        "02 00": (1, 1),
    }
    expected = [
        ("milk", at(f"2025-02-{start}:00"), *total) for start, total in totals.items()
    ]
    assert_same_rows(
        warehouse.snapshot_table(sales.DEMAND_WINDOWS_TABLE).read(), expected
    )


def test_bounded_dedupe_drops_duplicates_within_window_and_expires_old_keys(
    spark, warehouse
):
    run_with_replays(
        partial(sales.start_bounded_dedupe, warehouse, timedelta(days=2)),
        warehouse.append_table("bronze_sales"),
        baskets(spark, basket("a", landed=0), basket("a", landed=0)),
        baskets(spark, basket("a", landed=1.9), basket("b", landed=10)),
        baskets(spark, basket("b", landed=11)),
        baskets(spark, basket("a", landed=12)),
    )
    written_df = (
        warehouse.append_table(sales.BOUNDED_SALES_TABLE)
        .read()
        .select("transaction_id", "landed_at")
    )
    assert_same_rows(
        written_df,
        [("a", landing_time(0)), ("b", landing_time(10)), ("a", landing_time(12))],
    )


def test_bounded_dedupe_writes_every_key_and_only_valid_lines(spark, odd_archive):
    result_df = queries.stream_sales_dedupe_bounded(spark, odd_archive)
    written_rows = collect_sorted_rows(result_df)
    valid_rows = collect_sorted_rows(
        sql(
            odd_archive,
            f"SELECT {', '.join(result_df.columns)} FROM " + "{{valid_lines}}",
        )
    )
    assert set(map(repr, written_rows)) <= set(map(repr, valid_rows))
    assert {row[:2] for row in written_rows} == {row[:2] for row in valid_rows}
    for row, next_row in zip(written_rows, written_rows[1:]):
        assert row[:2] != next_row[:2] or abs(next_row[2] - row[2]) >= timedelta(days=7)


def test_transitions_follow_latest_stock_count_as_of_each_delivery(spark, warehouse):
    def make_count(level: int, hour: int, landed: int) -> dict:
        return count(level, f"2025-02-01T{hour}:00:00", landed=landed)

    run_with_replays(
        partial(alerts.start_transitions, warehouse),
        warehouse.append_table("bronze_inventory"),
        counts(
            spark, make_count(9, 12, 1), make_count(50, 11, 2), make_count(10, 12, 3)
        ),
        counts(
            spark,
            make_count(1, 11, 4),
            make_count(2, 13, 5),
            make_count(40, 14, 5),
            make_count(0, 14, 6),
            make_count(3, 15, 7),
        ),
    )
    events_df = (
        warehouse.append_table(alerts.TRANSITIONS_TABLE)
        .read()
        .select("landed_at", "event", "stock_level")
    )
    expected = [
        (landing_time(1), "opened", 9),
        (landing_time(3), "cleared", 10),
        (landing_time(6), "opened", 0),
    ]
    assert_same_rows(events_df, expected)


def test_stockout_join_matches_regardless_of_arrival_order(spark, warehouse):
    def make_sales_df(sku: str):
        times = {"same": "01T10:00:00", "soon": "01T10:00:00.000001"}
        times |= {"day": "02T10:00:00", "over": "02T10:00:00.000001"}
        rows = [
            basket(transaction_id, [item(sku)], f"2025-02-{time}")
            for transaction_id, time in times.items()
        ]
        return clean_sales(baskets(spark, *rows))

    for batch_number, (sold_sku, stockout_sku) in enumerate(
        [("milk", "tea"), ("tea", "milk")]
    ):
        append_delivery(sales_table(warehouse), make_sales_df(sold_sku), batch_number)
        stockouts_df = counts(spark, count(0, sku=stockout_sku), count(0, sku="tea"))
        append_delivery(
            warehouse.append_table("bronze_inventory"), stockouts_df, batch_number
        )
        stop_after_first_batch(partial(alerts.start_stockout_sales, warehouse))
        alerts.start_stockout_sales(warehouse).awaitTermination()
    matches_df = (
        warehouse.append_table(alerts.STOCKOUT_SALES_TABLE)
        .read()
        .select("transaction_id", "sku")
    )
    assert collect_sorted_rows(matches_df) == [
        ("day", "milk"),
        ("day", "tea"),
        ("soon", "milk"),
        ("soon", "tea"),
    ]
    assert (
        warehouse.append_table(f"{alerts.STOCKOUT_SALES_TABLE}_zeros").read().count()
        == 2
    )


def test_stockout_join_does_not_reread_current_batch_lines(
    spark, warehouse, monkeypatch
):
    original_append = AppendTable.append

    def append_and_corrupt(table: AppendTable, df, batch: BatchId, **options) -> None:
        original_append(table, df, batch, **options)
        if table.name.endswith("_lines") and batch.number == 1:
            corrupt_batch_files(table, batch.number)

    monkeypatch.setattr(AppendTable, "append", append_and_corrupt)
    for batch_number, (transaction_id, hour) in enumerate([("a", "08"), ("b", "09")]):
        append_delivery(
            sales_table(warehouse),
            clean_sales(baskets(spark, basket(transaction_id))),
            batch_number,
        )
        append_delivery(
            warehouse.append_table("bronze_inventory"),
            counts(spark, count(0, f"2025-02-01T{hour}:00:00")),
            batch_number,
        )
        alerts.start_stockout_sales(warehouse).awaitTermination()
    matches_df = (
        warehouse.append_table(alerts.STOCKOUT_SALES_TABLE)
        .read()
        .select("transaction_id", "stockout_at")
    )
    assert collect_sorted_rows(matches_df) == [
        (txn_id, at(f"2025-02-01 {hour}:00"))
        for txn_id in "ab"
        for hour in ("08", "09")
    ]


@pytest.mark.parametrize(
    ("hours", "matched"), [(1, ["twice", "twice"]), (25, ["far", "twice", "twice"])]
)
def test_stockout_join_matches_duplicate_lines_across_midnight_and_skips_nulls(
    spark, warehouse, hours, matched
):
    sale_time = "1970-01-01T00:20:00"
    next_day_sale_time = "1970-01-02T00:20:00"
    duplicate_sale = basket("twice", time=sale_time)
    stockout = count(0, "1969-12-31T23:30:00")
    sales_with_nulls = [
        basket("nowhere", time=sale_time, store=None),
        basket("untimed", time=None),
    ]
    counts_with_nulls = [count(0, "1969-12-31T23:30:00", store=None), count(0, None)]
    deliveries = [
        ([duplicate_sale, *sales_with_nulls], counts_with_nulls),
        ([], [stockout, stockout]),
        ([duplicate_sale, basket("far", time=next_day_sale_time)], [stockout]),
    ]
    for batch_number, (sales_rows, inventory_rows) in enumerate(deliveries):
        append_delivery(
            sales_table(warehouse),
            clean_sales(baskets(spark, *sales_rows)),
            batch_number,
        )
        append_delivery(
            warehouse.append_table("bronze_inventory"),
            counts(spark, *inventory_rows),
            batch_number,
        )
        alerts.start_stockout_sales(
            warehouse, timedelta(hours=hours)
        ).awaitTermination()
    matches_df = (
        warehouse.append_table(alerts.STOCKOUT_SALES_TABLE)
        .read()
        .select("transaction_id")
    )
    assert collect_sorted_rows(matches_df) == [
        (transaction_id,) for transaction_id in matched
    ]


def test_late_basket_merges_two_visits_across_partition_boundary(spark, warehouse):
    def make_basket(transaction_id: str, time: str, **kwargs) -> dict:
        return basket(transaction_id, None, f"2025-02-{time}", **kwargs)

    run_with_replays(
        partial(visits.start_visits, warehouse),
        warehouse.append_table("bronze_sales"),
        baskets(
            spark,
            make_basket("a", "05T23:10:00"),
            make_basket("b", "05T23:30:00"),
            make_basket("a", "06T00:30:00"),
            make_basket("c", "06T01:00:01"),
        ),
        baskets(
            spark,
            make_basket("late", "06T00:00:00"),
            make_basket("other", "06T00:00:00", store="s2"),
        ),
        baskets(spark, make_basket("anonymous", "06T00:45:00", customer=None)),
    )
    assert collect_sorted_rows(
        warehouse.snapshot_table(visits.VISITS_TABLE).read()
    ) == [
        ("c1", "s1", at("2025-02-05 23:10"), at("2025-02-06 00:30"), 3),
        ("c1", "s1", at("2025-02-06 01:00:01"), at("2025-02-06 01:00:01"), 1),
        ("c1", "s2", at("2025-02-06 00:00"), at("2025-02-06 00:00"), 1),
    ]


def test_late_basket_scans_only_nearby_day_partitions(spark, warehouse, monkeypatch):
    def make_basket(transaction_id: str, day: int, time: str = "12:00") -> dict:
        return basket(transaction_id, None, f"2025-02-{day:02d}T{time}:00")

    bronze = warehouse.append_table("bronze_sales")
    overnight_baskets = [
        make_basket("eve", 3, "23:50"),
        make_basket("night", 4, "00:10"),
    ]
    append_delivery(
        bronze,
        baskets(
            spark,
            *(make_basket(str(day), day) for day in range(1, 28)),
            *overnight_baskets,
        ),
    )
    visits.start_visits(warehouse).awaitTermination()
    scans, read_days = [], AppendTable.read_days
    monkeypatch.setattr(
        AppendTable,
        "read_days",
        lambda *args: scans.append(read_days(*args)) or scans[-1],
    )
    append_delivery(
        bronze,
        baskets(
            spark,
            make_basket("late", 3, "23:25"),
            make_basket("later", 4, "18:00"),
            make_basket("new", 28),
        ),
        1,
    )
    visits.start_visits(warehouse).awaitTermination()
    [scanned_df] = scans
    assert {row.transaction_id for row in scanned_df.collect()} == {
        "3",
        "4",
        "eve",
        "night",
        "late",
        "later",
        "new",
    }
    visit_sizes_df = (
        warehouse.snapshot_table(visits.VISITS_TABLE)
        .read()
        .groupBy("transactions")
        .count()
    )
    assert collect_sorted_rows(visit_sizes_df) == [(1, 29), (3, 1)]


def test_reopened_visits_look_up_baskets_only_from_previous_batches(
    spark, warehouse, monkeypatch
):
    bronze = warehouse.append_table("bronze_sales")
    read_days = AppendTable.read_days
    append_delivery(
        bronze, baskets(spark, basket("a"), basket("apart", time="2025-02-01T18:00:00"))
    )
    visits.start_visits(warehouse).awaitTermination()
    monkeypatch.setattr(
        AppendTable,
        "read_days",
        lambda table, days: corrupt_batch_files(table, 1) or read_days(table, days),
    )
    append_delivery(
        bronze,
        baskets(
            spark,
            basket("b", time="2025-02-01T10:30:00"),
            basket("other", customer="c2"),
        ),
        1,
    )
    visits.start_visits(warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.snapshot_table(visits.VISITS_TABLE).read()
    ) == [
        ("c1", "s1", at("2025-02-01 10:00"), at("2025-02-01 10:30"), 2),
        ("c1", "s1", at("2025-02-01 18:00"), at("2025-02-01 18:00"), 1),
        ("c2", "s1", at("2025-02-01 10:00"), at("2025-02-01 10:00"), 1),
    ]


def test_duplicates_nulls_and_empty_batches_do_not_change_hot_key_visits(
    spark, warehouse, tiny_blocks
):
    hours = (10, 12, 14, 16)
    valid_rows = [
        basket(str(n % 3), None, f"2025-02-01T{hour}:0{n}:00")
        for hour in hours
        for n in range(5)
    ]
    invalid_rows = [
        basket(None),
        basket(customer=None),
        basket(store=None),
        basket(time=None),
        basket(time="noon"),
    ]
    deliveries = [
        baskets(spark, *rows)
        for rows in (
            invalid_rows,
            valid_rows + valid_rows,
            [],
            valid_rows + invalid_rows,
        )
    ]
    for _ in replay_deliveries(warehouse.append_table("bronze_sales"), *deliveries):
        visits.start_visits(warehouse).awaitTermination()
    expected = [
        ("c1", "s1", at(f"2025-02-01 {hour}:00"), at(f"2025-02-01 {hour}:04"), 3)
        for hour in hours
    ]
    assert (
        collect_sorted_rows(warehouse.snapshot_table(visits.VISITS_TABLE).read())
        == expected
    )


def test_bounded_dedupe_writes_new_key_regardless_of_file_age(spark, warehouse):
    run_with_replays(
        partial(sales.start_bounded_dedupe, warehouse),
        warehouse.append_table("bronze_sales"),
        baskets(
            spark, basket("a", landed=0), basket("b", landed=0), basket("c", landed=100)
        ),
        baskets(
            spark,
            basket("old", landed=-50),
            basket("a", landed=6.99),
            basket("b", landed=7),
        ),
    )
    written_df = (
        warehouse.append_table(sales.BOUNDED_SALES_TABLE)
        .read()
        .select("transaction_id")
    )
    assert collect_sorted_rows(written_df) == [("a",), ("b",), ("b",), ("c",), ("old",)]


def test_backlog_is_processed_incrementally_in_whole_batches(spark, warehouse):
    duplicate_baskets = [
        basket(str(n % 6), [item(qty=20 - n)], landed=n // 4) for n in range(16)
    ]
    bronze = warehouse.append_table("bronze_sales")
    batches = []
    for batch_number in range(4):
        append_delivery(
            bronze,
            baskets(
                spark, *duplicate_baskets[4 * batch_number : 4 * batch_number + 4]
            ).repartition(3),
            batch_number,
        )
    with default_settings(spark, {STEP_BYTES_SETTING: "1"}):
        stop_after_first_batch(partial(start_silver, warehouse, "sales"))
        assert sales_table(warehouse).read().count() == 4
        start_silver(warehouse, "sales", after_batch=batches.append).awaitTermination()
    assert [batch.number for batch in batches] == [0, 1, 2, 3]
    assert_same_rows(
        sales_table(warehouse).read().drop("_job_run_id"),
        clean_sales(baskets(spark, *duplicate_baskets)),
    )
