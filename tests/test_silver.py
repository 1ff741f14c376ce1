from __future__ import annotations

import math
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from aisleflow.functions.lineage import LINEAGE_SCHEMA
from aisleflow.silver.inventory import clean_inventory, latest_inventory
from aisleflow.silver.jobs import run_silver, sales_table, start_silver, stock_table
from aisleflow.silver.sales import clean_sales, unnest_sales_items
from aisleflow.sources.archive import append_delivery, replay_deliveries
from aisleflow.streaming.runner import append_stream, process_all_available
from aisleflow.tables import Warehouse
from tests.builders import at, basket, baskets, count, counts, item
from tests.support import assert_same_rows, collect_sorted_rows

TEN_AM = at("2025-02-01 10:00")


def test_unnest_produces_one_typed_line_per_item(spark):
    raw_df = baskets(
        spark, basket(items=[item("milk", 3, 1.5), item("tea", 4, 0.25)])
    ).drop("_source_file", "_landed_at")
    assert collect_sorted_rows(unnest_sales_items(raw_df)) == [
        ("t1", TEN_AM, "s1", "c1", "milk", "card", 3, 4.5, 1.5),
        ("t1", TEN_AM, "s1", "c1", "tea", "card", 4, 1.0, 0.25),
    ]


def test_unnest_keeps_one_line_for_baskets_without_items(spark):
    raw_df = baskets(
        spark,
        basket("a", None),
        basket("b", []),
        basket("c", [None]),
        basket("d") | {"payload": None},
    )
    lines_df = unnest_sales_items(raw_df).select(
        "transaction_id", "sku", "sales_qty", "unit_price", "sales_retail"
    )
    assert collect_sorted_rows(lines_df) == [
        (transaction_id, None, None, None, None) for transaction_id in "abcd"
    ]


def test_unnest_supports_streaming_input(spark, warehouse):
    raw_df = baskets(spark, basket("a", [item(), item()]), basket("b", None))
    bronze = warehouse.append_table("bronze_sales")
    sink = warehouse.append_table("lines")
    append_delivery(bronze, raw_df)
    append_stream(
        unnest_sales_items(bronze.read_stream()), sink, warehouse.checkpoint("lines")
    ).awaitTermination()
    assert_same_rows(sink.read(), unnest_sales_items(raw_df))


def test_unnest_can_preserve_extra_columns_in_batch_and_streaming(spark, warehouse):
    extra_columns = {
        "channel": lit("web"),
        "position": lit("till 2"),
        "a.b": lit(1),
        "SKU": lit("theirs"),
    }
    raw_df = baskets(spark, basket(items=[item(), item("tea")])).withColumns(
        extra_columns
    )
    bronze = warehouse.append_table("bronze_sales")
    sink = warehouse.append_table("lines")
    append_delivery(bronze, raw_df)
    stream_df = unnest_sales_items(bronze.read_stream(), keep_others=True)
    append_stream(stream_df, sink, warehouse.checkpoint("lines")).awaitTermination()
    for lines_df in (unnest_sales_items(raw_df, keep_others=True), sink.read()):
        result_df = lines_df.select(
            "sku",
            "channel",
            "position",
            "`a.b`",
            "payload.payment_method",
            "_source_file",
        )
        assert collect_sorted_rows(result_df) == [
            (sku, "web", "till 2", 1, "card", "sales.jsonl") for sku in ("milk", "tea")
        ]


@pytest.mark.parametrize("short_times", [False, True])
def test_short_timestamp_formats_are_parsed_only_when_enabled(
    spark, warehouse, short_times
):
    timestamps = [
        "2025-02-01T10:00:00",
        "2025-02-01T10:00",
        "2025-02-01 11:00+01:00",
        "2025-02-01",
        "2025-02-30",
        "2025",
    ]
    append_delivery(
        warehouse.append_table("bronze_inventory"),
        counts(spark, *(count(1, ts, sku=ts) for ts in timestamps)),
    )
    start_silver(warehouse, "inventory", short_times=short_times).awaitTermination()
    expected = zip(
        timestamps,
        [TEN_AM, TEN_AM, TEN_AM, at("2025-02-01")] if short_times else [TEN_AM],
    )
    assert_same_rows(
        stock_table(warehouse).read().select("sku", "latest_snapshot_time"),
        list(expected),
    )


def test_clean_sales_supports_streaming_input(spark, warehouse):
    bronze = warehouse.append_table("bronze_sales")
    sink = warehouse.append_table("lines")
    for _ in replay_deliveries(
        bronze,
        *(
            baskets(spark, basket("a"), basket(transaction_id))
            for transaction_id in "ab"
        ),
    ):
        append_stream(
            clean_sales(bronze.read_stream()), sink, warehouse.checkpoint("lines")
        ).awaitTermination()
    assert_same_rows(sink.read(), clean_sales(bronze.read()))


def test_long_running_silver_stream_can_start_before_bronze_has_data_columns(
    spark, warehouse
):
    bronze = warehouse.append_table("bronze_sales")
    bronze.create(LINEAGE_SCHEMA)
    query = start_silver(warehouse, "sales", keep_running=True)
    try:
        append_delivery(bronze, baskets(spark, basket("a")))
        process_all_available(query)
        append_delivery(
            bronze, baskets(spark, basket("a", [item(qty=9)]), basket("b")), 1
        )
        process_all_available(query)
    finally:
        query.stop()
    assert collect_sorted_rows(
        sales_table(warehouse).read().select("transaction_id", "sales_qty")
    ) == [("a", 1), ("b", 1)]


def test_unexpected_column_type_fails_stream_and_recovers_on_restart(spark, warehouse):
    bronze = warehouse.append_table("bronze_inventory")
    bronze.create(LINEAGE_SCHEMA)
    query = start_silver(warehouse, "inventory", keep_running=True)
    try:
        append_delivery(
            bronze, counts(spark, count(4)).withColumn("stock_level", lit("4"))
        )
        with pytest.raises(StreamingQueryException):
            query.awaitTermination(60)
    finally:
        query.stop()
    run_silver(warehouse, "inventory")
    assert collect_sorted_rows(stock_table(warehouse).read().select("stock_level")) == [
        (4,)
    ]


def test_clean_sales_keeps_only_valid_lines(spark):
    invalid_items = [
        item("none", None),
        item("zero", 0),
        item("wraps", 2**32 + 1),
        item("minus", 1, -0.01),
        item(None),
    ]
    valid_items = [
        item("", 1),
        item("free", 1, 0.0),
        item("most", 2**31 - 1),
        item("nan", 1, math.nan),
    ]
    incomplete_basket = basket(
        "t", invalid_items + valid_items, "n/a", store=None, payment=None
    )
    raw_df = baskets(spark, incomplete_basket, basket(None), basket(customer=None))
    assert collect_sorted_rows(clean_sales(raw_df).select("sku")) == [
        ("",),
        ("free",),
        ("most",),
        ("nan",),
    ]


def test_later_duplicates_do_not_overwrite_written_lines(spark, warehouse):
    first_delivery_df = baskets(
        spark,
        basket(items=[item(qty=5), item(qty=4), item("tea", 0)], landed=5),
        basket(items=[item(qty=4)], time=None, landed=5),
        basket(items=[item(qty=1)], landed=6),
    )
    second_delivery_df = baskets(
        spark, basket(items=[item(qty=2), item("tea", 3)], landed=4)
    )
    for delivery_index in replay_deliveries(
        warehouse.append_table("bronze_sales"), first_delivery_df, second_delivery_df
    ):
        run_silver(warehouse, "sales", run_id=f"run-{delivery_index}")
    result_df = (
        sales_table(warehouse)
        .read()
        .select("sku", "sales_qty", "sale_timestamp", "_job_run_id")
    )
    assert collect_sorted_rows(result_df) == [
        ("milk", 4, TEN_AM, "run-0"),
        ("tea", 3, TEN_AM, "run-1"),
    ]


def test_later_delivery_corrects_stock_count_regardless_of_timestamp_format(spark):
    raw_df = counts(
        spark,
        count(1, "2025-02-01T10:00:00", landed=1),
        count(7, "2025-02-01T11:00:00+01:00", status=None, landed=2),
        count(7, "2025-02-01 10:00:00", status="LOW_STOCK", landed=2),
        count(3, "2025-02-01T09:00:00", landed=3),
        count(-1, "2025-02-02T10:00:00", landed=3),
    )
    assert collect_sorted_rows(
        clean_inventory(raw_df).select("stock_level", "status")
    ) == [(3, "IN_STOCK"), (7, "LOW_STOCK")]
    assert collect_sorted_rows(latest_inventory(raw_df)) == [
        (TEN_AM, "s1", "milk", 7, "LOW_STOCK")
    ]


SHELF_COUNTS = st.tuples(
    st.sampled_from("abc"), st.integers(10, 12), st.integers(-1, 3)
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(SHELF_COUNTS, min_size=4, max_size=12), min_size=2, max_size=3)
)
def test_upserts_match_applying_deliveries_sequentially(spark, deliveries):
    warehouse = Warehouse.scratch(spark)
    batches = [
        [
            count(level, f"2025-02-01T{hour}:00:00", store=store, landed=delivery_index)
            for store, hour, level in delivery
        ]
        for delivery_index, delivery in enumerate(deliveries)
    ]
    expected = {}
    for delivery_index in replay_deliveries(
        warehouse.append_table("bronze_inventory"),
        *(counts(spark, *batch) for batch in batches),
    ):
        run_silver(warehouse, "inventory", run_id=str(delivery_index))
        for store, hour, level in sorted(
            deliveries[delivery_index], key=lambda row: -row[2]
        ):
            if level >= 0 and hour >= expected.get(store, (0,))[0]:
                expected[store] = (hour, level, str(delivery_index))

    stock_df = stock_table(warehouse).read()
    expected_levels = [(store, *row[1:]) for store, row in expected.items()]
    assert_same_rows(
        stock_df.select("store_id", "stock_level", "_job_run_id"), expected_levels
    )
    assert_same_rows(
        stock_df.drop("_job_run_id"), latest_inventory(counts(spark, *chain(*batches)))
    )


def test_run_silver_rejects_unknown_entity(warehouse):
    with pytest.raises(ValueError, match="sales, inventory"):
        run_silver(warehouse, "returns")
