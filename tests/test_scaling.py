"""Scalability tests covering query plans, streaming state, partition sizing and data skew."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    repeat,
    spark_partition_id,
    timestamp_micros,
    when,
)

from aisleflow import session
from aisleflow.gold.measures import daily_sales, low_stock_alerts
from aisleflow.maintenance.retention import ERASED, erase_customers
from aisleflow.operators.joins import lookup_join, salted_join
from aisleflow.operators.ordered import group_and_sort, total
from aisleflow.plans.reports import REPORTS, ReportInputs
from aisleflow.quality.sales_checks import find_conflicting_duplicates
from aisleflow.session import default_settings, materialize
from aisleflow.silver.inventory import latest_inventory
from aisleflow.silver.jobs import bronze_table, run_silver, sales_table, start_silver
from aisleflow.silver.sales import clean_sales
from aisleflow.sources.archive import append_delivery, read_feed
from aisleflow.sources.records import ENTITIES
from aisleflow.tables import Warehouse
from aisleflow.tables.append import ROW_GROUP_OPTIONS
from tests.builders import basket, baskets


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def largest_task_share(df: DataFrame, column: str) -> float:
    partition_sizes = [
        size
        for _, size in df.groupBy(spark_partition_id()).agg(count(column)).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def tables(spark, odd_archive) -> ReportInputs:
    warehouse = Warehouse.scratch(spark)
    for entity in ENTITIES:
        append_delivery(
            bronze_table(warehouse, entity), read_feed(spark, odd_archive, entity)
        )
        run_silver(warehouse, entity)
    return ReportInputs(warehouse, date(2025, 3, 10))


@pytest.fixture
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Lower the target partition size to 4 KiB so that small tables span many tasks."""
    monkeypatch.setattr(session, "TASK_BYTES", 4_096)
    monkeypatch.setitem(ROW_GROUP_OPTIONS, "parquet.block.size", "4096")
    coalesce_size_keys = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )

    def reset_partition_settings() -> None:
        spark.conf.unset(session.MAX_PARTITION_BYTES)
        spark.conf.unset(session.INITIAL_PARTITIONS)
        spark.conf.set(session.OPEN_COST, session.FILE_SETTINGS[session.OPEN_COST])

    reset_partition_settings()
    with default_settings(
        spark, {f"spark.sql.adaptive.{key}": "4096" for key in coalesce_size_keys}
    ):
        yield
    reset_partition_settings()


@pytest.fixture(scope="module")
def many_baskets(spark) -> DataFrame:
    return baskets(spark, *(basket(str(i)) for i in range(6_000))).coalesce(1)


@pytest.fixture(scope="module")
def one_hot_key(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1_000)
    return materialize(spark.range(1_000_000).withColumn("key", key), "skewed")


def test_cleaning_partially_deduplicates_before_single_shuffle(tables):
    for df in (clean_sales(tables.raw_sales), latest_inventory(tables.raw_counts)):
        plan = get_query_plan(df)
        assert len(re.findall(r"\) Exchange", plan)) == 1
        assert re.search(r"row_number\(\), \d, Partial", plan)


def test_cleaning_pushes_down_filters_and_parses_timestamps_once(tables):
    sales_plan = get_query_plan(clean_sales(tables.raw_sales))
    assert (
        "PushedFilters: [IsNotNull(transaction_id), IsNotNull(customer_id)]"
        in sales_plan
    )
    assert (
        get_query_plan(latest_inventory(tables.raw_counts)).count("as timestamp)") == 1
    )


def test_gold_prunes_columns_and_pushes_down_filters(tables):
    assert "customer_id" not in get_query_plan(daily_sales(tables.sales))
    alerts_plan = get_query_plan(low_stock_alerts(tables.stock))
    assert "LessThan(stock_level,10)" in alerts_plan and "Exchange" not in alerts_plan


def test_reorder_points_push_down_lookback_filter(tables):
    assert "GreaterThanOrEqual(sale_timestamp" in get_query_plan(
        REPORTS["reorder_points"](tables)
    )


def test_sales_stream_scans_once_and_preaggregates_hot_key_before_state_store(
    spark, warehouse
):
    append_delivery(
        bronze_table(warehouse, "sales"),
        baskets(spark, *(basket("hot", store=str(i)) for i in range(500))),
    )
    query = start_silver(warehouse, "sales")
    query.awaitTermination()
    [progress] = query.recentProgress
    [state] = progress.stateOperators
    assert (progress.numInputRows, state.numRowsUpdated) == (500, 1)
    with redirect_stdout(io.StringIO()) as stdout:
        query.explain()
    _, before_shuffle = stdout.getvalue().split("Exchange")
    assert "partial_min" in before_shuffle and before_shuffle.count("FileScan") == 1


def test_completed_run_snapshots_state_with_partition_count_based_on_table_size(
    spark, warehouse, tmp_path, monkeypatch
):
    bronze = bronze_table(warehouse, "sales")
    checkpoint = tmp_path / "progress"
    append_delivery(bronze, baskets(spark, *(basket(str(i)) for i in range(50))))
    monkeypatch.setattr(session, "TASK_BYTES", bronze.folder.size() // 11 + 1)
    run_silver(warehouse, "sales", str(checkpoint))
    assert len(list(checkpoint.glob("state/0/*/1.zip"))) == 11
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"

    append_delivery(
        bronze,
        baskets(spark, *(basket(str(i), landed=5) for i in range(60))),
        instalment=1,
    )
    run_silver(warehouse, "sales", str(checkpoint))
    assert sales_table(warehouse).read().count() == 60


def test_large_table_is_scanned_and_shuffled_in_small_partitions(
    warehouse, many_baskets, tiny_tasks
):
    bronze = bronze_table(warehouse, "sales")
    append_delivery(bronze, many_baskets)
    assert largest_task_share(bronze.read(), "transaction_id") < 0.1
    assert largest_task_share(clean_sales(bronze.read()), "sales_qty") < 0.1


def test_small_files_share_partitions_after_tuning_for_large_table(
    spark, landing, tiny_tasks
):
    for i in range(200):
        (landing / f"{i}.txt").write_text("x")
    session.tune_partitions(spark, 10 * session.TASK_BYTES)
    assert (
        spark.read.text(str(landing)).rdd.getNumPartitions()
        <= spark.sparkContext.defaultParallelism + 1
    )


def test_table_is_scanned_in_small_partitions_after_customer_erasure(
    spark, warehouse, many_baskets, tiny_tasks
):
    bronze = bronze_table(warehouse, "sales")
    append_delivery(bronze, many_baskets)
    erase_customers(warehouse, many_baskets.select("customer_id"))
    assert (
        largest_task_share(
            bronze.read().filter(col("customer_id") == ERASED), "transaction_id"
        )
        < 0.1
    )


def test_duplicates_in_large_archive_are_compared_in_small_partitions(
    spark, tmp_path, many_baskets, tiny_tasks
):
    duplicates_df = many_baskets.union(
        many_baskets.withColumn("store_id", lit("other"))
    ).coalesce(1)
    duplicates_df.write.options(**ROW_GROUP_OPTIONS).parquet(
        str(tmp_path / "raw_sales.parquet")
    )
    raw_df = read_feed(spark, str(tmp_path), "sales")
    assert largest_task_share(raw_df, "transaction_id") < 0.1
    assert largest_task_share(find_conflicting_duplicates(raw_df), "copies") < 0.1


def test_small_sales_micro_batch_writes_one_file(tables):
    assert len(tables.sales.inputFiles()) == 1


@pytest.mark.parametrize("name", sorted(set(REPORTS) - {"rows_by_run"}))
def test_reports_use_equi_joins_and_no_python_udfs(tables, nothing_is_small, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_query_plan(REPORTS[name](tables)),
    )


def test_skewed_group_is_sorted_across_partitions(one_hot_key, nothing_is_small):
    numbered_df = (
        group_and_sort(one_hot_key, ["key"], ["id"]).before(place=total(lit(1))).rows
    )
    assert largest_task_share(numbered_df, "place") < 0.25


def test_skewed_group_with_identical_timestamps_is_split_across_partitions(
    one_hot_key, nothing_is_small
):
    df = one_hot_key.withColumn("time", timestamp_micros(lit(1_740_000_000_123_456)))
    numbered_df = (
        group_and_sort(df, ["key"], ["time", "id"]).before(place=total(lit(1))).rows
    )
    assert largest_task_share(numbered_df, "place") < 0.25


def test_salted_join_distributes_hot_key_across_partitions(
    one_hot_key, nothing_is_small
):
    max_ids_df = one_hot_key.groupBy("key").agg(F.max("id").alias("last"))
    assert (
        largest_task_share(salted_join(one_hot_key, max_ids_df, ["key"], "id"), "last")
        < 0.25
    )


@pytest.mark.parametrize(("note_length", "is_broadcast"), [(10, True), (50_000, False)])
def test_lookup_join_broadcasts_based_on_uncompressed_size(
    spark, one_hot_key, note_length, is_broadcast
):
    lookup_df = spark.range(1_000).select(
        col("id").alias("key"), repeat(lit("x"), note_length).alias("note")
    )
    assert (
        "Broadcast"
        in get_query_plan(lookup_join(one_hot_key, lookup_df, ["key"], "id"))
    ) == is_broadcast
