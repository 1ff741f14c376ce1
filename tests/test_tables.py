from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    timestamp_seconds,
    when,
    xxhash64,
)

from aisleflow.operators.merge import merge_totals
from aisleflow.session import materialize, shared_folder, temporary_tables
from aisleflow.tables import BatchId, InvalidName, Warehouse
from aisleflow.tables.files import Folder, VersionedDocument
from tests.builders import create_df
from tests.support import collect_sorted_rows

merge_daily_totals = partial(merge_totals, keys=["day"])


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after earlier tasks have written their output."""
    units = (
        when(col("id") < 99, 1).otherwise(raise_error("lost executor")).cast("bigint")
    )
    return spark.range(0, 100, 1, 20).select(
        col("id").alias("day"), units.alias("units")
    )


@pytest.mark.parametrize(
    "name", ["", "2nd", "a-b", "a.b", "a b", "sales\n", "d\xe9p", None]
)
def test_invalid_identifiers_are_rejected(warehouse, name):
    for operation in (
        lambda: warehouse.append_table(name),
        lambda: warehouse.snapshot_table(name),
        lambda: replace(warehouse, schema=name),
        lambda: replace(warehouse, catalog=name),
    ):
        with pytest.raises(InvalidName):
            operation()


def test_append_is_idempotent_per_batch(spark, warehouse):
    table = warehouse.append_table("events")
    for number, batch in enumerate(
        [BatchId("a", 0), BatchId("a", 0), BatchId("a", 1), BatchId("b", 0)]
    ):
        table.append(create_df(spark, "number", [(number,)]), batch)
    assert collect_sorted_rows(spark.table(table.name)) == [(0,), (2,), (3,)]


def test_failed_append_commits_no_rows(spark, warehouse):
    table = warehouse.append_table("events")
    table.append(create_df(spark, "day units", [(1, 1)]), BatchId("a", 0))
    with pytest.raises(Exception, match="lost executor"):
        table.append(make_failing_df(spark), BatchId("a", 1))
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert not table.holds(BatchId("a", 1))


def test_append_evolves_schema_but_rejects_type_changes(spark, warehouse):
    table = warehouse.append_table("events")
    table.append(spark.sql("SELECT named_struct('a', 1) AS p"), BatchId("a", 0))
    table.append(
        spark.sql("SELECT named_struct('a', 2, 'b', 'x') AS p, true AS flag"),
        BatchId("a", 1),
    )
    assert collect_sorted_rows(
        spark.sql(f"SELECT p.a, p.b, flag FROM {table.name}")
    ) == [(1, None, None), (2, "x", True)]
    with pytest.raises(TypeError):
        table.append(spark.sql("SELECT 'text' AS flag"), BatchId("a", 2))


@pytest.mark.parametrize("slice_by", [None, "units"])
def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(
    spark, warehouse, slice_by
):
    table = warehouse.snapshot_table("serving", slice_by)
    table.replace(create_df(spark, "day units", [(1, 10), (2, 20)]))
    assert spark.table(table.name).count() == 2
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("day = 2").select(lit("x").alias("name"), "units"))
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == [("x", 20)]
    )
    assert collect_sorted_rows(snapshot_df) == [(1, 10), (2, 20)]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.snapshot_table("totals", slice_by="day div 7")
    table.merge(
        create_df(spark, "day units", [(1, 1), (8, 1), (9, 1), (None, 1)]),
        merge_daily_totals,
    )
    folders_before = set(table.folders_in_use())
    assert spark.table(table.name).count() == 4
    table.merge(create_df(spark, "day units", [(8, 5)]), merge_daily_totals)
    assert (
        len(folders_before) == 3
        and len(folders_before & set(table.folders_in_use())) == 2
    )
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == [(1, 1), (8, 6), (9, 1), (None, 1)]
    )


@pytest.mark.parametrize("slice_by", [None, "day"])
def test_replayed_or_failed_merge_leaves_table_unchanged(spark, warehouse, slice_by):
    table = warehouse.snapshot_table("totals", slice_by)
    changes_df = create_df(spark, "day units", [(1, 1)])
    for batch_number in (0, 1, 1, 0):
        table.merge(changes_df, merge_daily_totals, BatchId("a", batch_number))
    with pytest.raises(Exception, match="lost executor"):
        table.merge(
            changes_df, lambda existing_df, _: make_failing_df(spark), BatchId("a", 2)
        )
    assert collect_sorted_rows(spark.table(table.name)) == [(1, 2)]
    assert not table.holds(BatchId("a", 2))


@pytest.mark.parametrize("slice_by", [None, "day"])
def test_new_table_is_empty_with_expected_schema(spark, warehouse, slice_by):
    table = warehouse.snapshot_table("totals", slice_by)
    table.create(create_df(spark, "day units", [(1, 1)]).schema)
    for df in (table.read(), spark.table(table.name)):
        assert df.dtypes == [("day", "bigint"), ("units", "bigint")] and df.isEmpty()


def test_tables_remain_readable_after_catalog_schema_is_dropped(spark, warehouse):
    warehouse.append_table("events").append(
        create_df(spark, "number", [(1,)]), BatchId("a", 0)
    )
    warehouse.snapshot_table("totals", "day").replace(
        create_df(spark, "day units", [(1, 1)])
    )
    spark.sql(f"DROP SCHEMA {warehouse.namespace} CASCADE")
    assert collect_sorted_rows(warehouse.append_table("events").read()) == [(1,)]
    assert collect_sorted_rows(warehouse.snapshot_table("totals").read()) == [(1, 1)]


def test_table_outside_warehouse_is_readable_but_rejects_writes(spark, warehouse):
    spark.sql(f"CREATE SCHEMA {warehouse.namespace}")
    df = create_df(spark, "number", [(1,)])
    df.write.saveAsTable(f"{warehouse.namespace}.theirs")
    with pytest.raises(FileExistsError):
        warehouse.snapshot_table("theirs").replace(df)
    with pytest.raises(FileExistsError):
        warehouse.append_table("theirs").append(df, BatchId("a", 0))
    for table in (warehouse.append_table("theirs"), warehouse.snapshot_table("theirs")):
        assert collect_sorted_rows(table.read()) == [(1,)]


def test_paths_with_special_characters_are_supported(spark, warehouse, tmp_path):
    warehouse = replace(warehouse, root=str(tmp_path / "it's 100% a=b"))
    events = warehouse.append_table("order")
    totals = warehouse.snapshot_table("select", "day")
    events.append(create_df(spark, "day units", [(1, 1), (2, 1)]), BatchId("a", 0))
    totals.replace(events.read())
    assert collect_sorted_rows(spark.table(totals.name)) == [(1, 1), (2, 1)]


def test_document_increments_version_and_rejects_conflicting_write(spark, tmp_path):
    document = VersionedDocument(Folder(spark, str(tmp_path)))
    assert document.load() is None
    for version in range(1, 12):
        previous_state = document.load()
        document.save({"number": version}, after=previous_state)
        assert document.load() == {"number": version, "version": version}
    with pytest.raises(FileExistsError):
        document.save({"number": 0}, after=previous_state)


def test_scratch_data_is_stored_in_shared_folder(spark):
    shared_path = Path(shared_folder(spark).removeprefix("file:"))
    materialized_file = materialize(spark.range(3), "numbers").inputFiles()[0]
    assert Path(materialized_file.removeprefix("file:")).is_relative_to(shared_path)
    assert Path(Warehouse.scratch(spark).root.removeprefix("file:")).is_relative_to(
        shared_path
    )


def test_path_matching_spark_redaction_regex_is_supported(spark, warehouse, tmp_path):
    table = replace(warehouse, root=str(tmp_path / "hourly-tokens")).snapshot_table(
        "totals"
    )
    for units in (1, 2):
        table.replace(create_df(spark, "units", [(units,)]))
    assert collect_sorted_rows(spark.table(table.name)) == [(2,)]


def test_register_tables_rebuilds_catalog_from_storage(spark, warehouse):
    warehouse.append_table("events").append(
        create_df(spark, "number", [(1,)]), BatchId("a", 0)
    )
    warehouse.snapshot_table("totals", "day").replace(
        create_df(spark, "day units", [(1, 1)])
    )
    spark.sql(f"DROP SCHEMA {warehouse.namespace} CASCADE")
    warehouse.register_tables()
    assert [
        collect_sorted_rows(spark.table(table.name)) for table in warehouse.tables()
    ] == [[(1,)], [(1, 1)]]


def test_unused_folders_contain_exactly_the_files_of_earlier_versions(spark, warehouse):
    def list_data_files(*folders: str) -> set[Path]:
        return {
            path
            for folder in folders
            for path in Path(folder.removeprefix("file:")).rglob("*.parquet")
        }

    table = warehouse.snapshot_table("totals", slice_by="day")
    for days in ([1, 2], [2], [2]):
        table.merge(
            create_df(spark, "day units", [(day, 1) for day in days]),
            merge_daily_totals,
        )
    assert len(table.unused_folders()) == 2
    assert list_data_files(*table.unused_folders()) == list_data_files(
        table.folder.path
    ) - list_data_files(*table.folders_in_use())


def test_superseded_partitions_are_dropped_from_catalog(spark, warehouse):
    table = warehouse.snapshot_table("totals", slice_by="day")
    for days in ([1, 2], [2], [2]):
        table.merge(
            create_df(spark, "day units", [(day, 1) for day in days]),
            merge_daily_totals,
        )
    [backing_table] = spark.sql(
        f"SHOW TABLES IN {warehouse.namespace} LIKE 'totals__*'"
    ).collect()
    assert (
        spark.sql(
            f"SHOW PARTITIONS {warehouse.namespace}.{backing_table.tableName}"
        ).count()
        == 2
    )


def test_small_upserts_have_bounded_write_amplification(spark, warehouse):
    table = warehouse.upsert_table("stock", ["id"], "version")
    stock_df = spark.range(100_000).select(
        "id", lit(5).alias("version"), xxhash64("id").alias("level")
    )
    table.upsert(stock_df)
    for batch_number in range(8):
        table.upsert(
            stock_df.filter("id % 1000 = 0").withColumn("level", lit(batch_number)),
            BatchId("a", batch_number),
        )
    total_rows_written = spark.read.parquet(f"{table.folder.path}/data-*").count()
    assert (
        total_rows_written <= 100_000 + 8 * 2 * 100
        and 2 <= len(table.folders_in_use()) <= 3
    )
    assert (
        table.read().count() == 100_000
        and table.read().filter("level = 7").count() == 100
    )


def test_upsert_layers_merge_on_read_via_api_and_sql_after_replays_and_failures(
    spark, warehouse
):
    table = warehouse.upsert_table("stock", ["day"], "units")
    table.upsert(
        spark.range(20_000).selectExpr("id AS day", "5L AS units", "'old' AS note"),
        BatchId("a", 0),
    )
    for note in ("new", "replayed"):
        changes = [(0, 4, note), (1, 5, note), (2, 6, note), (-1, 0, note)]
        table.upsert(create_df(spark, "day units note", changes), BatchId("a", 1))
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(make_failing_df(spark), BatchId("a", 2))
    spark.sql(f"DROP SCHEMA {warehouse.namespace} CASCADE")
    warehouse.register_tables()
    assert len(table.folders_in_use()) == 2
    for df in (table.read(), spark.table(table.name)):
        assert collect_sorted_rows(df.filter("day < 3")) == [
            (-1, 0, "new"),
            (0, 5, "old"),
            (1, 5, "new"),
            (2, 6, "new"),
        ]
    matches_df = table.read_keys(create_df(spark, "day", [(0,), (1,), (1,)]))
    plan = matches_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(matches_df) == [
        (0, 5, "old"),
        (1, 5, "new"),
    ] and plan.rindex("Window") < plan.index("LeftSemi")


def test_adopted_table_append_is_idempotent_after_interrupted_write(
    spark, warehouse, monkeypatch
):
    table_name = f"{warehouse.namespace}.theirs"
    spark.sql(f"CREATE SCHEMA {warehouse.namespace}")
    create_df(spark, "note units day", [("kept", 1, 1)]).write.saveAsTable(
        table_name, "orc", partitionBy="day"
    )
    table = replace(warehouse, adopted={"events": table_name}).append_table("events")
    df = create_df(spark, "day units", [(1, 1), (2, 2), (2, 2)])
    create_text = Folder.create_text
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder,
            "create_text",
            lambda *args: 1 / 0 if "finished" in args[1] else create_text(*args),
        )
        table.append(df, BatchId("a", 0))
    for _ in range(2):
        table.append(df, BatchId("a", 0))
    assert collect_sorted_rows(spark.table(table_name)) == [
        ("kept", 1, 1),
        (None, 1, 1),
        (None, 2, 2),
        (None, 2, 2),
    ]
    with pytest.raises(TypeError, match="lacks the columns price"):
        table.create(create_df(spark, "day price", [(1, 1)]).schema)


def test_adopted_table_replace_preserves_format_and_location_and_keeps_data_on_failure(
    spark, warehouse, tmp_path
):
    table_name = f"{warehouse.namespace}.theirs"
    spark.sql(f"CREATE SCHEMA {warehouse.namespace}")
    create_df(spark, "note", [("old",)]).write.saveAsTable(
        table_name, "orc", path=str(tmp_path / "theirs")
    )
    table = replace(warehouse, adopted={"totals": table_name}).snapshot_table("totals")
    with pytest.raises(Exception, match="lost executor"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [("old",)]
    table.replace(create_df(spark, "day units", [(1, 2)]))
    assert (
        collect_sorted_rows(spark.table(table_name))
        == collect_sorted_rows(spark.read.orc(str(tmp_path / "theirs")))
        == [(1, 2)]
    )


def test_temporary_tables_are_deleted_on_context_exit_unless_retained(spark):
    def data_file_exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    existing_df = materialize(spark.range(1), "earlier")
    with temporary_tables(spark) as retain:
        with temporary_tables(spark) as retain_for_outer:
            inner_df = materialize(existing_df, "inner")
            outer_df = retain_for_outer(inner_df, "outer")
        assert (data_file_exists(inner_df), data_file_exists(outer_df)) == (False, True)
        result_df = retain(outer_df, "result")
    assert (
        data_file_exists(existing_df),
        data_file_exists(outer_df),
        collect_sorted_rows(result_df),
    ) == (True, False, [(0,)])


def test_partition_paths_identify_days_and_rows_of_each_batch(spark, warehouse):
    table = warehouse.append_table("lines")
    first_batch = BatchId("till 100%+", 0)
    for batch, seconds in (
        (first_batch, [-1, 0, 1, None]),
        (first_batch.next, [2, 86_400]),
    ):
        df = create_df(spark, "seconds", [(value,) for value in seconds])
        table.append(
            df.withColumn("at", timestamp_seconds("seconds")), batch, by_day="at"
        )
    assert [
        table.days_of(batch)
        for batch in (first_batch, first_batch.next, first_batch.next.next)
    ] == [[-1, 0], [0, 1], []]
    assert collect_sorted_rows(
        table.read_days([0]).filter(table.came_with(first_batch)).select("seconds")
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        table.read_days([0]).filter(~table.came_with(first_batch)).select("seconds")
    ) == [(2,)]
    assert table.read_days([]).filter(~table.came_with(first_batch)).isEmpty()
