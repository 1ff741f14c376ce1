"""End-to-end CLI tests, from landing files to serving tables."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from aisleflow.cli import main
from aisleflow.functions.lineage import with_run_id
from aisleflow.plans.reports import REPORTS, ReportInputs
from aisleflow.silver.inventory import latest_inventory
from aisleflow.silver.jobs import sales_table, stock_table
from aisleflow.silver.sales import clean_sales
from aisleflow.sources.archive import append_delivery
from aisleflow.tables import Warehouse
from tests.builders import basket, baskets, count, counts, item, write_json_lines
from tests.support import collect_sorted_rows

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, warehouse):
    def run_cli(*args: object) -> int:
        return main(
            [
                *map(str, args),
                "--warehouse",
                warehouse.root,
                "--catalog",
                warehouse.catalog,
            ],
            spark,
        )

    return run_cli


@pytest.fixture
def feeds(landing) -> Path:
    write_json_lines(
        landing / "feeds/sales_raw_1.jsonl",
        basket("a", [item(qty="3")]),
        basket("b", customer=None),
    )
    write_json_lines(
        landing / "feeds/inventory_raw_1.jsonl", count(4), count(40, sku="tea")
    )
    return landing / "feeds"


def test_adopts_existing_catalog_tables_and_rerun_adds_no_duplicates(
    spark, run, warehouse, feeds
):
    spark.sql(f"CREATE SCHEMA {warehouse.namespace}")
    lines_table = f"{warehouse.namespace}.their_lines"
    daily_table = f"{warehouse.namespace}.their_days"
    with_run_id(clean_sales(baskets(spark, basket("old"))), "legacy").write.saveAsTable(
        lines_table, "orc"
    )
    spark.range(3).write.saveAsTable(daily_table)
    adopt_args = (
        "--adopt",
        f"silver_sales={lines_table}",
        "--adopt",
        f"gold_daily_sales={daily_table}",
    )
    for run_id in ("first", "second"):
        assert run("layers", "--source", feeds, "--run-id", run_id, *adopt_args) == 0
    assert collect_sorted_rows(
        spark.table(lines_table).select("transaction_id", "_job_run_id")
    ) == [("a", "first"), ("old", "legacy")]
    assert collect_sorted_rows(spark.table(daily_table)) == [
        ("s1", date(2025, 2, 1), 8.0, 4, "second")
    ]


def test_quarantined_counts_with_short_timestamps_are_replayed_once(
    spark, run, warehouse
):
    scans = (
        count(1),
        count(2, "2025-02-01T10:00"),
        count(3, "2025-02-30"),
        count(-4, "2025-03-01"),
    )
    append_delivery(warehouse.append_table("bronze_inventory"), counts(spark, *scans))
    assert run("silver", "inventory") == run("quarantine", "inventory") == 0
    assert (
        run("replay-counts", "--run-id", "first")
        == run("replay-counts", "--run-id", "second")
        == 0
    )
    assert collect_sorted_rows(
        stock_table(warehouse).read().select("stock_level", "_job_run_id")
    ) == [(2, "first")]


def test_audit_reports_outcome_of_each_file(run, warehouse, feeds):
    removed_file = write_json_lines(
        feeds / "sales_raw_2.jsonl", "a made-up broken line"
    )
    assert run("layers", "--source", feeds) == 0
    removed_file.unlink()
    os.utime(write_json_lines(feeds / "sales_raw_1.jsonl", basket("c")), (2e9, 2e9))
    for name in ("sales_raw_3.jsonl", "SALES_RAW_4.JSONL", "_state/sales_raw_5.jsonl"):
        write_json_lines(feeds / name, basket("d"))
    assert run("audit", "--source", feeds) == 0
    audit_df = warehouse.snapshot_table("gold_landing_file_audit").read()
    audit_rows = collect_sorted_rows(
        audit_df.select("_source_file", "outcome", "stored_rows", "malformed_rows")
    )
    assert {Path(path).name: tuple(findings) for path, *findings in audit_rows} == {
        "inventory_raw_1.jsonl": ("ingested", 2, 0),
        "sales_raw_1.jsonl": ("overwritten", 2, 0),
        "sales_raw_2.jsonl": ("removed", 1, 1),
        "sales_raw_3.jsonl": ("no_rows", 0, 0),
        "SALES_RAW_4.JSONL": ("unmatched", 0, 0),
    }


def test_failed_layer_stops_downstream_layers(run, warehouse, landing):
    with pytest.raises(AnalysisException):
        run("layers", "--source", landing / "missing")
    assert not sales_table(warehouse).exists()


def test_invalid_arguments_report_usage_errors(run, capsys):
    assert (
        run("bronze", "--tasks", EXAMPLES_DIR / "tasks.json", "--task", "returns") == 2
    )
    assert "count_sheets, inventory, sales" in capsys.readouterr().err
    assert run("gold", "sales", "--schema", "2nd") == 2


@pytest.fixture(scope="module")
def empty_warehouse(spark) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    append_delivery(warehouse.append_table("bronze_sales"), baskets(spark))
    append_delivery(warehouse.append_table("bronze_inventory"), counts(spark))
    append_delivery(sales_table(warehouse), clean_sales(baskets(spark)))
    stock_table(warehouse).replace(latest_inventory(counts(spark)))
    return warehouse


@pytest.mark.parametrize("name", sorted(set(REPORTS) - {"rows_by_run"}))
def test_every_report_runs_on_empty_tables(empty_warehouse, name):
    assert REPORTS[name](ReportInputs(empty_warehouse, date(2025, 3, 1))).isEmpty()
