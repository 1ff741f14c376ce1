"""Tests for retraction and erasure on stored tables. All IDs and malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aisleflow.bronze.tasks import feed_spec
from aisleflow.cli import main
from aisleflow.maintenance.retention import erase_lapsed
from aisleflow.operators.joins import BROADCAST_BYTES_SETTING
from aisleflow.session import default_settings
from aisleflow.silver.inventory import latest_inventory
from aisleflow.silver.jobs import bronze_table, sales_table
from aisleflow.silver.sales import clean_sales
from aisleflow.sources.archive import append_delivery
from aisleflow.tables import Warehouse
from tests.builders import basket, baskets, count, counts, item
from tests.support import assert_same_rows, collect_sorted_rows

BAD_LANDING_DATE = date(2025, 2, 3)
FIRST, SECOND = date(2025, 2, 1), date(2025, 2, 2)
GOOD_BASKETS = [
    basket("earlier", store="calm", landed=1),
    basket("twin", store=None, landed=3),
    basket("moved", [item(qty=5)], "2025-02-02T10:00:00", landed=3),
    basket("other", [item(qty=7)], landed=1.99),
]
BAD_BASKETS = [
    basket("earlier", [item(qty=9)], store="calm", landed=2),
    basket("twin", store=None, landed=2),
    basket("moved", [item(qty=2)], landed=2.5),
    basket("only", [item(qty=3)], store="closed", landed=2.99),
]
GOOD_COUNTS = [
    count(4, landed=1),
    count(20, "2025-02-02T10:00:00", sku="tea", landed=1),
]
BAD_COUNTS = [
    count(40, landed=2),
    count(1, sku="tea", landed=2),
    count(2, sku="jam", landed=2),
]


def snapshot_files(warehouse: Warehouse) -> dict[Path, tuple[int, bytes]]:
    """Return each warehouse file's modification time in milliseconds and its contents, keyed by path."""
    root = Path(warehouse.root.removeprefix("file:"))
    return {
        path: (path.stat().st_mtime_ns // 10**6, path.read_bytes())
        for path in root.rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_BYTES_SETTING: "0"}], ids=["few ids", "many ids"]
)
def test_erases_customers_inactive_longer_than_retention_period(spark, settings):
    raw_rows = [
        basket("a", customer="long-gone", landed=0.99),
        basket("b", customer="on-the-day", landed=1),
        basket("c", customer="back", landed=0),
        basket("d", items=None, customer="back", landed=61),
        basket("e", customer="", landed=0),
        basket("f", customer=None, landed=0),
    ]
    with default_settings(spark, settings), Warehouse.scratch_without_history(
        spark
    ) as warehouse:
        bronze = bronze_table(warehouse, "sales")
        silver = sales_table(warehouse)
        append_delivery(bronze, baskets(spark, *raw_rows).repartition(2))
        append_delivery(silver, clean_sales(bronze.read()))
        unused_folders = erase_lapsed(warehouse, timedelta(days=60))
        snapshot = snapshot_files(warehouse)
        assert len(unused_folders) == 2
        assert (
            erase_lapsed(warehouse, timedelta(days=60)) == unused_folders
            and snapshot_files(warehouse) == snapshot
        )
    expected = [
        row | {"customer_id": "ERASED"} if row["transaction_id"] in "ae" else row
        for row in raw_rows
    ]
    assert_same_rows(spark.table(bronze.name), baskets(spark, *expected))
    assert_same_rows(spark.table(silver.name), clean_sales(baskets(spark, *expected)))
    arrow_tables = [
        pq.ParquetFile(path).read()
        for path in snapshot_files(warehouse)
        if path.read_bytes().startswith(b"PAR1")
    ]
    assert {
        customer_id
        for table in arrow_tables
        for customer_id in table["customer_id"].to_pylist()
    } == {"ERASED", "on-the-day", "back", None}


def test_retract_and_erase_run_from_cli(spark, warehouse, capsys):
    warehouse_args = ["--warehouse", warehouse.root, "--catalog", warehouse.catalog]
    bronze = bronze_table(warehouse, "sales")
    append_delivery(
        bronze,
        baskets(
            spark,
            basket("a", customer="old", landed=0),
            basket("b", landed=2),
            basket("c", landed=9),
        ),
    )
    assert (
        main(["retract", "--day", str(BAD_LANDING_DATE), *warehouse_args], spark) == 0
    )
    assert main(["erase", "--days", "-1", *warehouse_args], spark) == 2
    capsys.readouterr()
    assert main(["erase", "--days", "5", *warehouse_args], spark) == 0
    assert capsys.readouterr().out.splitlines() == bronze.unused_folders()
    assert collect_sorted_rows(
        bronze.read().select("transaction_id", "customer_id")
    ) == [("a", "ERASED"), ("c", "c1")]
