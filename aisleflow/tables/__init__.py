"""Parquet tables in the Spark catalog with atomic batch commits."""

from aisleflow.tables.adopted import AdoptedTable
from aisleflow.tables.append import AppendTable
from aisleflow.tables.snapshot import SnapshotTable
from aisleflow.tables.table import BatchId
from aisleflow.tables.upsert import UpsertTable
from aisleflow.tables.warehouse import InvalidName, Warehouse, check_name

__all__ = [
    "AdoptedTable",
    "AppendTable",
    "BatchId",
    "InvalidName",
    "SnapshotTable",
    "UpsertTable",
    "Warehouse",
    "check_name",
]
