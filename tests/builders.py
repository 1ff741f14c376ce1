"""Builders for test input rows and files. All IDs and values in the tests are synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aisleflow.sources.archive import LINEAGE_COLUMN_MAPPING

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
LANDING_METADATA_FIELDS = [("source_file", pa.string()), ("landed_at", TIMESTAMP_TYPE)]
ITEM_TYPE = pa.struct(
    [("price", pa.float64()), ("qty", pa.int64()), ("sku", pa.string())]
)
PAYLOAD_TYPE = pa.struct(
    [
        ("items", pa.list_(ITEM_TYPE)),
        ("total", pa.float64()),
        ("payment_method", pa.string()),
    ]
)
SALES_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("transaction_id", "customer_id", "store_id", "timestamp")
    ]
    + [("payload", PAYLOAD_TYPE), *LANDING_METADATA_FIELDS]
)
INVENTORY_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("snapshot_time", "store_id", "sku")]
    + [("stock_level", pa.int64()), ("status", pa.string()), *LANDING_METADATA_FIELDS]
)


def at(iso_timestamp: str) -> datetime:
    """Parse a UTC timestamp into the naive datetime used to compare results."""
    return datetime.fromisoformat(iso_timestamp)


def landing_time(day_offset: float) -> datetime:
    return datetime(2025, 2, 1, tzinfo=UTC) + timedelta(days=day_offset)


def item(sku: str | None = "milk", qty: Any = 1, price: Any = 2.0) -> dict:
    return {"price": price, "qty": qty, "sku": sku}


def basket(
    transaction_id: str | None = "t1",
    items: Any = (item(),),
    time: str | None = "2025-02-01T10:00:00",
    *,
    customer: Any = "c1",
    store: str | None = "s1",
    payment: str | None = "card",
    total: float | None = None,
    landed: float = 1,
) -> dict:
    payload = {
        "items": None if items is None else list(items),
        "total": total,
        "payment_method": payment,
    }
    header = {
        "transaction_id": transaction_id,
        "customer_id": customer,
        "store_id": store,
        "timestamp": time,
    }
    return header | {
        "payload": payload,
        "source_file": "sales.jsonl",
        "landed_at": landing_time(landed),
    }


def count(
    level: Any,
    time: str | None = "2025-02-01T10:00:00",
    *,
    store: str | None = "s1",
    sku: str | None = "milk",
    status: str | None = "IN_STOCK",
    landed: float = 1,
) -> dict:
    record = {
        "snapshot_time": time,
        "store_id": store,
        "sku": sku,
        "stock_level": level,
        "status": status,
    }
    return record | {"source_file": "counts.jsonl", "landed_at": landing_time(landed)}


def baskets(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SALES_SCHEMA)
    ).withColumnsRenamed(LINEAGE_COLUMN_MAPPING)


def counts(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), INVENTORY_SCHEMA)
    ).withColumnsRenamed(LINEAGE_COLUMN_MAPPING)


def create_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with column types inferred from the values."""
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def to_json_line(record: dict | str) -> str:
    """Serialize a record as source JSON, without the lineage columns added on ingestion. Strings pass through."""
    if isinstance(record, str):
        return record
    return json.dumps(
        {
            name: value
            for name, value in record.items()
            if name not in LINEAGE_COLUMN_MAPPING
        }
    )


def write_file(path: Path, content: bytes | str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return path


def write_json_lines(path: Path, *records: dict | str) -> Path:
    return write_file(path, "".join(f"{to_json_line(record)}\n" for record in records))


def set_landing_time(day_offset: float, path: Path) -> None:
    os.utime(path, (landing_time(day_offset).timestamp(),) * 2)
