"""Generate a small synthetic archive of edge cases, skewed towards one store/SKU pair, customer and transaction."""

from __future__ import annotations

import io
import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.avro_files import write_avro_container
from tests.builders import (
    TIMESTAMP_TYPE,
    INVENTORY_SCHEMA,
    SALES_SCHEMA,
    to_json_line,
    basket,
    count,
    item,
    landing_time,
)

STORES = ["s1"] * 6 + ["s2", "s3", "S1", "s1 ", "", "s\N{NON-BREAKING HYPHEN}4", None]
SKUS = ["milk"] * 5 + [
    "tea",
    "tea",
    "jam",
    "Jam",
    "",
    "\N{GRAPES}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    None,
]
# Deliberately invalid timestamps, including two that a plain cast would accept.
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00:00",
    "2025-03-11T25:61:00",
    "17/03/2025 09:40",
    "2025",
    "09:40:00",
]
# Deliberately malformed lines, and JSON that isn't a single object.
BAD_LINES = [
    *("", "  ", "link down", '{"sku": "mi'),
    *("[1, 2]", '[{"sku": "milk"}]', "null", "7", '{"sku": "a"} {"sku": "b"}'),
]


def write_edge_case_archive(folder: Path, seed: int = 1) -> str:
    chance = random.Random(seed)
    sales = _add_duplicates(chance, [_generate_basket(chance) for _ in range(400)])
    inventory = _add_duplicates(chance, [_count(chance) for _ in range(400)])
    stock_keys = sorted(
        {(row["store_id"] or "s9", row["sku"] or "oil") for row in inventory[:60]}
    )
    opening_stock = {
        "latest_snapshot_time": pa.array(
            [landing_time(chance.randrange(70)) for _ in stock_keys], TIMESTAMP_TYPE
        ),
        "store_id": [store for store, _ in stock_keys],
        "sku": [sku for _, sku in stock_keys],
        "stock_level": pa.array([chance.randrange(20) for _ in stock_keys], pa.int32()),
        "status": [chance.choice(["IN_STOCK", None]) for _ in stock_keys],
        "job_run_id": [chance.choice(["run-0", None]) for _ in stock_keys],
    }
    tables = {
        "raw_sales": pa.Table.from_pylist(sales, SALES_SCHEMA),
        "raw_inventory": pa.Table.from_pylist(inventory, INVENTORY_SCHEMA),
        "opening_stock": pa.table(opening_stock),
        "landing_lines": pa.Table.from_pylist(_generate_landing_lines(chance)),
        "landing_files": pa.Table.from_pylist(_generate_landing_files(chance)),
        "ingest_specs": pa.table(
            {
                "task_name": list(specs := _make_ingest_specs()),
                "spec": list(specs.values()),
            }
        ),
        "scanner_lines": pa.Table.from_pylist(_generate_scanner_lines(chance)),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_timestamp_and_landing_day(
    chance: random.Random,
) -> tuple[str | None, int]:
    """Generate timestamps in varied formats from few distinct times, so ties and boundary values are common."""
    day = chance.randrange(55)
    time_of_day = timedelta(
        minutes=chance.choice([0, 30, 60, 61, 1410]),
        microseconds=chance.choice([0, 0, 1]),
    )
    timestamp = landing_time(day) + time_of_day
    formatted = [
        timestamp.replace(tzinfo=None).isoformat(),
        timestamp.replace(tzinfo=None).isoformat(" "),
        timestamp.replace(tzinfo=None).isoformat() + "Z",
        timestamp.astimezone(timezone(timedelta(hours=-5))).isoformat(),
    ]
    return chance.choice(
        BAD_TIMES if chance.random() < 0.08 else formatted
    ), day + chance.choice([0, 1, 1, 1, 20])


def _generate_item(chance: random.Random) -> dict | None:
    quantity = chance.choice([1, 2, 3] * 12 + [0, -1, None, 400, 2**31, 2**32 + 1])
    price = chance.choice(
        [1.25, 2.5, 3.0] * 12 + [0.0, -0.25, None, 25.0, math.nan, math.inf]
    )
    return (
        None if chance.random() < 0.02 else item(chance.choice(SKUS), quantity, price)
    )


def _generate_basket(chance: random.Random) -> dict:
    timestamp, landing_day = _generate_timestamp_and_landing_day(chance)
    row = basket(
        chance.choice([f"t{chance.randrange(900)}"] * 12 + ["hot"] * 6 + ["", None]),
        chance.choice(
            [[_generate_item(chance) for _ in range(chance.randrange(1, 6))]] * 20
            + [[], None]
        ),
        timestamp,
        customer=chance.choice(
            [f"c{chance.randrange(40)}"] * 8 + ["house"] * 5 + ["", None]
        ),
        store=chance.choice(STORES),
        payment=chance.choice(["card", "cash", "", None]),
        total=chance.choice([2.5, 5.0, None, math.nan]),
        landed=landing_day,
    )
    return row | {"payload": None} if chance.random() < 0.02 else row


def _count(chance: random.Random) -> dict:
    timestamp, landing_day = _generate_timestamp_and_landing_day(chance)
    return count(
        chance.choice(
            [0, 0, 3, 9, 10, 10, 30, 31, 45] * 3 + [-1, None, 2**31 - 1, 2**31]
        ),
        timestamp,
        store=chance.choice(STORES),
        sku=chance.choice(SKUS),
        status=chance.choice(
            [
                "IN_STOCK",
                "IN_STOCK",
                "LOW_STOCK",
                "OUT_OF_STOCK",
                "DAMAGED",
                "in_stock",
                None,
            ]
        ),
        landed=landing_day,
    )


def _add_duplicates(chance: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = [
        row
        | {"landed_at": row["landed_at"] + timedelta(days=chance.choice([0, 3, 30]))}
        for row in rows[:60]
    ]
    return chance.sample(rows + duplicates, len(rows) + len(duplicates))


def _generate_sales_line(chance: random.Random, is_late: bool) -> str:
    """Generate a sales JSON line. Early files have integer prices and quantities; later ones add schema drift."""
    record = _generate_basket(chance)
    quantities, prices = (
        ([1, "2", "two"], [2, 1.25, "2.5", "n/a"]) if is_late else ([1, 2], [2, 3])
    )
    items = [
        item(chance.choice(SKUS), chance.choice(quantities), chance.choice(prices))
        for _ in range(2)
    ]
    record["payload"] = {
        "items": items,
        "total": chance.choice([4.5, None]),
        "payment_method": "card",
    }
    if is_late:
        items[0]["discount"] = chance.choice([0.25, 1, None])
        record |= {
            "channel": "web",
            "loyalty_points": 3,
            "note": None,
            "customer_id": chance.choice(["c1", 17]),
        }
        record["payload"] = chance.choice(
            [record["payload"] | {"coupon_code": "SPRING"}] * 9 + ["lost"]
        )
    return to_json_line(record)


def _generate_inventory_line(chance: random.Random, is_late: bool) -> str:
    record = _count(chance)
    if is_late:
        record |= {
            "stock_level": chance.choice([record["stock_level"], "4", "many"]),
            "recount": chance.random() < 0.5,
        }
    return to_json_line(record)


def _generate_landing_lines(chance: random.Random) -> list[dict]:
    file_versions = [
        ("feeds/hub 1/{}_raw_a.jsonl", 7),
        ("feeds/hub 1/{}_raw_a.jsonl", 14),
        ("feeds/day=2/deep/{}_raw_[b]+%41.jsonl", 14),
        ("feeds/{}_raw_c.jsonl", 35),
        ("feeds/{}_raw_c.jsonl", 42),
        ("feeds/hub 1/{}_raw_\N{LATIN SMALL LETTER E WITH ACUTE}.jsonl", 49),
        ("feeds/_state/{}_raw_x.jsonl", 7),
        ("feeds/_day=3/{}_raw_x.jsonl", 7),
        ("feeds/{}_raw_x.jsonl.tmp", 7),
        ("elsewhere/{}_raw_x.jsonl", 7),
    ]
    rows = []
    for feed, generate_line in (
        ("sales", _generate_sales_line),
        ("inventory", _generate_inventory_line),
    ):
        for path, day in file_versions:
            lines = (
                [generate_line(chance, is_late=day > 28) for _ in range(30)]
                + BAD_LINES
                + ["{}"]
            )
            rows += [
                {
                    "file_path": path.format(feed),
                    "landed_at": landing_time(day),
                    "line_no": line_no,
                    "line_text": text,
                }
                for line_no, text in enumerate(lines + lines[:2], start=1)
            ]
    return chance.sample(rows, len(rows))


def _generate_scanner_lines(chance: random.Random) -> list[dict]:
    """Generate scanner lines with few distinct timestamps, in full and short formats, some deliberately invalid."""
    times = [
        "02T00:00:00",
        "02",
        "02T00:00",
        "02 01:00+01:00",
        "01T23:00Z",
        "01T10:00:00",
        "30",
        "01T24:00",
        "01T10",
    ]

    def generate_line(day: int) -> str:
        level = chance.choice(
            [*range(-1, 9), *(["4", 2.5, {"value": 3}] if day > 28 else [])]
        )
        return to_json_line(
            _count(chance)
            | {"snapshot_time": f"2025-02-{chance.choice(times)}", "stock_level": level}
        )

    return [
        {
            "file_path": f"feeds/{name}.jsonl",
            "landed_at": landing_time(day),
            "line_no": line_no,
            "line_text": text,
        }
        for name, day in (
            ("scanner_raw_a", 7),
            ("scanner_raw_a", 14),
            ("hub/scanner_raw_b", 35),
            ("other", 7),
        )
        for line_no, text in enumerate(
            [generate_line(day) for _ in range(40)] + BAD_LINES, start=1
        )
    ]


def _generate_landing_files(chance: random.Random) -> list[dict]:
    records = [
        json.loads(_generate_sales_line(chance, is_late=False)) for _ in range(3)
    ]
    json_array = json.dumps([*records, records[0], None], indent=2)
    contents = {
        "exports/hub/baskets_list.json": json_array,
        "exports/hub/baskets_one.json": json.dumps(records[0], indent=4),
        "exports/hub/baskets_cut_off.json": json_array[:-40],
        "exports/hub/baskets_trailing.json": json_array + " []",
        "exports/hub/baskets_none.json": "[]",
        "exports/hub/baskets_empty.json": "",
        "journals/hub/a.log": "opened\x1e\x1e two\nlines \x1eopened\x1e",
        "journals/hub/b.log": "\x1eno separator at the end",
        "journals/hub/empty.log": "",
        "scans/hub/a.bin": "\x00\x01",
        "scans/hub/copy.bin": "\x00\x01",
        "scans/hub/empty.bin": "",
    }
    files = (
        {path: text.encode() for path, text in contents.items()}
        | _make_count_sheets()
        | _generate_depot_files(chance)
    )
    return [
        {"file_path": path, "landed_at": landing_time(1), "content": content}
        for path, content in files.items()
    ]


def _make_count_sheets() -> dict[str, bytes]:
    header = "snapshot_time;store_id;sku;stock_level;status;best_before;remark"
    # Some records deliberately have missing fields, extra fields or unparseable values.
    records = [
        '01.03.2025 10:00:00;s1; caf\xe9 ;-3;NA;31.03.2025;"two\nlines; ""quoted"" \\"',
        '30.02.2025 10:00:00;#2;"NA";many;"";2025-03-31;',
        "",
        "01.03.2025 10:00:00;s1;milk;5000000000",
        "NA;NA;NA;NA;NA;NA;NA",
        ";;;;;;",
        "#01.03.2025;s1;milk;2.5;IN_STOCK;NA;note;surplus",
    ]
    sheets = {
        "a.csv": [header, *records, records[0]],
        "bare.csv": [header, ""],
        "empty.csv": [],
        "a.CSV": records,
    }
    return {
        f"sheets/hub/{name}": "\n".join(lines).encode("latin-1")
        for name, lines in sheets.items()
    }


def _generate_depot_files(chance: random.Random) -> dict[str, bytes]:
    """Serialize the same inventory counts as Parquet and Avro files with varying columns and column order."""
    full_table = pa.Table.from_pylist(
        [_count(chance) for _ in range(30)], INVENTORY_SCHEMA
    ).select(range(5))
    tables = {
        "full": full_table,
        "narrow": full_table.select(["stock_level", "sku"]),
        "wide": full_table.append_column(
            "counted_by", [["night shift"] * len(full_table)]
        ),
        "rowless": full_table.slice(0, 0),
    }
    files = {}
    for name, table in tables.items():
        pq.write_table(table, sink := io.BytesIO())
        files |= {
            f"depots/hub/{name}.parquet": sink.getvalue(),
            f"depots/hub/{name}.avro": write_avro_container(table),
        }
    return files


def _make_ingest_specs() -> dict[str, str]:
    def make_spec(
        name: str, folder: str, file_type: str, pattern: str, **overrides: object
    ) -> str:
        state = {
            "schema_location": f"_state/schemas/{name}",
            "checkpoint_path": f"_state/progress/{name}",
        }
        source = {
            "source_file_path": folder,
            "file_type": file_type,
            "source_file_pattern": pattern,
        }
        return json.dumps(
            source | state | {"bronze_destination_table": name} | overrides
        )

    return {
        "depots": make_spec(
            "stock",
            "depots",
            "avro",
            "{full,wide}.avro",
            catalog="other",
            job_run_id="backfill",
        ),
        "scans": make_spec(
            "scans",
            "scans",
            "binaryFile",
            "*",
            write_options={"trigger_available_now": "false"},
        ),
        "nothing landed": make_spec(
            "returns", "returns", "csv", "*.csv", job_run_id=None
        ),
        "cut off": make_spec("cut", "feeds", "json", "*")[:-1],
        "unnamed": make_spec("", "feeds", "json", "*"),
        "unsafe": make_spec("x; DROP TABLE y", "feeds", "xml", "*"),
    }
