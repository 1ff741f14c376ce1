"""Test ingest queries that can't be expressed in SQL against plain Python parsing of the same files."""

from __future__ import annotations

import csv
import io
import json
import random
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from aisleflow.bronze import queries
from aisleflow.session import forced_settings
from aisleflow.sources import landing as restoring
from aisleflow.sources.landing import LINES_PER_BLOCK, LandingFolder
from tests.avro_files import read_avro_records
from tests.builders import create_df, landing_time
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
    sql,
)

COUNT_FIELDS = ("snapshot_time", "store_id", "sku", "stock_level", "status")


def files(archive: str, pattern: str) -> list[tuple[str, bytes]]:
    return collect_sorted_rows(
        sql(
            archive,
            f"SELECT file_path, content FROM landing_files WHERE file_path GLOB '{pattern}'",
        )
    )


def read_count_sheet_records(archive: str) -> Iterator[tuple[tuple, bool]]:
    """Yield ``(row, is_valid)`` per count sheet record, where ``row`` holds the parsed values and the file path."""
    parsers: dict[int, Callable[[str], Any]] = {
        0: lambda text: datetime.strptime(text, "%d.%m.%Y %H:%M:%S"),
        3: int,
        5: lambda text: datetime.strptime(text, "%d.%m.%Y").date(),
    }
    for path, content in files(archive, "sheets/*.csv"):
        records = csv.reader(
            io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"
        )
        for fields in list(filter(None, records))[1:]:
            values, is_valid = [None] * 7, len(fields) == 7
            for index, text in enumerate(fields[:7]):
                try:
                    values[index] = (
                        None if text in ("", "NA") else parsers.get(index, str)(text)
                    )
                except ValueError:
                    is_valid = False
            yield (*values, path), is_valid


def test_count_sheets(spark, any_archive):
    assert_same_rows(
        queries.ingest_csv_sheets(spark, any_archive),
        [row for row, _ in read_count_sheet_records(any_archive)],
    )


def test_parse_modes(spark, any_archive):
    def compute_totals(rows: list[tuple]) -> tuple[int, int]:
        return len(rows), sum(row[3] or 0 for row in rows)

    all_rows = [row for row, _ in read_count_sheet_records(any_archive)]
    valid_rows = [
        row for row, is_valid in read_count_sheet_records(any_archive) if is_valid
    ]
    assert len(valid_rows) < len(all_rows)
    assert collect_sorted_rows(queries.ingest_parse_modes(spark, any_archive)) == [
        ("DROPMALFORMED", "completed", *compute_totals(valid_rows)),
        ("FAILFAST", "failed", None, None),
        ("PERMISSIVE", "completed", *compute_totals(all_rows)),
    ]


def test_parquet_files(spark, any_archive):
    expected = [
        (*map(record.get, (*COUNT_FIELDS, "counted_by")), path)
        for path, content in files(any_archive, "depots/*.parquet")
        for record in pq.read_table(io.BytesIO(content)).to_pylist()
    ]
    assert_same_rows(queries.ingest_parquet_files(spark, any_archive), expected)


def test_avro_files(spark, any_archive):
    expected = [
        (*map(record.get, COUNT_FIELDS), path)
        for path, content in files(any_archive, "depots/*.avro")
        for record in read_avro_records(content)
    ]
    assert_same_rows(queries.ingest_avro_files(spark, any_archive), expected)


def test_rescued_data_matches_source_lines(spark, any_archive):
    result_df = queries.ingest_rescued_data(spark, any_archive)
    assert_matches_definition(
        result_df.drop("_rescued_data"), any_archive, "rescued_keys"
    )

    source_query = "SELECT line_text, record IS NULL FROM {{landed_records}} WHERE feed = 'inventory'"
    lines = collect_sorted_rows(sql(any_archive, source_query))
    malformed_rows = [(text,) for text, is_malformed in lines if is_malformed]
    assert_same_rows(
        result_df.filter("malformed").select("_rescued_data"), malformed_rows
    )
    source_pairs = Counter(
        pair
        for text, is_malformed in lines
        if not is_malformed
        for pair in json.loads(text).items()
    )
    rescued_rows = collect_sorted_rows(
        result_df.filter(col("rescued_keys").isNotNull()).select("_rescued_data")
    )
    assert (
        Counter(pair for (text,) in rescued_rows for pair in json.loads(text).items())
        <= source_pairs
    )


def test_every_configured_task_is_ingested_or_rejected(spark, archive):
    def count_expected_rows(name: str) -> int:
        return sql(archive, "FROM {{" + name + "}}").num_rows

    depot_files = files(archive, "depots/*.parquet")
    depot_row_count = sum(
        pq.read_metadata(io.BytesIO(content)).num_rows for _, content in depot_files
    )
    report = collect_sorted_rows(queries.bronze_ingest_by_spec(spark, archive))
    assert {
        task: (row_count, run_id)
        for task, outcome, row_count, run_id in report
        if outcome == "ingested"
    } == {
        "load_till_sales": (count_expected_rows("bronze_sales_ingest"), "run-1"),
        "load_shelf_counts": (
            count_expected_rows("bronze_inventory_ingest"),
            "backfill-7",
        ),
        "load_count_sheets": (len(list(read_count_sheet_records(archive))), "run-1"),
        "load_basket_exports": (count_expected_rows("ingest_multiline_json"), "run-1"),
        "load_depot_stock": (depot_row_count, "run-1"),
        "load_till_journals": (count_expected_rows("ingest_text_records"), "run-1"),
        "load_note_scans": (count_expected_rows("ingest_binary_files"), "run-1"),
    }
    rejections = Counter(
        outcome
        for _, outcome, row_count, run_id in report
        if row_count is None and run_id is None
    )
    assert rejections == {
        "not_object": 2,
        "missing_field": 3,
        "bad_options": 2,
        "bad_name": 4,
        "unsupported": 2,
    }


def test_edge_case_task_outcomes_are_consistent_across_replays(spark, odd_archive):
    expected = [
        ("cut off", "not_object", None, None),
        ("depots", "ingested", 60, "backfill"),
        ("nothing landed", "ingested", 0, "run-1"),
        ("scans", "ingested", 2, "run-1"),
        ("unnamed", "missing_field", None, None),
        ("unsafe", "bad_name", None, None),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(queries.bronze_ingest_by_spec(spark, odd_archive))
            == expected
        )


def test_large_file_is_restored_in_line_order(spark):
    line_numbers = list(range(1, 3 * LINES_PER_BLOCK))
    lines = [
        ("a.jsonl", landing_time(0), line_no, str(line_no % 7 or ""))
        for line_no in reversed(line_numbers)
    ]
    folder = LandingFolder(spark)
    assert (
        folder.land_lines(
            create_df(
                spark, "file_path _landed_at line_no line_text", lines
            ).repartition(3)
        )
        == 1
    )
    restored_text = Path(folder.path.removeprefix("file:"), "a.jsonl").read_text()
    assert restored_text == "".join(
        f"{line_no % 7 or ''}\n" for line_no in line_numbers
    )


def test_rejects_path_traversal_outside_landing_folder(spark):
    traversal_df = create_df(
        spark,
        "file_path _landed_at content",
        [("feeds/../../outside", landing_time(0), b"x")],
    )
    with pytest.raises(Exception, match="leaves the landing folder"):
        LandingFolder(spark).land_files(traversal_df)


def test_large_file_is_written_in_small_batches(spark, monkeypatch):
    write_files = restoring._write_files
    line_count = 64 * LINES_PER_BLOCK

    def write_small_batches(batches, folder):
        def check_batch_size(batch):
            if batch.nbytes > 4 * 1024 * 1024:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return batch

        return write_files(map(check_batch_size, batches), folder)

    monkeypatch.setattr(restoring, "_write_files", write_small_batches)
    lines_df = spark.range(line_count).select(
        lit("a.jsonl"), lit(landing_time(0)), "id", lit("x" * 255)
    )
    folder = LandingFolder(spark)
    [conf_key] = restoring.ARROW_BATCH_SETTINGS
    with forced_settings(spark, {conf_key: "64m"}):
        assert (
            folder.land_lines(
                lines_df.toDF("file_path", "_landed_at", "line_no", "line_text")
            )
            == 1
        )
        assert spark.conf.get(conf_key) == "64m"
    assert (
        Path(folder.path.removeprefix("file:"), "a.jsonl").stat().st_size
        == 256 * line_count
    )


@pytest.fixture
def writer_of_small_batches(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch the file writer to fail if a Python worker receives a batch larger than 3 MiB."""
    write_files = restoring._write_files

    def check_batch_size(batch):
        if batch.nbytes > 3 * 1024 * 1024:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        restoring,
        "_write_files",
        lambda batches, folder: write_files(map(check_batch_size, batches), folder),
    )


def test_long_lines_are_written_in_small_batches(spark, writer_of_small_batches):
    texts = [f"{line_no}{'€' * 2_000}" for line_no in range(LINES_PER_BLOCK + 200)]
    lines = [
        ("a.jsonl", landing_time(0), line_no, text)
        for line_no, text in enumerate(texts)
    ]
    folder = LandingFolder(spark)
    assert (
        folder.land_lines(
            create_df(
                spark, "file_path _landed_at line_no line_text", lines
            ).repartition(3)
        )
        == 1
    )
    restored_text = Path(folder.path.removeprefix("file:"), "a.jsonl").read_text(
        "utf-8"
    )
    assert restored_text.split("\n") == [*texts, ""]


def test_files_of_any_size_are_restored_intact_from_small_batches(
    spark, writer_of_small_batches
):
    sizes = (0, 1, 2**20 - 1, 2**20, 2**20 + 1, 7 * 2**20 + 3)
    contents = {f"{size}.bin": random.Random(size).randbytes(size) for size in sizes}
    archived_files = [
        (name, landing_time(0), content) for name, content in contents.items()
    ]
    folder = LandingFolder(spark)
    assert folder.land_files(
        create_df(spark, "file_path _landed_at content", archived_files)
    ) == len(sizes)
    for name, content in contents.items():
        restored_path = Path(folder.path.removeprefix("file:"), name)
        assert restored_path.read_bytes() == content
        assert restored_path.stat().st_mtime == landing_time(0).timestamp()


def test_long_sales_lines_are_accepted_or_rejected_intact(
    spark, tmp_path, writer_of_small_batches
):
    # Synthetic receipts; the second deliberately has a total of the wrong type and the third is truncated.
    receipt = "ü" * 2**20
    path = "feeds/hub-1/sales_raw_1.jsonl"
    valid = json.dumps({"receipt": receipt, "transaction_id": "t1"}, ensure_ascii=False)
    wrong_type = json.dumps(
        {"receipt": receipt, "payload": {"total": "much"}}, ensure_ascii=False
    )
    lines = [
        (path, landing_time(0), line_no, text)
        for line_no, text in enumerate([valid, wrong_type, valid[:-9]])
    ]
    lines_df = create_df(spark, "file_path landed_at line_no line_text", lines)
    lines_df.write.parquet(str(tmp_path / "landing_lines.parquet"))
    assert collect_sorted_rows(queries.ingest_reject_split(spark, str(tmp_path))) == [
        ("accepted", "t1", None, path),
        ("malformed", None, valid[:-9], path),
        ("wrong_type", None, wrong_type, path),
    ]
