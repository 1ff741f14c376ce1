"""Test the readers for formats other than JSON Lines. The corrupt files are synthetic and intentional."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aisleflow.bronze.ingest import IngestJob
from aisleflow.bronze.queries import SHEET_DIALECT
from aisleflow.bronze.tasks import build_ingest_spec
from aisleflow.sources.formats import base, delimited
from aisleflow.sources.formats.json_records import RECORD_TOO_LARGE
from aisleflow.sources.formats.typed import AvroReader, ParquetReader
from tests.builders import create_df, write_file
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def ingest(warehouse, landing):
    def build_job(file_type: str, **overrides) -> IngestJob:
        spec = build_ingest_spec(
            warehouse, "bronze_things", str(landing), file_type, "*"
        )
        return IngestJob(warehouse, replace(spec, **overrides))

    return build_job


SAMPLE_CSV = 'a;b;c\n1;01.03.2025;" two\nlines; ""q"" \xe9"\n\nNA;;""\nmany;30.02.2025;x\n4\n5;01.03.2025;y;surplus'


def test_unparseable_csv_fields_are_null(ingest, landing):
    write_file(landing / "a.csv", SAMPLE_CSV.encode("latin-1"))
    job = ingest(
        "csv",
        record_schema="level bigint, day date, remark string",
        reader_options=SHEET_DIALECT,
    )
    bronze_df = job.run().read()
    assert_same_rows(
        bronze_df.select("level", "day", "remark", "_malformed"),
        [
            (1, date(2025, 3, 1), ' two\nlines; "q" \xe9', False),
            (None, None, None, False),
            (None, None, "x", True),
            (4, None, None, True),
            (5, date(2025, 3, 1), "y", True),
        ],
    )


def test_malformed_csv_records_can_be_rejected(ingest, landing, tmp_path):
    write_file(landing / "a.csv", SAMPLE_CSV.encode("latin-1"))
    settings = {
        "reader_options": SHEET_DIALECT,
        "reject_path": str(tmp_path / "rejects"),
    }
    job = ingest(
        "csv", record_schema="level bigint, day date, remark string", **settings
    )
    assert job.run().read().count() == 2
    rejected_rows = collect_sorted_rows(job.rejects.read().select("raw_record"))
    assert rejected_rows == [
        ("4",),
        ("5;01.03.2025;y;surplus",),
        ("many;30.02.2025;x",),
    ]


@pytest.mark.parametrize("small_file_bytes", [0, base.SMALL_FILE_BYTES])
def test_csv_columns_are_mapped_by_header_per_file(
    ingest, landing, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(base, "SMALL_FILE_BYTES", small_file_bytes)
    write_file(landing / "a.csv", "sku,level\nmilk,1\n")
    write_file(landing / "b.csv", "\nlevel,sku\r\n2,tea\r\n")
    job = ingest("csv", reader_options={"header": "true"})
    job.run()
    write_file(landing / "c.csv", "by,level,sku\nnight,5000000000,jam\n")
    expected = [("jam", 5_000_000_000, "night"), ("milk", 1, None), ("tea", 2, None)]
    assert (
        collect_sorted_rows(job.run().read().select("sku", "level", "by")) == expected
    )


def test_headerless_csv_gets_positional_column_names(ingest, landing):
    write_file(landing / "a.csv", "milk,1\ntea,2.5\n")
    assert collect_sorted_rows(ingest("csv").run().read().select("_c0", "_c1")) == [
        ("milk", 1.0),
        ("tea", 2.5),
    ]


@pytest.mark.parametrize("wide", [0, 9])
def test_headerless_csv_column_count_is_inferred_per_file(ingest, landing, wide):
    for index in range(10):
        write_file(
            landing / f"{index}.csv", 'jam,3,"x,y"\n' if index == wide else "\nmilk,1\n"
        )
    write_file(landing / "blank.csv", "\n")
    bronze_df = ingest("csv").run().read().select("_c0", "_c1", "_c2", "_malformed")
    assert collect_sorted_rows(bronze_df) == [
        ("jam", 3, "x,y", False),
        *[("milk", 1, None, False)] * 9,
    ]


def test_quoted_line_breaks_are_preserved_for_any_line_ending(ingest, landing):
    remark = "one\r\ntwo\nthree\rfour"
    for index, line_ending in enumerate(["\n", "\r\n", "\r"]):
        write_file(
            landing / f"{index}.csv",
            line_ending.join(["remark;level", f'"{remark}";1', "", "plain;2", ""]),
        )
    bronze_df = (
        ingest(
            "csv",
            record_schema="remark string, level bigint",
            reader_options=SHEET_DIALECT,
        )
        .run()
        .read()
    )
    assert_same_rows(
        bronze_df.select("remark", "level"), [(remark, 1), ("plain", 2)] * 3
    )


def test_csv_schema_inference_uses_all_values_and_configured_formats(ingest, landing):
    sample_lines = (
        "7;1;1;TRUE;01.03.2025;01.03.2025 10:00:00;NA\n"
        * delimited.INFERENCE_SAMPLE_VALUES
    )
    write_file(
        landing / "a.csv",
        f"whole;fraction;word;flag;day;time;void\n{sample_lines}-8;0.5;many;false;NA;NA;NA\n",
    )
    job = ingest("csv", reader_options=SHEET_DIALECT)
    assert job.run().read().filter("_malformed").isEmpty()
    inferred_types = [field.dataType.simpleString() for field in job.schemas.load()]
    assert inferred_types == [
        "bigint",
        "double",
        "string",
        "boolean",
        "date",
        "timestamp",
        "string",
    ]


def test_parquet_ingest_handles_schema_drift(ingest, landing):
    pq.write_table(
        pa.table({"sku": ["a"], "level": pa.array([1], pa.int32()), "p": [{"x": 1}]}),
        landing / "a.parquet",
    )
    pq.write_table(
        pa.table({"level": [2**40], "sku": ["b"], "p": [{"x": 2, "y": "new"}]}),
        landing / "b.parquet",
    )
    ingest("parquet").run()
    pq.write_table(
        pa.table({"sku": ["c", "d"], "level": ["3", "many"], "by": ["night", None]}),
        landing / "c.parquet",
    )
    assert collect_sorted_rows(
        ingest("parquet")
        .run()
        .read()
        .select("sku", "level", "p.y", "by", "_rescued_data")
    ) == [
        ("a", 1, None, None, None),
        ("b", 2**40, "new", None, None),
        ("c", 3, None, "night", None),
        ("d", None, None, None, '{"level":"many"}'),
    ]


def test_conflicting_parquet_schemas_do_not_need_one_scan_per_file(
    ingest, landing, monkeypatch
):
    for index in range(40):
        pq.write_table(
            pa.table({"level": [str(index) if index % 2 else index]}),
            landing / f"{index} %.parquet",
        )
    scans, original_load = [], ParquetReader.load
    monkeypatch.setattr(
        ParquetReader,
        "load",
        lambda *args, **kwargs: scans.append(1) or original_load(*args, **kwargs),
    )
    assert_same_rows(
        ingest("parquet").run().read().select("level"),
        [(str(index),) for index in range(40)],
    )
    assert len(scans) == 5


def test_avro_files_are_read_with_their_writer_schemas(spark, ingest, landing):
    create_df(spark, "sku level", [("a", 1), ("", None)]).write.format(
        AvroReader.file_format
    ).save(str(landing / "one"))
    create_df(spark, "by sku", [("night", "b")]).write.format(
        AvroReader.file_format
    ).save(str(landing / "two"))
    expected = [("", None, None), ("a", 1, None), ("b", None, "night")]
    assert (
        collect_sorted_rows(ingest("avro").run().read().select("sku", "level", "by"))
        == expected
    )


@pytest.mark.parametrize("file_type", ["parquet", "avro"])
def test_corrupt_file_fails_ingestion(ingest, landing, file_type):
    write_file(landing / f"a.{file_type}", "not what its name says")
    with pytest.raises(StreamingQueryException):
        ingest(file_type).run()


def test_multiline_json_accepts_byte_order_mark(ingest, landing):
    write_file(landing / "a.json", '[\n{"id": 1},\n{"id": 2}\n]'.encode("utf-8-sig"))
    assert collect_sorted_rows(
        ingest("json", reader_options={"multiLine": True}).run().read().select("id")
    ) == [(1,), (2,)]


def test_json_array_over_variant_size_limit_is_fully_ingested(ingest, landing):
    elements = (
        f'{{"id": {index}, "note": "{"x" * 100_000}"}}' for index in range(1_400)
    )
    write_file(landing / "a.json", f"[{','.join(elements)}]")
    bronze_df = ingest("json", reader_options={"multiLine": True}).run().read()
    assert_same_rows(bronze_df.select("id"), [(index,) for index in range(1_400)])


def test_json_record_over_variant_size_limit_fails_ingestion(ingest, landing):
    notes = ",".join([f'"{"x" * 100_000}"'] * 1_400)
    write_file(landing / "a.json", f'{{"notes": [{notes}]}}')
    with pytest.raises(
        StreamingQueryException, match=f"{RECORD_TOO_LARGE} in .*a.json"
    ):
        ingest("json", reader_options={"multiLine": True}).run()


def test_binary_files_are_stored_intact(ingest, landing):
    content = bytes(range(256)) * 1_000
    write_file(landing / "a.bin", content)
    assert collect_sorted_rows(ingest("binaryFile").run().read().select("content")) == [
        (content,)
    ]


def write_workbook(path: Path) -> None:
    """Write a realistic two-sheet XLSX workbook with shared strings, rich text, a date, a formula and skipped cells."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    shared_strings = "".join(
        f"<si><t>{text}</t></si>" for text in ("sku", "level", "day", "checked")
    )
    addresses = ["A2", "B2", "C2", "AA2"]
    header = "".join(
        f'<c r="{address}" t="s"><v>{index}</v></c>'
        for index, address in enumerate(addresses)
    )
    parts = {
        "workbook.xml": f"""<workbook {main_ns} {relationships_ns}><sheets>
            <sheet name="Notes" sheetId="7" r:id="r2"/><sheet name="Counts" sheetId="1" r:id="r1"/>
            </sheets></workbook>""",
        "_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="r1" Target="/xl/counts.xml"/><Relationship Id="r2" Target="notes.xml"/>
            </Relationships>""",
        "sharedStrings.xml": f"<sst {main_ns}>{shared_strings}<si><r><t>mi</t></r><r><t>lk</t></r></si></sst>",
        "styles.xml": f'<styleSheet {main_ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "notes.xml": f"<worksheet {main_ns}><sheetData/></worksheet>",
        "counts.xml": f"""<worksheet {main_ns}><sheetData><row r="1"/><row r="2">{header}</row>
            <row r="3"><c r="A3" t="s"><v>4</v></c><c r="C3" s="1"><v>45717.5</v></c><c r="AA3" t="b"><v>1</v></c></row>
            <row r="5"><c t="inlineStr"><is><t>tea</t></is></c><c><f>3+4</f><v>7</v></c></row>
            </sheetData></worksheet>""",
    }
    with ZipFile(path, "w") as workbook:
        for name, content in parts.items():
            workbook.writestr(f"xl/{name}", content)


@pytest.mark.parametrize("choice", [{"sheetName": "Counts"}, {"sheetIndex": "1"}])
def test_reads_selected_sheet_from_each_workbook(ingest, landing, choice):
    write_workbook(landing / "a.xlsx")
    write_file(landing / "b.xlsx", "not a workbook")
    bronze_df = ingest("binaryFile", reader_options=choice).run().read()
    assert collect_sorted_rows(
        bronze_df.select("sku", "level", "day", "checked", "_malformed")
    ) == [
        ("milk", None, "2025-03-01T12:00:00", True, False),
        ("tea", 7, None, None, False),
        (None, None, None, None, True),
    ]


def test_missing_sheet_is_reported(ingest, landing):
    write_workbook(landing / "a.xlsx")
    [(message,)] = collect_sorted_rows(
        ingest("binaryFile", reader_options={"sheetIndex": 2})
        .run()
        .read()
        .select("_rescued_data")
    )
    assert "Can't read sheet 2" in message
