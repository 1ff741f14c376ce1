"""Read one sheet of each ``.xlsx`` workbook, selected by the reader option ``sheetName`` or ``sheetIndex`` (0-based).

Spark has no workbook reader, so executors convert each sheet to JSON records, using the first row as the header. Types,
new columns, rejected records and rescued data are then handled as for any JSON feed.
"""

from __future__ import annotations

import io
import json
import posixpath
import re
import sys
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cached_property, partial
from itertools import islice
from typing import Any
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import try_parse_json

from aisleflow.functions.lineage import LANDED_AT, SOURCE_FILE, file_metadata_columns
from aisleflow.session import materialize
from aisleflow.sources.discovery import BINARY_FILE_SCHEMA
from aisleflow.sources.formats.json_records import JsonReader
from aisleflow.sources.spec import IngestSpec

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_PER_BATCH = 10_000
# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset([*range(14, 23), 45, 46, 47])


def get_sheet_option(spec: IngestSpec) -> str | int | None:
    name = spec.reader_option("sheetName")
    index = spec.reader_option("sheetIndex")
    if name is not None:
        return str(name)
    return None if index is None else int(index)


class WorkbookReader(JsonReader):
    """Read a sheet as JSON records. A corrupt workbook or missing sheet yields a malformed record with the error."""

    @cached_property
    def records(self) -> DataFrame:
        files_df = self.load("binaryFile", self.paths, BINARY_FILE_SCHEMA).select(
            *file_metadata_columns(), "content"
        )
        parse_workbooks = partial(_parse_workbooks, sheet=get_sheet_option(self.spec))
        records_df = files_df.mapInArrow(
            parse_workbooks, f"{SOURCE_FILE} string, {LANDED_AT} timestamp, text string"
        )
        return materialize(records_df, "sheets")

    @property
    def as_object(self) -> Column:
        return try_parse_json("text")


def _parse_workbooks(
    batches: Iterator[pa.RecordBatch], sheet: str | int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, landed_at, content in zip(*batch.columns):
            records = _read_sheet_records(content.as_py(), sheet)
            while chunk := list(islice(records, RECORDS_PER_BATCH)):
                columns = [
                    pa.repeat(path, len(chunk)),
                    pa.repeat(landed_at, len(chunk)),
                    pa.array(chunk),
                ]
                yield pa.record_batch(columns, names=[SOURCE_FILE, LANDED_AT, "text"])


def _read_sheet_records(content: bytes, sheet: str | int) -> Iterator[str]:
    try:
        rows = filter(None, _rows(ZipFile(io.BytesIO(content)), sheet))
        headers: dict[int, str] = {}
        for col_num, header in next(rows, {}).items():
            headers[col_num] = (
                f"{header}_{col_num}"
                if str(header) in headers.values()
                else str(header)
            )
        for row in rows:
            yield json.dumps(
                {
                    headers.get(col_num, f"column_{col_num}"): value
                    for col_num, value in row.items()
                }
            )
    except (
        BadZipFile,
        zlib.error,
        ElementTree.ParseError,
        LookupError,
        ValueError,
        OverflowError,
    ) as error:
        yield f"Can't read sheet {sheet!r}: {error!r}"


def _rows(zip_file: ZipFile, sheet: str | int) -> Iterator[dict[int, Any]]:
    """Yield each row of the sheet as a mapping of column number to value, omitting empty cells."""
    workbook = _part(zip_file, "xl/workbook.xml")
    # Lookups by namespace-qualified tag are much faster than wildcard lookups.
    ns = workbook.tag.removesuffix("workbook")
    date_styles = _date_styles(_part(zip_file, "xl/styles.xml"))
    uses_1904_epoch = any(
        setting.get("date1904") in ("1", "true")
        for setting in workbook.iterfind("{*}workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def extract_text(item: ElementTree.Element) -> str:
        return item.findtext(f"{ns}t") or "".join(
            run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r")
        )

    shared_strings = [
        extract_text(item) for item in _part(zip_file, "xl/sharedStrings.xml")
    ]

    def parse_cell(cell: ElementTree.Element) -> Any:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(extract_text, cell))
        text = cell.findtext(f"{ns}v")
        if not text:
            return None
        if cell_type == "s":
            return shared_strings[int(text)]
        if cell_type != "n":
            return text == "1" if cell_type == "b" else text
        if int(cell.get("s", 0)) in date_styles:
            return (
                epoch + timedelta(milliseconds=round(float(text) * 86_400_000))
            ).isoformat()
        return int(text) if text.lstrip("-").isdigit() else float(text)

    row_tag = f"{ns}row"
    for _, row in ElementTree.iterparse(
        zip_file.open(_resolve_sheet_path(zip_file, workbook, sheet))
    ):
        if row.tag == row_tag:
            values, col_num = {}, 0
            for cell in row.findall(f"{ns}c"):
                col_num = (
                    _column_number(cell_ref)
                    if (cell_ref := cell.get("r"))
                    else col_num + 1
                )
                values[col_num] = parse_cell(cell)
            yield {
                col_num: value for col_num, value in values.items() if value is not None
            }
            row.clear()


def _resolve_sheet_path(
    zip_file: ZipFile, workbook: ElementTree.Element, sheet: str | int
) -> str:
    tabs = workbook.findall("{*}sheets/{*}sheet")
    tab = (
        dict(enumerate(tabs))[sheet]
        if isinstance(sheet, int)
        else {tab.get("name"): tab for tab in tabs}[sheet]
    )
    rel_id = {name.rpartition("}")[2]: value for name, value in tab.attrib.items()}[
        "id"
    ]
    targets = {
        rel.get("Id"): rel.get("Target")
        for rel in _part(zip_file, "xl/_rels/workbook.xml.rels")
    }
    return posixpath.normpath(posixpath.join("/xl", targets[rel_id])).lstrip("/")


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the indexes of date-formatted cell styles, since workbooks store dates as plain numbers."""
    format_ids = set(DATE_FORMAT_IDS)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        if re.search(
            "[dmyhs]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", num_fmt.get("formatCode", "")),
            re.IGNORECASE,
        ):
            format_ids.add(int(num_fmt.get("numFmtId")))
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        index
        for index, style in enumerate(cell_styles)
        if int(style.get("numFmtId", 0)) in format_ids
    }


def _part(zip_file: ZipFile, name: str) -> ElementTree.Element:
    return ElementTree.fromstring(
        zip_file.read(name) if name in zip_file.namelist() else "<absent/>"
    )


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference, e.g. 1 for ``A7`` and 28 for ``AB7``."""
    number = 0
    for letter in filter(str.isalpha, cell_ref):
        number = number * 26 + ord(letter.upper()) - ord("A") + 1
    return number
