from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aisleflow.functions.conform import conform_to_schema
from aisleflow.functions.numbers import number_in, whole_number_in
from aisleflow.functions.schemas import (
    is_subschema,
    get_leaf_field_types,
    to_parquet_schema,
    unify,
    evolve_schema,
)
from aisleflow.functions.times import (
    local_date,
    parse_instant,
    utc_date,
    week_start,
    whole_seconds_between,
)
from tests.builders import at, create_df
from tests.support import assert_same_rows, collect_sorted_rows


def assert_maps(spark, transform, cases: dict) -> None:
    input_df = create_df(spark, "text", [(text,) for text in cases])
    assert_same_rows(
        input_df.select("text", transform(F.col("text"))), list(cases.items())
    )


@pytest.fixture
def ddl(spark):
    return StructType.fromDDL


@pytest.fixture(params=["UTC", "America/New_York"])
def session_zone(spark, request):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_timestamps_without_offset_are_parsed_as_utc(spark, session_zone):
    noon = at("2025-03-01 12:00:00")
    noon_strings = [
        "2025-03-01T12:00:00",
        "2025-03-01 12:00:00",
        "2025-03-01T12:00:00Z",
        "2025-03-01T17:30:00+05:30",
    ]
    fractional_case = {
        "2025-03-01T07:00:00.000001-05:00": at("2025-03-01 12:00:00.000001")
    }
    assert_maps(
        spark, parse_instant, dict.fromkeys(noon_strings, noon) | fractional_case
    )


def test_invalid_timestamps_parse_to_null(spark, session_zone):
    texts = [
        None,
        "",
        "n/a",
        "2025",
        "09:40:00",
        "2025-02-30T10:00:00",
        "2025-03-01T24:00:01",
        "2025-03-01T12:00:00\n",
    ]
    assert_maps(spark, parse_instant, dict.fromkeys(texts))


def test_dates_ignore_session_timezone(spark):
    date_cases = {
        "2025-03-02T23:59:59.999999": date(2025, 3, 2),
        "1969-12-31T23:59:59.5": date(1969, 12, 31),
    }
    assert_maps(spark, lambda col: utc_date(parse_instant(col)), date_cases)
    week_cases = {
        "2025-03-02T23:59:59": date(2025, 2, 24),
        "2025-03-03T00:00:00": date(2025, 3, 3),
    }
    assert_maps(spark, lambda col: week_start(utc_date(parse_instant(col))), week_cases)


def test_local_dates_follow_daylight_saving(spark):
    cases = {
        "2025-03-09T04:30:00": date(2025, 3, 8),
        "2025-03-10T04:30:00": date(2025, 3, 10),
    }
    assert_maps(
        spark, lambda col: local_date(parse_instant(col), "America/New_York"), cases
    )


def test_elapsed_seconds_are_rounded_down(spark):
    noon = parse_instant(lit("2025-03-01T12:00:00"))
    cases = {
        "2025-03-01T11:59:58.5": 1,
        "2025-03-01T12:00:00": 0,
        "2025-03-01T12:00:00.5": -1,
    }
    assert_maps(
        spark, lambda col: whole_seconds_between(parse_instant(col), noon), cases
    )


def test_numeric_parsers_accept_only_valid_numbers(spark):
    invalid_integers = dict.fromkeys(["7.5", "two", "", "9" * 20])
    assert_maps(spark, whole_number_in, {"7": 7, "-7": -7, "7.0": 7} | invalid_integers)
    assert_maps(
        spark,
        number_in,
        {"7": 7.0, "-.5": -0.5, "1e2": 100.0, "3d": None, "inf": None, "n/a": None},
    )


def test_evolve_schema_adds_fields_and_preserves_existing_types(ddl):
    existing = ddl("a bigint, p struct<items: array<struct<qty: bigint>>>")
    incoming = ddl(
        "z string, a string, p struct<code: string, items: array<struct<off: double, qty: string>>>"
    )
    evolved = evolve_schema(existing, incoming)
    assert evolved == ddl(
        "a bigint, p struct<items: array<struct<qty: bigint, off: double>>, code: string>, z string"
    )
    assert is_subschema(existing, evolved) and not is_subschema(incoming, evolved)
    assert get_leaf_field_types(evolved)["p.items[].off"] == "double"


def test_unify_promotes_to_common_type(ddl):
    assert unify(ddl("a int, b int, c int"), ddl("a bigint, b float, c date")) == ddl(
        "a bigint, b double, c string"
    )


def test_to_parquet_schema_drops_unsupported_and_reserved_fields(ddl):
    schema = ddl(
        "sku string, SKU string, bare struct<>, lists array<struct<>>, _Source_File string, p struct<a: int, A: int>"
    )
    assert to_parquet_schema(schema, reserved=["_source_file"]) == ddl(
        "sku string, p struct<a: int>"
    )


def test_conform_adds_missing_columns_casts_strings_and_prefers_rescued_values(spark):
    source_df = spark.createDataFrame(
        [
            (1, '{"items": [{"qty": "2"}, 5, {"qty": "two"}]}', 1.0, None),
            (2, None, 1.5, '{"p": {"items": [{"qty": 3}]}}'),
        ],
        "id bigint, p string, level double, _rescued_data string",
    )
    schema = (
        "id string, p struct<items: array<struct<qty: bigint>>>, level bigint, new date"
    )
    conformed_df = source_df.select(*conform_to_schema(source_df, schema)).select(
        "id", "p.items.qty", "level", "new"
    )
    assert collect_sorted_rows(conformed_df) == [
        ("1", [2, None, None], 1, None),
        ("2", [3], None, None),
    ]
