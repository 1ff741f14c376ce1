"""Tests for checkpointing, schema evolution and bad records in JSON Lines ingestion. Malformed lines are synthetic."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from aisleflow.bronze import backlog
from aisleflow.bronze import ingest as ingesting
from aisleflow.bronze.ingest import BAD_RECORD_ERROR, IngestJob, run_ingests
from aisleflow.bronze.tasks import IngestTasks, build_ingest_spec
from aisleflow.functions.conform import conform_to_schema
from aisleflow.functions.schemas import get_leaf_field_types
from aisleflow.silver.jobs import run_silver, sales_table, stock_table
from aisleflow.sources import discovery
from aisleflow.sources.formats import json_schema
from aisleflow.sources.records import BASKET_RECORD_SCHEMA, COUNT_RECORD_SCHEMA
from aisleflow.streaming.drills import stop_after_first_batch
from aisleflow.streaming.runner import process_all_available
from tests.builders import (
    at,
    basket,
    count,
    item,
    set_landing_time,
    write_file,
    write_json_lines,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def ingest(warehouse, landing):
    def build_job(run_id: str | None = "run-1", **overrides) -> IngestJob:
        spec = build_ingest_spec(
            warehouse, "bronze_things", str(landing), "json", "*.jsonl"
        )
        return IngestJob(warehouse, replace(spec, **overrides), run_id)

    return build_job


def ingest_and_collect(job: IngestJob, *columns: str) -> list[tuple]:
    return collect_sorted_rows(job.run().read().select(*columns))


def test_rows_include_lineage_metadata(ingest, landing):
    path = write_json_lines(landing / "a b+c.jsonl", {"id": 1})
    os.utime(path, (86_400, 86_400))
    [(source_file, landed_at, run_id, ingested_at)] = ingest_and_collect(
        ingest(), "_source_file", "_landed_at", "_job_run_id", "_ingest_ts"
    )
    assert (source_file, landed_at, run_id) == (
        f"file:{path}",
        at("1970-01-02"),
        "run-1",
    )
    assert ingested_at > landed_at


def test_spec_run_id_overrides_caller_run_id(ingest, landing):
    write_json_lines(landing / "a.jsonl", {"id": 1})
    ingest(run_id=None).run()
    write_json_lines(landing / "b.jsonl", {"id": 2})
    assert ingest_and_collect(ingest(job_run_id="backfill"), "id", "_job_run_id") == [
        (1, None),
        (2, "backfill"),
    ]


def test_files_are_ingested_once_regardless_of_age_or_overwrites(ingest, landing):
    write_json_lines(landing / "a.jsonl", {"id": 1})
    ingest().run()
    write_json_lines(landing / "a.jsonl", {"id": 9})
    os.utime(write_json_lines(landing / "deep/er/b.jsonl", {"id": 2}), (1, 1))
    ingest("run-2").run()
    assert ingest_and_collect(ingest("run-3"), "id", "_job_run_id") == [
        (1, "run-1"),
        (2, "run-2"),
    ]


def test_hidden_unmatched_and_empty_files_produce_empty_table(ingest, landing):
    for name in (
        "_state/a.jsonl",
        ".hidden/a.jsonl",
        "_day=1/a.jsonl",
        "_metadata.jsonl",
        "a.jsonl.tmp",
        "a.JSONL",
    ):
        write_json_lines(landing / name, {"id": 1})
    write_file(landing / "empty.jsonl", "")
    write_json_lines(landing / "blank.jsonl", "", " \t")
    assert ingest_and_collect(ingest(), "_source_file") == []


def test_interrupted_run_resumes_without_data_loss_or_duplicates(ingest, landing):
    for i in range(3):
        set_landing_time(i, write_json_lines(landing / f"{i}.jsonl", {"id": i}))
    job = ingest(max_files_per_batch=2)
    stop_after_first_batch(job.start)
    assert job.table.read().count() == 2
    assert ingest_and_collect(job, "id") == [(0,), (1,), (2,)]


def test_running_stream_picks_up_new_files_and_columns_each_batch(ingest, landing):
    batches = []
    job = ingest(keep_running=True, max_files_per_batch=1)
    query = job.start(after_batch=batches.append)
    try:
        for i, record in enumerate([{"id": 1}, {"id": 2}, {"id": 3, "channel": "web"}]):
            write_json_lines(landing / ".draft", record).rename(landing / f"{i}.jsonl")
        process_all_available(query)
        assert collect_sorted_rows(job.table.read().select("id", "channel")) == [
            (1, None),
            (2, None),
            (3, "web"),
        ]
        assert query.isActive and len(batches) == 3
    finally:
        query.stop()
    assert len(ingest_and_collect(ingest(), "id")) == 3


def test_schema_inference_uses_all_values_and_prefers_complex_types_on_ties(
    ingest, landing
):
    write_json_lines(
        landing / "a.jsonl",
        {
            "flag": True,
            "count": 1,
            "price": 1,
            "mixed": 1,
            "void": None,
            "big": 2**70,
            "p": {"items": [{"qty": 1}, 5]},
        },
        {
            "price": 1.0,
            "mixed": "1",
            "p": "lost",
            "time": "2025-01-01T00:00:00",
            "tags": [],
        }
        | {"odd key.`": {"OBJECT<": 1}},
        {"p": [1], "mixed": False, "tags": "none"},
        '[{"listed": 1}]',
    )
    job = ingest()
    assert len(ingest_and_collect(job, "flag")) == 4
    assert get_leaf_field_types(job.schemas.load()) == {
        "flag": "boolean",
        "count": "bigint",
        "price": "double",
        "mixed": "string",
        "void": "string",
        "big": "double",
        "p.items[].qty": "bigint",
        "time": "string",
        "tags[]": "string",
        "odd key.`.OBJECT<": "bigint",
    }


def test_feed_can_start_with_only_malformed_or_empty_records(ingest, landing):
    write_json_lines(landing / "a.jsonl", "link down", "{}")
    ingest().run()
    write_json_lines(landing / "b.jsonl", '{"id": 1, "id": 2}')
    assert ingest_and_collect(ingest(), "id", "_malformed") == [
        (2, False),
        (None, False),
        (None, True),
    ]


def test_type_inference_can_be_disabled(ingest, landing):
    write_json_lines(landing / "a.jsonl", {"id": 1, "p": {"a": 2}})
    assert ingest_and_collect(ingest(infer_types=False), "id", "p") == [
        ("1", '{"a":2}')
    ]


def test_reader_options_are_passed_to_parser(ingest, landing):
    write_file(
        landing / "a.jsonl",
        "{'name': 'd\xe9p\xf4t', 'day': '01.03.2025'}|{}|".encode("latin-1"),
    )
    options = {
        "encoding": "ISO-8859-1",
        "lineSep": "|",
        "allowSingleQuotes": True,
        "dateFormat": "dd.MM.yyyy",
    }
    job = ingest(reader_options=options, record_schema="name string, day date")
    assert ingest_and_collect(job, "name", "day") == [
        ("d\xe9p\xf4t", at("2025-03-01").date()),
        (None, None),
    ]


def test_type_mismatches_are_rescued_and_recoverable(ingest, landing):
    write_json_lines(
        landing / "a.jsonl", {"id": 1, "name": "x", "p": {"price": 2, "note": "a"}}
    )
    ingest().run()
    mismatched_records = [
        {"id": 2, "name": {"en": "y"}, "p": {"price": 2.5, "note": "b"}},
        {"id": "3", "p": 7},
    ]
    write_json_lines(landing / "b.jsonl", *mismatched_records)
    bronze_df = ingest().run().read()
    assert_same_rows(
        bronze_df.select("id", "name", "p.price", "p.note", "_rescued_data"),
        [
            (1, "x", 2, "a", None),
            (2, '{"en":"y"}', None, "b", '{"p":{"note":"b","price":2.5}}'),
            (None, None, None, None, '{"id":"3","p":7}'),
        ],
    )
    recovered_df = bronze_df.select(
        *conform_to_schema(bronze_df, "id bigint, p struct<price: double>")
    ).select("id", "p.price")
    assert collect_sorted_rows(recovered_df) == [(1, 2.0), (2, 2.5), (3, None)]


def test_unsupported_and_reserved_fields_are_rescued(ingest, landing):
    write_json_lines(
        landing / "a.jsonl",
        {"sku": "a", "SKU": "b", "_job_run_id": "theirs", "bare": {}},
    )
    assert ingest_and_collect(ingest(), "sku", "_job_run_id", "_rescued_data") == [
        ("a", "run-1", '{"SKU":"b","_job_run_id":"theirs","bare":{}}')
    ]


@pytest.mark.parametrize(
    ("mode", "rescued"), [("rescue", '{"new":null,"p":{"a":1,"b":2}}'), ("none", None)]
)
def test_fixed_schema_rescues_or_ignores_new_fields(ingest, landing, mode, rescued):
    write_json_lines(landing / "a.jsonl", {"id": 1, "p": {"a": 1}})
    ingest(evolution=mode).run()
    write_json_lines(landing / "b.jsonl", {"id": 2, "new": None, "p": {"a": 1, "b": 2}})
    assert ingest_and_collect(ingest(evolution=mode), "id", "p", "_rescued_data") == [
        (1, {"a": 1}, None),
        (2, {"a": 1}, rescued),
    ]


def test_fail_on_new_columns_raises_until_schema_evolution_is_enabled(ingest, landing):
    write_json_lines(landing / "a.jsonl", {"id": 1})
    ingest(evolution="failOnNewColumns").run()
    write_json_lines(landing / "b.jsonl", {"id": 2, "channel": "web"})
    with pytest.raises(StreamingQueryException, match="new fields: channel"):
        ingest(evolution="failOnNewColumns").run()
    assert ingest_and_collect(ingest(), "id", "channel") == [(1, None), (2, "web")]


MIXED_LINES = ({"id": 1, "unknown": 1}, '{"id": "2"}', '{"id": 3} trailing')


def test_rejected_and_valid_records_are_written_exactly_once(ingest, landing, tmp_path):
    write_json_lines(landing / "a.jsonl", *MIXED_LINES)
    job = ingest(record_schema="id bigint", reject_path=str(tmp_path / "rejects"))
    stop_after_first_batch(job.start)
    assert ingest_and_collect(job, "id") == [(1,)]
    assert collect_sorted_rows(job.rejects.read().select("reason", "raw_record")) == [
        ("malformed", '{"id": 3} trailing'),
        ("wrong_type", '{"id": "2"}'),
    ]


def test_only_malformed_records_are_dropped_when_rescue_column_is_set(ingest, landing):
    write_json_lines(landing / "a.jsonl", *MIXED_LINES)
    job = ingest(
        record_schema="id bigint", rescue_column="spare", parse_mode="DROPMALFORMED"
    )
    assert ingest_and_collect(job, "id", "spare") == [
        (1, '{"unknown":1}'),
        (None, '{"id":"2"}'),
    ]
    bronze_df = job.table.read()
    assert collect_sorted_rows(
        bronze_df.select(*conform_to_schema(bronze_df, "id bigint"))
    ) == [(1,), (2,)]


def test_failed_batch_writes_nothing_and_is_reprocessed(ingest, landing):
    write_json_lines(landing / "a.jsonl", *MIXED_LINES)
    job = ingest(record_schema="id bigint", parse_mode="FAILFAST")
    with pytest.raises(StreamingQueryException, match=f"{BAD_RECORD_ERROR}.*a.jsonl"):
        job.run()
    assert job.table.read().isEmpty()
    assert ingest_and_collect(ingest(record_schema="id bigint"), "id") == [
        (1,),
        (None,),
        (None,),
    ]


def test_rejected_task_writes_nothing_and_does_not_block_other_tasks(
    spark, warehouse, landing
):
    write_json_lines(landing / "feeds/a.jsonl", {"id": 1})

    def build_spec(name: str, **overrides) -> str:
        source = {
            "source_file_path": "feeds",
            "file_type": "json",
            "source_file_pattern": "*",
        }
        state_paths = {
            "schema_location": f"_state/{name}/s",
            "checkpoint_path": f"_state/{name}/c",
        }
        return json.dumps(
            source | state_paths | {"bronze_destination_table": name} | overrides
        )

    tasks = IngestTasks(
        {
            "bad": build_spec("bad", file_type="xml"),
            "good": build_spec("good", schema="shop"),
        },
        str(landing),
    )
    results = tasks.run_all(warehouse, "run-1")
    assert results["bad"].refusal == "unsupported"
    assert spark.table(f"{warehouse.catalog}__shop.good").count() == 1
    assert [folder.name for folder in (landing / "_state").iterdir()] == ["good"]


def test_completed_runs_are_visible_to_sql_in_same_session(spark, ingest, landing):
    for i in (1, 2):
        write_json_lines(landing / f"{i}.jsonl", {"id": i})
        assert spark.table(ingest().run().name).count() == i


def test_malformed_lines_ending_in_closing_brace_are_flagged(ingest, landing):
    valid = [
        '{"id": 1}',
        ' {"id": 2}\t ',
        '{"id": 3, "note": "}"}',
        '{"note": {}, "id": 4}',
    ]
    malformed = [
        '{"id": 5, "note": "}',
        '{"id": 6, "note": {}',
        '{"id": 7}}',
        '{"id": 8,}',
        '{"id": 9} {"id": 9}',
        "}",
    ]
    write_json_lines(landing / "a.jsonl", *valid, *malformed)
    expected = [(i, False) for i in (1, 2, 3, 4)] + [(None, True)] * len(malformed)
    assert ingest_and_collect(ingest(), "id", "_malformed") == expected


def test_rare_complex_types_are_inferred_despite_key_escapes_or_whitespace(
    ingest, landing
):
    write_json_lines(
        landing / "a.jsonl",
        {"qty": 1, "tags": 1},
        '{"q\\u0074y" : {"each": 2}}',
        '{"tags"\t:\t[true]}',
    )
    job = ingest()
    job.run()
    assert get_leaf_field_types(job.schemas.load()) == {
        "qty.each": "bigint",
        "tags[]": "boolean",
    }


def test_mixed_numeric_and_string_fields_are_inferred_in_one_pass(
    ingest, landing, monkeypatch
):
    records = [
        {"id": 1, "items": [{"qty": 1}]},
        {"id": "a", "items": [{"qty": "2"}]},
        {"id": None},
        {},
        '{"id": 1',
    ]
    write_json_lines(landing / "a.jsonl", *records, "", *records)
    extra_passes = []
    original_shapes_at = json_schema._shapes_at
    monkeypatch.setattr(
        json_schema,
        "_shapes_at",
        lambda *args: extra_passes.append(args) or original_shapes_at(*args),
    )
    job = ingest()
    assert ingest_and_collect(job, "id") == collect_sorted_rows(
        [("1",), ("a",), (None,), (None,), (None,)] * 2
    )
    assert job.schemas.leaves() == {"id": "string", "items[].qty": "string"}
    assert not extra_passes


@pytest.mark.parametrize(("key", "other"), [("id", "note"), ("note", "id")])
def test_objects_beyond_initial_sample_are_inferred_as_structs(
    ingest, landing, monkeypatch, key, other
):
    monkeypatch.setattr(json_schema, "FIRST_LOOK_RECORDS", 2)
    write_json_lines(
        landing / "a.jsonl",
        {"id": 1, "note": "x"},
        {"id": "a", "note": "y"},
        *[{key: {"n": 1}}] * 3,
    )
    job = ingest()
    job.run()
    assert get_leaf_field_types(job.schemas.load()) == {
        f"{key}.n": "bigint",
        other: "string",
    }


def test_two_tasks_can_write_to_same_table(spark, ingest, landing, tmp_path):
    def prepare_job(name: str) -> IngestJob:
        write_json_lines(landing / f"{name}.jsonl", {name: 1})
        state_paths = {
            "schema_location": f"{tmp_path}/{name}/schema",
            "checkpoint_path": f"{tmp_path}/{name}/progress",
        }
        return ingest(file_pattern=f"{name}.jsonl", **state_paths)

    run_ingests(spark, [prepare_job("till"), prepare_job("web")])
    assert collect_sorted_rows(ingest().table.read().select("till", "web")) == [
        (1, None),
        (None, 1),
    ]


def test_batches_can_be_limited_by_bytes(ingest, landing):
    for i in range(2):
        write_json_lines(landing / f"{i}.jsonl", {"id": i})
    batches = []
    ingest(discovery_options={"maxBytesPerTrigger": 15}).run(after_batch=batches.append)
    assert len(batches) == 2


def test_two_jobs_cannot_share_a_checkpoint(spark, ingest):
    with pytest.raises(ValueError, match="each needs its own"):
        run_ingests(spark, [ingest(), ingest(table="bronze_others")])


def test_tasks_with_same_configured_paths_keep_separate_checkpoints_and_row_counts(
    warehouse, landing
):
    write_json_lines(landing / "feeds/till.jsonl", {"id": 1}, {"id": 2})
    write_json_lines(landing / "feeds/web.jsonl", {"id": "w3", "url": "/"})
    base_spec = {
        "source_file_path": "feeds",
        "file_type": "json",
        "bronze_destination_table": "things",
    }
    base_spec |= {
        "schema_location": "_state/schema",
        "checkpoint_path": "_state/progress",
    }
    specs = {
        name: json.dumps(base_spec | {"source_file_pattern": f"{name}*"})
        for name in ("none", "web", "till")
    }
    IngestTasks({"till": specs["till"]}, str(landing)).run_all(warehouse)
    results = IngestTasks(specs, str(landing)).run_all(warehouse)
    assert {name: job.stored_rows().count() for name, job in results.items()} == {
        "none": 0,
        "web": 1,
        "till": 2,
    }
    assert (
        results["till"].schemas.load().names == ["id"]
        and results["till"].table.read().count() == 3
    )


@pytest.mark.parametrize(
    "limit",
    [{"max_files_per_batch": 1}, {"discovery_options": {"maxBytesPerTrigger": 1}}],
)
def test_schema_is_inferred_from_all_pending_files_regardless_of_batch_limit(
    ingest, landing, limit
):
    for day, record in enumerate(
        [{"level": 1, "p": 1}, {"level": 2, "p": [1]}, {"level": "many", "p": [0.5]}]
    ):
        set_landing_time(day, write_json_lines(landing / f"day {day}+.jsonl", record))
    job = ingest(**limit)
    assert ingest_and_collect(job, "level") == [("1",), ("2",), ("many",)]
    assert job.schemas.leaves() == {"level": "string", "p[]": "double"}


def test_byte_limited_batch_collects_paths_in_chunks(ingest, landing, monkeypatch):
    for i in range(12):
        write_json_lines(
            landing / f"{i}.jsonl", {"id": i or 0.5, "p": {"a": 1} if i < 5 else [True]}
        )
    chunk_sizes, reader_for = [], ingesting.reader_for
    monkeypatch.setattr(
        ingesting,
        "reader_for",
        lambda *args: chunk_sizes.append(len(args[2])) or reader_for(*args),
    )
    monkeypatch.setattr(discovery, "MOST_GATHERED_FILES", 4)
    job = ingest(discovery_options={"maxBytesPerTrigger": 10**9})
    assert len(ingest_and_collect(job, "id")) == 12 and max(chunk_sizes) < 12
    assert get_leaf_field_types(job.schemas.load()) == {
        "id": "double",
        "p[]": "boolean",
    }


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_silver_reads_only_complete_deliveries(warehouse, ingest, landing, limit):
    files = [
        (1, "tea", 5),
        (2, "milk", 20),
        (2, "milk", 3),
        (2, "milk", 30),
        (3, "jam", 7),
    ]
    for i, (day, sku, level) in enumerate(files):
        set_landing_time(
            day, write_json_lines(landing / f"{i}.jsonl", count(level, sku=sku))
        )
    set_landing_time(2, write_file(landing / "empty.jsonl", ""))
    job = ingest(table="bronze_inventory", max_files_per_batch=limit)
    seen_row_counts = set()

    def refresh_silver(_) -> None:
        if (row_count := job.table.read().count()) not in seen_row_counts:
            seen_row_counts.add(row_count)
            run_silver(warehouse, "inventory")

    stop_after_first_batch(job.start)
    job.run(after_batch=refresh_silver)
    assert 5 in seen_row_counts and seen_row_counts <= {1, 4, 5}
    assert collect_sorted_rows(
        stock_table(warehouse).read().select("sku", "stock_level")
    ) == [("jam", 7), ("milk", 3), ("tea", 5)]


def test_batch_failure_after_staging_rows_causes_no_data_loss_or_duplicates(
    ingest, landing, monkeypatch
):
    for i, day in enumerate([1, 2, 2]):
        set_landing_time(day, write_json_lines(landing / f"{i}.jsonl", {"id": i}))
    failing_job = ingest(max_files_per_batch=2)
    monkeypatch.setattr(failing_job.table, "release", lambda _: 1 / 0)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        failing_job.run()
    assert ingest_and_collect(ingest(max_files_per_batch=2), "id") == [(0,), (1,), (2,)]


def test_single_outlier_record_does_not_change_column_types(ingest, landing):
    valid_records = [
        {"id": i, "payload": {"items": [{"qty": 1, "sku": "A"}]}} for i in range(100)
    ]
    write_json_lines(
        landing / "a.jsonl",
        *valid_records,
        {"id": {"of": "till"}, "payload": {"items": {"sku": "A"}}},
    )
    job = ingest(parse_mode="DROPMALFORMED")
    assert_same_rows(
        ingest_and_collect(job, "id", "payload.items.qty"),
        [(i, [1]) for i in range(100)],
    )
    majority_types = {"payload.items[].qty": "bigint", "payload.items[].sku": "string"}
    assert job.schemas.leaves() == majority_types | {
        "payload.items.sku": "string",
        "id.of": "string",
    }


def test_high_cardinality_object_keys_fail_schema_inference(
    ingest, landing, monkeypatch
):
    monkeypatch.setattr(json_schema, "MOST_SCHEMA_CHARACTERS", 100)
    write_json_lines(
        landing / "a.jsonl", *({"levels": {f"sku{i}": 1}} for i in range(20))
    )
    with pytest.raises(StreamingQueryException, match="too many different keys"):
        ingest().run()
    assert (
        len(
            ingest_and_collect(
                ingest(record_schema="levels map<string, int>"), "levels"
            )
        )
        == 20
    )


def test_numeric_ids_keep_precision_when_mixed_with_floats(warehouse, ingest, landing):
    ids = [12345678901234567890, 12345678901234567891, 123, 0.25]
    write_json_lines(landing / "a.jsonl", *(basket(n, [item(sku=n)]) for n in ids))
    bronze_df = ingest(table="bronze_sales", parse_mode="FAILFAST").run().read()
    assert bronze_df.filter("_rescued_data IS NULL").count() == 1
    run_silver(warehouse, "sales")
    assert_same_rows(
        sales_table(warehouse).read().select("transaction_id", "sku"),
        [(str(n), str(n)) for n in ids],
    )


def test_large_stock_levels_and_barcodes_keep_precision_when_mixed_with_floats(
    ingest, landing
):
    write_json_lines(
        landing / "a.jsonl",
        count(9007199254740993, sku=4006381333931),
        count(1.5, sku=0.5),
    )
    bronze_df = ingest().run().read()
    inventory_df = bronze_df.select(
        *conform_to_schema(bronze_df, COUNT_RECORD_SCHEMA)
    ).select("sku", "stock_level")
    assert collect_sorted_rows(inventory_df) == [
        ("0.5", None),
        ("4006381333931", 9007199254740993),
    ]


def test_nan_and_infinity_are_rejected(ingest, landing, tmp_path):
    lines = [
        basket(items=[item(price="NaN")]),
        basket(total="Infinity"),
        basket(total=float("nan")),
        basket("sound"),
    ]
    write_json_lines(landing / "a.jsonl", *lines)
    job = ingest(
        record_schema=BASKET_RECORD_SCHEMA, reject_path=str(tmp_path / "rejects")
    )
    assert ingest_and_collect(job, "transaction_id") == [("sound",)]
    assert collect_sorted_rows(job.rejects.read().select("reason")) == [
        ("malformed",),
        ("wrong_type",),
        ("wrong_type",),
    ]


def test_pending_paths_are_not_collected_for_every_batch(ingest, landing, monkeypatch):
    for i in range(8):
        set_landing_time(i, write_json_lines(landing / f"{i}.jsonl", {"id": i}))
    collected_paths = []

    class LandedFileSpy(discovery.LandedFile):
        def __init__(self, path: str, length: int) -> None:
            collected_paths.append(path)

    monkeypatch.setattr(discovery, "LandedFile", LandedFileSpy)
    assert ingest_and_collect(ingest(max_files_per_batch=2), "id") == [
        (i,) for i in range(8)
    ]
    assert max(map(collected_paths.count, collected_paths)) == 2


def test_pending_files_are_discovered_without_rescanning_batch(
    ingest, landing, monkeypatch, capsys
):
    for i in range(2):
        set_landing_time(i, write_json_lines(landing / f"{i}.jsonl", {"id": i}))
    monkeypatch.setattr(
        backlog,
        "FileGroups",
        lambda df: df.explain("formatted") or discovery.FileGroups(df),
    )
    assert ingest_and_collect(ingest(), "id") == [(0,), (1,)]
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(modificationTime" in plan and "Subquery" not in plan


def test_schema_is_inferred_from_pending_files_when_batch_has_only_empty_files(
    ingest, landing
):
    set_landing_time(0, write_file(landing / "empty.jsonl", ""))
    set_landing_time(1, write_json_lines(landing / "a.jsonl", {"id": 1}, {"id": "a"}))
    job = ingest(max_files_per_batch=1)
    stop_after_first_batch(job.start)
    assert job.schemas.leaves() == {"id": "string"}
    assert ingest_and_collect(job, "id") == [("1",), ("a",)]


def test_mounted_file_size_lookup_does_not_trigger_spark_job(spark, ingest, landing):
    paths = [write_json_lines(landing / f"{i}.jsonl", {"id": i}) for i in range(40)]
    job, sc = ingest(), spark.sparkContext
    assert len(ingest_and_collect(job, "id")) == 40
    sc.setLocalProperty("spark.jobGroup.id", str(landing))
    try:
        records_df = ingesting.reader_for(
            spark, job.spec, [discovery.LandedFile(str(path), 1) for path in paths]
        ).records
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(records_df.inputFiles()) == 40
    assert not sc.statusTracker().getJobIdsForGroup(str(landing))
