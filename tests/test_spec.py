from __future__ import annotations

import json

import pytest

from aisleflow.bronze.tasks import IngestTasks, UnknownTaskError
from aisleflow.sources.spec import REQUIRED_FIELDS, IngestSpec, InvalidSpec

VALID_SPEC = {
    "source_file_path": "feeds",
    "file_type": "json",
    "source_file_pattern": "*.jsonl",
    "bronze_destination_table": "bronze_things",
    "schema_location": "/state/schemas",
    "checkpoint_path": "hdfs://cluster/checkpoints",
}


def get_rejection_reason(spec_json: str) -> str:
    with pytest.raises(InvalidSpec) as exc_info:
        IngestSpec.from_json(spec_json)
    return exc_info.value.refusal.value


@pytest.mark.parametrize("text", ["", "[]", "null", '"feeds"', '{"file_type": "js'])
def test_spec_must_be_json_object(text):
    assert get_rejection_reason(text) == "not_object"


@pytest.mark.parametrize("field", REQUIRED_FIELDS)
def test_rejects_missing_null_or_empty_required_field(field):
    incomplete_spec = {
        name: value for name, value in VALID_SPEC.items() if name != field
    }
    for invalid_spec in (
        incomplete_spec,
        VALID_SPEC | {field: None},
        VALID_SPEC | {field: ""},
    ):
        assert get_rejection_reason(json.dumps(invalid_spec)) == "missing_field"


@pytest.mark.parametrize(
    ("changes", "refusal"),
    [
        ({"reader_options": ["header"]}, "bad_options"),
        ({"write_options": None, "schema": "2nd"}, "bad_options"),
        ({"bronze_destination_table": "things\n"}, "bad_name"),
        ({"catalog": ""}, "bad_name"),
        ({"schema": 7, "file_type": "xlsx"}, "bad_name"),
        ({"file_type": "JSON"}, "unsupported"),
        ({"write_options": {"output_mode": "complete"}}, "unsupported"),
    ],
)
def test_first_validation_failure_is_reported(changes, refusal):
    assert get_rejection_reason(json.dumps(VALID_SPEC | changes)) == refusal


def test_options_are_merged_with_defaults_and_accept_boolean_strings():
    options = {
        "reader_options": {
            "multiLine": "TRUE",
            "mode": "dropMalformed",
            "badRecordsPath": "rejects",
        },
        "autoloader_options": {
            "files.maxFilesPerTrigger": "3",
            "files.latestFirst": True,
        },
        "write_options": {"trigger_available_now": "false"},
    }
    spec = IngestSpec.from_mapping(VALID_SPEC | options)
    assert spec.keep_running and spec.reader_flag("multiline")
    assert (spec.infer_types, spec.evolution_mode, spec.max_files_per_batch) == (
        True,
        "addNewColumns",
        3,
    )
    assert (spec.parse_mode, spec.reject_path) == ("DROPMALFORMED", "rejects")
    assert (spec.reader_options, spec.discovery_options) == (
        {"multiLine": "TRUE"},
        {"latestFirst": True},
    )


def test_option_values_are_parsed_leniently():
    options = {
        "autoloader_options": {
            "schemaEvolutionMode": "failonnewcolumns",
            "inferColumnTypes": 0,
        },
        "write_options": {"trigger_available_now": " No "},
    }
    spec = IngestSpec.from_mapping(VALID_SPEC | options)
    assert (spec.evolution_mode, spec.infer_types, spec.keep_running) == (
        "failOnNewColumns",
        False,
        True,
    )
    assert not IngestSpec.from_mapping(
        VALID_SPEC | {"write_options": {"trigger_available_now": "yes"}}
    ).keep_running


@pytest.mark.parametrize(
    "changes",
    [
        {"write_options": {"trigger_available_now": "perhaps"}},
        {"reader_options": {"mode": "lenient"}},
        {"autoloader_options": {"maxFilesPerTrigger": 0}},
    ],
)
def test_invalid_option_value_warns_and_falls_back_to_default(changes, caplog):
    assert IngestSpec.from_mapping(VALID_SPEC | changes) == IngestSpec.from_mapping(
        VALID_SPEC
    )
    assert "Ignoring the value" in caplog.text


def test_only_relative_paths_are_resolved_against_landing_folder():
    spec = IngestTasks({"things": json.dumps(VALID_SPEC)}, "/landing/").spec("things")
    assert spec.source_path == "/landing/feeds"
    assert (spec.schema_location, spec.checkpoint_path) == (
        VALID_SPEC["schema_location"],
        VALID_SPEC["checkpoint_path"],
    )


def test_unknown_task_error_lists_available_tasks():
    with pytest.raises(UnknownTaskError, match="'tills'.*counts, sales"):
        IngestTasks({"sales": "{}", "counts": "{}"}).spec("tills")
