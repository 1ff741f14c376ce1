"""Parse and validate the configuration of an ingest task."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Any

from aisleflow.tables import InvalidName, check_name

log = logging.getLogger(__name__)

# Spec file keys and allowed values.
REQUIRED_FIELDS = (
    "source_file_path",
    "file_type",
    "source_file_pattern",
    "bronze_destination_table",
    "schema_location",
    "checkpoint_path",
)
OPTION_FIELDS = ("reader_options", "autoloader_options", "write_options")
FILE_TYPES = ("csv", "json", "parquet", "avro", "text", "binaryFile")
PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")
EVOLUTION_MODES = ("addNewColumns", "rescue", "failOnNewColumns", "none")
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

# A failed batch is retried in full, so batch size is always capped. The cap never affects the stored data.
DEFAULT_FILES_PER_BATCH = 20_000


class SpecErrorCode(str, Enum):
    """Spec validation error codes, in the order the checks run."""

    NOT_OBJECT = "not_object"
    MISSING_FIELD = "missing_field"
    BAD_OPTIONS = "bad_options"
    BAD_NAME = "bad_name"
    UNSUPPORTED = "unsupported"


class InvalidSpec(ValueError):
    def __init__(self, error_code: SpecErrorCode, detail: str) -> None:
        super().__init__(f"{error_code.value}: {detail}")
        self.refusal = error_code


@dataclass(frozen=True)
class IngestSpec:
    """Configuration for ingesting source files into a bronze table.

    ``reader_options`` and ``discovery_options`` are passed to Spark's file reader and file stream. ``record_schema``
    declares the schema as DDL; if omitted, the schema is inferred. ``evolution`` controls how unknown fields are
    handled: by default they are added if the schema is inferred and rescued if it is declared.
    """

    source_path: str
    file_type: str
    file_pattern: str
    table: str
    schema_location: str
    checkpoint_path: str
    catalog: str | None = None
    schema: str | None = None
    job_run_id: str | None = None
    record_schema: str | None = None
    infer_types: bool = True
    evolution: str | None = None
    parse_mode: str = "PERMISSIVE"
    reject_path: str | None = None
    rescue_column: str | None = None
    max_files_per_batch: int = DEFAULT_FILES_PER_BATCH
    keep_running: bool = False
    reader_options: Mapping[str, Any] = field(default_factory=dict)
    discovery_options: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        try:
            check_name("table", self.table)
            for kind, name in (("catalog", self.catalog), ("schema", self.schema)):
                if name is not None:
                    check_name(kind, name)
        except InvalidName as error:
            raise InvalidSpec(SpecErrorCode.BAD_NAME, str(error)) from error
        _validate_choice("file type", self.file_type, FILE_TYPES)
        _validate_choice("parse mode", self.parse_mode, PARSE_MODES)
        _validate_choice("schema evolution mode", self.evolution_mode, EVOLUTION_MODES)

    @classmethod
    def from_json(cls, text: str) -> IngestSpec:
        try:
            config = json.loads(text)
        except ValueError as error:
            raise InvalidSpec(
                SpecErrorCode.NOT_OBJECT, f"the spec isn't JSON: {error}"
            ) from error
        return cls.from_mapping(config)

    @classmethod
    def from_mapping(cls, config: Any) -> IngestSpec:
        """Build a spec from a parsed spec file. Option names are matched ignoring case and any dotted prefix.

        Option values are also case-insensitive, except for the output mode. An invalid value logs a warning and falls
        back to the default.
        """
        if not isinstance(config, Mapping):
            raise InvalidSpec(SpecErrorCode.NOT_OBJECT, "a spec is a JSON object")
        if missing := [
            name for name in REQUIRED_FIELDS if config.get(name) in (None, "")
        ]:
            raise InvalidSpec(SpecErrorCode.MISSING_FIELD, ", ".join(missing))
        option_groups = {name: config.get(name, {}) for name in OPTION_FIELDS}
        if invalid := [
            name
            for name, options in option_groups.items()
            if not isinstance(options, Mapping)
        ]:
            raise InvalidSpec(
                SpecErrorCode.BAD_OPTIONS, f"{', '.join(invalid)} must hold an object"
            )

        optional = {
            name: config.get(name)
            for name in ("catalog", "schema", "job_run_id", "record_schema")
        }
        spec = cls(*(config[name] for name in REQUIRED_FIELDS), **optional)
        reader_opts, discovery_opts, write_opts = (
            _Options(options) for options in option_groups.values()
        )
        _validate_choice(
            "output mode", write_opts.take("output_mode", "append"), ("append",)
        )
        return replace(
            spec,
            keep_running=not write_opts.take_flag("trigger_available_now", True),
            infer_types=discovery_opts.take_flag("inferColumnTypes", True),
            evolution=discovery_opts.take_choice(
                "schemaEvolutionMode", EVOLUTION_MODES
            ),
            max_files_per_batch=discovery_opts.take_count(
                "maxFilesPerTrigger", DEFAULT_FILES_PER_BATCH
            ),
            parse_mode=reader_opts.take_choice("mode", PARSE_MODES) or "PERMISSIVE",
            reject_path=reader_opts.take("badRecordsPath"),
            rescue_column=reader_opts.take("rescuedDataColumn"),
            reader_options=reader_opts.rest,
            discovery_options={
                name.rpartition(".")[2]: value
                for name, value in discovery_opts.rest.items()
            },
        )

    @property
    def evolution_mode(self) -> str:
        return self.evolution or ("rescue" if self.record_schema else "addNewColumns")

    @property
    def limits_bytes(self) -> bool:
        """Whether ``maxBytesPerTrigger`` is set. Spark can't combine it with a file count limit."""
        return _Options(self.discovery_options).take("maxBytesPerTrigger") is not None

    def discovery_flag(self, name: str, default: bool) -> bool:
        return _Options(self.discovery_options).take_flag(name, default)

    def reader_option(self, name: str, default: Any = None) -> Any:
        return _Options(self.reader_options).take(name, default)

    def reader_flag(self, name: str) -> bool:
        return _Options(self.reader_options).take_flag(name, False)

    def relative_to(self, folder: str | None) -> IngestSpec:
        """Return the spec with its relative paths resolved against ``folder``, if one is given."""
        if folder is None:
            return self
        return replace(
            self,
            source_path=resolve_path(folder, self.source_path),
            schema_location=resolve_path(folder, self.schema_location),
            checkpoint_path=resolve_path(folder, self.checkpoint_path),
            reject_path=self.reject_path and resolve_path(folder, self.reject_path),
        )


def resolve_path(folder: str, path: str) -> str:
    """Resolve ``path`` against ``folder``, leaving absolute paths and URIs unchanged."""
    return (
        path
        if re.match(r"/|\w[\w+.-]*:/", str(path))
        else f"{folder.rstrip('/')}/{path}"
    )


class _Options:
    """An option parser that pops the options this library handles and leaves the rest for Spark."""

    def __init__(self, options: Mapping[str, Any]) -> None:
        self.rest = {
            name: value for name, value in options.items() if value is not None
        }

    def take(self, key: str, default: Any = None) -> Any:
        matches = [
            self.rest.pop(name)
            for name in list(self.rest)
            if name.rpartition(".")[2].lower() == key.lower()
        ]
        return matches[-1] if matches else default

    def take_choice(self, key: str, choices: tuple[str, ...]) -> str | None:
        value = self._take_matching(key, "|".join(choices))
        return next((choice for choice in choices if choice.lower() == value), None)

    def take_flag(self, key: str, default: bool) -> bool:
        value = self.take_choice(key, TRUE_VALUES + FALSE_VALUES)
        return default if value is None else value in TRUE_VALUES

    def take_count(self, key: str, default: int) -> int:
        return int(self._take_matching(key, "[1-9][0-9]{0,8}") or default)

    def _take_matching(self, key: str, pattern: str) -> str | None:
        """Pop an option and return its lowercased value, or None if it is missing or doesn't match ``pattern``."""
        value = self.take(key)
        if value is None:
            return None
        if re.fullmatch(pattern.lower(), normalized := str(value).strip().lower()):
            return normalized
        log.warning(
            "Ignoring the value %r of the option %s, which should match %s",
            value,
            key,
            pattern,
        )
        return None


def _validate_choice(label: str, value: Any, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise InvalidSpec(
            SpecErrorCode.UNSUPPORTED,
            f"the {label} {value!r} isn't one of {', '.join(choices)}",
        )
