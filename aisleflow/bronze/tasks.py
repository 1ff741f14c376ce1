"""Configure, look up and run named ingest tasks."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from aisleflow.bronze.ingest import IngestJob, run_ingests
from aisleflow.sources.records import validate_entity
from aisleflow.sources.spec import IngestSpec, InvalidSpec, resolve_path
from aisleflow.tables import Warehouse
from aisleflow.tables.files import Folder, read_text
from aisleflow.tables.table import digest

OWNER_FILE = "_task"


class UnknownTaskError(ValueError):
    """Raised when the requested task isn't configured."""


def feed_spec(
    warehouse: Warehouse, entity: str, source_path: str, **overrides: Any
) -> IngestSpec:
    """Build the default spec for a JSON Lines feed, which loads ``<entity>_raw*.jsonl`` into ``bronze_<entity>``."""
    table = f"bronze_{validate_entity(entity)}"
    return build_ingest_spec(
        warehouse, table, source_path, "json", f"{entity}_raw*.jsonl", **overrides
    )


def build_ingest_spec(
    warehouse: Warehouse,
    table: str,
    source_path: str,
    file_type: str,
    file_pattern: str,
    **overrides: Any,
) -> IngestSpec:
    """Build a spec that stores its schema and checkpoint in the warehouse. ``overrides`` use spec file keys."""
    base_config = {
        "source_file_path": source_path,
        "file_type": file_type,
        "source_file_pattern": file_pattern,
        "bronze_destination_table": table,
        "schema_location": warehouse.schema_location(table),
        "checkpoint_path": warehouse.checkpoint(table),
    }
    return IngestSpec.from_mapping(base_config | overrides)


@dataclass(frozen=True)
class IngestTasks:
    """JSON spec strings keyed by task name. Relative paths in the specs are resolved against ``landing``."""

    specs: Mapping[str, str]
    landing: str | None = None

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, landing: str | None = None
    ) -> IngestTasks:
        """Load a JSON file that maps each task name to an inline spec, or to a spec path relative to that file."""
        tasks = json.loads(read_text(spark, path))
        if not isinstance(tasks, dict):
            raise ValueError(
                f"{path} must hold a JSON object with a spec or a spec's path for each task"
            )
        base_dir = posixpath.dirname(path) or "."
        specs = {
            name: (
                read_text(spark, resolve_path(base_dir, spec))
                if isinstance(spec, str)
                else json.dumps(spec)
            )
            for name, spec in tasks.items()
        }
        return cls(specs, landing)

    def spec(self, task: str) -> IngestSpec:
        if task not in self.specs:
            raise UnknownTaskError(
                f"There is no ingest task {task!r}; there are: {', '.join(sorted(self.specs))}"
            )
        return IngestSpec.from_json(self.specs[task]).relative_to(self.landing)

    def claim(self, spark: SparkSession, task: str) -> IngestSpec:
        """Return the task's spec with exclusive schema and checkpoint locations, even if tasks configure the same ones.

        The first task to use a location owns it, and every other task gets its own subdirectory.
        """

        def claim_location(location: str) -> str:
            folder = Folder(spark, location)
            if not folder.has(OWNER_FILE):
                folder.create_text(OWNER_FILE, task)
            return (
                location
                if folder.read_text(OWNER_FILE) == task
                else f"{location}/tasks/{digest(task)}"
            )

        spec = self.spec(task)
        schema_location, checkpoint_path = map(
            claim_location, (spec.schema_location, spec.checkpoint_path)
        )
        return replace(
            spec, schema_location=schema_location, checkpoint_path=checkpoint_path
        )

    def run_all(
        self, warehouse: Warehouse, run_id: str | None = None
    ) -> dict[str, IngestJob | InvalidSpec]:
        """Ingest the available files for all valid tasks concurrently, skipping tasks with an invalid spec."""
        outcomes: dict[str, IngestJob | InvalidSpec] = {}
        for task in self.specs:
            try:
                spec = self.claim(warehouse.spark, task)
                outcomes[task] = IngestJob(
                    warehouse, replace(spec, keep_running=False), run_id
                )
            except InvalidSpec as error:
                outcomes[task] = error
        run_ingests(
            warehouse.spark,
            (
                outcome
                for outcome in outcomes.values()
                if isinstance(outcome, IngestJob)
            ),
        )
        return outcomes
