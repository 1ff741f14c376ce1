"""Ingest landed files into a bronze table, processing each file exactly once.

A stream discovers new files and checkpoints its progress. Each micro-batch then loads its files with a batch read,
so the schema can evolve between batches without a restart and is inferred from the new files only.

Results must not depend on batch boundaries. The schema is therefore inferred from all pending files, not just the
first batch. Likewise, the rows of a *delivery* (all files with the same landing time) become visible atomically:
rows from an incomplete delivery stay staged until the batch that completes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, current_timestamp, format_string
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from aisleflow.bronze.backlog import FileBacklog
from aisleflow.functions.conform import RESCUE_COMMENT
from aisleflow.functions.lineage import (
    INGEST_TS,
    IS_MALFORMED,
    LINEAGE_SCHEMA,
    RESCUED_DATA,
    SOURCE_FILE,
    with_run_id,
)
from aisleflow.functions.schemas import (
    column,
    get_leaf_field_types,
    merge_types,
    to_parquet_schema,
    build_struct_type,
    get_field_types,
    evolve_schema,
)
from aisleflow.operators.spreading import prevent_inlining
from aisleflow.session import cached, run_concurrently
from aisleflow.sources.discovery import FileGroups, discover_files, coalesce_listing
from aisleflow.sources.formats import reader_for
from aisleflow.sources.formats.base import (
    CORRUPT_RECORD,
    UNPARSED_DATA,
    MALFORMED,
    PARSE_ERROR,
    RAW_RECORD,
    BatchReader,
)
from aisleflow.sources.schema_store import SchemaStore
from aisleflow.sources.spec import IngestSpec
from aisleflow.streaming.progress import CheckpointProgress
from aisleflow.streaming.runner import BatchHook, start_stream
from aisleflow.tables import AppendTable, BatchId, Warehouse

BAD_RECORD_ERROR = "Bad record under mode FAILFAST"
REJECT_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in ("reason", "raw_record")),
        *LINEAGE_SCHEMA,
    ]
)
RESERVED_NAMES = (
    *LINEAGE_SCHEMA.names,
    IS_MALFORMED,
    PARSE_ERROR,
    RAW_RECORD,
    UNPARSED_DATA,
    CORRUPT_RECORD,
)


class SchemaChangedError(ValueError):
    """Raised when source files contain new fields and the schema evolution mode is ``failOnNewColumns``."""


class IngestJob:
    """An ingest task bound to a warehouse. The spec's catalog, schema and run ID override the caller's.

    A record is bad if it is malformed, or if it has a type mismatch and the spec sets no rescue column. In
    ``FAILFAST`` mode a bad record fails the batch. Otherwise it is written to the reject path if the spec has one.
    Without one, it is dropped in ``DROPMALFORMED`` mode, or else stored with the fields that could be parsed.
    """

    def __init__(
        self, warehouse: Warehouse, spec: IngestSpec, run_id: str | None = None
    ) -> None:
        warehouse = warehouse.within(spec.catalog, spec.schema)
        self.spec = spec
        self.run_id = run_id if spec.job_run_id is None else str(spec.job_run_id)
        self.table = warehouse.append_table(spec.table)
        self.rejects = (
            warehouse.append_table(f"{spec.table}_rejects", spec.reject_path)
            if spec.reject_path
            else None
        )
        self.schemas = SchemaStore(warehouse.spark, spec.schema_location)
        self._progress = CheckpointProgress(warehouse.spark, spec.checkpoint_path)
        self._backlog: FileBacklog | None = None
        rescue_name = spec.rescue_column or RESCUED_DATA
        self._rescue = StructField(
            rescue_name, StringType(), metadata={"comment": RESCUE_COMMENT}
        )

    def run(self, after_batch: BatchHook | None = None) -> AppendTable:
        """Ingest the available files, or run until the query is stopped if the spec sets ``keep_running``."""
        self.start(after_batch).awaitTermination()
        for table in filter(None, (self.table, self.rejects)):
            table.refresh()
        return self.table

    def start(self, after_batch: BatchHook | None = None) -> StreamingQuery:
        """Start the streaming query without blocking. Completed batches stay checkpointed if it is stopped."""
        file_stream, self._backlog = discover_files(self.table.spark, self.spec), None
        declared_schema = (
            StructType.fromDDL(self.spec.record_schema)
            if self.spec.record_schema
            else StructType()
        )
        metadata_fields = [
            self._rescue,
            StructField(IS_MALFORMED, BooleanType()),
            *LINEAGE_SCHEMA,
        ]
        self.table.create(
            StructType(
                [
                    *self._columns_for(self.schemas.add(declared_schema)),
                    *metadata_fields,
                ]
            )
        )
        if self.rejects is not None:
            self.rejects.create(REJECT_SCHEMA)
        return start_stream(
            file_stream,
            self.table,
            self._ingest_batch,
            self.spec.checkpoint_path,
            keep_running=self.spec.keep_running,
            after_batch=after_batch,
        )

    def stored_rows(self) -> DataFrame:
        """Return the rows written by this task, excluding those of other tasks that share the table."""
        return self.table.read_written_by(self._progress.writer())

    def _ingest_batch(self, listing_df: DataFrame, batch: BatchId) -> None:
        # Readers cache file metadata, so reusing the last one avoids inspecting a single file group twice.
        get_reader = lru_cache(maxsize=1)(
            partial(reader_for, listing_df.sparkSession, self.spec)
        )
        listing_df = coalesce_listing(listing_df)
        files = FileGroups(listing_df)
        backlog = self._backlog = FileBacklog(
            self.spec, self._progress, listing_df, files.newest_micros, self._backlog
        )
        inference_files = (files, backlog.files) if backlog.is_new else (files,)
        schema = self._evolve(lambda: map(get_reader, chain(*inference_files)))

        files_by_batch = {batch: files}
        if split := backlog.split_batch(batch.number):
            files_by_batch = dict(zip((batch, batch.next), map(FileGroups, split)))
        if not files_by_batch[batch]:
            self.table.postpone(batch)
        for commit_batch, groups in files_by_batch.items():
            for index, group in enumerate(groups):
                self._store(
                    get_reader(group),
                    schema,
                    commit_batch,
                    f"{batch.number}-{commit_batch.number}-{index}",
                )
        self.table.release(batch)

    def _evolve(self, get_readers: Callable[[], Iterable[BatchReader]]) -> StructType:
        stored_schema = self.schemas.load()
        first_reader = next(iter(get_readers()), None)
        if first_reader is None or (
            stored_schema and self.spec.evolution_mode in ("rescue", "none")
        ):
            return stored_schema
        inferred_schema, *rare_schemas = first_reader.infer(stored_schema, get_readers)
        if stored_schema and self.spec.evolution_mode == "failOnNewColumns":
            if (
                new_fields := get_leaf_field_types(
                    evolve_schema(stored_schema, inferred_schema)
                ).keys()
                - get_leaf_field_types(stored_schema).keys()
            ):
                raise SchemaChangedError(
                    f"Files for {self.table.name} bring new fields: {', '.join(sorted(new_fields))}"
                )
        return self.schemas.add(inferred_schema, *rare_schemas)

    def _columns_for(self, schema: StructType) -> StructType:
        """Return the fields that become table columns. Column types already set by another task take precedence."""
        parquet_schema = to_parquet_schema(
            schema, reserved=(*RESERVED_NAMES, self._rescue.name)
        )
        field_types = get_field_types(
            merge_types(
                parquet_schema, self.table.schema(), lambda _, stored_type: stored_type
            )
        )
        return build_struct_type(
            {name: field_types[name] for name in parquet_schema.names}
        )

    def _store(
        self, reader: BatchReader, schema: StructType, batch: BatchId, part: str
    ) -> None:
        data_schema = self._columns_for(schema)
        mode = self.spec.evolution_mode
        records_df = reader.parse(
            data_schema,
            rescue_unknown=mode == "rescue"
            or (mode != "none" and data_schema != schema),
        )
        records_df = with_run_id(
            records_df.withColumn(INGEST_TS, current_timestamp()), self.run_id
        )
        stage = partial(self.table.stage, batch=batch, part=part)
        rescued_column = col(UNPARSED_DATA).alias(
            self._rescue.name, metadata=self._rescue.metadata
        )
        is_malformed = col(PARSE_ERROR).eqNullSafe(MALFORMED)
        output_columns = [
            *map(column, data_schema.names),
            rescued_column,
            is_malformed.alias(IS_MALFORMED),
            *LINEAGE_SCHEMA.names,
        ]
        is_bad_record = (
            is_malformed if self.spec.rescue_column else col(PARSE_ERROR).isNotNull()
        )
        flagged_df = records_df.withColumn(
            PARSE_ERROR, prevent_inlining(col(PARSE_ERROR))
        )

        if self.spec.parse_mode == "FAILFAST":
            message = format_string(
                f"{BAD_RECORD_ERROR}, %s, in %s: %s",
                PARSE_ERROR,
                SOURCE_FILE,
                RAW_RECORD,
            )
            stage(
                flagged_df.filter(assert_true(~is_bad_record, message).isNull()).select(
                    *output_columns
                )
            )
        elif self.rejects is not None:
            # Cache to parse once for both outputs. Write rejects first, as only the main table marks a batch complete.
            with cached(records_df):
                rejected_df = records_df.filter(is_bad_record).select(
                    PARSE_ERROR, RAW_RECORD, *LINEAGE_SCHEMA.names
                )
                self.rejects.append(
                    rejected_df.toDF(*REJECT_SCHEMA.names),
                    BatchId(f"{batch.writer}-{part}", 0),
                )
                stage(records_df.filter(~is_bad_record).select(*output_columns))
        elif self.spec.parse_mode == "DROPMALFORMED":
            stage(flagged_df.filter(~is_bad_record).select(*output_columns))
        else:
            stage(records_df.select(*output_columns))


def run_ingests(spark: SparkSession, ingests: Iterable[IngestJob]) -> None:
    """Run ingest jobs concurrently. Jobs that share a table run sequentially, as a table allows only one writer."""
    jobs_by_table: dict[str, list[IngestJob]] = {}
    checkpoints = set()
    for job in ingests:
        if job.spec.checkpoint_path in checkpoints:
            raise ValueError(
                f"Two tasks keep their progress in {job.spec.checkpoint_path}; each needs its own"
            )
        checkpoints.add(job.spec.checkpoint_path)
        jobs_by_table.setdefault(job.table.folder.path, []).append(job)

    def run_sequentially(jobs: list[IngestJob]) -> None:
        for job in jobs:
            job.run()

    run_concurrently(
        spark, (partial(run_sequentially, jobs) for jobs in jobs_by_table.values())
    )
