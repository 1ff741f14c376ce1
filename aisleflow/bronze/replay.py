"""Replay an archive by restoring its files to a new landing folder and ingesting them into a new warehouse."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from aisleflow.bronze.ingest import IngestJob
from aisleflow.bronze.tasks import feed_spec, build_ingest_spec
from aisleflow.functions.conform import conform_to_schema
from aisleflow.sources.archive import FIRST_RUN, read_archive
from aisleflow.sources.landing import (
    LandingFolder,
    first_versions,
    split_into_landing_batches,
)
from aisleflow.sources.spec import IngestSpec
from aisleflow.tables import Warehouse


class ArchiveReplay:
    """Replays an archive into an empty landing folder and a scratch warehouse."""

    def __init__(self, spark: SparkSession, archive: str) -> None:
        self.spark = spark
        self.archive = archive
        self.landing = LandingFolder(spark)
        self.warehouse = Warehouse.scratch(spark)

    def land_feeds(self, lines_table: str = "landing_lines") -> ArchiveReplay:
        self.landing.land_lines(
            first_versions(read_archive(self.spark, self.archive, lines_table))
        )
        return self

    def land_other_files(self) -> ArchiveReplay:
        self.landing.land_files(read_archive(self.spark, self.archive, "landing_files"))
        return self

    def feed_waves(self, *cutoffs: datetime) -> list[DataFrame]:
        return split_into_landing_batches(
            read_archive(self.spark, self.archive, "landing_lines"), *cutoffs
        )

    def feed_spec(self, entity: str, **overrides: Any) -> IngestSpec:
        return feed_spec(
            self.warehouse, entity, self.landing.subfolder("feeds"), **overrides
        )

    def feed(self, entity: str, run_id: str = FIRST_RUN, **overrides: Any) -> IngestJob:
        """Build the ingest job for a JSON Lines feed, applying ``overrides`` to its spec."""
        return IngestJob(self.warehouse, self.feed_spec(entity, **overrides), run_id)

    def files(
        self, table: str, file_type: str, path_glob: str, **overrides: Any
    ) -> IngestJob:
        """Build the ingest job for the files matching ``path_glob``, given as ``folder/pattern``."""
        folder, pattern = path_glob.split("/")
        spec = build_ingest_spec(
            self.warehouse,
            table,
            self.landing.subfolder(folder),
            file_type,
            pattern,
            **overrides,
        )
        return IngestJob(self.warehouse, spec, FIRST_RUN)

    def rows(self, job: IngestJob, schema_ddl: str, *lineage_columns: str) -> DataFrame:
        """Run the job and return its table conformed to ``schema_ddl``, with the source file and lineage columns."""
        bronze_df = job.run().read()
        return bronze_df.select(
            *conform_to_schema(bronze_df, schema_ddl),
            self.landing.source_file(),
            *lineage_columns,
        )
