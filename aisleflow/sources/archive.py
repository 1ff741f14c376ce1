"""Read and replay a feed archive: a directory with one Parquet table per feed and a landing time on every row.

Backfills and reports read it directly. For streaming jobs, it is replayed in landing order.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aisleflow.functions.lineage import JOB_RUN_ID, LANDED_AT, SOURCE_FILE
from aisleflow.session import tune_partitions_for_scan
from aisleflow.sources.records import validate_entity
from aisleflow.tables import AppendTable, BatchId

LINEAGE_COLUMN_MAPPING = {
    "source_file": SOURCE_FILE,
    "landed_at": LANDED_AT,
    "job_run_id": JOB_RUN_ID,
}

# A replay's first run processes rows that landed before this timestamp, and its second run processes the rest.
REPLAY_CUT_OFF = datetime(2025, 3, 1, tzinfo=UTC)
FIRST_RUN = "run-1"
SECOND_RUN = "run-2"
THIRD_RUN = "run-3"


def read_archive(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """Read an archive table, renaming its lineage columns to match bronze."""
    return spark.read.parquet(f"{archive}/{table}.parquet").withColumnsRenamed(
        LINEAGE_COLUMN_MAPPING
    )


def read_feed(spark: SparkSession, archive: str, entity: str) -> DataFrame:
    """Read the raw ``sales`` or ``inventory`` records from the archive."""
    return tune_partitions_for_scan(
        read_archive(spark, archive, f"raw_{validate_entity(entity)}")
    )


def split_at_cut_off(
    df: DataFrame, cut_off: datetime = REPLAY_CUT_OFF
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that landed before the cut-off and those at or after it. Deliveries stay intact."""
    is_before_cut_off = col(LANDED_AT) < lit(cut_off)
    return df.filter(is_before_cut_off), df.filter(~is_before_cut_off)


def append_delivery(table: AppendTable, df: DataFrame, instalment: int = 0) -> None:
    """Append a batch of archived rows to a job's source table."""
    table.append(df, BatchId("archive", instalment))


def replay_deliveries(table: AppendTable, *batches: DataFrame) -> Iterator[int]:
    """Append one batch per iteration and yield its index, so that the caller can run the downstream job after each."""
    for batch_index, batch_df in enumerate(batches):
        append_delivery(table, batch_df, batch_index)
        yield batch_index
