"""Bronze queries. Each restores archived files, ingests them into a new warehouse and reads back the result."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    array_sort,
    col,
    count,
    json_object_keys,
    lit,
    nullifzero,
    sha2,
    when,
    zeroifnull,
)

from aisleflow.bronze.ingest import BAD_RECORD_ERROR, IngestJob, run_ingests
from aisleflow.bronze.replay import ArchiveReplay
from aisleflow.bronze.tasks import IngestTasks
from aisleflow.functions.conform import conform_to_schema
from aisleflow.functions.lineage import (
    IS_MALFORMED,
    JOB_RUN_ID,
    RESCUED_DATA,
    SOURCE_FILE,
)
from aisleflow.functions.numbers import sum_or_zero
from aisleflow.sources.archive import (
    FIRST_RUN,
    REPLAY_CUT_OFF,
    SECOND_RUN,
    THIRD_RUN,
    read_archive,
)
from aisleflow.sources.records import (
    BASKET_RECORD_SCHEMA,
    COUNT_RECORD_SCHEMA,
    ENTITIES,
)
from aisleflow.sources.spec import (
    DEFAULT_FILES_PER_BATCH,
    PARSE_MODES,
    IngestSpec,
    InvalidSpec,
)
from aisleflow.streaming.drills import stop_after_first_batch
from aisleflow.streaming.runner import process_all_available

SHEET_RECORD = """
    snapshot_time timestamp, store_id string, sku string, stock_level bigint, status string, best_before date,
    remark string
"""
# CSV dialect of the count sheets exported by stores.
SHEET_DIALECT = {
    "header": True,
    "delimiter": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "ISO-8859-1",
    "multiLine": True,
    "nullValue": "NA",
    "emptyValue": "NA",
    "timestampFormat": "dd.MM.yyyy HH:mm:ss",
    "dateFormat": "dd.MM.yyyy",
}


def bronze_sales_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the JSON Lines sales files as one row per non-blank line, with nulls for malformed lines."""
    replay = ArchiveReplay(spark, archive).land_feeds()
    return _summarize_baskets(
        replay.rows(replay.feed("sales"), BASKET_RECORD_SCHEMA, JOB_RUN_ID), JOB_RUN_ID
    )


def bronze_inventory_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the JSON Lines inventory counts into their own table without cleaning them."""
    replay = ArchiveReplay(spark, archive).land_feeds()
    return replay.rows(replay.feed("inventory"), COUNT_RECORD_SCHEMA, JOB_RUN_ID)


def bronze_ingest_by_spec(spark: SparkSession, archive: str) -> DataFrame:
    """Run every configured ingest task and report its row count or the reason its spec was rejected."""
    replay = ArchiveReplay(spark, archive).land_feeds().land_other_files()
    specs_df = read_archive(spark, archive, "ingest_specs").select("task_name", "spec")
    tasks = IngestTasks(dict(specs_df.collect()), replay.landing.path)
    for spec_json in tasks.specs.values():
        with suppress(InvalidSpec):
            replay.landing.subfolder(IngestSpec.from_json(spec_json).source_path)

    rejected_rows, count_dfs = [], []
    for task, outcome in tasks.run_all(replay.warehouse, FIRST_RUN).items():
        if isinstance(outcome, InvalidSpec):
            rejected_rows.append((task, outcome.refusal.value, None, None))
        else:
            bronze_df = outcome.stored_rows()
            count_dfs.append(
                bronze_df.agg(
                    lit(task), lit("ingested"), count("*"), lit(outcome.run_id)
                )
            )
    rejected_df = spark.createDataFrame(
        rejected_rows,
        "task_name string, outcome string, row_count bigint, job_run_id string",
    )
    return reduce(DataFrame.union, count_dfs, rejected_df)


def bronze_ingest_restart(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest both feeds in three runs, interrupting the second, and count the stored rows per source file."""
    replay = ArchiveReplay(spark, archive)
    for run_id, landing_batch in zip(
        (FIRST_RUN, SECOND_RUN, THIRD_RUN),
        replay.feed_waves(REPLAY_CUT_OFF),
        strict=True,
    ):
        file_count = replay.landing.land_lines(landing_batch)
        if run_id == SECOND_RUN:
            batch_limit = _batch_limit_option(file_count, batches=2 * len(ENTITIES))
            rate_limited_jobs = [
                replay.feed(entity, run_id, autoloader_options=batch_limit)
                for entity in ENTITIES
            ]
            stop_after_first_batch(*(job.start for job in rate_limited_jobs))
        run_ingests(spark, (replay.feed(entity, run_id) for entity in ENTITIES))

    def count_rows_per_file(table: str) -> DataFrame:
        bronze_df = replay.warehouse.append_table(table).read()
        counts_df = bronze_df.groupBy(replay.landing.source_file(), JOB_RUN_ID).agg(
            count("*").alias("row_count")
        )
        return counts_df.select(
            lit(table).alias("bronze_table"), SOURCE_FILE, "row_count", JOB_RUN_ID
        )

    return count_rows_per_file("bronze_sales").union(
        count_rows_per_file("bronze_inventory")
    )


def ingest_continuous(spark: SparkSession, archive: str) -> DataFrame:
    """Keep one inventory stream running while files land month by month, then aggregate the rows per source file."""
    replay = ArchiveReplay(spark, archive)
    first_batch, *later_batches = replay.feed_waves(
        datetime(2025, 2, 1, tzinfo=UTC), REPLAY_CUT_OFF
    )
    batch_limit = _batch_limit_option(
        replay.landing.land_lines(first_batch), batches=len(ENTITIES)
    )
    job = replay.feed(
        "inventory",
        autoloader_options=batch_limit,
        write_options={"trigger_available_now": "false"},
    )
    query = job.start()
    try:
        for landing_batch in later_batches:
            process_all_available(query)
            replay.landing.land_lines(landing_batch)
        process_all_available(query)
    finally:
        query.stop()
    bronze_df = job.table.read()
    stock_df = bronze_df.select(
        *conform_to_schema(bronze_df, "stock_level bigint"),
        replay.landing.source_file(),
    )
    return stock_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("row_count"), F.sum("stock_level").alias("stock_total")
    )


def infer_landing_schema(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest both feeds and return the inferred type of each leaf field, read from the schema store."""
    replay = ArchiveReplay(spark, archive).land_feeds()
    jobs_by_feed = {entity: replay.feed(entity) for entity in ENTITIES}
    run_ingests(spark, jobs_by_feed.values())
    fields = [
        (feed, *leaf)
        for feed, job in jobs_by_feed.items()
        for leaf in job.schemas.leaves().items()
    ]
    return spark.createDataFrame(
        fields, "feed string, field_path string, data_type string"
    )


def ingest_schema_evolution(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest sales in two runs and return the fields added by later files, which are null in older rows."""
    replay = ArchiveReplay(spark, archive)
    first_batch, second_batch, _ = replay.feed_waves(REPLAY_CUT_OFF)
    replay.landing.land_lines(first_batch)
    replay.feed("sales", FIRST_RUN).run()
    replay.landing.land_lines(second_batch)
    schema_ddl = """
        transaction_id string, channel string, loyalty_points bigint,
        payload struct<coupon_code: string, items: array<struct<discount: string>>>
    """
    discounted_items = zeroifnull(
        array_size(array_compact("payload.items.discount"))
    ).alias("discounted_items")
    return replay.rows(replay.feed("sales", SECOND_RUN), schema_ddl, JOB_RUN_ID).select(
        "transaction_id",
        "channel",
        "loyalty_points",
        "payload.coupon_code",
        discounted_items,
        SOURCE_FILE,
        JOB_RUN_ID,
    )


def ingest_reject_split(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest sales with a declared schema and return each line's outcome, with the raw text of rejected lines."""
    replay = ArchiveReplay(spark, archive).land_feeds()
    options = {"badRecordsPath": f"{replay.warehouse.root}/rejects"}
    job = replay.feed(
        "sales", record_schema=BASKET_RECORD_SCHEMA, reader_options=options
    )
    null_string = lit(None).cast("string")
    source_file = replay.landing.source_file()
    accepted_df = (
        job.run()
        .read()
        .select(lit("accepted"), "transaction_id", null_string, source_file)
    )
    rejected_df = job.rejects.read().select(
        "reason", null_string, "raw_record", source_file
    )
    return accepted_df.union(rejected_df).toDF(
        "outcome", "transaction_id", "raw_line", SOURCE_FILE
    )


def ingest_rescued_data(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest inventory counts with a fixed schema, rescuing unknown fields, type mismatches and malformed lines."""
    replay = ArchiveReplay(spark, archive).land_feeds()
    options = {"rescuedDataColumn": RESCUED_DATA}
    bronze_df = (
        replay.feed(
            "inventory", record_schema=COUNT_RECORD_SCHEMA, reader_options=options
        )
        .run()
        .read()
    )
    is_malformed = col(IS_MALFORMED)
    rescued_keys = when(
        ~is_malformed, array_join(array_sort(json_object_keys(RESCUED_DATA)), ",")
    )
    return bronze_df.select(
        "snapshot_time",
        "store_id",
        "sku",
        "stock_level",
        "status",
        is_malformed.alias("malformed"),
        rescued_keys.alias("rescued_keys"),
        RESCUED_DATA,
        replay.landing.source_file(),
    )


def ingest_csv_sheets(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the stores' CSV count sheets using their encoding, quoting, null marker and date formats."""
    replay = ArchiveReplay(spark, archive).land_other_files()
    return replay.rows(_build_count_sheet_ingest(replay, "PERMISSIVE"), SHEET_RECORD)


def ingest_parse_modes(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the count sheets in each parse mode and report each run's outcome, row count and stock total."""
    replay = ArchiveReplay(spark, archive).land_other_files()
    jobs = [_build_count_sheet_ingest(replay, mode) for mode in PARSE_MODES]
    outcome_dfs = []
    for job, query in [(job, job.start()) for job in jobs]:
        aggregates: list[Column] = [
            lit("completed"),
            count("*"),
            sum_or_zero("stock_level"),
        ]
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if BAD_RECORD_ERROR not in str(error):
                raise
            aggregates = [lit("failed"), nullifzero(count("*")), F.sum("stock_level")]
        outcome_dfs.append(job.table.read().agg(lit(job.spec.parse_mode), *aggregates))
    return reduce(DataFrame.union, outcome_dfs).toDF(
        "mode", "outcome", "row_count", "stock_total"
    )


def ingest_multiline_json(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest multiline JSON exports of one basket or an array of baskets. A malformed file yields one row of nulls."""
    replay = ArchiveReplay(spark, archive).land_other_files()
    job = replay.files(
        "bronze_exports",
        "json",
        "exports/baskets_*.json",
        reader_options={"multiLine": True},
    )
    return _summarize_baskets(replay.rows(job, BASKET_RECORD_SCHEMA))


def ingest_parquet_files(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the depots' Parquet files into one table, merging their schemas."""
    replay = ArchiveReplay(spark, archive).land_other_files()
    job = replay.files("bronze_depots", "parquet", "depots/*.parquet")
    return replay.rows(job, f"{COUNT_RECORD_SCHEMA}, counted_by string")


def ingest_avro_files(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the depots' Avro files, reading each with its embedded schema."""
    replay = ArchiveReplay(spark, archive).land_other_files()
    return replay.rows(
        replay.files("bronze_depots", "avro", "depots/*.avro"), COUNT_RECORD_SCHEMA
    )


def ingest_text_records(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest point-of-sale journals as raw text, one row per record, split on the record separator U+001E."""
    replay = ArchiveReplay(spark, archive).land_other_files()
    job = replay.files(
        "bronze_journals", "text", "journals/*.log", reader_options={"lineSep": "\x1e"}
    )
    return replay.rows(job, "value string")


def ingest_binary_files(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest scanned documents as binary files and return the length and SHA-256 hash of the stored content."""
    replay = ArchiveReplay(spark, archive).land_other_files()
    scans_df = replay.rows(
        replay.files("bronze_scans", "binaryFile", "scans/*.bin"), "content binary"
    )
    length = F.length("content").cast("bigint")
    return scans_df.select(
        SOURCE_FILE,
        length.alias("length"),
        sha2("content", 256).alias("content_sha256"),
    )


def _build_count_sheet_ingest(replay: ArchiveReplay, mode: str) -> IngestJob:
    overrides = {
        "record_schema": SHEET_RECORD,
        "reader_options": SHEET_DIALECT | {"mode": mode},
    }
    return replay.files(
        f"bronze_sheets_{mode.lower()}", "csv", "sheets/*.csv", **overrides
    )


def _summarize_baskets(baskets_df: DataFrame, *lineage_columns: str) -> DataFrame:
    item_count = array_size("payload.items").alias("item_count")
    header_columns = [
        "transaction_id",
        "customer_id",
        "store_id",
        "timestamp",
        "payload.payment_method",
        "payload.total",
    ]
    return baskets_df.select(*header_columns, item_count, SOURCE_FILE, *lineage_columns)


def _batch_limit_option(file_count: int, batches: int) -> dict[str, int]:
    """Return a ``maxFilesPerTrigger`` option that yields at least ``batches`` micro-batches, given enough files."""
    return {
        "maxFilesPerTrigger": min(
            max(1, file_count // batches), DEFAULT_FILES_PER_BATCH
        )
    }
