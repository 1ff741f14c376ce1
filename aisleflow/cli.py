"""Run the library's jobs on a warehouse: a layer at a time, all layers, a live table or a report."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from aisleflow.bronze.ingest import IngestJob
from aisleflow.bronze.tasks import (
    IngestTasks,
    UnknownTaskError,
    feed_spec,
    build_ingest_spec,
)
from aisleflow.gold.jobs import (
    publish,
    rebuild_by_business_day,
    run_gold,
    start_incremental_sales,
)
from aisleflow.gold.measures import LOW_STOCK_THRESHOLD
from aisleflow.maintenance.retention import erase_lapsed
from aisleflow.maintenance.retraction import came_in, landed_on, retract
from aisleflow.maintenance.rewrite import NotRewritable
from aisleflow.plans.layers import UNITS, run_layers
from aisleflow.plans.reports import REPORTS, run_report
from aisleflow.quality.landing_audit import file_audit
from aisleflow.quality.quarantine import start_count_replay, start_quarantine
from aisleflow.session import build_session
from aisleflow.silver.jobs import start_silver
from aisleflow.sources.records import ENTITIES
from aisleflow.sources.spec import FILE_TYPES, IngestSpec, InvalidSpec
from aisleflow.streaming import alerts, sales, visits
from aisleflow.tables import InvalidName, SnapshotTable, Warehouse
from aisleflow.tables.files import read_text
from aisleflow.tables.warehouse import DEFAULT_SCHEMA, SESSION_CATALOG

STREAMING_JOBS = {
    "daily_sales": sales.start_daily_sales,
    "demand_windows": sales.start_demand_windows,
    "bounded_dedupe": sales.start_bounded_dedupe,
    "low_stock_transitions": alerts.start_transitions,
    "sales_after_stockout": alerts.start_stockout_sales,
    "customer_visits": visits.start_visits,
}
ADOPTABLE_TABLES = tuple(UNITS)
ADOPT_HELP = (
    "use an existing table of the catalog as this silver or gold table; may be repeated"
)
TASKS_HELP = "JSON file with a spec, or the path of one, for each task name"
LANDING_HELP = "folder in which the specs' relative paths lie"


class CommandError(ValueError):
    """Raised when a command or any of its tasks can't run with the given arguments or configuration."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 2 if a name, spec or task is rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        warehouse_args = options.warehouse, options.schema, options.catalog
        options.run(
            Warehouse(
                spark or build_session(), *warehouse_args, adopted=dict(options.adopt)
            ),
            options,
        )
    except (
        InvalidName,
        InvalidSpec,
        UnknownTaskError,
        NotRewritable,
        CommandError,
    ) as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _handle_bronze(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.spec:
        spec = IngestSpec.from_json(read_text(warehouse.spark, options.spec))
        IngestJob(warehouse, spec.relative_to(options.landing), options.run_id).run()
        return
    tasks = IngestTasks.from_file(warehouse.spark, options.tasks, options.landing)
    if options.task:
        IngestJob(
            warehouse, tasks.claim(warehouse.spark, options.task), options.run_id
        ).run()
        return
    outcomes = tasks.run_all(warehouse, options.run_id)
    if errors := [
        f"{task}: {outcome}"
        for task, outcome in outcomes.items()
        if isinstance(outcome, InvalidSpec)
    ]:
        raise CommandError("\n".join(errors))


def _handle_ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    spec = build_ingest_spec(
        warehouse, options.table, options.source, options.format, options.pattern
    )
    spec = replace(
        spec,
        checkpoint_path=options.checkpoint or spec.checkpoint_path,
        schema_location=options.schema_location or spec.schema_location,
        keep_running=options.keep_running,
    )
    IngestJob(warehouse, spec, options.run_id).run()


def _handle_silver(warehouse: Warehouse, options: argparse.Namespace) -> None:
    job_options = {
        "short_times": options.short_times,
        "keep_running": options.keep_running,
    }
    start_silver(
        warehouse, options.entity, options.checkpoint, options.run_id, **job_options
    ).awaitTermination()


def _handle_gold(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.zone is None:
        run_gold(warehouse, options.entity, options.run_id, options.threshold)
    elif options.entity == "sales":
        rebuild_by_business_day(warehouse, options.zone, options.run_id)
    else:
        raise CommandError("Only daily sales depend on a time zone")


def _handle_gold_increment(warehouse: Warehouse, options: argparse.Namespace) -> None:
    start_incremental_sales(
        warehouse, options.run_id, keep_running=options.keep_running
    ).awaitTermination()


def _handle_layers(warehouse: Warehouse, options: argparse.Namespace) -> None:
    run_layers(warehouse, _load_specs(warehouse, options), options.run_id)


def _handle_quarantine(warehouse: Warehouse, options: argparse.Namespace) -> None:
    start_quarantine(
        warehouse, options.entity, options.run_id, keep_running=options.keep_running
    ).awaitTermination()


def _handle_replay_counts(warehouse: Warehouse, options: argparse.Namespace) -> None:
    start_count_replay(
        warehouse, options.run_id, keep_running=options.keep_running
    ).awaitTermination()


def _handle_live(warehouse: Warehouse, options: argparse.Namespace) -> None:
    STREAMING_JOBS[options.name](
        warehouse, keep_running=options.keep_running
    ).awaitTermination()


def _handle_report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    _show_table(run_report(warehouse, options.name, options.run_id, options.start))


def _handle_audit(warehouse: Warehouse, options: argparse.Namespace) -> None:
    audit_df = file_audit(warehouse, _load_specs(warehouse, options))
    _show_table(publish(warehouse, "gold_landing_file_audit", audit_df, options.run_id))


def _handle_retract(warehouse: Warehouse, options: argparse.Namespace) -> None:
    predicate = came_in(options.file) if options.file else landed_on(options.day)
    job_options = {"threshold": options.threshold, "short_times": options.short_times}
    entities = [options.only] if options.only else ENTITIES
    retract(
        warehouse, predicate, options.run_id, entities=entities, **job_options
    ).show(truncate=False)


def _handle_erase(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.days < 0:
        raise CommandError("A retention period can't be negative")
    for folder in erase_lapsed(warehouse, timedelta(days=options.days)):
        print(folder)


def _handle_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    for table in warehouse.tables():
        for line in (
            table.unused_folders()
            if options.unused
            else [f"{table.name}\t{table.folder.path}"]
        ):
            print(line)


def _load_specs(warehouse: Warehouse, options: argparse.Namespace) -> list[IngestSpec]:
    if options.source:
        return [feed_spec(warehouse, entity, options.source) for entity in ENTITIES]
    tasks = IngestTasks.from_file(warehouse.spark, options.tasks, options.landing)
    return [tasks.claim(warehouse.spark, task) for task in tasks.specs]


def _show_table(table: SnapshotTable) -> None:
    print(table.name)
    table.read().show(truncate=False)


def _parse_table_mapping(text: str) -> tuple[str, str]:
    logical_name, _, catalog_table = text.partition("=")
    if logical_name not in ADOPTABLE_TABLES:
        raise argparse.ArgumentTypeError(
            f"{logical_name!r} isn't one of {', '.join(ADOPTABLE_TABLES)}"
        )
    return logical_name, catalog_table


def _build_parser() -> argparse.ArgumentParser:
    (
        warehouse_args,
        run_id_args,
        entity_args,
        streaming_args,
        checkpoint_args,
        feed_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse_args.add_argument("--catalog", default=SESSION_CATALOG)
    warehouse_args.add_argument("--schema", default=DEFAULT_SCHEMA)
    warehouse_args.add_argument(
        "--adopt",
        action="append",
        default=[],
        type=_parse_table_mapping,
        metavar="TABLE=NAME",
        help=ADOPT_HELP,
    )
    run_id_args.add_argument(
        "--run-id", help="stamped as _job_run_id on the rows that this run writes"
    )
    entity_args.add_argument("entity", choices=ENTITIES)
    streaming_args.add_argument(
        "--keep-running",
        action="store_true",
        help="wait for more input instead of stopping",
    )
    checkpoint_args.add_argument(
        "--checkpoint", help="where progress is kept; by default inside the warehouse"
    )
    source_group = feed_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        help="folder in which sales_raw*.jsonl and inventory_raw*.jsonl land",
    )
    source_group.add_argument("--tasks", help=TASKS_HELP)
    feed_args.add_argument("--landing", help=LANDING_HELP)

    parser = argparse.ArgumentParser(prog="aisleflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[warehouse_args, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "layers",
        _handle_layers,
        "run bronze, silver and gold for both feeds",
        run_id_args,
        feed_args,
    )

    bronze_parser = add_command(
        "bronze",
        _handle_bronze,
        "ingest newly landed files as spec files tell",
        run_id_args,
    )
    source_group = bronze_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--spec", help="JSON file with one spec")
    source_group.add_argument("--tasks", help=TASKS_HELP)
    bronze_parser.add_argument("--task", help="run only this one of the tasks")
    bronze_parser.add_argument("--landing", help=LANDING_HELP)

    ingest_parser = add_command(
        "ingest",
        _handle_ingest,
        "ingest newly landed files without a spec file",
        run_id_args,
        streaming_args,
        checkpoint_args,
    )
    ingest_parser.add_argument(
        "--source", required=True, help="folder in which the files land"
    )
    ingest_parser.add_argument(
        "--table", required=True, help="name of the bronze table"
    )
    ingest_parser.add_argument("--format", choices=FILE_TYPES, default="json")
    ingest_parser.add_argument(
        "--pattern", default="*", help="glob for the files' names"
    )
    ingest_parser.add_argument(
        "--schema-location",
        help="where the schema is kept; by default inside the warehouse",
    )

    silver_parser = add_command(
        "silver",
        _handle_silver,
        "clean new bronze rows",
        run_id_args,
        entity_args,
        streaming_args,
        checkpoint_args,
    )
    silver_parser.add_argument(
        "--short-times",
        action="store_true",
        help="also read times without seconds, and bare dates",
    )

    gold_parser = add_command(
        "gold",
        _handle_gold,
        "rebuild daily sales or the low-stock alerts",
        run_id_args,
        entity_args,
    )
    gold_parser.add_argument(
        "--threshold",
        type=int,
        default=LOW_STOCK_THRESHOLD,
        help="shelves with fewer units alert",
    )
    gold_parser.add_argument(
        "--zone", help="sum sales by the days of this time zone instead of by UTC days"
    )

    add_command(
        "gold-increment",
        _handle_gold_increment,
        "add only the new silver lines to daily sales",
        run_id_args,
        streaming_args,
    )
    add_command(
        "quarantine",
        _handle_quarantine,
        "store the new bronze rows that silver rejects",
        run_id_args,
        entity_args,
        streaming_args,
    )
    add_command(
        "replay-counts",
        _handle_replay_counts,
        "recover quarantined counts with short times",
        run_id_args,
        streaming_args,
    )
    add_command(
        "live", _handle_live, "bring a live table up to date", streaming_args
    ).add_argument("name", choices=STREAMING_JOBS)

    report_parser = add_command(
        "report",
        _handle_report,
        "rebuild a report as the table gold_<name>",
        run_id_args,
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        help="first date to forecast; by default today",
    )

    add_command(
        "audit",
        _handle_audit,
        "tell for every landed file whether bronze has its content",
        run_id_args,
        feed_args,
    )

    retract_parser = add_command(
        "retract",
        _handle_retract,
        "withdraw faulty deliveries and repair silver and gold",
        run_id_args,
    )
    source_group = retract_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--day",
        type=date.fromisoformat,
        help="withdraw all that landed on this UTC day",
    )
    source_group.add_argument(
        "--file",
        action="append",
        help="withdraw the rows with this _source_file; may be repeated",
    )
    retract_parser.add_argument(
        "--only", choices=ENTITIES, help="leave the other feed alone"
    )
    retract_parser.add_argument(
        "--threshold", type=int, default=LOW_STOCK_THRESHOLD, help="as given to gold"
    )
    retract_parser.add_argument(
        "--short-times", action="store_true", help="as given to silver"
    )

    erase_parser = add_command(
        "erase",
        _handle_erase,
        "erase lapsed customers' ids, and list the old folders that still have them",
    )
    erase_parser.add_argument(
        "--days",
        type=int,
        required=True,
        help="how long an id is kept after its last basket landed",
    )

    tables_parser = add_command("tables", _handle_tables, "list the stored tables")
    tables_parser.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that no current table needs instead",
    )
    return parser
