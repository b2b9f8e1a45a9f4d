"""The command line: load sources into a warehouse, query it, and publish it."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from yearbook.analytics.summaries import facts_per_category, warehouse_statistics
from yearbook.plans.config import read_config
from yearbook.plans.load import preview_load, run_load
from yearbook.plans.options import ALL, MODES, SINGLE, LoadOptions
from yearbook.session import build_session
from yearbook.storage.database import Database, publish_facts
from yearbook.storage.warehouse import Run, Warehouse

logger = logging.getLogger(__name__)

Command = Callable[[argparse.Namespace, Warehouse], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a source failed or would fail, and 2 for invalid arguments or config."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.command(args, Warehouse(build_session(), args.warehouse))
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _run_load(args: argparse.Namespace, warehouse: Warehouse) -> int:
    sources, use_checkpoints = read_config(warehouse.spark, args.config)
    options = LoadOptions(
        mode=args.mode,
        selector=args.source,
        only_category=args.only,
        since_year=args.since,
        limit=args.limit,
        stop_on_failure=args.stop_on_failure,
        use_checkpoints=use_checkpoints and not args.no_checkpoints,
    )
    if args.dry_run:
        preview = preview_load(sources, warehouse.checkpoints.read(), options)
        preview.orderBy("source_type", "source_id").show(args.rows, truncate=False)
        no_source_matched = options.mode == SINGLE and preview.isEmpty()
        return (
            1 if no_source_matched or not preview.filter("would_fail").isEmpty() else 0
        )
    run = Run(args.run_id) if args.run_id else Run()
    logger.info("Starting run %s", run.run_id)
    result = run_load(sources, warehouse, options, run)
    result.report.orderBy("source_type", "source_id").show(args.rows, truncate=60)
    _run_stats(args, warehouse)
    if failure := result.failure():
        logger.error("%s", failure)
    return 1 if failure else 0


def _run_stats(args: argparse.Namespace, warehouse: Warehouse) -> int:
    facts = warehouse.facts.read()
    warehouse_statistics(facts).show(truncate=False)
    facts_per_category(facts).show(args.rows, truncate=False)
    return 0


def _run_sql(args: argparse.Namespace, warehouse: Warehouse) -> int:
    warehouse.define_views()
    for name, table in warehouse.bookkeeping_tables().items():
        table.read().createOrReplaceTempView(name)
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)
    return 0


def _run_compact(_args: argparse.Namespace, warehouse: Warehouse) -> int:
    for directory in warehouse.compact(Run()):
        print(directory)
    return 0


def _run_publish(args: argparse.Namespace, warehouse: Warehouse) -> int:
    properties = (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    upserted_count = publish_facts(
        warehouse.facts.read(), Database(args.url, args.table, properties)
    )
    logger.info("Inserted or updated %d facts in %s", upserted_count, args.table)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yearbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.add_argument(
            "--rows", type=int, default=50, help="the most rows to print of each table"
        )
        return subparser

    load = add_command("load", _run_load, "load the configured sources")
    load.add_argument(
        "--config",
        type=Path,
        required=True,
        help="the JSON file that lists the sources",
    )
    load.add_argument("--mode", choices=MODES, default=ALL)
    load.add_argument(
        "--source", help="for single mode: a resource id, category or file name"
    )
    load.add_argument(
        "--only", metavar="CATEGORY", help="load only the sources of this category"
    )
    load.add_argument(
        "--since",
        type=int,
        default=0,
        metavar="YEAR",
        help="leave out facts of earlier years",
    )
    load.add_argument(
        "--limit", type=int, default=0, help="load at most so many facts of each source"
    )
    load.add_argument(
        "--dry-run",
        action="store_true",
        help="read, validate and count, but store nothing",
    )
    load.add_argument(
        "--stop-on-failure",
        action="store_true",
        help="end at the first source that fails",
    )
    load.add_argument(
        "--no-checkpoints",
        action="store_true",
        help="read API sources from the start, save no offsets",
    )
    load.add_argument("--run-id", help="the id of an interrupted run, to finish it")

    add_command(
        "stats", _run_stats, "show the headline figures and the facts per category"
    )
    add_command("sql", _run_sql, "query the tables and views").add_argument("statement")
    add_command(
        "compact",
        _run_compact,
        "gather merges and appends, and list the folders that may then be removed",
    )

    publish = add_command(
        "publish", _run_publish, "deliver the facts to a relational database"
    )
    publish.add_argument("url", help="the database's JDBC URL")
    publish.add_argument("--table", default="facts")
    publish.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of connection properties, such as the password",
    )
    return parser
