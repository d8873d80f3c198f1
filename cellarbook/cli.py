"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellarbook.catalog import history, upsert
from cellarbook.catalog.files import read_catalog
from cellarbook.desk import Desk
from cellarbook.errors import InputError
from cellarbook.inventory import positions
from cellarbook.jobs import discover_jobs
from cellarbook.logs.files import read_log_folder
from cellarbook.logs.ingest import load_log_files
from cellarbook.models.scoring import SCORERS
from cellarbook.plans.etl import DEFAULT_OPTIONS, EtlOptions, InputFolders, run_etl
from cellarbook.prices.compaction import compact_price_files
from cellarbook.prices.quotes import typed_quotes
from cellarbook.prices.upsert import merge_prices
from cellarbook.session import build_session
from cellarbook.sources.formats import CSV, PARQUET
from cellarbook.sources.location import Location
from cellarbook.sources.price_files import read_price_files
from cellarbook.sources.store import Store
from cellarbook.streaming import logs, messages, orders, prices, trades
from cellarbook.trades.incremental import load_trades

STREAM_JOBS = {
    "log_records": logs.LogRecords,
    "distinct_messages": messages.DistinctMessages,
    "overdue_orders": messages.OverdueOrders,
    "feed_lag": messages.FeedLag,
    "hourly_order_flow": orders.HourlyOrderFlow,
    "order_bursts": orders.OrderBursts,
    "latest_price": prices.LatestPrices,
    "priced_orders": prices.PricedOrders,
    "executed_trades": trades.ExecutedTrades,
    "inventory": trades.Inventory,
    "brand_revenue": trades.BrandRevenue,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On invalid input, print a one-line error and return exit status 1."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.action(build_session(), arguments)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_etl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = EtlOptions(
        year=arguments.year,
        last_week=arguments.last_week,
        winners=arguments.winners,
        cutoff=arguments.cutoff,
        watch_list=positions.watch_list(spark, arguments.skus),
        strict_times=arguments.strict_times,
        more_time_spellings=arguments.more_time_spellings,
        all_attributes=arguments.all_attributes,
    )
    store = run_etl(
        spark,
        InputFolders(arguments.logs, arguments.catalog, arguments.prices),
        arguments.output,
        options,
    )
    print(store.notes["summary"])
    store.read(positions.ENDING_INVENTORY_TABLE).show(
        len(arguments.skus), truncate=False
    )
    _print_tables(store)


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    job_parameters = inspect.signature(job).parameters
    if arguments.model_path and "model_path" not in job_parameters:
        raise InputError(f"The job {arguments.job} saves no model")
    if arguments.model_path and Location(spark, arguments.model_path).exists():
        raise InputError(f"The model folder {arguments.model_path} exists already")
    options = {
        name: getattr(arguments, name)
        for name in ("output", "model_path")
        if name in job_parameters
    }
    _output_result(
        job(spark, arguments.archive, **options), f"{arguments.job}_result", arguments
    )


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if not Location(spark, arguments.model_path).is_folder():
        raise InputError(f"The model folder {arguments.model_path} does not exist")
    scores = SCORERS[arguments.model](
        Desk(spark, arguments.archive), arguments.model_path
    )
    _output_result(scores, f"{arguments.model}_scores", arguments)


def _cmd_inventory(spark: SparkSession, arguments: argparse.Namespace) -> None:
    watch_list = positions.watch_list(spark, arguments.skus)
    report = positions.build_report_from_saved_trades(
        arguments.saved, watch_list, arguments.cutoff, arguments.output
    )
    report.show(len(arguments.skus), truncate=False)


def _output_result(
    result: DataFrame, table: str, arguments: argparse.Namespace
) -> None:
    if arguments.output is None:
        result.show(truncate=False)
        return
    store = Store(result.sparkSession, arguments.output)
    with store.transaction() as transaction:
        transaction.replace(table, result, arguments.format)
    _print_tables(store)


def _cmd_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    delivery = Desk(spark, arguments.delivery)
    store = Store(spark, arguments.output)
    load_id = f"{arguments.kind} from {Location(spark, arguments.delivery).uri}"
    match arguments.kind:
        case "logs":
            load_log_files(store, read_log_folder(spark, arguments.delivery))
        case "trades":
            load_trades(store, load_id, delivery.messages, delivery.quotes)
        case "price_files":
            compact_price_files(store, arguments.delivery)
        case "quotes":
            merge_prices(store, load_id, delivery.market_prices, corrections=False)
        case "corrections":
            merge_prices(store, load_id, delivery.late_prices, corrections=True)
        case "catalog":
            upsert.load_catalog(store, delivery.catalog)
            history.load_states(store, history.catalog_states(delivery.catalog))
        case "catalog_files":
            upsert.load_deliveries(store, delivery.catalog_files)
            history.load_states(
                store, history.extract_delivery_states(delivery.catalog_files)
            )
    _print_tables(store)


def _cmd_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    static_tables = []
    if arguments.job == "brand_revenue":
        if not (arguments.catalog and arguments.prices):
            raise InputError("brand_revenue needs --catalog and --prices")
        static_tables = [
            read_catalog(spark, arguments.catalog),
            typed_quotes(*read_price_files(spark, arguments.prices).tables),
        ]
    job = STREAM_JOBS[arguments.job](
        spark, arguments.inbox, arguments.output, *static_tables
    )
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up()
    if arguments.finish:
        job.finish()
    _print_tables(job.store)


def _cmd_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = Store(spark, arguments.output)
    if arguments.superseded:
        print(*store.superseded(), sep="\n")
    else:
        _print_tables(store)


def _print_tables(store: Store) -> None:
    for table in store.table_names():
        print(f"{table:30}", *store.folders(table))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellarbook", description="Trade-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    etl = subparsers.add_parser("etl", help="run the batch job on raw input folders")
    etl.set_defaults(action=_cmd_etl)
    etl.add_argument("--logs", required=True, help="folder of log_<number>.txt files")
    etl.add_argument("--catalog", required=True, help="folder with skus.json")
    etl.add_argument(
        "--prices", required=True, help="folder of market_prices_*.parquet files"
    )
    etl.add_argument("--output", required=True, help="folder for the results")
    etl.add_argument(
        "--year",
        type=int,
        default=DEFAULT_OPTIONS.year,
        help="year of the brand report",
    )
    etl.add_argument(
        "--last-week",
        type=int,
        default=DEFAULT_OPTIONS.last_week,
        help="its last ISO week",
    )
    etl.add_argument(
        "--winners",
        type=int,
        default=DEFAULT_OPTIONS.winners,
        help="its number of winners",
    )
    etl.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=DEFAULT_OPTIONS.cutoff,
        help="inventory date",
    )
    etl.add_argument(
        "--skus",
        nargs="+",
        default=positions.DEFAULT_SKUS,
        help="SKUs of the inventory report",
    )
    etl.add_argument(
        "--strict-times",
        action="store_true",
        help="stop at a quote with an unreadable time",
    )
    etl.add_argument(
        "--more-time-spellings",
        action="store_true",
        help="read bare dates and zones in quote times",
    )
    etl.add_argument(
        "--all-attributes",
        action="store_true",
        help="keep undeclared product fields too",
    )

    inventory = subparsers.add_parser(
        "inventory", help="report positions from the trade table of an earlier run"
    )
    inventory.set_defaults(action=_cmd_inventory)
    inventory.add_argument("--saved", required=True, help="output folder of that run")
    inventory.add_argument(
        "--cutoff", type=datetime.fromisoformat, default=DEFAULT_OPTIONS.cutoff
    )
    inventory.add_argument("--skus", nargs="+", default=positions.DEFAULT_SKUS)
    inventory.add_argument(
        "--output",
        help="folder for the report as CSV; without it the report is only shown",
    )

    subparsers.add_parser("list", help="list the jobs that run over an archive")

    run = subparsers.add_parser("run", help="run one job over an archive")
    run.set_defaults(action=_cmd_run)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name shown by the list command",
    )
    run.add_argument(
        "--model-path", help="new folder in which a job that trains a model keeps it"
    )

    score = subparsers.add_parser(
        "score", help="apply a model that an earlier run has saved to an archive"
    )
    score.set_defaults(action=_score)
    score.add_argument("model", choices=SCORERS)
    score.add_argument("--model-path", required=True, help="folder of the saved model")

    for subparser in (run, score):
        subparser.add_argument(
            "--archive", required=True, help="folder of archived Parquet tables"
        )
        subparser.add_argument(
            "--output",
            help="folder for the result; without it the first rows are shown",
        )
        subparser.add_argument("--format", choices=[PARQUET, CSV], default=PARQUET)

    load = subparsers.add_parser(
        "load",
        help="merge one delivery into stored tables; repeating it changes nothing",
    )
    load.set_defaults(action=_cmd_load)
    kinds = [
        "logs",
        "trades",
        "price_files",
        "quotes",
        "corrections",
        "catalog",
        "catalog_files",
    ]
    load.add_argument("kind", choices=kinds)
    load.add_argument(
        "--delivery",
        required=True,
        help="folder of log or price files, or of archive tables",
    )
    load.add_argument("--output", required=True, help="folder of the stored tables")

    stream = subparsers.add_parser(
        "stream", help="follow a folder with a streaming job"
    )
    stream.set_defaults(action=_cmd_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feed's files appear"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    stream.add_argument("--catalog", help="catalog folder, for brand_revenue")
    stream.add_argument("--prices", help="price folder, for brand_revenue")
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help='keep running with this trigger interval, such as "1 minute"'
    )
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="after catching up, declare the input complete",
    )

    tables = subparsers.add_parser(
        "tables", help="show where the current tables of an output folder lie"
    )
    tables.set_defaults(action=_cmd_tables)
    tables.add_argument("--output", required=True)
    tables.add_argument(
        "--superseded",
        action="store_true",
        help="show the folders that are no longer used",
    )
    return parser
