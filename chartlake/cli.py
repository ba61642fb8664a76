"""The command line: one command per job, for a scheduler or a shell to call."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from chartlake.arguments import check_choice, check_clock, check_run_date
from chartlake.jobs import (
    backfilling,
    bronze,
    deduplication,
    export,
    maintenance,
    rebuilding,
    retention,
    silver,
    weekly,
)
from chartlake.plans.catalog import all_plans
from chartlake.scratch import scratch_scope
from chartlake.session import build_session
from chartlake.sources.csv_file import QUOTE
from chartlake.sources.datasets import raw_files, restore_stores
from chartlake.sources.jdbc import JdbcSettings, JdbcWarehouse
from chartlake.sources.raw import RawFiles
from chartlake.sources.raw_folder import RawFolder, RawNames
from chartlake.sources.snapshots import find_tables
from chartlake.sources.storage import Location
from chartlake.sources.stores import Stores
from chartlake.sources.warehouse import DEFAULT_DATABASE
from chartlake.streaming.live import LIVE_STREAMS, start_live_stream
from chartlake.tables import LAKE_TABLES, WAREHOUSE_TABLES

PASSWORD_ENV_VAR = "CHARTLAKE_JDBC_PASSWORD"
RUN_DATE_ENV_VAR = "RUN_DATE"

_RAW_NAMES = [field.name for field in fields(RawNames)]

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Its intermediate data is removed when it ends."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartlake").setLevel(logging.INFO)
    if arguments.command is plans:
        plans(arguments)
        return
    settings = dict(arguments.conf)
    arguments.spark = SparkSession.getActiveSession() or build_session(
        arguments.master, settings
    )
    with scratch_scope(arguments.spark):
        arguments.command(arguments)


def init(arguments: Arguments) -> None:
    """Create the warehouse tables, or start lake and warehouse as copies of a data folder's."""
    stores = _build_stores(arguments)
    if arguments.data_dir:
        restore_stores(arguments.spark, arguments.data_dir, stores)
    for name in WAREHOUSE_TABLES:
        stores.warehouse.create(name)


def import_table(arguments: Arguments) -> None:
    """Create a lake table from an existing table in any format that Spark can read."""
    rows = arguments.spark.read.load(arguments.path, arguments.format)
    _build_stores(arguments).lake.write(arguments.table, rows, "error")


def land(arguments: Arguments) -> None:
    """Land fetched responses in the raw store."""
    store = _build_stores(arguments).raw
    bronze.land(
        _build_response_source(arguments),
        store,
        arguments.run_date,
        arguments.late_files,
    )


def lake(arguments: Arguments) -> None:
    """Load the lake from the raw store, or straight from responses."""
    stores = _build_stores(arguments)
    raw = _build_response_source(arguments) or stores.raw
    raw.report_unmatched(arguments.run_date)
    silver.load_lake(
        raw, stores.lake, arguments.run_date, arguments.clock, first_sightings=True
    )


def warehouse(arguments: Arguments) -> None:
    """Load the warehouse from the lake."""
    stores = _build_stores(arguments)
    weekly.hand_over(stores.lake, stores.warehouse, arguments.run_date)


def export_csv(arguments: Arguments) -> None:
    """Export warehouse tables as one CSV file each."""
    stores = _build_stores(arguments)
    run_date = max(arguments.run_date)
    export.export_tables(
        stores.warehouse,
        stores.export_folder,
        run_date,
        arguments.tables,
        arguments.escape,
    )


def run(arguments: Arguments) -> None:
    """Do the whole weekly run: land, lake, warehouse and export."""
    retry = weekly.RetryPolicy(arguments.retries, arguments.pause)
    responses = _build_response_source(arguments)
    stores = _build_stores(arguments)
    weekly.run_weekly(
        responses,
        stores,
        arguments.run_date,
        arguments.clock,
        retry,
        arguments.late_files,
    )


def rebuild(arguments: Arguments) -> None:
    """Load lake and warehouse from every run in a tree of JSON files, and show those unusable."""
    stores = _build_stores(arguments)
    archive = _build_response_source(arguments)
    rebuilding.rebuild(archive, stores.lake, stores.warehouse, arguments.clock).show(
        truncate=False
    )


def backfill(arguments: Arguments) -> None:
    """Add columns to the lake's videos, and fill them from the raw store."""
    stores = _build_stores(arguments)
    added = {name: backfilling.parse_field(text) for name, text in arguments.field}
    backfilling.backfill_videos(stores.raw, stores.lake, added)


def deduplicate(arguments: Arguments) -> None:
    """Move repeated and keyless rows from the warehouse to <root>/quarantine."""
    quarantine = Location(arguments.spark, arguments.root) / "quarantine"
    deduplication.deduplicate(_build_stores(arguments).warehouse, quarantine).show()


def expire_comments(arguments: Arguments) -> None:
    """Delete the comments that no run has seen since a date, and list the folders to expire."""
    for folder in retention.expire_comments(
        _build_stores(arguments), arguments.cut_off
    ):
        print(folder)


def repair(arguments: Arguments) -> None:
    """Add new categories to the warehouse, then give videos the category keys that they lack."""
    stores = _build_stores(arguments)
    maintenance.append_missing_categories(
        stores.raw.required_files("categories"), stores.warehouse
    )
    maintenance.repair_category_keys(stores.lake.read("videos"), stores.warehouse)


def stream(arguments: Arguments) -> None:
    """Follow the raw store or the lake with a stream, and keep its table under <root>/streams."""
    folder = Location(arguments.spark, arguments.root) / "streams" / arguments.name
    query = start_live_stream(
        arguments.name, _build_stores(arguments), folder, arguments.every
    )
    query.awaitTermination()


def superseded(arguments: Arguments) -> None:
    """List the data folders that no current table uses, for a retention policy to expire."""
    for table in find_tables(Location(arguments.spark, arguments.root)):
        for folder in table.superseded_folders():
            print(folder)


def plans(arguments: Arguments) -> None:
    """List the reports, audits, models and trial runs that `plan` offers, or explain one."""
    if arguments.name:
        print(all_plans()[arguments.name].description)
        return
    for name, found in all_plans().items():
        print(f"{name:28}{found.summary}")


def plan(arguments: Arguments) -> None:
    """Run a plan on a data folder, and show or save its result."""
    result = all_plans()[arguments.name].run(arguments.spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_stores(arguments: Arguments) -> Stores:
    spark, database = arguments.spark, None
    if arguments.jdbc_url:
        options = dict(arguments.jdbc_option)
        if PASSWORD_ENV_VAR in os.environ:
            options["password"] = os.environ[PASSWORD_ENV_VAR]
        settings = JdbcSettings(
            arguments.jdbc_url,
            options,
            arguments.batch_size,
            arguments.connections,
            dict(arguments.warehouse_table),
            arguments.insert_only,
            arguments.assigned_keys,
        )
        database = JdbcWarehouse(spark, settings, arguments.database)
    return Stores.under(
        Location(spark, arguments.root), database, dict(arguments.lake_table)
    )


def _build_response_source(arguments: Arguments) -> RawFiles | None:
    if arguments.json_folder:
        names = {
            check_choice("name", key, _RAW_NAMES): name
            for key, name in arguments.raw_name
        }
        return RawFolder(
            Location(arguments.spark, arguments.json_folder), RawNames(**names)
        )
    return arguments.file_tables and raw_files(arguments.spark, arguments.file_tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default the configured one"
    )
    _add_key_value_option(
        parser, "--conf", "a Spark setting, such as spark.checkpoint.dir=<folder>"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Arguments], None], *groups: Callable
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_group in groups:
            add_group(subparser)
        return subparser

    add(init, _store_options).add_argument("--data-dir", help="the data folder to copy")

    options = add(import_table, _store_options)
    options.add_argument("table", choices=LAKE_TABLES)
    options.add_argument("path", help="where the existing table lies")
    options.add_argument(
        "--format", default="parquet", help="such as parquet, orc or delta"
    )

    add(land, _store_options, _date_option, _response_options, _late_files_option)
    _response_options(
        add(lake, _store_options, _date_option, _clock_option), required=False
    )
    add(warehouse, _store_options, _date_option)

    options = add(export_csv, _store_options, _date_option)
    options.add_argument(
        "--tables", nargs="+", choices=WAREHOUSE_TABLES, default=WAREHOUSE_TABLES
    )
    options.add_argument(
        "--escape", default=QUOTE, help="what precedes a quote inside a value"
    )

    options = add(run, _store_options, _date_option, _clock_option, _response_options)
    _late_files_option(options)
    defaults = weekly.RetryPolicy()
    options.add_argument(
        "--retries", type=int, default=defaults.retries, help="per stage"
    )
    options.add_argument(
        "--pause", type=float, default=defaults.pause_seconds, help="in seconds"
    )

    options = add(rebuild, _store_options, _clock_option, _raw_name_option)
    options.add_argument("--json-folder", required=True, help="the tree of JSON files")

    example = "a new column, such as tags=snippet.tags:array<string>"
    _add_key_value_option(add(backfill, _store_options), "--field", example)
    add(expire_comments, _store_options).add_argument(
        "--cut-off", required=True, type=check_run_date, metavar="yyyy-MM-dd"
    )
    add(deduplicate, _store_options)
    add(repair, _store_options)
    add(superseded, _store_options)

    options = add(stream, _store_options)
    options.add_argument("name", choices=LIVE_STREAMS)
    options.add_argument(
        "--every", help='keep polling, say every "5 minutes"; else end when idle'
    )

    add(plans).add_argument("name", nargs="?", choices=all_plans(), metavar="name")
    options = add(plan)
    options.add_argument("name", choices=all_plans(), metavar="name")
    options.add_argument(
        "--data-dir", required=True, help="a dump, or an installation's root"
    )
    options.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def _store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="the folder or URI of the installation"
    )
    _add_key_value_option(
        parser, "--lake-table", "a lake table's folder, such as videos=popular_videos"
    )
    group = parser.add_argument_group(
        "a relational warehouse", f"The password is taken from {PASSWORD_ENV_VAR}."
    )
    group.add_argument("--jdbc-url")
    _add_key_value_option(
        group, "--jdbc-option", "one of Spark's JDBC options, such as user=<name>"
    )
    group.add_argument("--database", default=DEFAULT_DATABASE)
    group.add_argument("--batch-size", type=int, default=JdbcSettings.batch_size)
    group.add_argument("--connections", type=int, default=JdbcSettings.connections)
    _add_key_value_option(
        group, "--warehouse-table", "a table's name there, such as videos=dim_video"
    )
    group.add_argument(
        "--insert-only", action="store_true", help="append without a staging table"
    )
    group.add_argument(
        "--assigned-keys", action="store_true", help="it assigns category keys"
    )


def _response_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument("--json-folder", help="responses as a tree of JSON files")
    group.add_argument(
        "--file-tables", help="responses as the *_files tables of a data folder"
    )
    _raw_name_option(parser)


def _raw_name_option(parser: argparse.ArgumentParser) -> None:
    _add_key_value_option(
        parser, "--raw-name", f"the tree's name for one of: {', '.join(_RAW_NAMES)}"
    )


def _late_files_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--late-files",
        action="store_true",
        help="add new files to batches that have landed",
    )


def _date_option(parser: argparse.ArgumentParser) -> None:
    scheduled = os.environ.get(RUN_DATE_ENV_VAR)
    parser.add_argument(
        "--run-date",
        required=not scheduled,
        default=[scheduled],
        nargs="+",
        type=check_run_date,
        metavar="yyyy-MM-dd",
        help=f"one or several; by default the one in {RUN_DATE_ENV_VAR}",
    )


def _clock_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--clock", type=check_clock, metavar="HH:mm:ss", help="by default UTC now"
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, action="append", default=[], type=pair, metavar="NAME=VALUE", help=meaning
    )
