"""Command-line interface: ``python -m pitwall <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.ingest import layers, loading
from pitwall.plans.registry import get_entry_points
from pitwall.plans.staff import feed
from pitwall.plans.standings import dominance
from pitwall.plans.standings.queries import MIN_DRIVER_FINISHES, MIN_TEAM_FINISHES
from pitwall.session import build_session, run_concurrently
from pitwall.sources.archive import Archive
from pitwall.sources.catalog import Warehouse, create_table_as
from pitwall.sources.datasets import DATASETS, RESULT_UPDATES, Dataset
from pitwall.sources.readers import Delivery, read_dated_batch, read_raw_files
from pitwall.sources.versioned import VersionedTable
from pitwall.sources.writers import write_parquet
from pitwall.streaming import deployment

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--out``, or show the first rows if it is unset."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in get_entry_points().items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pitwall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    result_df = args.command(spark, args)
    if result_df is not None and args.out:
        write_parquet(result_df, args.out)
    elif result_df is not None:
        result_df.show(truncate=False)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a delivery into the processed layer."""
    load = loading.resume_delivery if args.resume else loading.ingest_delivery
    datasets = [
        dataset for dataset in DATASETS if not args.only or dataset.name in args.only
    ]
    return load(
        spark, _delivery_from_args(args), _warehouse_from_args(args).processed, datasets
    )


def _run_standings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish driver and team standings, optionally loading a delivery first."""
    if not args.raw:
        return layers.publish_standings_from_warehouse(
            spark, _warehouse_from_args(args), args.season
        )
    return layers.publish_standings_from_delivery(
        spark, _delivery_from_args(args), _warehouse_from_args(args), args.season
    )


def _run_race(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read one race's processed results using partition pruning."""
    return loading.read_race(spark, _warehouse_from_args(args).processed, args.race_id)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the processed laps into files sorted by race and count the rows per file."""
    laps_df = loading.compact_laps(
        spark, _warehouse_from_args(args).processed, args.file_rows
    )
    return laps_df.groupBy("data_file").count()


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the processed and presentation databases and rebuild them from a delivery."""
    read_dataset = partial(read_dated_batch, spark, _delivery_from_args(args))
    return layers.full_refresh(
        spark,
        read_dataset,
        _warehouse_from_args(args),
        args.data_source,
        args.file_date,
    )


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a delivery to a Parquet archive that queries can run against."""

    def archive_dataset(dataset: Dataset) -> None:
        batch_df = read_dated_batch(spark, _delivery_from_args(args), dataset)
        Archive(spark, args.archive).store(dataset.name, batch_df)

    run_concurrently(spark, archive_dataset, DATASETS)


def _run_archive_extras(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add result updates, unparsed files or staff data to an archive."""
    readers = {
        "result_updates": lambda path: read_dated_batch(
            spark, Delivery(path, "*"), RESULT_UPDATES
        ),
        "raw_files": partial(read_raw_files, spark),
        "employees": partial(feed.read_staff_list, spark),
        "employee_feed": partial(feed.read_feed_files, spark),
    }
    input_paths = {table: path for table in readers if (path := getattr(args, table))}
    if not input_paths:
        raise SystemExit(
            "Name at least one table to add; see 'pitwall archive-extras --help'"
        )
    for table, path in input_paths.items():
        Archive(spark, args.archive).store(table, readers[table](path))


def _run_dominance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rescore a warehouse's processed results and list its most dominant drivers or teams."""
    layers.attach_warehouse(spark, _warehouse_from_args(args))
    scored_df = layers.rescore_processed(spark, _warehouse_from_args(args))
    default_min_races = (
        MIN_DRIVER_FINISHES if args.of == "driver" else MIN_TEAM_FINISHES
    )
    name_col = f"{args.of}_name"
    min_races = default_min_races if args.min_races is None else args.min_races
    if args.era:
        return dominance.rank_by_era(scored_df, name_col, args.era, min_races)
    return dominance.rank_all_time(scored_df, name_col, min_races)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query on a warehouse's tables, and optionally on a delivery's files."""
    warehouse = _warehouse_from_args(args)
    layers.attach_warehouse(spark, warehouse)
    if args.raw:
        layers.register_delivery(
            spark, Delivery(args.raw, args.file_date), warehouse.raw
        )
    if args.save_as:
        return create_table_as(spark, warehouse.presentation, args.save_as, args.query)
    return spark.sql(args.query)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query on a Parquet archive."""
    query = get_entry_points()[args.query]
    params = dict(args.set)
    accepted_params = list(inspect.signature(query).parameters)[2:]
    if unknown_params := sorted(params.keys() - accepted_params):
        raise SystemExit(
            f"{args.query} has no parameter {unknown_params}; it takes {accepted_params}"
        )
    if args.warehouse and "warehouse" in accepted_params:
        params["warehouse"] = _warehouse_from_args(args)
    return query(spark, args.archive, **params)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its last checkpoint."""
    env = deployment.StreamingEnvironment(
        spark, args.inbox, _warehouse_from_args(args), args.archive, args.data_source
    )
    env = replace(env, line_breaks=args.line_breaks)
    deployment.start(env, args.job, args.every).awaitTermination()


def _run_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's superseded folders so that a retention job can expire them."""
    for folder in VersionedTable(spark, args.table).superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitwall", description="Motor-racing data on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    delivery_parser = _build_delivery_parser(required=True)

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    ingest_parser = add_command(
        "ingest", _run_ingest, delivery_parser, _build_storage_parser(required=True)
    )
    ingest_parser.add_argument(
        "--only", nargs="+", choices=[dataset.name for dataset in DATASETS]
    )
    ingest_parser.add_argument(
        "--resume", action="store_true", help="skip data sets already loaded"
    )

    optional_delivery_parser = _build_delivery_parser(required=False)
    standings_parser = add_command(
        "standings",
        _run_standings,
        optional_delivery_parser,
        _build_storage_parser(required=True),
    )
    standings_parser.add_argument("--season", type=int, help="publish this season only")

    add_command("race", _run_race, _build_storage_parser(required=True)).add_argument(
        "race_id", type=int
    )

    compact_parser = add_command(
        "compact", _run_compact, _build_storage_parser(required=True)
    )
    compact_parser.add_argument(
        "--file-rows", type=int, default=20_000_000, help="most rows per file"
    )

    add_command(
        "rebuild", _run_rebuild, delivery_parser, _build_storage_parser(required=True)
    )
    add_command("archive", _run_archive, delivery_parser).add_argument(
        "--archive", required=True
    )

    extras_parser = add_command("archive-extras", _run_archive_extras)
    extras_parser.add_argument(
        "--archive", required=True, help="folder of Parquet tables"
    )
    extras_parser.add_argument(
        "--result-updates", help="folder of deliveries with result_updates.json"
    )
    extras_parser.add_argument(
        "--raw-files", help="folder of deliveries to keep as unparsed text"
    )
    extras_parser.add_argument(
        "--employees", help="the staff list, as CSV with a header"
    )
    extras_parser.add_argument(
        "--employee-feed", help="folder with one subfolder of CSV per delivery"
    )

    dominance_parser = add_command(
        "dominance", _run_dominance, _build_storage_parser(required=True)
    )
    dominance_parser.add_argument("of", choices=("driver", "team"))
    dominance_parser.add_argument(
        "--era", nargs=2, type=int, action="append", metavar=("FIRST", "LAST")
    )
    dominance_parser.add_argument(
        "--min-races", type=int, help="top-ten finishes needed to be listed"
    )

    sql_parser = add_command("sql", _run_sql, _build_storage_parser(required=True))
    sql_parser.add_argument(
        "query", help="Spark SQL on <name>_raw, <name>_processed, <name>_presentation"
    )
    sql_parser.add_argument(
        "--raw", help="folder of deliveries, to query one's files in place"
    )
    sql_parser.add_argument(
        "--file-date", help="that delivery's subfolder, if there is one"
    )
    sql_parser.add_argument(
        "--save-as", help="presentation table to create or replace with the result"
    )

    run_parser = add_command("run", _run, _build_storage_parser(required=False))
    run_parser.add_argument(
        "query", choices=get_entry_points(), metavar="query", help="see 'pitwall list'"
    )
    run_parser.add_argument("--archive", required=True, help="folder of Parquet tables")
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, as JSON or plain text",
    )

    add_command("superseded", _run_superseded).add_argument(
        "table", help="the table's folder"
    )

    stream_parser = add_command(
        "stream", _run_stream, _build_storage_parser(required=True)
    )
    stream_parser.add_argument("job", choices=deployment.JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with one subfolder per data set"
    )
    stream_parser.add_argument(
        "--archive", help="archive with the master lists, for jobs that join them"
    )
    stream_parser.add_argument(
        "--data-source", default="", help="sender to stamp on the rows"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or the like"
    )
    stream_parser.add_argument(
        "--line-breaks", action="store_true", help="quoted fields may span lines"
    )
    return parser


def _build_delivery_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--raw", required=required, help="folder with one subfolder per delivery"
    )
    parser.add_argument("--file-date", help="the delivery's subfolder, if there is one")
    parser.add_argument("--data-source", default="", help="sender to stamp on the rows")
    parser.add_argument(
        "--lenient", action="store_true", help="load bad values as null"
    )
    parser.add_argument(
        "--line-breaks", action="store_true", help="quoted fields may span lines"
    )
    return parser


def _build_storage_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=required, help="folder that holds the layers"
    )
    parser.add_argument(
        "--name", default="racing", help="prefix of the layers' databases"
    )
    parser.add_argument(
        "--out", help="Parquet folder to replace with the command's result"
    )
    return parser


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, value = argument.split("=", 1)
    return key, value


def _parse_parameter(argument: str) -> tuple[str, Any]:
    name, raw_value = _parse_key_value(argument)
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _delivery_from_args(args: argparse.Namespace) -> Delivery:
    return Delivery(
        args.raw, args.file_date, args.data_source, not args.lenient, args.line_breaks
    )


def _warehouse_from_args(args: argparse.Namespace) -> Warehouse:
    return Warehouse.under(args.warehouse, args.name)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
