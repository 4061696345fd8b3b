"""Command-line interface: ``python -m playmart <command>``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.audience import queries as audience
from playmart.behaviour import queries as behaviour
from playmart.catalogue import queries as catalogue
from playmart.errors import StrictLoadError
from playmart.incremental import queries as incremental
from playmart.models import queries as models
from playmart.plans import queries as plans
from playmart.plans.acceptance import standard_report
from playmart.plans.erasure import erase
from playmart.plans.etl import load_warehouse
from playmart.plans.nightly import DAILY_REPORTS, apply_daily_batch
from playmart.plans.outcomes import quarantine_summary
from playmart.quality import queries as quality
from playmart.reports import queries as reports
from playmart.runtime.session import build_session
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from playmart.sources import queries as sources
from playmart.sources.feeds import read_json_paths
from playmart.star import queries as star
from playmart.star import steps
from playmart.star.layout import StarLayout
from playmart.star.maintenance import compact_star, distribute_star
from playmart.star.questions import row_counts
from playmart.star.transform import transform_staged
from playmart.storage.warehouse import Warehouse
from playmart.streaming import queries as streaming
from playmart.streaming.jobs import read_log_file_stream
from playmart.streaming.loads import build_event_load_job
from playmart.streaming.song_files import sync_songs

_QUERY_MODULES = (
    plans,
    sources,
    star,
    steps,
    quality,
    incremental,
    catalogue,
    reports,
    behaviour,
    streaming,
    audience,
    models,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries that run on a data directory, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        result = args.run(build_session(master=args.master), args)
    except StrictLoadError as error:
        print(error, file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _reset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.reset()
    return row_counts(warehouse.read_tables())


def _etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    locations = (args.logs, args.json_paths, args.songs, args.warehouse)
    warehouse = load_warehouse(spark, *locations, args.run_name, strict=args.strict)
    return row_counts(warehouse.read_tables())


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_tables()
    job = build_event_load_job(
        read_log_file_stream(spark, args.logs), read_json_paths(spark, args.json_paths)
    )
    job.start(warehouse, args.every).awaitTermination()
    return row_counts(warehouse.read_tables())


def _transform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_tables()
    transform_staged(warehouse)
    return row_counts(warehouse.read_tables())


def _sync_songs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_tables()
    sync_songs(warehouse, args.songs)
    return row_counts(warehouse.read_tables())


def _nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_tables()
    events, songs = (
        spark.read.schema(spec.ddl).parquet(*paths)
        for spec, paths in ((STAGING_EVENTS, args.events), (STAGING_SONGS, args.songs))
    )
    apply_daily_batch(warehouse, args.day, events, songs)
    report = warehouse.table(DAILY_REPORTS).read_load(args.day.isoformat())
    return report.orderBy("section", "place")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    if args.buckets is not None:
        distribute_star(warehouse, args.buckets)
    compact_star(warehouse)
    return row_counts(warehouse.read_tables(STAR_TABLES))


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return erase(Warehouse(spark, args.warehouse), spark.read.parquet(args.users))


def _layout(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    layout = StarLayout.write(warehouse, buckets=args.buckets)
    return row_counts(
        {layout.catalog_name(spec): layout.read(spec) for spec in STAR_TABLES}
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return standard_report(Warehouse(spark, args.warehouse)).orderBy("section", "place")


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    summary = quarantine_summary(Warehouse(spark, args.warehouse))
    return summary.orderBy(*summary.columns)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, args.warehouse).sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = get_named_queries()[args.name]
    query_params = inspect.signature(query).parameters
    cli_options = {"location": args.warehouse, "load": args.load_name}
    options = {
        name: value
        for name, value in cli_options.items()
        if value and name in query_params
    }
    return query(spark, args.data, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playmart", description="A warehouse of song plays."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=handler is not _query, help="the tables' folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="store the result in this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        return subparser

    add_command("reset", _reset, "drop the seven tables and create them empty")
    etl_parser = add_command("etl", _etl, "load both JSON feeds and fill the star")
    follow_parser = add_command(
        "follow", _follow, "load log files into staging as they arrive, each once"
    )
    for load_parser in (etl_parser, follow_parser):
        load_parser.add_argument(
            "--logs", required=True, help="the folder of JSON-lines activity logs"
        )
        load_parser.add_argument(
            "--json-paths", required=True, help="the event columns' path list"
        )
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    etl_parser.add_argument(
        "--songs", required=True, help="the folder of song JSON files"
    )
    etl_parser.add_argument(
        "--run-name", required=True, help="reuse a name to resume that run"
    )
    etl_parser.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    add_command(
        "transform",
        _transform,
        "fill the star from the staged loads that it still lacks",
    )
    sync_parser = add_command(
        "sync-songs", _sync_songs, "load the song files that are new, each once"
    )
    sync_parser.add_argument(
        "--songs", required=True, help="the folder of song JSON files"
    )
    nightly_parser = add_command(
        "nightly", _nightly, "apply one day's deliveries to all seven tables"
    )
    nightly_parser.add_argument(
        "--day", required=True, type=dt.date.fromisoformat, help="as YYYY-MM-DD"
    )
    nightly_parser.add_argument(
        "--events", nargs="*", default=[], help="the day's events, as Parquet"
    )
    nightly_parser.add_argument(
        "--songs", nargs="*", default=[], help="the day's songs, as Parquet"
    )
    compact_parser = add_command(
        "compact", _compact, "merge the loads of each star table into few files"
    )
    compact_parser.add_argument(
        "--buckets", type=int, help="distribute facts and artists from now on"
    )
    erase_parser = add_command(
        "erase", _erase, "erase users, and list the files that could not be cleared"
    )
    erase_parser.add_argument(
        "--users", required=True, help="a Parquet table with a column user_id"
    )
    layout_parser = add_command(
        "layout", _layout, "store a copy of the star co-located by artist"
    )
    layout_parser.add_argument(
        "--buckets", type=int, help="by default, chosen from the number of facts"
    )
    add_command("report", _report, "answer the ten standard questions")
    add_command(
        "quarantine", _quarantine, "count the rows that loads have set aside, and why"
    )
    add_command("sql", _sql, "run a SQL query on the seven tables").add_argument(
        "statement"
    )
    query_parser = add_command("query", _query, "run a named query on a data folder")
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of Parquet tables"
    )
    query_parser.add_argument(
        "--load-name", help="a new name lets a build or staging load append again"
    )
    return parser
