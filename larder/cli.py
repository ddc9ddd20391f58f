"""Run the jobs that turn a food distributor's raw feeds into trusted metrics."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.coldchain import queries as coldchain
from larder.masters import queries as masters
from larder.models import queries as models
from larder.plans import backfill, compaction, incremental, intake, refresh
from larder.quality import queries as quality
from larder.quality.integrity import MalformedTimeError
from larder.reporting import governed, published
from larder.reporting import queries as reporting
from larder.reporting.catalogue import CATALOGUE
from larder.reporting.views import (
    profile_staging_views,
    register_landing_views,
    register_views,
)
from larder.sales import queries as sales
from larder.session import build_session
from larder.sources import tables
from larder.sources.csv_files import export_csv
from larder.sources.landing import LandingZone
from larder.streaming.jobs import STREAM_JOBS, start_on_landing_zone
from larder.warehouse import queries as warehouse

FEEDS = {table.name: table for table in (*tables.EVENT_FEEDS, *tables.CHANGE_LOGS)}
CHANGE_LOGS = {table.name: table for table in tables.CHANGE_LOGS}

QUERIES = {
    name: function
    for module in (sales, coldchain, warehouse, masters, quality, reporting, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith(("_", "read_"))
}


def land(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    """Write the tables in a data directory to a landing zone and generate its manifest."""
    inputs = tables.read_tables(spark, data_dir, *FEEDS.values(), *tables.LOOKUPS)
    return intake.land_tables(LandingZone(spark, landing_dir), inputs)


def audit(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Validate a landing zone's files against its manifest and return the checks that did not pass."""
    return intake.audit_landing_zone(spark, landing_dir, output_dir).findings.where(
        "status != 'PASS'"
    )


def quarantine(
    spark: SparkSession, feed: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Copy a feed's unreadable files to a quarantine directory and list them."""
    inventory = intake.quarantine_unreadable(
        spark, landing_dir, FEEDS[feed], output_dir
    )
    return inventory.where("NOT readable").select(
        "relative_path", "bytes", "error_text"
    )


def compact(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Compact a landing zone's POS files into fewer, larger files."""
    source_dir = LandingZone(spark, landing_dir).folder(tables.POS)
    return compaction.compact_pos(spark, source_dir, f"{output_dir}/{tables.POS.name}")


def update_sales(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    start_from: str | None = None,
) -> None:
    """Incrementally load a landing zone's new POS files into the clean table and the daily mart."""
    zone = LandingZone(spark, landing_dir)
    conversions = zone.read(tables.CONVERSIONS)
    if start_from:
        incremental.bootstrap_from_refresh(start_from, conversions, output_dir)
    incremental.refresh_sales(
        zone.read(tables.POS), conversions, output_dir, zone.hidden_files(tables.POS)
    )


def update_current(
    spark: SparkSession, log: str, landing_dir: str, output_dir: str
) -> None:
    """Merge a change log's new extracts into its current-state table."""
    zone = LandingZone(spark, landing_dir)
    table = CHANGE_LOGS[log]
    incremental.merge_extracts(
        zone.read(table), table, output_dir, hidden_files=zone.hidden_files(table)
    )


def update_cold_chain(spark: SparkSession, landing_dir: str, output_dir: str) -> None:
    """Load new and redelivered telemetry partitions and backfill the affected marts."""
    backfill.load_landed_telemetry(spark, landing_dir, output_dir)


def stream(
    spark: SparkSession, job: str, landing_dir: str, output_dir: str, **options
) -> None:
    """Run a streaming job on a landing zone."""
    start_on_landing_zone(
        spark, job, landing_dir, output_dir, **options
    ).awaitTermination()


def ask(
    spark: SparkSession, output_dir: str, where: Sequence[Sequence[str]], **question
) -> DataFrame:
    """Run a metric query against the published marts."""
    filters = {dimension: values for dimension, *values in where}
    return governed.query_published_tables(
        spark, output_dir, governed.Question(**question, where=filters)
    )


def sql(
    spark: SparkSession,
    output_dir: str,
    statement: str,
    param: Sequence[Sequence[str]],
    landing_dir: str | None = None,
) -> DataFrame:
    """Run a Spark SQL statement on the published tables and, optionally, a landing zone's staging views."""
    register_views(spark, output_dir)
    if landing_dir:
        register_landing_views(spark, landing_dir)
    return spark.sql(statement, args=dict(param))


def sql_landing(
    spark: SparkSession,
    landing_dir: str,
    statement: str,
    param: Sequence[Sequence[str]],
) -> DataFrame:
    """Run a Spark SQL statement on the staging views of a landing zone."""
    register_landing_views(spark, landing_dir)
    return spark.sql(statement, args=dict(param))


def report(
    spark: SparkSession,
    output_dir: str,
    only: str | None,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Report the five business metrics from the published marts, or run one analyst query with all its columns."""
    return (published.ANALYST_QUERIES[only] if only else published.metric_report)(
        spark, output_dir, start, end
    )


def query(spark: SparkSession, name: str, data_dir: str, **options) -> DataFrame:
    """Run one analysis, mart or model on a data directory."""
    return QUERIES[name](spark, data_dir, **options)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--csv",
        metavar="FOLDER",
        help="write the whole result to FOLDER/result.csv instead",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand's arguments map to the parameters of its handler."""
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_summary(handler), description=_summary(handler)
        )
        for argument, values in choices.items():
            subparser.add_argument(argument, choices=values)
        for argument in positional:
            subparser.add_argument(argument)
        if positional and inspect.signature(handler).return_annotation is DataFrame:
            _add_result_options(subparser)
        subparser.set_defaults(run=handler)
        return subparser

    landing_args = ("landing_dir", "output_dir")
    add_command("refresh", refresh.full_refresh, "data_dir", "output_dir")
    add_command("refresh-landing", refresh.landing_zone_refresh, *landing_args)
    add_command("verify", refresh.verify_published, "output_dir")
    add_command("land", land, "data_dir", "landing_dir")
    add_command("audit", audit, *landing_args)
    add_command("quarantine", quarantine, *landing_args, feed=list(FEEDS))
    add_command("load-feeds", intake.load_event_feeds, *landing_args)
    add_command("profile-landing", profile_staging_views, "landing_dir")
    add_command("load-lookups", intake.load_lookups, *landing_args)
    add_command("compact", compact, *landing_args)
    sales_parser = add_command("update-sales", update_sales, *landing_args)
    sales_parser.add_argument(
        "--start-from",
        metavar="FOLDER",
        help="begin with the lines that a refresh published there",
    )
    add_command("update-current", update_current, *landing_args, log=list(CHANGE_LOGS))
    add_command("update-cold-chain", update_cold_chain, *landing_args)

    stream_parser = add_command("stream", stream, *landing_args, job=list(STREAM_JOBS))
    stream_parser.add_argument(
        "--interval",
        help="keep running with a batch every INTERVAL, such as '5 minutes'",
    )
    stream_parser.add_argument("--max-files-per-batch", type=int)

    ask_parser = add_command("ask", ask, "output_dir", metric=list(CATALOGUE))
    ask_parser.add_argument("--by", nargs="+", default=(), metavar="DIMENSION")
    ask_parser.add_argument("--start", type=date.fromisoformat)
    ask_parser.add_argument("--end", type=date.fromisoformat)
    ask_parser.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )

    report_parser = add_command("report", report, "output_dir")
    report_parser.add_argument("--only", choices=list(published.ANALYST_QUERIES))
    report_parser.add_argument("--start", type=date.fromisoformat)
    report_parser.add_argument("--end", type=date.fromisoformat)

    sql_parser = add_command("sql", sql, "output_dir", "statement")
    sql_parser.add_argument("--landing-dir")
    for statement_parser in (
        sql_parser,
        add_command("sql-landing", sql_landing, "landing_dir", "statement"),
    ):
        statement_parser.add_argument(
            "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        )

    query_subparsers = add_command("query", query).add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, function in QUERIES.items():
        query_parser = query_subparsers.add_parser(
            name, help=_summary(function), description=_summary(function)
        )
        query_parser.add_argument("data_dir")
        for option in inspect.signature(function).parameters.values():
            if option.name == "output_dir" or isinstance(option.default, date):
                arg_type = str if option.default is None else date.fromisoformat
                query_parser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=arg_type,
                    default=option.default,
                )
        _add_result_options(query_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    handler = args.pop("run")
    num_rows = args.pop("show", None)
    csv_dir = args.pop("csv", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    try:
        result = handler(SparkSession.getActiveSession() or build_session(), **args)
    except (
        tables.MissingInputError,
        FileExistsError,
        MalformedTimeError,
        governed.NotApprovedError,
    ) as error:
        print(f"larder: {error}", file=sys.stderr)
        return 1
    if csv_dir:
        print(export_csv(result, csv_dir, "result"))
    elif result is not None:
        result.show(num_rows, truncate=False)
    return 0
