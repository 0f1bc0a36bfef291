"""Command-line interface with one subcommand per schedulable job, plus subcommands to list and run queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from playlake.functions.paths import is_fallback_path
from playlake.plans.ingestion.control import get_unprocessed_runs
from playlake.plans.ingestion.landing import ingest
from playlake.plans.ingestion.tolerant import ingest_tolerant
from playlake.plans.quality.audits import count_stored_duplicate_keys
from playlake.plans.serving import dashboard, exports, marts
from playlake.plans.warehouse import archive, loads, repair, transform, workflow
from playlake.reports import all_queries
from playlake.schemas import DATASETS
from playlake.session import build_session
from playlake.sources.catalog import count_rows
from playlake.sources.inputs import read_runs_and_responses, read_datasets
from playlake.sources.lake import Lake
from playlake.streaming.files import log_arrivals, poll_arrivals, start_bronze_from_log

# A job takes the lake and the parsed arguments, and returns a summary DataFrame to display.
Job = Callable[[Lake, argparse.Namespace], DataFrame]

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in `argv`, using `spark` if given or a new session otherwise."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "query"
        and _get_selection_kwargs(args)
        and not _accepts_selection(all_queries()[args.name])
    ):
        parser.error(f"{args.name} takes no selection of titles or dates")
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{_get_docstring_summary(query)}")
    elif spark:
        _run_job(spark, args)
    else:
        with build_session(
            f"playlake {args.command}", args.master, dict(args.conf)
        ) as new_session:
            _run_job(new_session, args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command != "query":
        args.job(Lake(spark, args.lake), args).show(MAX_DISPLAY_ROWS, truncate=False)
        return
    result_df = all_queries()[args.name](
        spark, args.data, **_get_selection_kwargs(args)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def _ingest(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Land the captured API responses as raw JSON files and advance the checkpoints."""
    if args.tolerant:
        return (
            ingest_tolerant(lake, *_read_captured_runs(lake, args))
            .groupBy("metadata_failed", "succeeded_sources")
            .count()
        )
    counts = count("*").alias("files"), count_if(is_fallback_path(col("path"))).alias(
        "ids_unfit_for_a_path"
    )
    return ingest(lake, *_read_captured_runs(lake, args)).groupBy("source").agg(*counts)


def _transform(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Load raw files into bronze, silver and gold; defaults to all new dates and late-arriving files."""
    with (
        lake.outside_files(args.raw, args.account) if args.raw else nullcontext()
    ) as files:
        if args.dates:
            loaded_df = transform.transform_dates(lake, args.dates, files)
        elif args.latest:
            loaded_df = transform.transform_latest(lake, files)
        else:
            loaded_df = transform.catch_up(lake, files, args.since)
    return (
        loaded_df.groupBy("load_date")
        .count()
        .toDF("load_date", "accounts")
        .orderBy("load_date", ascending=False)
    )


def _workflow(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Ingest, transform the successful runs, and record an alert for each run."""
    workflow.run_workflow(lake, *_read_captured_runs(lake, args))
    return workflow.alert_table(lake).read().groupBy("job", "state").count()


def _load(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Load tables of parsed documents into bronze, silver and gold."""
    loads.load_datasets(lake, read_datasets(lake.spark, args.data, *DATASETS))
    return transform.count_stored_rows(lake)


def _stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Stream the raw files into bronze as they arrive."""
    log_arrivals(lake, args.since)
    stream = start_bronze_from_log(lake, args.every)
    if args.relist:
        poll_arrivals(lake, stream, args.relist, args.since)
    stream.awaitTermination()
    bronze_tables = {dataset: lake.table("bronze", dataset) for dataset in DATASETS}
    empty_df = lake.spark.range(0)
    return count_rows(
        {
            name: table.read() if table.exists() else empty_df
            for name, table in bronze_tables.items()
        },
        "dataset",
    )


def _archive(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Archive the raw files as Parquet without deleting the originals."""
    table = archive.archive_raw_zone(lake, args.dates)
    return archive.summarize_archive(table, args.dates).orderBy(
        "load_date", "dataset", ascending=False
    )


def _audit(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Count the rows and duplicate keys in the gold tables."""
    return count_stored_duplicate_keys(lake)


def _repair(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Remove duplicate rows left in the gold tables by append-only reruns."""
    return (
        repair.repair_gold(lake).groupBy("table_name").sum("rows_before", "rows_after")
    )


def _publish(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Register the tables and the four marts in the SQL catalog."""
    marts.publish_catalog(lake, args.database)
    marts.define_marts(lake, args.database)
    return marts.count_catalog_rows(lake, args.database)


def _dashboard(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Materialize the data for every dashboard panel."""
    return dashboard.count_panel_rows(
        dashboard.refresh_dashboard(lake, args.database, args.titles, args.dates)
    )


def _export(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Write the dashboard's three tables as CSV."""
    selection = dashboard.Selection(args.titles, args.dates)
    return count_rows(
        exports.export_tables(lake, args.database, args.output, selection), "table"
    )


def _get_selection_kwargs(args: argparse.Namespace) -> dict[str, dashboard.Selection]:
    """Return a query's `selection` keyword argument, or an empty dict if no title or date filter was given."""
    if args.titles is None and args.dates is None:
        return {}
    return {"selection": dashboard.Selection(args.titles, args.dates)}


def _accepts_selection(query: Callable) -> bool:
    return "selection" in inspect.signature(query).parameters


def _read_captured_runs(lake: Lake, args: argparse.Namespace) -> Sequence[DataFrame]:
    runs_and_responses = read_runs_and_responses(lake.spark, args.data)
    return (
        get_unprocessed_runs(lake, *runs_and_responses)
        if args.incremental
        else runs_and_responses
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playlake",
        description="A Spark lakehouse for video engagement statistics.",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of the Spark configuration"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name all queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query over a folder of input tables."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )

    def add_job(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        subparser.add_argument(
            "--lake", required=True, help="the lake's root folder or URI"
        )
        subparser.set_defaults(job=job)
        return subparser

    ingest_parsers = add_job("ingest", _ingest), add_job("workflow", _workflow)
    for subparser in (query_parser, *ingest_parsers, add_job("load", _load)):
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
    for subparser in ingest_parsers:
        subparser.add_argument(
            "--incremental",
            action="store_true",
            help="skip the runs that are landed already",
        )
    ingest_parsers[0].add_argument(
        "--tolerant",
        action="store_true",
        help="stop only at bad statistics; log visitors",
    )

    transform_parser = add_job("transform", _transform)
    transform_parser.add_argument(
        "--raw",
        help="read the raw/ folder of one account here, instead of those in the lake",
    )
    transform_parser.add_argument(
        "--account",
        type=int,
        default=1,
        help="the id to give that account (%(default)s)",
    )
    date_options = transform_parser.add_mutually_exclusive_group()
    date_options.add_argument(
        "--latest", action="store_true", help="load each account's newest date"
    )
    date_options.add_argument(
        "--dates", nargs="+", metavar="yyyy-MM-dd", help="load these dates"
    )
    date_options.add_argument(
        "--since",
        metavar="yyyy-MM-dd",
        help="look for late files only from this date on",
    )

    stream_parser = add_job("stream", _stream)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--relist",
        type=float,
        metavar="SECONDS",
        help="look for other tools' files this often",
    )
    stream_parser.add_argument(
        "--since",
        default="",
        metavar="yyyy-MM-dd",
        help="list unlogged files from this date on",
    )
    add_job("archive", _archive).add_argument(
        "--dates", nargs="+", metavar="yyyy-MM-dd", help="only these load dates"
    )
    add_job("audit", _audit)
    add_job("repair", _repair)

    publish_parser = add_job("publish", _publish)
    dashboard_parser = add_job("dashboard", _dashboard)
    export_parser = add_job("export", _export)
    export_parser.add_argument(
        "--output", required=True, help="a new folder for the CSV files"
    )
    for subparser in (publish_parser, dashboard_parser, export_parser):
        subparser.add_argument(
            "--database",
            default="video_analytics",
            help="the catalog database (%(default)s)",
        )
    for subparser in (query_parser, dashboard_parser, export_parser):
        subparser.add_argument(
            "--titles", nargs="*", help="select these titles instead of all"
        )
        subparser.add_argument(
            "--dates",
            nargs="*",
            metavar="yyyy-MM-dd",
            help="select these load dates instead of all",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
