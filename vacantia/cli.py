"""Command-line interface. See `python -m vacantia --help`; `spark-submit vacantia/__main__.py` takes the same args."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from vacantia.models import predictions, scoring, segments, titles
from vacantia.plans.dashboard import kpis, refresh
from vacantia.plans.employers import (
    directory,
    headcount,
    identity,
    profiles,
    resolution,
)
from vacantia.plans.explore import adhoc, estimates, samples, views
from vacantia.plans.loading import (
    compaction,
    history,
    ledger,
    loads,
    merges,
    previews,
    updates,
)
from vacantia.plans.market import demand, pay, trends
from vacantia.plans.quality import cleaning, deliveries, drift, tables
from vacantia.schemas import FEEDS, JSON_FEEDS, TYPED_TABLES
from vacantia.session import build_session
from vacantia.sources.database import Database
from vacantia.sources.delivery import Delivery
from vacantia.sources.results import ResultStore
from vacantia.sources.tables import Source, read_table
from vacantia.streaming import counts, ingest
from vacantia.streaming.runner import Pace

Job = Callable[..., DataFrame]


def _discover_jobs(input_param: str, *modules: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in `modules` whose only required parameters are `spark` and `input_param`."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                function.__module__ == module.__name__
                and name[0] != "_"
                and required == ["spark", input_param]
            ):
                jobs[name] = function
    return jobs


REPORT_JOBS = _discover_jobs(
    "source",
    *(
        kpis,
        refresh,
        deliveries,
        tables,
        previews,
        identity,
        headcount,
        profiles,
        pay,
        demand,
        trends,
    ),
    *(
        adhoc,
        samples,
        estimates,
        views,
        predictions,
        titles,
        segments,
        directory,
        resolution,
        drift,
    ),
)
STREAMING_JOBS = _discover_jobs("folder", counts, ingest)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vacantia", description="Load job postings and report on them."
    )
    parser.add_argument(
        "--database",
        default="vacantia",
        help="the database to read and write (default: %(default)s)",
    )
    parser.add_argument(
        "--location",
        help="the database's folder (default: below Spark's warehouse folder)",
    )
    parser.add_argument(
        "--tables",
        metavar="FOLDER",
        help="read input tables from FOLDER/<table>.parquet instead",
    )
    parser.add_argument(
        "--line-delimited",
        action="append",
        default=[],
        choices=JSON_FEEDS,
        metavar="FEED",
        help="read this feed's .json files as one document per line; may be repeated",
    )
    parser.add_argument(
        "--any-layout",
        action="store_true",
        help="tell each JSON file's layout from its text alone",
    )
    parser.add_argument(
        "--split-files",
        action="store_true",
        help="read a folder named like a file as one file",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    parser.add_argument("--master", help="the Spark master, such as 'local[*]'")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        description: str,
        *,
        choices: Sequence[str] = (),
        folder: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(choices)
            )
        if folder:
            subparser.add_argument("folder", help="the folder to read")
        return subparser

    add_command(
        "run",
        "rebuild all tables from delivered files, then the dashboard",
        folder=True,
    )
    add_command("refresh", "rebuild all tables from delivered files", folder=True)
    add_command(
        "load",
        "replace one table from delivered files",
        choices=TYPED_TABLES,
        folder=True,
    )
    add_command(
        "load-json",
        "replace the JSON tables from files of any layout, and describe each file",
        folder=True,
    )
    add_command(
        "load-arrays",
        "replace the JSON tables from files that each hold one array of any size",
        folder=True,
    )
    add_command(
        "apply",
        "apply the files of all feeds that aren't loaded yet, then renew the dashboard",
        folder=True,
    )
    add_command(
        "append",
        "append a feed's files that aren't loaded yet",
        choices=FEEDS,
        folder=True,
    )
    add_command(
        "history",
        "add delivered postings to the history of their versions",
        folder=True,
    )
    add_command("files", "list the files that the tables hold or have refused")
    add_command(
        "compact",
        "consolidate what deliveries have added, and bucket the tables that join by job",
    )
    clean_parser = add_command(
        "clean", "write clean tables and their dashboard to another database"
    )
    clean_parser.add_argument("target", help="the clean database")
    clean_parser.add_argument("--target-location", metavar="FOLDER", help="its folder")
    add_command(
        "merge",
        "merge delivered files into a table by id",
        choices=merges.MERGEABLE_TABLES,
        folder=True,
    )
    add_command(
        "archive",
        "store delivered files record by record, for the checks and dry runs",
        folder=True,
    )
    add_command(
        "dashboard",
        "serve the five KPIs, computing those that are older than ten minutes",
    )
    add_command("list", "describe all reports")
    add_command(
        "score",
        "apply a saved model to the postings",
        choices=tuple(predictions.PREDICTION_COLUMNS),
    )
    add_command(
        "score-delivery",
        "apply the three saved models to the delivered postings that are new",
        folder=True,
    )

    report_parser = add_command(
        "report", "run a report; see 'list'", choices=sorted(REPORT_JOBS)
    )
    report_parser.add_argument(
        "settings",
        nargs="*",
        type=_setting,
        metavar="PARAMETER=VALUE",
        help="such as k=20",
    )
    sql_parser = add_command("sql", "run a read-only SQL statement")
    sql_parser.add_argument("statement")
    for query_parser in (report_parser, sql_parser):
        query_parser.add_argument(
            "--reuse",
            action="store_true",
            help="store the result and serve it for ten minutes",
        )
    stream_parser = add_command(
        "stream",
        "keep a table current from a growing table folder",
        choices=sorted(STREAMING_JOBS),
        folder=True,
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often, such as '1 minute'",
    )
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database(spark, args.database, args.location)
    source = args.tables or database
    read_options = args.line_delimited, args.any_layout, args.split_files
    delivery = Delivery(args.folder, *read_options) if "folder" in args else None
    match args.command:
        case "run":
            return refresh.run_full_pipeline(spark, delivery, database)
        case "refresh":
            return loads.full_refresh(spark, delivery, database)
        case "load":
            return loads.load_table(spark, delivery, database, args.name)
        case "load-json":
            return loads.load_json_any_layout(spark, delivery, database)
        case "load-arrays":
            return loads.load_large_json_arrays(spark, delivery, database)
        case "apply":
            return refresh.apply_delivery(spark, delivery, database).orderBy(
                "kpi", "position"
            )
        case "append":
            return updates.append_new_files(spark, delivery, database, args.name)
        case "history":
            return history.extend_history(spark, delivery, database)
        case "files":
            return ledger.read_file_statuses(database).orderBy("feed", "file_name")
        case "compact":
            return compaction.compact_database(spark, database)
        case "clean":
            target = Database(spark, args.target, args.target_location)
            return cleaning.clean_database(spark, source, target).orderBy(
                "kpi", "position"
            )
        case "score-delivery":
            return scoring.score_delivery(spark, delivery, database, source)
        case "merge":
            return merges.merge_files(spark, delivery, database, args.name)
        case "archive":
            return loads.archive_delivery(spark, delivery, database)
        case "dashboard":
            return refresh.dashboard_refresh(
                spark, source, ResultStore(database)
            ).orderBy("kpi", "position")
        case "score":
            return predictions.score(
                database, args.name, read_table(spark, source, "job_postings")
            )
        case "stream":
            return STREAMING_JOBS[args.name](
                spark, args.folder, database, Pace(every=args.every)
            )
        case "sql":
            return _run_report(
                spark,
                source,
                database,
                adhoc.sql_query,
                {"statement": args.statement},
                args.reuse,
            )
        case _:
            return _run_report(
                spark,
                source,
                database,
                REPORT_JOBS[args.name],
                dict(args.settings),
                args.reuse,
            )


def _run_report(
    spark: SparkSession,
    source: Source,
    database: Database,
    job: Job,
    settings: dict,
    use_cache: bool,
) -> DataFrame:
    stores = {"database": database, "results": ResultStore(database)}
    store_kwargs = {
        name: store
        for name, store in stores.items()
        if name in inspect.signature(job).parameters
    }

    def compute() -> DataFrame:
        return job(spark, source, **store_kwargs, **settings)

    if not use_cache:
        return compute()
    return (
        stores["results"]
        .serve_query(f"{job.__name__}({source}, {sorted(settings.items())})", compute)
        .rows
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(REPORT_JOBS.items()):
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vacantia").setLevel(logging.INFO)
    result_df = run_command(build_session(args.master), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)
