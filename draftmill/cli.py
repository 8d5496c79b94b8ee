"""Command-line interface. Cluster settings come from `spark-submit` or Spark's configuration files."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from draftmill.catalog import QUERIES
from draftmill.plans.basketball.jobs import BasketballDailyJob
from draftmill.plans.feeds.day_loads import DayLoad
from draftmill.plans.football.from_pages import PagesDailyJob
from draftmill.plans.football.jobs import FootballDailyJob
from draftmill.plans.football.tasks import FootballTasks
from draftmill.plans.late_rows import HistoryBackfill
from draftmill.session import build_session
from draftmill.sources.lake import Lake
from draftmill.sources.warehouse import Warehouse
from draftmill.streaming.basketball import follow_lake

JOBS = {
    "basketball": BasketballDailyJob,
    "football": FootballDailyJob,
    "football-pages": PagesDailyJob,
}
TASKS = {"feeds": DayLoad, "football-pages": FootballTasks}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        arguments.action(build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="draftmill", description="Fantasy sports feeds and models on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all queries")

    query = subparsers.add_parser("query", help="run one query over the input tables")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--root", help="warehouse in which a query keeps the tables it stores"
    )
    query.add_argument(
        "--lake-root", help="lake folder for a query that lands or reads CSV files"
    )
    query.add_argument(
        "--date",
        dest="run_date",
        type=date.fromisoformat,
        help="day for a query that takes one",
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, a few rows are shown",
    )
    query.set_defaults(action=_run_query)

    daily = subparsers.add_parser(
        "daily", help="process a sport's runs that are not done yet"
    )
    daily.add_argument("job", choices=JOBS)
    daily.add_argument("--data", required=True, help="folder of the input tables")
    daily.add_argument(
        "--root", required=True, help="folder of the lake and the warehouse"
    )
    daily.add_argument(
        "--date", type=date.fromisoformat, help="last day to process (default: all)"
    )
    daily.add_argument(
        "--redo", action="store_true", help="process the last day's runs again"
    )
    daily.add_argument(
        "--publish",
        action="store_true",
        help="register the models in the session's catalog",
    )
    daily.set_defaults(action=_run_daily_job)

    task = subparsers.add_parser(
        "task", help="run one task of one day, from what earlier tasks have stored"
    )
    task.add_argument("job", choices=TASKS)
    task.add_argument(
        "task", help="land or stage; for football-pages also the name of a model"
    )
    task.add_argument("--data", required=True, help="folder of the input tables")
    task.add_argument(
        "--root", required=True, help="folder of the lake and the warehouse"
    )
    task.add_argument(
        "--date", required=True, type=date.fromisoformat, help="the day to process"
    )
    task.set_defaults(action=_run_task)

    catch_up = subparsers.add_parser(
        "catch-up", help="take late rows into both sports' stored histories"
    )
    catch_up.add_argument("--data", required=True, help="folder of the input tables")
    catch_up.add_argument("--root", required=True, help="folder of the warehouse")
    catch_up.set_defaults(action=_run_catch_up)

    build = subparsers.add_parser(
        "build", help="rebuild one model from the stored tables"
    )
    build.add_argument("job", choices=JOBS)
    build.add_argument("model")
    build.add_argument("--root", required=True, help="folder of the warehouse")
    build.set_defaults(action=_build_model)

    follow = subparsers.add_parser(
        "follow-lake", help="carry newly landed basketball files into their history"
    )
    follow.add_argument("--lake-root", required=True, help="lake folder to watch")
    follow.add_argument("--root", required=True, help="folder of the warehouse")
    follow.set_defaults(action=_run_follow_lake)
    return parser


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = {
        name: value
        for name in ("root", "lake_root", "run_date")
        if (value := getattr(arguments, name))
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{arguments.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    result_df = query(spark, arguments.data, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _run_daily_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job].from_tables(spark, arguments.data, arguments.root)
    build = job.run(arguments.date, arguments.redo)
    if arguments.publish:
        build.publish()


def _run_task(spark: SparkSession, arguments: argparse.Namespace) -> None:
    TASKS[arguments.job].from_tables(spark, arguments.data, arguments.root).run_task(
        arguments.task, arguments.date
    )


def _run_catch_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    HistoryBackfill.from_tables(spark, arguments.data).run(
        Warehouse(spark, arguments.root)
    ).show()


def _build_model(spark: SparkSession, arguments: argparse.Namespace) -> None:
    JOBS[arguments.job].build_class.of_staged_run(
        Warehouse(spark, arguments.root)
    ).build(arguments.model)


def _run_follow_lake(spark: SparkSession, arguments: argparse.Namespace) -> None:
    follow_lake(Lake(spark, arguments.lake_root), Warehouse(spark, arguments.root))
