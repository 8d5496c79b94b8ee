"""Extraction, landing and staging jobs that read from a directory of input tables."""

from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftmill.functions.dates import EPOCH, is_run, on_day
from draftmill.operators.runs import get_latest_run_per_day, list_runs
from draftmill.plans.feeds import export, landing, pages, stat_lines
from draftmill.plans.feeds.day_loads import DayLoad
from draftmill.schemas import (
    BASKETBALL_LISTS,
    FOOTBALL_LISTS,
    PROJECTION_FIELDS,
    ROSTER_FIELDS,
    Field,
    get_column_names,
)
from draftmill.sources.database import Database
from draftmill.sources.league_documents import (
    parse_documents,
    explode_rosters,
    get_invalid_documents,
)
from draftmill.sources.registry import read_registry
from draftmill.sources.scratch import materialize, create_scratch_folder
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import open_warehouse


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first table of each stored page as indexed rows with column names."""
    rows = pages.table_rows(
        pages.extract_tables(read_table(spark, data_dir, "feed_pages"))
    )
    return rows.select("page_id", "row_idx", "endpoint", "column_names", "cells")


def basketball_projections_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the basketball projection pages into typed rows."""
    tables = pages.extract_tables(
        read_table(spark, data_dir, "feed_pages"), BASKETBALL_LISTS
    )
    return pages.basketball_projections(tables)


def basketball_stats_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the per-game statistics pages into one cleaned row per page and player."""
    tables = pages.extract_tables(read_table(spark, data_dir, "feed_pages"), ["stats"])
    return pages.basketball_stats(tables, read_registry(spark, data_dir)).drop(
        "endpoint"
    )


def football_projections_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the football projection pages into typed rows."""
    tables = pages.extract_tables(
        read_table(spark, data_dir, "feed_pages"), FOOTBALL_LISTS
    )
    return pages.football_projections(tables)


def league_rosters_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flatten league documents to one row per team and rostered player, and report invalid documents."""
    parsed_docs = materialize(
        parse_documents(read_table(spark, data_dir, "league_documents"))
    )
    landing.report_by_day(
        open_warehouse(spark, root),
        "unusable_documents",
        get_invalid_documents(parsed_docs),
        parsed_docs,
    )
    return explode_rosters(parsed_docs)


def season_stats_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the historical season sheets into one typed row per season and player."""
    return stat_lines.clean_seasons(read_table(spark, data_dir, "season_sheets"))


def land_and_stage_day(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land and stage one day, or all days newest first, collecting staging table metrics after each."""
    day_load = DayLoad.from_tables(spark, data_dir, root)
    return day_load.run([run_date] if run_date else day_load.days()[::-1])


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the staged rosters as CSV with a sequential row index, and read them back."""
    rosters = read_table(spark, data_dir, "league_rosters")
    export_dir = (
        f"{root}/exports/league_rosters"
        if root
        else create_scratch_folder(spark, "export")
    )
    return export.export_runs(
        rosters.select("run_at", "row_id", *get_column_names(ROSTER_FIELDS)),
        ["row_id"],
        export_dir,
    )


def _open_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    return nullcontext(database) if database else Database.of_session(spark)
