"""The football stat projections job, split into seven separately scheduled tasks.

Tasks share state only through the lake and warehouse under a common root. Unlike the daily job, they validate
against the field registry during staging, so invalid records are quarantined.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import EPOCH, is_run, on_day, run_day
from draftmill.functions.literals import create_local_dataframe
from draftmill.functions.numbers import round_for_report, sum_or_zero
from draftmill.operators.joins import lookup_join
from draftmill.operators.runs import collect_distinct_values, list_runs
from draftmill.operators.selection import union_by_name
from draftmill.plans.feeds.landing import land_latest
from draftmill.plans.feeds.pages import extract_tables, football_projections
from draftmill.plans.feeds.staging import stage_feeds
from draftmill.plans.football.from_pages import PagesBuild, PagesDailyJob
from draftmill.schemas import (
    FOOTBALL_ENDPOINTS,
    FOOTBALL_LISTS,
    FOOTBALL_STATISTICS,
    ROSTER_FIELDS,
)
from draftmill.sources.lake import Lake, LakeObject
from draftmill.sources.league_documents import build_league_feed, parse_documents
from draftmill.sources.locations import Location
from draftmill.sources.registry import Registry, read_registry
from draftmill.sources.scratch import materialize, release
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import LOAD_DATE, REPORTS, Warehouse

logger = logging.getLogger(__name__)

_TEAM_KEYS = ["league_id", "owner_name", "fantasy_team_name"]
_TOTAL_COLUMNS = {
    "total_ppr_vor": "ppr_vor",
    "total_half_ppr_vor": "half_ppr_vor",
    "total_one_day_delta": "ppr_one_day_projection_delta",
}
_TEAM_VALUES_SCHEMA = """
    run_at timestamp_ntz, league_id bigint, owner_name string, fantasy_team_name string, players bigint,
    valued_rows bigint, total_ppr_vor double, total_half_ppr_vor double, total_one_day_delta double
"""


class StagedPagesBuild(PagesBuild):
    """Builds the models from staging tables that contain only the statistics registered for their position."""

    def staged(self, endpoints: Sequence[str]) -> DataFrame:
        tables = [
            self.warehouse.table(self.staging, endpoint).read()
            for endpoint in endpoints
        ]
        null_double = lit(None).cast("double")
        return union_by_name(
            df.withColumns(
                {
                    name: null_double
                    for name in FOOTBALL_STATISTICS
                    if name not in df.columns
                }
            )
            for df in tables
        )


@dataclass(frozen=True)
class FootballTasks:
    """Pipeline tasks for one root. Only `land` reads the pages and documents, and no task keeps state in memory."""

    pages: DataFrame
    documents: DataFrame
    registry: Registry
    warehouse: Warehouse

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, root: str) -> Self:
        """Create the tasks from a directory of input tables, adding `league_id` to the registered roster fields."""
        registry = read_registry(spark, data_dir)
        fields = {
            endpoint: registry.fields(endpoint) for endpoint in FOOTBALL_ENDPOINTS
        }
        fields["league"] = {
            field.column: field for field in (*ROSTER_FIELDS, *fields["league"])
        }.values()
        pages = read_table(spark, data_dir, "feed_pages").filter(
            col("endpoint").isin(*FOOTBALL_LISTS)
        )
        documents = read_table(spark, data_dir, "page_league_documents")
        return cls(pages, documents, Registry(fields), Warehouse(spark, root))

    @property
    def lake(self) -> Lake:
        return Lake(
            self.warehouse.spark,
            f"{self.warehouse.root.uri}/{PagesDailyJob.lake_folder}",
        )

    def runs(self) -> list[datetime]:
        return list_runs(self.pages)

    def run_task(self, task: str, day: date) -> None:
        """Run `land`, `stage` or a single model build for a day. Raises if the task's upstream data is missing."""
        if task == "land":
            self.land(list_runs(self.pages.filter(on_day(day))))
        elif task == "stage":
            self.stage(day)
        else:
            self.build(task, day)

    def run_chain(self, run_at: datetime) -> None:
        """Execute a run's tasks in dependency order, as a scheduler would. Independent tasks run concurrently."""
        if self.land([run_at]):
            self.stage(run_at.date())
            for models in StagedPagesBuild.stages:
                run_concurrently(
                    self.warehouse.spark,
                    [partial(self.build, model, run_at.date()) for model in models],
                )

    def land(self, runs: Sequence[datetime]) -> bool:
        """Land the day's latest run in which all five feeds have rows, and return whether a run was landed.

        Skipped runs are recorded with their empty feeds in `reports.football_pages_skipped_runs`.
        """
        return any(self._land_run(run_at) for run_at in sorted(runs, reverse=True))

    def stage(self, day: date) -> None:
        """Overwrite the five staging tables with the day's lake objects."""
        for lake_object in (
            LakeObject(endpoint, day) for endpoint in FOOTBALL_ENDPOINTS
        ):
            if not (self.lake.root / lake_object.path).exists():
                raise FileNotFoundError(f"{lake_object.path} has not been landed")
        runs = stage_feeds(
            self.lake, self.registry, self.warehouse, day, StagedPagesBuild.staging
        ).runs
        self._staged_run.write_text(max(runs.values()).isoformat())

    def build(self, model: str, day: date) -> None:
        """Build one model from the staged run, which must fall on `day`."""
        build = self._staged_build()
        if build.run_at.date() != day:
            raise FileNotFoundError(f"{day} has not been staged")
        build.require_inputs(model)
        build.build(model)

    def team_values(self) -> DataFrame:
        """Return each stored team's player count, with values and deltas summed over players that have a valuation."""
        if not self.warehouse.table(StagedPagesBuild.namespace, "valuations").exists():
            return create_local_dataframe(self.warehouse.spark, [], _TEAM_VALUES_SCHEMA)
        build = self._staged_build()
        player_totals = (
            build.read("valuations")
            .groupBy("player_name")
            .agg(
                count("*").alias("valued_rows"),
                *(F.sum(value).alias(total) for total, value in _TOTAL_COLUMNS.items()),
            )
        )
        roster_values = lookup_join(
            build.rosters().select(*_TEAM_KEYS, "player_name").distinct(),
            player_totals,
            ["player_name"],
        )
        team_totals = roster_values.groupBy(*_TEAM_KEYS).agg(
            count("player_name").alias("players"),
            sum_or_zero("valued_rows").alias("valued_rows"),
            *(
                round_for_report(sum_or_zero(total)).alias(total)
                for total in _TOTAL_COLUMNS
            ),
        )
        return lookup_join(
            build.read("teams"), team_totals, _TEAM_KEYS, nulls_match=True
        )

    @property
    def _staged_run(self) -> Location:
        """Marker file for the last staged run, needed because a feed with no valid records keeps its old table."""
        return self.warehouse.location(StagedPagesBuild.staging, "_run_at")

    def _staged_build(self) -> StagedPagesBuild:
        return StagedPagesBuild(
            self.warehouse,
            datetime.fromisoformat(self._staged_run.read_text() or str(EPOCH)),
        )

    def _land_run(self, run_at: datetime) -> bool:
        spark = self.warehouse.spark
        extractors = [
            lambda: materialize(
                football_projections(extract_tables(self.pages.filter(is_run(run_at))))
            ),
            lambda: materialize(
                build_league_feed(
                    parse_documents(self.documents.filter(is_run(run_at)))
                )
            ),
        ]
        feeds = dict(
            zip((FOOTBALL_LISTS, ("league",)), run_concurrently(spark, extractors))
        )
        non_empty_feeds = collect_distinct_values(
            union_by_name(df.select("endpoint") for df in feeds.values()), "endpoint"
        )
        empty_feeds = [
            endpoint
            for endpoint in FOOTBALL_ENDPOINTS
            if endpoint not in non_empty_feeds
        ]
        self._report(run_at, empty_feeds)
        if not empty_feeds:
            land_latest(feeds, self.registry, self.lake)
        release(*feeds.values())
        return not empty_feeds

    def _report(self, run_at: datetime, empty_feeds: list[str]) -> None:
        """Upsert a skipped run into the report, or delete its entry if the run is now complete."""
        report = self.warehouse.daily_table(REPORTS, "football_pages_skipped_runs")
        days = [run_at.date()]
        entries = [(run_at, empty_feeds)] if empty_feeds else []
        skipped_df = create_local_dataframe(
            self.warehouse.spark,
            entries,
            "run_at timestamp_ntz, empty_feeds array<string>",
        )
        skipped_df = skipped_df.withColumn(LOAD_DATE, run_day())
        if report.stored(days):
            report.replace(
                skipped_df.unionByName(report.read(days).filter(~is_run(run_at))), days
            )
        elif empty_feeds or not report.exists():
            report.overwrite(skipped_df)
        if empty_feeds:
            logger.warning(
                "football run %s is skipped: no rows in %s",
                run_at,
                ", ".join(empty_feeds),
            )
