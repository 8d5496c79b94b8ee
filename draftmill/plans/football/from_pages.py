"""Daily football job that uses scraped stat projections when expert rankings are unavailable.

The pages have no player IDs, ownership data or usable point totals, so players are keyed by name, no ownership
filter is applied, and points are computed from the projected statistics. This job lands the same endpoints as
the rankings job with a different schema. It has its own lake and namespaces, so the two can share a root.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from draftmill.functions.dates import in_runs
from draftmill.functions.numbers import round_for_report, weighted_sum
from draftmill.operators.snapshots import DATE_COLUMN, with_snapshot_date, with_deltas
from draftmill.plans.daily import DailyJob, Extraction, Feed, count_feed_rows
from draftmill.plans.feeds import pages
from draftmill.plans.football import models
from draftmill.plans.football.jobs import FootballBuild
from draftmill.plans.quality.feeds import run_feed_tests
from draftmill.schemas import (
    FOOTBALL_LISTS,
    FOOTBALL_PROJECTION_FIELDS,
    FOOTBALL_STATISTICS,
    ROSTER_FIELDS,
)
from draftmill.sources.league_documents import (
    build_league_feed,
    parse_documents,
    get_invalid_documents,
)
from draftmill.sources.registry import Registry, read_registry
from draftmill.sources.scratch import materialize
from draftmill.sources.tables import read_table

# Standard fantasy points per unit of each statistic under full point-per-reception (PPR) scoring.
PPR_WEIGHTS = {
    "passing_yds": 0.04,
    "passing_tds": 4,
    "passing_ints": -2,
    "rushing_yds": 0.1,
    "rushing_tds": 6,
    "receiving_rec": 1,
    "receiving_yds": 0.1,
    "receiving_tds": 6,
    "misc_fl": -2,
}
STANDARD_SCORINGS = {
    "ppr": PPR_WEIGHTS,
    "half_ppr": {**PPR_WEIGHTS, "receiving_rec": 0.5},
}


def scored_players(
    projections: DataFrame,
    scorings: Mapping[str, Mapping[str, float]] = STANDARD_SCORINGS,
) -> DataFrame:
    """Return each run's distinct named players with PPR and half-PPR scores. Null statistics count as 0."""
    named_players = projections.dropna(subset="player_name").fillna(
        0.0, list(FOOTBALL_STATISTICS)
    )
    return named_players.select(
        "run_at",
        "player_name",
        col("player_team_id").alias("team"),
        upper("endpoint").alias("pos"),
        *(
            round_for_report(weighted_sum(scorings[scoring])).alias(score)
            for scoring, score in models.SCORES.items()
        ),
    ).distinct()


class PagesBuild(FootballBuild):
    """Builds the five football models from staged stat projections."""

    namespace = "football_pages"
    staging = "football_pages_staging"
    history_key = "player_name"
    players = staticmethod(scored_players)

    @staticmethod
    def valuations(
        players: DataFrame,
        levels: DataFrame,
        history: DataFrame,
        days: Collection[date],
    ) -> DataFrame:
        valuations_df = with_snapshot_date(
            models.with_value_over_replacement(players, levels)
        )
        deltas_df = with_deltas(
            valuations_df, history, "player_name", models.DELTAS, days
        )
        return deltas_df.select(
            DATE_COLUMN,
            "player_name",
            "team",
            "pos",
            *models.VALUE_COLUMNS,
            *models.DELTAS,
        )


class PagesDailyJob(DailyJob):
    """Lands stat projection pages and league documents in the CSV lake, stages them and builds the five models."""

    build_class = PagesBuild
    lake_folder = "football_pages_lake"

    def __init__(
        self,
        feed_pages: DataFrame,
        documents: DataFrame,
        registry: Registry,
        root: str | None,
    ):
        super().__init__(
            [feed_pages.filter(col("endpoint").isin(*FOOTBALL_LISTS)), documents], root
        )
        self.documents = documents
        self.registry = registry

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, root: str | None) -> Self:
        tables = (
            read_table(spark, data_dir, name)
            for name in ("feed_pages", "page_league_documents")
        )
        return cls(*tables, read_registry(spark, data_dir), root)

    def extract(self, runs: Sequence[datetime]) -> Extraction:
        tables = materialize(pages.extract_tables(self.source.filter(in_runs(runs))))
        parsed_docs = materialize(parse_documents(self.documents.filter(in_runs(runs))))
        projections = pages.football_projections(tables)
        feeds = [
            Feed(FOOTBALL_LISTS, FOOTBALL_PROJECTION_FIELDS, projections),
            Feed(("league",), ROSTER_FIELDS, build_league_feed(parsed_docs)),
        ]
        reports = {
            "feeds": count_feed_rows(feeds),
            "page_tests": run_feed_tests(tables, [projections], self.registry),
            "unusable_documents": get_invalid_documents(parsed_docs),
        }
        return Extraction(feeds, reports)
