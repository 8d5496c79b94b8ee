"""Jobs that maintain the football tables: the model build and the daily run."""

from collections.abc import Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from draftmill.functions.dates import in_runs
from draftmill.plans.build import ModelBuild
from draftmill.plans.daily import DailyJob, Extraction, Feed, count_feed_rows
from draftmill.plans.football import models
from draftmill.schemas import FOOTBALL_LISTS, RANKING_FIELDS, ROSTER_FIELDS
from draftmill.sources.league_documents import (
    build_league_feed,
    parse_documents,
    get_invalid_documents,
)
from draftmill.sources.scratch import materialize
from draftmill.sources.tables import read_table

NAMESPACE = "football"


class RankingsBuild(ModelBuild):
    """Builds the four football models that depend only on the rankings."""

    namespace = NAMESPACE
    history_key = "player_id"
    deltas = models.DELTAS
    staged_inputs = (FOOTBALL_LISTS,)

    players = staticmethod(models.players)
    benchmarks = staticmethod(models.benchmarks)
    valuations = staticmethod(models.valuations)


class FootballBuild(RankingsBuild):
    """Builds all five football models. The teams model reads from the staged league feed."""

    stages = (("players", "teams"), ("history", "benchmarks"), ("valuations",))

    def rosters(self) -> DataFrame:
        return self.staged(["league"])

    def compute(self, model: str) -> DataFrame:
        return (
            models.teams(self.rosters()) if model == "teams" else super().compute(model)
        )


class FootballDailyJob(DailyJob):
    """Lands expert rankings and league documents in the CSV lake, stages them and builds the five models."""

    build_class = FootballBuild

    def __init__(self, rankings: DataFrame, documents: DataFrame, root: str | None):
        super().__init__([rankings, documents], root)
        self.documents = documents

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, root: str | None) -> Self:
        tables = (
            read_table(spark, data_dir, name)
            for name in ("football_rankings", "league_documents")
        )
        return cls(*tables, root)

    def extract(self, runs: Sequence[datetime]) -> Extraction:
        run_filter = in_runs(runs)
        parsed_docs = materialize(parse_documents(self.documents.filter(run_filter)))
        rankings = self.source.filter(
            run_filter & col("endpoint").isin(*FOOTBALL_LISTS)
        )
        feeds = [
            Feed(FOOTBALL_LISTS, RANKING_FIELDS, rankings),
            Feed(("league",), ROSTER_FIELDS, build_league_feed(parsed_docs)),
        ]
        reports = {
            "feeds": count_feed_rows(feeds),
            "unusable_documents": get_invalid_documents(parsed_docs),
        }
        return Extraction(feeds, reports)
