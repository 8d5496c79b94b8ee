"""Jobs that maintain the basketball tables: the model build and the daily run."""

from collections.abc import Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from draftmill.functions.dates import in_runs
from draftmill.plans.basketball import models
from draftmill.plans.build import ModelBuild
from draftmill.plans.daily import DailyJob, Extraction, Feed
from draftmill.plans.feeds import pages
from draftmill.plans.quality.feeds import run_feed_tests
from draftmill.schemas import BASKETBALL_ENDPOINTS, BASKETBALL_LISTS, PROJECTION_FIELDS
from draftmill.sources.registry import Registry, read_registry
from draftmill.sources.scratch import materialize
from draftmill.sources.tables import read_table

NAMESPACE = "basketball"


class BasketballBuild(ModelBuild):
    """Build the four basketball models from the projection lists and statistics."""

    namespace = NAMESPACE
    history_key = "player"
    deltas = models.DELTAS
    staged_inputs = (BASKETBALL_LISTS, ("stats",))

    players = staticmethod(models.players)
    benchmarks = staticmethod(models.benchmarks)
    valuations = staticmethod(models.valuations)
    distinct_players = staticmethod(models.distinct_players)


class BasketballDailyJob(DailyJob):
    """Load stored web pages into the CSV lake and staging tables, then build the four models."""

    build_class = BasketballBuild

    def __init__(self, feed_pages: DataFrame, registry: Registry, root: str | None):
        super().__init__(
            [feed_pages.filter(col("endpoint").isin(*BASKETBALL_ENDPOINTS))], root
        )
        self.registry = registry

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, root: str | None) -> Self:
        return cls(
            read_table(spark, data_dir, "feed_pages"),
            read_registry(spark, data_dir),
            root,
        )

    def extract(self, runs: Sequence[datetime]) -> Extraction:
        tables = materialize(pages.extract_tables(self.source.filter(in_runs(runs))))
        projections = pages.basketball_projections(tables)
        stats = pages.basketball_stats(tables, self.registry)
        return Extraction(
            feeds=[
                Feed(BASKETBALL_LISTS, PROJECTION_FIELDS, projections),
                Feed(("stats",), pages.get_stats_fields(self.registry), stats),
            ],
            reports={
                "feeds": run_feed_tests(tables, [projections, stats], self.registry)
            },
        )
