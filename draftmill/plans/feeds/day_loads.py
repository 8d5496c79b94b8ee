"""The scheduled daily load: land and stage tasks that share state only through the lake and affect a single day."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import on_day
from draftmill.functions.literals import create_local_dataframe
from draftmill.operators.runs import get_latest_run_per_day, list_runs
from draftmill.plans.feeds.landing import land_feeds
from draftmill.plans.feeds.staging import stage_feeds, staged_values
from draftmill.sources.csv_text import record_count
from draftmill.sources.deliveries import Deliveries
from draftmill.sources.lake import Lake, LakeObject
from draftmill.sources.registry import Registry, read_registry
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import QUARANTINE, STAGING, Warehouse, open_warehouse

_SUMMARY_SCHEMA = """
    load_date date, endpoint string, landed_rows bigint, rejected_rows bigint,
    staged_run_at timestamp_ntz, staged_rows bigint, numeric_total double
"""


@dataclass(frozen=True)
class DayLoad:
    """Loads stored pages and league documents into the lake and staging tables under one root."""

    pages: DataFrame
    documents: DataFrame
    registry: Registry
    warehouse: Warehouse

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, root: str | None
    ) -> DayLoad:
        sources = (
            read_table(spark, data_dir, name)
            for name in ("feed_pages", "page_league_documents")
        )
        return cls(
            *sources, read_registry(spark, data_dir), open_warehouse(spark, root)
        )

    @property
    def lake(self) -> Lake:
        return Lake(self.warehouse.spark, f"{self.warehouse.root.uri}/lake")

    def days(self) -> list[date]:
        """Return the days on which either source has a run, oldest first."""
        return list(
            get_latest_run_per_day(
                list_runs(
                    self.pages.select("run_at").union(self.documents.select("run_at"))
                )
            )
        )

    def land(self, day: date) -> list[LakeObject]:
        """Extract the day's runs and land the latest non-empty run for each feed."""
        sources = (df.filter(on_day(day)) for df in (self.pages, self.documents))
        return land_feeds(*sources, self.registry, self.lake, self.warehouse)

    def stage(self, day: date) -> Deliveries:
        """Stage the day's objects, even if newer ones exist. Tables for feeds with no object are left unchanged."""
        return stage_feeds(self.lake, self.registry, self.warehouse, day)

    def run_task(self, task: str, day: date) -> None:
        """Run `land` or `stage` by name."""
        if task not in ("land", "stage"):
            raise ValueError(f"unknown task {task!r}")
        getattr(self, task)(day)

    def run(self, days: Iterable[date]) -> DataFrame:
        """Land and stage each day in order, and summarize landed, rejected and staged rows per day and feed."""
        summary = []
        for day in days:
            self.land(day)
            summary += self._measure(day, self.stage(day))
        return create_local_dataframe(self.warehouse.spark, summary, _SUMMARY_SCHEMA)

    def _measure(self, day: date, deliveries: Deliveries) -> list[tuple]:
        is_first_field = col("field_name") == self.registry.declared_fields()[0]["name"]
        metrics = [
            (deliveries.files, F.sum(record_count())),
            (self.warehouse.daily_table(QUARANTINE, STAGING).read([day]), count("*")),
            (
                staged_values(self.registry, self.warehouse),
                struct(
                    F.max("run_at"), count_if(is_first_field), F.sum("number_value")
                ),
            ),
        ]
        tasks = [df.groupBy("endpoint").agg(metric).collect for df, metric in metrics]
        landed, rejected, staged = map(
            dict, run_concurrently(self.warehouse.spark, tasks)
        )
        return [
            (
                day,
                endpoint,
                landed.get(endpoint, 0),
                rejected.get(endpoint, 0),
                *staged.get(endpoint, (None, 0, None)),
            )
            for endpoint in self.registry.endpoints
        ]
