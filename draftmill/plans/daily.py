"""The daily pipeline for a sport: extract, validate, land, stage and build."""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from itertools import zip_longest
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import EPOCH, in_runs, run_timestamp_literal
from draftmill.functions.literals import create_local_dataframe, create_named_map
from draftmill.operators.runs import compute_arrival_fingerprints, get_runs_to_apply
from draftmill.operators.selection import union_by_name
from draftmill.operators.snapshots import with_snapshot_date
from draftmill.plans.build import ModelBuild
from draftmill.schemas import Field
from draftmill.sources.lake import Lake, LakeObject
from draftmill.sources.scratch import intermediates
from draftmill.sources.warehouse import REPORTS, Table, open_warehouse

logger = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = "run_at timestamp_ntz, succeeded boolean, empty_feeds array<string>, arrivals string"


@dataclass(frozen=True)
class Feed:
    """Extracted rows for endpoints that share a schema, including `run_at` and `endpoint` columns."""

    endpoints: tuple[str, ...]
    fields: Sequence[Field]
    rows: DataFrame


@dataclass(frozen=True)
class Extraction:
    """The feeds extracted for a set of runs, and the reports to write before any data is overwritten.

    The `feeds` report has one row per fetched `run_at` and `endpoint`, with its `row_count`.
    """

    feeds: Sequence[Feed]
    reports: dict[str, DataFrame]


class RunOutcome(NamedTuple):
    """A run log entry: the run's empty feeds (none on success) and its arrival fingerprint."""

    empty_feeds: list[str]
    arrivals: str


def count_feed_rows(feeds: Sequence[Feed]) -> DataFrame:
    """Build a minimal `feeds` report with the row count per run and endpoint."""
    df = union_by_name(feed.rows.select("run_at", "endpoint") for feed in feeds)
    return df.groupBy("run_at", "endpoint").agg(count("*").alias("row_count"))


class DailyJob(ABC):
    """Incrementally loads the runs in `sources[0]` into the lake and warehouse under one root.

    The result is the same as processing runs sequentially, but a backlog does not need one job per run:
    days are batched together and only same-day reruns are sequential. Every step is idempotent and a run
    is logged as complete only at the end, so an interrupted job can be safely restarted.
    """

    build_class: ClassVar[type[ModelBuild]]
    lake_folder: ClassVar[str] = "lake"

    def __init__(self, sources: Sequence[DataFrame], root: str | None):
        self.sources = sources
        self.source = sources[0]
        self.spark = self.source.sparkSession
        self.name = self.build_class.namespace
        self.warehouse = open_warehouse(self.spark, root)
        self.lake = Lake(self.spark, f"{self.warehouse.root.uri}/{self.lake_folder}")
        self.run_log = self.report("runs")

    @classmethod
    @abstractmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, root: str | None) -> Self:
        """Create the job from a directory of input tables."""

    @abstractmethod
    def extract(self, runs: Sequence[datetime]) -> Extraction:
        """Extract the feeds and reports for the given runs."""

    def run(self, run_date: date | None = None, redo: bool = False) -> ModelBuild:
        """Process runs through `run_date` (inclusive) that are new or have late-arriving rows, and return the build.

        With `redo`, the last day's runs are always reprocessed. A run with an empty feed fails: it is logged
        without loading any data, does not block later runs, and is retried when more of its rows arrive.
        """
        run_log = self._read_log()
        fingerprints = {
            run: fingerprint
            for run, fingerprint in compute_arrival_fingerprints(self.sources).items()
            if run.date() <= (run_date or date.max)
        }
        changed = {
            run
            for run, fingerprint in fingerprints.items()
            if run not in run_log or run_log[run].arrivals != fingerprint
        }
        if redo:
            changed |= {
                run for run in fingerprints if run.date() == max(fingerprints).date()
            }
        pending = {
            run: fingerprints[run] for run in get_runs_to_apply(fingerprints, changed)
        }
        if pending or not self._current_build(run_log).table("valuations").exists():
            with intermediates():
                self._process(pending, run_log)
        return self._current_build(run_log)

    def _process(
        self, pending: dict[datetime, str], run_log: dict[datetime, RunOutcome]
    ) -> None:
        extraction = self.extract(list(pending))
        empty_feeds = self._check(extraction, list(pending))
        successful_runs = [run for run in pending if not empty_feeds[run]]
        if failed_runs := [run for run in pending if empty_feeds[run]]:
            for run in failed_runs:
                # Keep an earlier success in the log, since a failed rerun leaves the loaded data unchanged.
                previously_succeeded = run in run_log and not run_log[run].empty_feeds
                run_log[run] = RunOutcome(
                    [] if previously_succeeded else empty_feeds[run], pending[run]
                )
            self._write_log(run_log)

        run_log |= {run: RunOutcome([], pending[run]) for run in successful_runs}
        build = self._current_build(run_log)
        *earlier_batches, last_batch = _batch_runs(successful_runs) or [[]]
        for batch in earlier_batches:
            self._land(extraction.feeds, batch)
            self._add_history(extraction.feeds, batch, build)
        self._land(extraction.feeds, last_batch)
        needs_rebuild = (
            build.run_at in successful_runs or not build.table("valuations").exists()
        )
        staging_tasks = (
            [partial(self._stage, extraction.feeds, build.run_at)]
            if needs_rebuild
            else []
        )
        run_concurrently(
            self.spark,
            [
                partial(self._add_history, extraction.feeds, last_batch, build),
                *staging_tasks,
            ],
        )
        if needs_rebuild:
            build.run()
        elif successful_runs:
            build.build("valuations")
        self._write_log(run_log)

    def _current_build(self, run_log: dict[datetime, RunOutcome]) -> ModelBuild:
        latest_successful_run = max(
            (run for run, outcome in run_log.items() if not outcome.empty_feeds),
            default=EPOCH,
        )
        return self.build_class(self.warehouse, latest_successful_run)

    def report(self, name: str) -> Table:
        """Return this job's table for the named report."""
        return self.warehouse.table(REPORTS, f"{self.name}_{name}")

    def _store_report(self, name: str, df: DataFrame, runs: Sequence[datetime]) -> None:
        table = self.report(name)
        table.replace(
            df.union(table.read().filter(~in_runs(runs))).distinct()
            if table.exists()
            else df
        )

    def _read_log(self) -> dict[datetime, RunOutcome]:
        entries = self.run_log.read().collect() if self.run_log.exists() else []
        return {
            entry.run_at: RunOutcome(entry.empty_feeds, entry.asDict().get("arrivals"))
            for entry in entries
        }

    def _write_log(self, run_log: dict[datetime, RunOutcome]) -> None:
        entries = [
            (run, not outcome.empty_feeds, *outcome)
            for run, outcome in sorted(run_log.items())
        ]
        self.run_log.replace(
            create_local_dataframe(self.spark, entries, _RUN_LOG_SCHEMA).coalesce(1)
        )

    def _check(
        self, extraction: Extraction, runs: Sequence[datetime]
    ) -> dict[datetime, list[str]]:
        """Write the reports and return the empty feeds for each run."""
        run_concurrently(
            self.spark,
            [
                partial(self._store_report, *item, runs)
                for item in extraction.reports.items()
            ],
        )
        endpoints = [
            endpoint for feed in extraction.feeds for endpoint in feed.endpoints
        ]
        non_empty_feeds = (
            self.report("feeds")
            .read()
            .filter((col("row_count") > 0) & col("endpoint").isin(endpoints))
        )
        non_empty_keys = set(non_empty_feeds.select("run_at", "endpoint").collect())
        empty_feeds_by_run = {
            run: [name for name in endpoints if (run, name) not in non_empty_keys]
            for run in runs
        }
        for run, empty_feeds in empty_feeds_by_run.items():
            if empty_feeds:
                logger.warning(
                    "%s run %s failed: no rows in %s",
                    self.name,
                    run,
                    ", ".join(empty_feeds),
                )
        return empty_feeds_by_run

    def _land(self, feeds: Sequence[Feed], batch: list[datetime]) -> None:
        tasks = [
            partial(self.lake.land, feed.rows.filter(in_runs(batch)), feed.fields)
            for feed in feeds
            if batch
        ]
        run_concurrently(self.spark, tasks)

    def _add_history(
        self, feeds: Sequence[Feed], batch: list[datetime], build: ModelBuild
    ) -> None:
        """Upsert landed runs (at most one per day) into the history. The current run is left to its own build."""
        if past_runs := [run for run in batch if run != build.run_at]:
            fields = {feed.endpoints: feed.fields for feed in feeds}
            inputs = [
                self._landed(endpoints, fields[endpoints], past_runs)
                for endpoints in build.staged_inputs
            ]
            build.add_history(
                with_snapshot_date(build.distinct_players(*inputs)),
                [run.date() for run in past_runs],
            )

    def _stage(self, feeds: Sequence[Feed], run_at: datetime) -> None:
        """Overwrite each staging table with the run's landed object, or create it empty if there is no run yet."""

        def stage_endpoint(endpoint: str, fields: Sequence[Field]) -> None:
            df = self._landed([endpoint], fields, [] if run_at == EPOCH else [run_at])
            self.warehouse.table(self.build_class.staging, endpoint).replace(df)

        tasks = [
            partial(stage_endpoint, endpoint, feed.fields)
            for feed in feeds
            for endpoint in feed.endpoints
        ]
        run_concurrently(self.spark, tasks)

    def _landed(
        self, endpoints: Sequence[str], fields: Sequence[Field], runs: list[datetime]
    ) -> DataFrame:
        objects = [
            LakeObject(endpoint, run.date()) for endpoint in endpoints for run in runs
        ]
        run_by_day = create_named_map(
            {run.date(): run_timestamp_literal(run) for run in runs}
        )
        run_at = run_by_day.cast("map<date, timestamp_ntz>")[col("load_date")]
        return (
            self.lake.read(objects, fields)
            .withColumn("run_at", run_at)
            .drop("load_date")
        )


def _batch_runs(runs: list[datetime]) -> list[list[datetime]]:
    """Split sorted runs into batches with at most one run per day. The last batch has each day's latest run."""
    runs_by_day = defaultdict(list)
    for run in reversed(runs):
        runs_by_day[run.date()].append(run)
    return [
        sorted(filter(None, batch)) for batch in zip_longest(*runs_by_day.values())
    ][::-1]
