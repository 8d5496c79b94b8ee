"""Resumable builds of a sport's warehouse models."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import (
    EPOCH,
    in_runs,
    is_run,
    on_day,
    run_timestamp_literal,
)
from draftmill.operators.runs import (
    compute_arrival_fingerprints,
    get_latest_run_per_day,
    get_latest_run,
    list_runs,
    get_runs_to_apply,
)
from draftmill.operators.selection import union_by_name
from draftmill.operators.snapshots import (
    DATE_COLUMN,
    Deltas,
    build_daily_snapshots,
    with_snapshot_date,
    get_lookback_days,
    upsert_snapshots,
    merge_snapshots,
)
from draftmill.sources.scratch import intermediates, materialize
from draftmill.sources.warehouse import STAGING, PartitionedTable, Table, Warehouse

logger = logging.getLogger(__name__)


class ModelBuild(ABC):
    """Builds a sport's models for one run. Each model is computed from stored tables and can be rebuilt.

    `inputs` are the source DataFrames for the players model and default to the staging tables.
    """

    namespace: ClassVar[str | None]
    staging: ClassVar[str] = STAGING
    history_key: ClassVar[str]
    deltas: ClassVar[Deltas]
    # The staging tables that are unioned to form each input.
    staged_inputs: ClassVar[Sequence[tuple[str, ...]]]
    # The models in dependency order. Models in the same stage are independent.
    stages: ClassVar[Sequence[Sequence[str]]] = (
        ("players",),
        ("history", "benchmarks"),
        ("valuations",),
    )

    def __init__(
        self, warehouse: Warehouse, run_at: datetime, inputs: Sequence[DataFrame] = ()
    ):
        self.warehouse = warehouse
        self.run_at = run_at
        self._inputs = inputs
        self._progress = warehouse.location(self.namespace, "_progress.json")

    @staticmethod
    @abstractmethod
    def players(*inputs: DataFrame) -> DataFrame:
        """Compute the players model for every run in the inputs."""

    @classmethod
    def distinct_players(cls, *inputs: DataFrame) -> DataFrame:
        """Return distinct player rows for the history table. The default assumes `players` has no duplicates."""
        return cls.players(*inputs)

    @staticmethod
    @abstractmethod
    def benchmarks(players: DataFrame) -> DataFrame:
        """Compute the replacement levels for every run in `players`."""

    @staticmethod
    @abstractmethod
    def valuations(
        players: DataFrame,
        levels: DataFrame,
        history: DataFrame,
        days: Collection[date],
    ) -> DataFrame:
        """Compute player valuations by date. `players` must contain one run for each of `days`."""

    @classmethod
    def of_staged_run(cls, warehouse: Warehouse) -> Self:
        """Return the build for the run currently in the staging tables."""
        return cls(
            warehouse,
            get_latest_run(
                warehouse.table(cls.staging, cls.staged_inputs[0][0]).read()
            ),
        )

    @classmethod
    def catch_up(
        cls,
        warehouse: Warehouse,
        inputs: Sequence[DataFrame],
        observer: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> Self:
        """Incrementally update the history table in one job and return the build for the latest run.

        Only days with a new run or late-arriving rows are computed and written. `observer` is called with
        the existing and updated rows for those days before the write. Resuming the returned build then
        rebuilds only the affected models.
        """
        fingerprints = compute_arrival_fingerprints(inputs)
        build = cls(warehouse, max(fingerprints, default=EPOCH), inputs)
        history = build.table("history")
        state_file = history.location / "_applied.json"
        applied = json.loads(state_file.read_text() or "{}")
        pending = get_runs_to_apply(
            fingerprints,
            {
                run
                for run, fingerprint in fingerprints.items()
                if applied.get(run.isoformat()) != fingerprint
            },
        )
        if history.exists() and not pending:
            return build

        unaffected = (
            []
            if build.run_at in pending
            else sorted(set(build._built_models()) - {"history", "valuations"})
        )
        build._record(unaffected)
        days = get_latest_run_per_day(pending)
        with intermediates():
            players = cls.distinct_players(
                *(df.filter(in_runs(pending)) for df in inputs)
            )
            merged = merge_snapshots(
                history,
                build_daily_snapshots(players, cls.history_key, pending),
                cls.history_key,
                days,
            )
            if observer:
                merged = materialize(merged)
                observer(
                    history.read(days) if history.exists() else merged.limit(0), merged
                )
            # Without rebalancing, every task would write a small file to every date partition.
            history.overwrite(
                merged.hint("rebalance", DATE_COLUMN) if len(days) > 1 else merged
            )
        build._record([*unaffected, "history"])
        state_file.write_text(
            json.dumps(
                applied | {run.isoformat(): fingerprints[run] for run in pending}
            )
        )
        return build

    @classmethod
    def backfill(
        cls,
        warehouse: Warehouse,
        inputs: Sequence[DataFrame],
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Rebuild `daily_valuations` for the given days (all by default) in one job and return the table."""
        runs = list_runs(inputs[0])
        latest_run_by_day = get_latest_run_per_day(runs)
        days = sorted(latest_run_by_day if days is None else days)
        lookback_days = set(get_lookback_days(days, cls.deltas))
        lookback_runs = [run for run in runs if run.date() in lookback_days]
        is_latest_of_day = in_runs(
            latest_run_by_day[day] for day in days if day in latest_run_by_day
        )
        players = materialize(
            cls.players(*(df.filter(is_latest_of_day) for df in inputs))
        )
        history = build_daily_snapshots(
            cls.distinct_players(*inputs), cls.history_key, lookback_runs
        )
        history = materialize(
            history.select(
                cls.history_key,
                DATE_COLUMN,
                *{score for score, _ in cls.deltas.values()},
            )
        )
        table = warehouse.partitioned_table(
            cls.namespace, "daily_valuations", DATE_COLUMN
        )
        table.replace(
            cls.valuations(players, cls.benchmarks(players), history, days), days
        )
        return table.read()

    def table(self, model: str) -> Table | PartitionedTable:
        if model == "history":
            return self.warehouse.partitioned_table(self.namespace, model, DATE_COLUMN)
        return self.warehouse.table(self.namespace, model)

    def read(self, model: str) -> DataFrame:
        """Read a model from the warehouse."""
        return self.table(model).read()

    def staged(self, endpoints: Sequence[str]) -> DataFrame:
        """Read and union the staging tables for the given endpoints."""
        return union_by_name(
            self.warehouse.table(self.staging, endpoint).read()
            for endpoint in endpoints
        )

    def compute(self, model: str) -> DataFrame:
        """Compute a model for this run from its stored upstream dependencies."""
        if model == "players":
            inputs = self._inputs or map(self._staged_today, self.staged_inputs)
            return self.players(*(df.filter(is_run(self.run_at)) for df in inputs))
        players = self.read("players").filter(is_run(self.run_at))
        if model == "history":
            return with_snapshot_date(players.distinct())
        if model == "benchmarks":
            return self.benchmarks(players)
        days = [self.run_at.date()]
        history = self.table("history").read(get_lookback_days(days, self.deltas))
        return self.valuations(players, self.read("benchmarks"), history, days).drop(
            DATE_COLUMN
        )

    def add_history(self, snapshots: DataFrame, days: Collection[date]) -> None:
        """Upsert the snapshots for the given days into the history table."""
        upsert_snapshots(self.table("history"), snapshots, self.history_key, days)

    def require_inputs(self, model: str) -> None:
        """Raise if the model's upstream dependencies have not been built for this run."""
        if model in self.stages[0]:
            return
        dependencies = (
            ["players", "benchmarks"] if model == "valuations" else ["players"]
        )
        stored_runs = {name: get_latest_run(self.read(name)) for name in dependencies}
        missing = [
            name
            for name, run_at in stored_runs.items()
            if run_at not in (self.run_at, EPOCH)
        ]
        has_snapshot = stored_runs["players"] == EPOCH or self.table("history").stored(
            [self.run_at.date()]
        )
        if model == "valuations" and not has_snapshot:
            missing.append("history")
        if missing:
            raise FileNotFoundError(
                f"{model} needs {' and '.join(missing)} of the run of {self.run_at}"
            )

    def build(self, model: str) -> None:
        """Build and write the named model, retrying once on failure before raising."""
        if not any(model in stage for stage in self.stages):
            raise ValueError(f"unknown model {model!r}")
        try:
            self._store(model)
        except Exception:
            logger.warning("building %s failed; trying once more", model, exc_info=True)
            self._store(model)

    def run(self, stop_after: str | None = None, resume: bool = False) -> Self:
        """Build the models in order through `stop_after`. With `resume`, skip those already built for this run."""
        completed = self._built_models() if resume else []
        self._record(completed)
        for stage in self.stages:
            selected = (
                stage[: stage.index(stop_after) + 1] if stop_after in stage else stage
            )
            pending = [model for model in selected if model not in completed]
            run_concurrently(
                self.warehouse.spark, [partial(self.build, model) for model in pending]
            )
            completed += pending
            self._record(completed)
            if stop_after in stage:
                break
        return self

    def publish(self) -> None:
        """Register the stored models in the session's catalog."""
        for stage in self.stages:
            for model in stage:
                self.warehouse.publish(self.namespace, model, self.table(model))

    def _staged_today(self, endpoints: Sequence[str]) -> DataFrame:
        """Read the run date's staged rows and set `run_at` to this run, as feeds may come from different runs."""
        return (
            self.staged(endpoints)
            .filter(on_day(self.run_at.date()))
            .withColumn("run_at", run_timestamp_literal(self.run_at))
        )

    def _store(self, model: str) -> None:
        if model == "history":
            self.add_history(self.compute(model), [self.run_at.date()])
        else:
            self.table(model).replace(self.compute(model))

    def _record(self, completed_models: list[str]) -> None:
        progress = json.dumps({self.run_at.isoformat(): completed_models})
        if self._progress.read_text() != progress:
            self._progress.write_text(progress)

    def _built_models(self) -> list[str]:
        return json.loads(self._progress.read_text() or "{}").get(
            self.run_at.isoformat(), []
        )
