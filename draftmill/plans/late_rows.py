"""Backfill the basketball and football histories with late-arriving rows and log the changes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import run_timestamp_literal
from draftmill.functions.literals import create_local_dataframe
from draftmill.operators.runs import get_latest_run
from draftmill.operators.selection import union_by_name
from draftmill.operators.snapshots import DATE_COLUMN, diff_snapshots
from draftmill.plans.basketball.jobs import BasketballBuild
from draftmill.plans.build import ModelBuild
from draftmill.plans.football.jobs import RankingsBuild
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import REPORTS, Warehouse, open_warehouse

_MEASURES = ("rows_before", "rows_after", "pts_before", "pts_after")
_LOG_SCHEMA = f"""
    sport string, {DATE_COLUMN} date, player_key string, change_type string,
    rows_before bigint, rows_after bigint, pts_before double, pts_after double
"""


class Sport(NamedTuple):
    build_class: type[ModelBuild]
    tables: Sequence[str]
    score: str


SPORTS = {
    "basketball": Sport(
        BasketballBuild,
        ("basketball_projections", "basketball_stats"),
        "proj_fantasy_pts",
    ),
    "football": Sport(RankingsBuild, ("football_rankings",), "ppr_projs_ros"),
}


@dataclass(frozen=True)
class HistoryBackfill:
    """Backfills each sport's history from its staged input tables."""

    inputs: Mapping[str, Sequence[DataFrame]]

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(
            {
                name: [
                    read_table(spark, data_dir, table) for table in SPORTS[name].tables
                ]
                for name in SPORTS
            }
        )

    def on_time(self, grace_period: timedelta) -> Self:
        """Return a copy without rows that arrived more than `grace_period` after each sport's latest run started."""

        def drop_late_rows(dfs: Sequence[DataFrame]) -> list[DataFrame]:
            cutoff = run_timestamp_literal(get_latest_run(dfs[0]) + grace_period)
            return [df.filter(col("arrived_at") <= cutoff) for df in dfs]

        return type(self)(
            {name: drop_late_rows(dfs) for name, dfs in self.inputs.items()}
        )

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the dates that received rows since the last load and return the changed snapshots.

        The changes are written before the history, as the next `repair` partition of `reports.<sport>_history_changes`.
        """
        return union_by_name(
            run_concurrently(
                warehouse.spark,
                [partial(self._repair, name, warehouse) for name in self.inputs],
            )
        )

    def _repair(self, name: str, warehouse: Warehouse) -> DataFrame:
        build_class, _, score_column = SPORTS[name]
        change_log = warehouse.partitioned_table(
            REPORTS, f"{name}_history_changes", "repair"
        )
        repair_id = len(change_log.location.names())

        def log_changes(before: DataFrame, after: DataFrame) -> None:
            changes = diff_snapshots(
                before, after, build_class.history_key, score_column
            ).select(
                lit(name).alias("sport"),
                DATE_COLUMN,
                col(build_class.history_key).cast("string").alias("player_key"),
                when(col("rows_before") == 0, "inserted")
                .otherwise("updated")
                .alias("change_type"),
                *_MEASURES,
            )
            change_log.overwrite(changes.withColumn("repair", lit(repair_id)))

        build_class.catch_up(warehouse, self.inputs[name], log_changes)
        return (
            change_log.read([repair_id]).drop("repair")
            if change_log.exists()
            else create_local_dataframe(warehouse.spark, [], _LOG_SCHEMA)
        )


def late_row_catch_up(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write both histories as of one hour after the latest run, then backfill late rows and log the changes."""
    warehouse = open_warehouse(spark, root)
    backfill = HistoryBackfill.from_tables(spark, data_dir)
    on_time_inputs = backfill.on_time(timedelta(hours=1)).inputs
    run_concurrently(
        spark,
        [
            partial(SPORTS[name].build_class.catch_up, warehouse, on_time_inputs[name])
            for name in on_time_inputs
        ],
    )
    return backfill.run(warehouse)
