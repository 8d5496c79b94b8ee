"""Streaming jobs that update the football tables from rankings and league documents."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lag, lit, struct, when

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import run_day
from draftmill.functions.numbers import round_for_report
from draftmill.operators.joins import lookup_join
from draftmill.operators.levels import (
    leading_scores,
    compute_levels_from_top_scores,
    unpivot_scores,
)
from draftmill.operators.runs import collect_distinct_values
from draftmill.operators.selection import first_per_key, get_latest_per_key
from draftmill.operators.snapshots import DATE_COLUMN
from draftmill.plans.football import models
from draftmill.plans.football.jobs import NAMESPACE
from draftmill.sources.league_documents import (
    parse_documents,
    explode_rosters,
    get_invalid_documents,
)
from draftmill.sources.warehouse import REPORTS, Warehouse
from draftmill.streaming.batches import (
    COMPACTION_INTERVAL,
    STATE_NAMESPACE,
    BatchLog,
    VersionedTable,
    cached,
    process_available_batches,
)

ALERT_THRESHOLD_PCT = 10


def follow_history(rankings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the rows from the latest run for each player ID and day, regardless of arrival order."""
    history_table = warehouse.partitioned_table(NAMESPACE, "live_history", DATE_COLUMN)

    def get_latest_runs(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df.distinct(), [DATE_COLUMN, "player_id"], "run_at")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history_table.merge(
            batch_df, collect_distinct_values(batch_df, DATE_COLUMN), get_latest_runs
        )

    players_df = models.filter_owned_players(rankings)
    process_available_batches(
        players_df.withColumn(DATE_COLUMN, run_day()),
        warehouse,
        "football_live_history",
        process_batch,
    )
    return history_table.read().selectExpr(
        *players_df.drop("run_at").columns, DATE_COLUMN, "run_at"
    )


def follow_benchmarks(rankings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update each run's replacement levels. Only each pool's top scores are kept as state."""
    top_scores_table = warehouse.partitioned_table(
        STATE_NAMESPACE, "football_leading_scores", DATE_COLUMN
    )
    benchmarks_table = warehouse.partitioned_table(
        NAMESPACE, "live_benchmarks", DATE_COLUMN
    )
    run_keys = [DATE_COLUMN, "run_at"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_dates = collect_distinct_values(batch_df, DATE_COLUMN)
        scores_df = unpivot_scores(
            models.pooled(batch_df), run_keys, list(models.CUTOFFS)
        ).withColumn("place", lit(None))
        top_scores_table.merge(
            scores_df,
            run_dates,
            partial(leading_scores, group=run_keys, cutoffs=models.CUTOFFS),
        )
        benchmarks_table.overwrite(
            models.to_benchmarks(
                compute_levels_from_top_scores(
                    top_scores_table.read(run_dates), run_keys, models.CUTOFFS
                )
            )
        )

    players_df = models.filter_owned_players(rankings).select(
        run_day().alias(DATE_COLUMN), "run_at", "pos", *models.CUTOFFS
    )
    process_available_batches(
        players_df, warehouse, "football_live_benchmarks", process_batch
    )
    return benchmarks_table.read().drop(DATE_COLUMN)


def follow_alerts(
    rankings: DataFrame,
    warehouse: Warehouse,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
    compact_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Maintain alerts for projections that changed by at least `threshold_pct` from the player's previous one.

    A late row can add, update or retract the alerts for its own observation and the player's next one. Each batch
    recomputes changes only for the players it contains, and writes at most those two changes per input row.
    """
    observations_log = BatchLog(warehouse, STATE_NAMESPACE, "football_observations")
    get_latest_versions = partial(
        first_per_key, keys=["run_at", "player_id"], order=[desc("version")]
    )
    changes_table = VersionedTable(
        warehouse, NAMESPACE, "projection_moves", get_latest_versions, compact_every
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations_log.append(batch_df, batch_id)
        history_df = lookup_join(
            observations_log.read(),
            batch_df.select("player_id").distinct(),
            ["player_id"],
            "left_semi",
        )
        combined_df = history_df.withColumn("is_new", lit(False)).unionByName(
            batch_df.withColumn("is_new", lit(True))
        )
        changes_table.append(
            _compute_incremental_changes(combined_df).withColumn(
                "version", lit(batch_id)
            ),
            batch_id,
        )

    observations_df = rankings.select(
        "player_id", "run_at", "row_id", "ppr_projs"
    ).dropna()
    process_available_batches(
        observations_df, warehouse, "football_projection_alerts", process_batch
    )
    return (
        changes_table.read()
        .filter(F.abs("change_pct") >= threshold_pct)
        .drop("version")
    )


def _compute_incremental_changes(observations_df: DataFrame) -> DataFrame:
    """Compute the changes between a player's consecutive observations where at least one is flagged `is_new`."""
    player_window = Window.partitionBy("player_id").orderBy("run_at")
    ppr = col("ppr_projs")
    previous_ppr = col("previous_ppr")
    lagged_df = first_per_key(
        observations_df, ["run_at", "player_id"], ["row_id", desc("is_new")]
    ).select(
        "player_id",
        "run_at",
        lag("run_at").over(player_window).alias("previous_run_at"),
        lag(ppr).over(player_window).alias("previous_ppr"),
        ppr,
        (col("is_new") | lag("is_new").over(player_window)).alias("touched"),
    )
    change_pct = when(
        previous_ppr > 0, round_for_report(100 * (ppr - previous_ppr) / previous_ppr)
    )
    return (
        lagged_df.filter(col("touched") & previous_ppr.isNotNull())
        .drop("touched")
        .withColumn("change_pct", change_pct)
    )


def follow_rosters(
    documents: DataFrame, warehouse: Warehouse, compact_every: int = COMPACTION_INTERVAL
) -> DataFrame:
    """Maintain the roster rows from each league's latest valid document, and report invalid documents.

    Each batch writes only the rosters it contains.
    """

    def get_latest_rosters(df: DataFrame) -> DataFrame:
        versioned_df = df.withColumn("version", struct("run_at", "doc_id"))
        return (
            get_latest_per_key(versioned_df, ["league_id"], "version")
            .drop("version")
            .distinct()
        )

    rosters_table = VersionedTable(
        warehouse, NAMESPACE, "current_rosters", get_latest_rosters, compact_every
    )
    invalid_documents_log = BatchLog(warehouse, REPORTS, "unusable_streamed_documents")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df = batch_df.filter(isnull("problem"))
            latest_df = first_per_key(
                valid_df, ["league_id"], [desc("run_at"), desc("doc_id")]
            )
            write_tasks = [
                partial(rosters_table.append, explode_rosters(latest_df), batch_id),
                partial(
                    invalid_documents_log.append,
                    get_invalid_documents(batch_df),
                    batch_id,
                ),
            ]
            run_concurrently(warehouse.spark, write_tasks)

    process_available_batches(
        parse_documents(documents), warehouse, "football_current_rosters", process_batch
    )
    return rosters_table.read().select(
        "league_id",
        "team_idx",
        "slot_idx",
        "doc_id",
        "run_at",
        "fantasy_team_name",
        "owner_name",
        "player_name",
    )
