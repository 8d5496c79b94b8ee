"""Entry points for the basketball jobs and reports, reading from a directory of input tables.

Jobs that write tables take a warehouse `root` and use a temporary warehouse if it is omitted.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from draftmill.functions.dates import is_run
from draftmill.operators.runs import get_latest_run
from draftmill.operators.selection import union_by_name
from draftmill.operators.snapshots import DATE_COLUMN
from draftmill.plans.basketball import jobs, models, names, reports, starters
from draftmill.plans.feeds.stat_lines import drop_header_rows
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import open_warehouse


def _read_staged_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    projections = read_table(spark, data_dir, "basketball_projections")
    return projections, read_table(spark, data_dir, "basketball_stats")


def _load_scored_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scored players for reports that ignore duplicates, deduplicating stats to limit join fan-out."""
    projections, stats = _read_staged_tables(spark, data_dir)
    return models.players(projections, stats.select(*models.ATTEMPT_COLUMNS).distinct())


def latest_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> jobs.BasketballBuild:
    """Update the history table and return the build for the latest staged run."""
    return jobs.BasketballBuild.catch_up(
        open_warehouse(spark, root), _read_staged_tables(spark, data_dir)
    )


def basketball_daily_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the full daily job on the stored pages and return the latest successful run's valuations."""
    return (
        jobs.BasketballDailyJob.from_tables(spark, data_dir, root)
        .run(run_date)
        .read("valuations")
    )


def basketball_players(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the matched players for every run, with their position flags and scores."""
    table = open_warehouse(spark, root).table(jobs.NAMESPACE, "players")
    return table.replace(models.players(*_read_staged_tables(spark, data_dir))).read()


def basketball_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the daily player snapshots."""
    return latest_build(spark, data_dir, root).read("history")


def basketball_benchmarks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the replacement levels for every run."""
    table = open_warehouse(spark, root).table(jobs.NAMESPACE, "benchmarks")
    return table.replace(
        models.benchmarks(_load_scored_players(spark, data_dir))
    ).read()


def basketball_valuations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return each current player's value over eight replacement levels, with recent score changes."""
    return latest_build(spark, data_dir, root).run(resume=True).read("valuations")


def basketball_valuations_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Backfill and return end-of-day valuations for the given days (all days by default)."""
    return jobs.BasketballBuild.backfill(
        open_warehouse(spark, root), _read_staged_tables(spark, data_dir), days
    )


def basketball_run_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate a restart: stop the latest build after the history model, resume it, and summarize the tables."""
    projections, stats = _read_staged_tables(spark, data_dir)
    warehouse = open_warehouse(spark, root)
    latest_run = get_latest_run(projections)
    jobs.BasketballBuild.catch_up(
        warehouse, [projections.filter(~is_run(latest_run)), stats]
    ).run(resume=True)
    jobs.BasketballBuild(warehouse, latest_run, [projections, stats]).run(
        stop_after="history"
    )
    resumed_build = jobs.BasketballBuild(
        warehouse, latest_run, [projections, stats]
    ).run(resume=True)

    metric_columns = {
        "players": models.SCORE_COLUMN,
        "history": models.SCORE_COLUMN,
        "benchmarks": models.REPLACEMENT_LEVEL_COLUMN,
        "valuations": "value_over_all_pos",
    }
    points = union_by_name(
        resumed_build.read(model).select(
            lit(model).alias("model"),
            (
                col(DATE_COLUMN)
                if model == "history"
                else lit(latest_run.date()).alias(DATE_COLUMN)
            ),
            col(metric_column).alias("pts"),
        )
        for model, metric_column in metric_columns.items()
    )
    return points.groupBy("model", DATE_COLUMN).agg(
        count("*").alias("row_count"), F.sum("pts").alias("total_pts")
    )


def basketball_position_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every player overall and at each eligible position."""
    return reports.compute_position_ranks(_load_scored_players(spark, data_dir))


def position_scarcity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replacement level over time, with the total value above replacement."""
    return reports.compute_scarcity_trend(_load_scored_players(spark, data_dir))


def basketball_scoring_variants(
    spark: SparkSession,
    data_dir: str,
    scorings: Mapping[str, Mapping[str, float]] = reports.SCORING_VARIANTS,
    cutoff: int = models.CUTOFFS["ALL"],
) -> DataFrame:
    """Value all players under each set of scoring weights (by default, standard scoring and seven variants)."""
    return reports.evaluate_scoring_variants(
        _load_scored_players(spark, data_dir), scorings, cutoff
    )


def basketball_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for the nine statistics used in category leagues."""
    return reports.compute_category_values(
        read_table(spark, data_dir, "basketball_projections")
    )


def club_depth_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's players by projected minutes."""
    return reports.build_depth_charts(
        read_table(spark, data_dir, "basketball_projections")
    )


def starter_slot_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the starters for a ten-team league and assign each to one slot."""
    return starters.allocate_starters(_load_scored_players(spark, data_dir))


def player_name_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize player names from past seasons to ASCII and report which spellings collide."""
    return names.fold_spellings_to_ascii(read_table(spark, data_dir, "season_sheets"))


def name_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which players the two-token name join drops or duplicates."""
    return names.audit_name_matches(*_read_staged_tables(spark, data_dir))


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest name in the stats table for each unmatched player in the projections."""
    return names.suggest_name_matches(*_read_staged_tables(spark, data_dir))


def basketball_recovered_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the players whose names fail to match only because of accents, case or punctuation."""
    return names.recover_unmatched_players(*_read_staged_tables(spark, data_dir))


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster name spellings from all sources and seasons into player identities."""
    sheets = drop_header_rows(read_table(spark, data_dir, "season_sheets"))
    return names.cluster_identities([*_read_staged_tables(spark, data_dir), sheets])
