"""Football jobs and reports that read from a directory of input tables.

Jobs that write tables accept a warehouse `root` and default to a scratch warehouse.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from draftmill.functions.dates import is_run
from draftmill.operators.runs import get_latest_run, list_runs
from draftmill.operators.snapshots import build_daily_snapshots
from draftmill.plans.football import from_pages, jobs, models, reports, trends
from draftmill.plans.football.tasks import FootballTasks
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import open_warehouse


def _read_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "football_rankings")


def prepare_latest_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> jobs.RankingsBuild:
    """Bring the history table up to date and return the build for the latest rankings run."""
    return jobs.RankingsBuild.catch_up(
        open_warehouse(spark, root), [_read_rankings(spark, data_dir)]
    )


def football_daily_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the full daily job on rankings and league documents, and return valuations with roster counts."""
    build = jobs.FootballDailyJob.from_tables(spark, data_dir, root).run(run_date)
    return models.with_roster_counts(build.read("valuations"), build.rosters())


def football_pages_to_valuations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the daily job on scraped stat projections instead of rankings, using the standard scoring weights."""
    build = from_pages.PagesDailyJob.from_tables(spark, data_dir, root).run(run_date)
    return models.with_roster_counts(build.read("valuations"), build.rosters())


def football_task_chain(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Execute the seven-task chain for every run of the football pages, and return each fantasy team's value."""
    root = open_warehouse(spark, root).root.uri
    tasks = FootballTasks.from_tables(spark, data_dir, root)
    for run_at in tasks.runs():
        tasks.run_chain(run_at)
    return tasks.team_values()


def football_players(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the merged position rankings for every run."""
    table = open_warehouse(spark, root).table(jobs.NAMESPACE, "players")
    return table.replace(models.players(_read_rankings(spark, data_dir))).read()


def football_teams(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the fantasy teams and their owners."""
    table = open_warehouse(spark, root).table(jobs.NAMESPACE, "teams")
    return table.replace(
        models.teams(read_table(spark, data_dir, "league_rosters"))
    ).read()


def football_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the daily player snapshots."""
    return prepare_latest_build(spark, data_dir, root).read("history")


def football_benchmarks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the replacement levels for every run in both scoring formats."""
    table = open_warehouse(spark, root).table(jobs.NAMESPACE, "benchmarks")
    return table.replace(
        models.benchmarks(models.filter_owned_players(_read_rankings(spark, data_dir)))
    ).read()


def football_valuations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return each current player's value over replacement (position and FLEX), with recent score deltas."""
    return (
        prepare_latest_build(spark, data_dir, root).run(resume=True).read("valuations")
    )


def football_valuations_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Backfill and return the valuations as of the end of each day."""
    return jobs.RankingsBuild.backfill(
        open_warehouse(spark, root), [_read_rankings(spark, data_dir)], days
    )


def football_rostered_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest valuations to fantasy teams and their owners, keeping free agents."""
    rankings = _read_rankings(spark, data_dir)
    is_latest_run = is_run(get_latest_run(rankings))
    players = models.players(rankings.filter(is_latest_run))
    valuations_df = models.with_value_over_replacement(
        players, models.benchmarks(players)
    )
    return models.join_fantasy_teams(
        valuations_df,
        read_table(spark, data_dir, "league_rosters").filter(is_latest_run),
    )


def football_position_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player within their position and within FLEX, in both scoring formats."""
    return reports.compute_position_ranks(
        models.players(_read_rankings(spark, data_dir))
    )


def expert_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between expert rankings and projected points."""
    return reports.compute_rank_correlation(_read_rankings(spark, data_dir))


def football_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each player appears in the stat projections, the rankings or both."""
    projections = read_table(spark, data_dir, "football_projections")
    return reports.compute_feed_coverage(_read_rankings(spark, data_dir), projections)


def approx_projection_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of projected points, for use as replacement levels in very large pools."""
    return reports.compute_projection_percentiles(_read_rankings(spark, data_dir))


def snapshot_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's 1-, 3-, 5- and 10-day projection deltas for every snapshot date."""
    rankings = _read_rankings(spark, data_dir)
    return trends.compute_daily_deltas(
        build_daily_snapshots(
            models.players(rankings), "player_id", list_runs(rankings)
        )
    )


def projection_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten biggest risers and fallers per day and position."""
    return trends.find_top_movers(_read_rankings(spark, data_dir))


def projection_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's seven-day rolling average and range, and the drawdown from their peak."""
    return trends.compute_rolling_trend(_read_rankings(spark, data_dir))


def projection_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each player's projections across missing calendar days."""
    return trends.forward_fill_projections(_read_rankings(spark, data_dir))


def player_club_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which a player's club and position were unchanged."""
    return trends.compute_club_stints(_read_rankings(spark, data_dir))


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed by each same-day rerun of the rankings."""
    return trends.diff_reruns(_read_rankings(spark, data_dir))
