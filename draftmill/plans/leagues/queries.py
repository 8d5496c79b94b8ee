"""League report queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from draftmill.plans.leagues import ledger, lineage, rosters, teams, trades
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import open_warehouse


def _read_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league_rosters")


def _read_rosters_and_rankings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_rosters(spark, data_dir), read_table(
        spark, data_dir, "football_rankings"
    )


def league_replacement_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's replacement levels based on its team count."""
    return teams.compute_league_replacement_levels(
        *_read_rosters_and_rankings(spark, data_dir)
    )


def waiver_wire_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five free agents per league and position."""
    return teams.find_best_free_agents(*_read_rosters_and_rankings(spark, data_dir))


def fantasy_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each league by projected points."""
    return teams.compute_standings(*_read_rosters_and_rankings(spark, data_dir))


def best_starting_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's best starting lineup."""
    return teams.select_starting_lineups(*_read_rosters_and_rankings(spark, data_dir))


def waiver_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the free agent who would add the most points to each team's starting lineup."""
    return teams.find_best_upgrades(
        best_starting_lineups(spark, data_dir),
        *_read_rosters_and_rankings(spark, data_dir)
    )


def even_trade_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rostered player to the closest-projected player at another position on a rival team."""
    return trades.find_even_trades(
        teams.get_startable_entries(*_read_rosters_and_rankings(spark, data_dir))
    )


def roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect adds, drops and transfers between consecutive snapshots of each league."""
    return rosters.detect_roster_moves(_read_rosters(spark, data_dir))


def pickup_preference_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank over managers' add/drop decisions."""
    return rosters.compute_preference_rank(roster_moves(spark, data_dir))


def player_roster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed share of leagues that roster each player with the reported ownership."""
    return rosters.compute_roster_share(*_read_rosters_and_rankings(spark, data_dir))


def co_rostered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player pairs that co-occur on at least three teams, with their lift."""
    return rosters.find_teammate_pairs(_read_rosters(spark, data_dir))


def approx_most_rostered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently rostered players across all leagues and runs."""
    return rosters.find_most_rostered(_read_rosters(spark, data_dir))


def approx_roster_reach(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate daily and cumulative distinct leagues, owners and players."""
    sketch_table = open_warehouse(spark, root).partitioned_table(
        "football", "roster_sketches", "load_date"
    )
    rosters.store_reach_sketches(_read_rosters(spark, data_dir), sketch_table)
    return rosters.estimate_reach(sketch_table.read())


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trades with each side's gain in value over replacement, at trade time and in the latest run."""
    return ledger.grade_trades(*_read_rosters_and_rankings(spark, data_dir))


def fantasy_team_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rename lineage of each fantasy team in each run."""
    return lineage.build_team_lineage(_read_rosters(spark, data_dir))
