"""Machine learning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftmill.plans.feeds.stat_lines import clean_seasons
from draftmill.plans.learning import basketball, football
from draftmill.sources.tables import read_table


def approx_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five statistically similar players for every basketball player in each run."""
    return basketball.find_similar_players(
        read_table(spark, data_dir, "basketball_stats")
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster basketball stat lines into eight player archetypes shared across runs."""
    return basketball.cluster_archetypes(
        read_table(spark, data_dir, "basketball_stats")
    )


def impute_shot_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shot attempts from projections, for use in scoring players with missing statistics."""
    projections = read_table(spark, data_dir, "basketball_projections")
    return basketball.estimate_shot_attempts(
        projections, read_table(spark, data_dir, "basketball_stats")
    )


def forecast_next_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each basketball player's points per game in the latest season from earlier seasons."""
    sheets = read_table(spark, data_dir, "season_sheets")
    return basketball.forecast_season_points(
        clean_seasons(sheets), sheets.agg(F.max("season")).first()[0]
    )


def classify_player_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each basketball player's position from their statistics, to impute or validate labels."""
    return basketball.predict_positions(
        clean_seasons(read_table(spark, data_dir, "season_sheets"))
    )


def learn_scoring_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights that map football stat projections to the fantasy points in the rankings."""
    rankings = read_table(spark, data_dir, "football_rankings")
    return football.fit_scoring_weights(
        rankings, read_table(spark, data_dir, "football_projections")
    )


def forecast_next_day_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each football player's latest daily projection from their history."""
    return football.forecast_daily_projection(
        read_table(spark, data_dir, "football_rankings")
    )


def projection_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the football players at each position into six tiers by projected points."""
    return football.assign_tiers(read_table(spark, data_dir, "football_rankings"))
