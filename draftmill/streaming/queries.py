"""Queries that run the streaming jobs by replaying a directory of input tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from draftmill.streaming import basketball, football, monitors
from draftmill.streaming.replay import replay


def stream_lake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed basketball files into a daily projection history, including late files and reruns."""
    return replay(spark, data_dir, ["lake_files"], basketball.follow_lake_history)


def stream_basketball_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score basketball players as soon as both their projection and their statistics have arrived."""
    return replay(
        spark,
        data_dir,
        ["basketball_projections", "basketball_stats"],
        basketball.follow_scores,
    )


def stream_football_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the football player history from a stream with duplicates, reruns and late arrivals."""
    return replay(spark, data_dir, ["football_rankings"], football.follow_history)


def stream_football_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the football replacement levels for each run as ranking rows arrive."""
    return replay(spark, data_dir, ["football_rankings"], football.follow_benchmarks)


def stream_projection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for football projections that change by at least 10% between consecutive runs."""
    return replay(spark, data_dir, ["football_rankings"], football.follow_alerts)


def stream_current_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each league's current rosters from a stream of league documents."""
    return replay(spark, data_dir, ["league_documents"], football.follow_rosters)


def stream_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, failed fetches, table rows and header layouts per run and feed."""
    return replay(spark, data_dir, ["feed_pages"], monitors.follow_page_health)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, distinct and late basketball projection rows per arrival hour and feed."""
    return replay(
        spark, data_dir, ["basketball_projections"], monitors.follow_deliveries
    )
