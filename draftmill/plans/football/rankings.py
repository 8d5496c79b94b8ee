"""Deduplicate ranking rows per player, keeping the first row in source order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from draftmill.functions.dates import run_day
from draftmill.operators.selection import first_per_key
from draftmill.operators.snapshots import DATE_COLUMN
from draftmill.plans.football.models import POSITIONS


def _with_pos(rankings: DataFrame) -> DataFrame:
    return rankings.withColumn("pos", col("player_position_id"))


def deduplicate_by_id(rankings: DataFrame) -> DataFrame:
    """Return one row per run and player ID."""
    return _with_pos(
        first_per_key(
            rankings.dropna(subset="player_id"), ["run_at", "player_id"], ["row_id"]
        )
    )


def deduplicate_by_name(rankings: DataFrame) -> DataFrame:
    """Return one row per run and player name, for sources without player IDs."""
    rows_with_name = rankings.dropna(subset="player_name")
    return _with_pos(
        first_per_key(rows_with_name, ["run_at", "player_name"], ["row_id"])
    )


def get_latest_per_day(rankings: DataFrame) -> DataFrame:
    """Return one row per player ID and day, from that day's latest run containing the player.

    Each player has at most one row per day, so windows partitioned by player stay small.
    """
    rows_with_id = rankings.dropna(subset="player_id").withColumn(
        DATE_COLUMN, run_day()
    )
    return _with_pos(
        first_per_key(
            rows_with_id, [DATE_COLUMN, "player_id"], [desc("run_at"), "row_id"]
        )
    )


def filter_startable(rankings: DataFrame) -> DataFrame:
    """Filter deduplicated rankings to rows with a PPR projection and one of the four lineup positions."""
    return rankings.filter(col("ppr_projs").isNotNull() & col("pos").isin(*POSITIONS))
