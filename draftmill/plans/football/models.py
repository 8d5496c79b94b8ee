"""Transformations for the five football models. Each can process any number of runs at once."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from draftmill.functions.numbers import decimal_number
from draftmill.operators.joins import broadcast_if_small, lookup_join
from draftmill.operators.levels import (
    Cutoffs,
    explode_pools,
    compute_replacement_levels,
)
from draftmill.operators.snapshots import DATE_COLUMN, with_snapshot_date, with_deltas
from draftmill.schemas import FOOTBALL_LISTS, RANKING_FIELDS, get_column_names

POSITIONS = ("QB", "RB", "WR", "TE")
FLEX_POSITIONS = ("RB", "WR", "TE")

# Only include players owned in more than this percentage of leagues.
MIN_OWNED_PCT = 5

# Score column for each scoring format: full or half point per reception (PPR).
SCORES = {"ppr": "ppr_projs_ros", "half_ppr": "half_ppr_projs_ros"}

# Rank of the first non-starter (the replacement level), by scoring format and pool.
CUTOFFS = {
    "ppr_projs_ros": {"QB": 11, "RB": 21, "WR": 21, "TE": 11, "FLEX": 51},
    "half_ppr_projs_ros": {"QB": 13, "RB": 25, "WR": 13, "TE": 13, "FLEX": 41},
}

LAGS = {"one": 1, "three": 3, "five": 5, "ten": 10}
DELTAS = {
    f"{scoring}_{lag_name}_day_projection_delta": (score, lag)
    for scoring, score in SCORES.items()
    for lag_name, lag in LAGS.items()
}

VALUE_COLUMNS = [
    name
    for scoring, score in SCORES.items()
    for name in (score, f"{scoring}_vor", f"{scoring}_voflex")
]

_PLAYER_COLUMNS = ["player_id", "player_name", "team", "pos"]
_EXPERT_RANKING_COLUMNS = [
    "player_owned_avg",
    "pos_rank",
    "player_ecr_delta",
    "rank_ecr",
    "rank_min",
    "rank_max",
    "rank_ave",
    "rank_std",
]
_COLUMN_RENAMES = {
    "player_team_id": "team",
    "player_position_id": "pos",
    "ppr_projs": "ppr_projs_ros",
    "half_ppr_projs": "half_ppr_projs_ros",
}


def filter_owned_players(
    rankings: DataFrame, min_owned_pct: float = MIN_OWNED_PCT
) -> DataFrame:
    """Filter the four position rankings to players above the ownership threshold, keeping duplicates."""
    position_rankings = rankings.filter(col("endpoint").isin(*FOOTBALL_LISTS))
    return (
        position_rankings.filter(col("player_owned_avg") > min_owned_pct)
        .selectExpr("run_at", *get_column_names(RANKING_FIELDS))
        .withColumnsRenamed(_COLUMN_RENAMES)
        .fillna({"player_ecr_delta": 0.0})
        .withColumn("rank_ave", decimal_number(col("rank_ave")))
    )


def players(rankings: DataFrame) -> DataFrame:
    """Return the distinct rows across all position rankings for players above the ownership threshold."""
    return filter_owned_players(rankings).distinct()


def teams(rosters: DataFrame) -> DataFrame:
    """Return the distinct fantasy teams and their owners for each run and league."""
    return rosters.select(
        "run_at", "league_id", "owner_name", "fantasy_team_name"
    ).distinct()


def pooled(player_rows: DataFrame) -> DataFrame:
    """Explode each player row into one row per `pool`: its position, plus FLEX for RB, WR and TE."""
    pos = col("pos")
    return explode_pools(
        player_rows,
        {
            **{name: pos == name for name in POSITIONS},
            "FLEX": pos.isin(*FLEX_POSITIONS),
        },
    )


def to_benchmarks(levels: DataFrame) -> DataFrame:
    """Rename the replacement level columns to match the benchmarks schema."""
    renames = {score: f"{scoring}_benchmark_ros" for scoring, score in SCORES.items()}
    return levels.withColumnsRenamed({"pool": "pos", **renames})


def benchmarks(player_rows: DataFrame, cutoffs: Cutoffs = CUTOFFS) -> DataFrame:
    """Compute replacement levels for each run and pool with enough distinct scores in both scoring formats."""
    return to_benchmarks(
        compute_replacement_levels(pooled(player_rows), ["run_at"], cutoffs)
    )


def with_value_over_replacement(player_rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Add each score's value over the position and FLEX replacement levels. Runs with no FLEX level are dropped."""
    levels = broadcast_if_small(levels)
    flex_levels = levels.filter(col("pos") == "FLEX").selectExpr(
        "run_at", *(f"{scoring}_benchmark_ros AS {scoring}_flex" for scoring in SCORES)
    )
    joined_df = lookup_join(
        lookup_join(player_rows, flex_levels, ["run_at"], "inner"),
        levels,
        ["run_at", "pos"],
    )
    return joined_df.selectExpr(
        *player_rows.columns,
        *(
            f"{score} - {scoring}_benchmark_ros AS {scoring}_vor"
            for scoring, score in SCORES.items()
        ),
        *(
            f"{score} - {scoring}_flex AS {scoring}_voflex"
            for scoring, score in SCORES.items()
        ),
    )


def valuations(
    player_rows: DataFrame,
    levels: DataFrame,
    history: DataFrame,
    days: Collection[date],
) -> DataFrame:
    """Compute valuations and score deltas from one run per day in `days`. A null player ID yields null deltas."""
    deltas_df = with_deltas(
        with_snapshot_date(with_value_over_replacement(player_rows, levels)),
        history,
        "player_id",
        DELTAS,
        days,
    )
    return deltas_df.selectExpr(
        DATE_COLUMN, *_PLAYER_COLUMNS, *VALUE_COLUMNS, *_EXPERT_RANKING_COLUMNS, *DELTAS
    )


def with_roster_counts(valuations_df: DataFrame, rosters: DataFrame) -> DataFrame:
    """Add the number of roster rows matching each player's name. Expects rosters from a single run."""
    named_entries = rosters.filter(col("player_name") != "")
    roster_counts = named_entries.groupBy("player_name").agg(
        count("*").alias("roster_entries")
    )
    return lookup_join(valuations_df, roster_counts, ["player_name"]).fillna(
        {"roster_entries": 0}
    )


def join_fantasy_teams(valuations_df: DataFrame, rosters: DataFrame) -> DataFrame:
    """Join valuations to one run's fantasy teams on player name. Free agents get one row with a null fantasy team."""
    team_columns = ["league_id", "fantasy_team_name", "owner_name"]
    roster_entries = rosters.select(*team_columns, "player_name").distinct()
    # An outer join could not split a skewed key (a name on many rosters). An inner join plus an anti join can.
    rostered_df = valuations_df.join(roster_entries, "player_name")
    free_agents = lookup_join(
        valuations_df,
        rosters.select("player_name").distinct(),
        ["player_name"],
        "left_anti",
    )
    return rostered_df.unionByName(free_agents, allowMissingColumns=True).selectExpr(
        *_PLAYER_COLUMNS, *team_columns, *VALUE_COLUMNS
    )
