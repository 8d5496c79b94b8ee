"""The four basketball models. Each handles any number of runs at once."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from draftmill.functions.names import match_key
from draftmill.functions.numbers import weighted_sum
from draftmill.operators.joins import (
    join_summary,
    lookup_join,
    aggregate_membership_flags,
    many_to_many_join,
)
from draftmill.operators.levels import explode_pools, compute_replacement_levels
from draftmill.operators.snapshots import DATE_COLUMN, with_snapshot_date, with_deltas
from draftmill.schemas import BASKETBALL_POSITIONS, PROJECTION_FIELDS, get_column_names

SCORE_COLUMN = "proj_fantasy_pts"
REPLACEMENT_LEVEL_COLUMN = "proj_benchmark_pts"

# Standard points-league scoring. The terms are added in this order.
SCORING_WEIGHTS = {
    "proj_pts": 1,
    "proj_3pm": 1,
    "proj_reb": 1,
    "proj_ast": 2,
    "proj_stl": 4,
    "proj_blk": 4,
    "proj_tov": -2,
    "proj_fgm": 2,
    "proj_fga": -1,
    "proj_ftm": 1,
    "proj_fta": -1,
}

# Flag column for each position pool. A player can belong to several pools and always belongs to ALL.
POSITION_FLAGS = {
    position.upper(): f"pos_{position}" for position in BASKETBALL_POSITIONS
}

# Rank of the first non-starter in a ten-team league.
CUTOFFS = {**dict.fromkeys(POSITION_FLAGS, 11), "ALL": 51}

DELTAS = {
    "one_day_projection_delta": (SCORE_COLUMN, 1),
    "five_day_projection_delta": (SCORE_COLUMN, 5),
    "ten_day_projection_delta": (SCORE_COLUMN, 10),
}

# Columns read from the statistics source, since the projections do not include shot attempts.
ATTEMPT_COLUMNS = ("run_at", "player", "fga", "fta")

_PROJECTED_COLUMNS = {
    "proj_pts": "pts",
    "proj_reb": "reb",
    "proj_ast": "ast",
    "proj_blk": "blk",
    "proj_stl": "stl",
    "proj_fga": "fga",
    "proj_fgm": "fga * fg_pct",
    "proj_fg_pct": "fg_pct",
    "proj_fta": "fta",
    "proj_ftm": "fta * ft_pct",
    "proj_ft_pct": "ft_pct",
    "proj_3pm": "fg3m",
    "proj_tov": "tov",
    "proj_gp": "gp",
    "proj_mins": "mins",
}


def filter_overall_list(projections: DataFrame) -> DataFrame:
    """Return the rows of the overall projection list that have a non-null player name."""
    return projections.filter(
        (col("endpoint") == "overall") & col("player").isNotNull()
    )


def with_score(matched_df: DataFrame) -> DataFrame:
    """Add projected stats and the fantasy score to projections already joined with shot attempts."""
    projected_df = matched_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _PROJECTED_COLUMNS.items())
    )
    return projected_df.withColumn(SCORE_COLUMN, weighted_sum(SCORING_WEIGHTS))


def match_and_score(overall_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Join projections to statistics on the run and first two name tokens, then score them.

    Unmatched players are dropped and duplicate keys yield every pair. The inputs share only `run_at` and `player`.
    """
    overall_df, attempts_df = (
        df.withColumn("match_key", match_key("player"))
        for df in (overall_df, attempts_df)
    )
    return with_score(
        many_to_many_join(
            overall_df, attempts_df.drop("player"), ["run_at", "match_key"]
        )
    )


def players(projections: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each run's matched players with position flags and scores. Duplicates in either input fan out."""
    return _match_with_position_flags(projections, projections, stats)


def distinct_players(projections: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the distinct rows of `players`, deduplicating both inputs first to avoid join fan-out."""
    distinct_projections_df = projections.select(
        "run_at", "endpoint", *get_column_names(PROJECTION_FIELDS)
    ).distinct()
    attempts_df = (
        stats.withColumn("player", match_key("player"))
        .select(*ATTEMPT_COLUMNS)
        .distinct()
    )
    return _match_with_position_flags(distinct_projections_df, projections, attempts_df)


def _match_with_position_flags(
    projections: DataFrame, position_lists: DataFrame, stats: DataFrame
) -> DataFrame:
    overall_df = filter_overall_list(projections).select(
        "run_at", *get_column_names(PROJECTION_FIELDS)
    )
    flag_by_endpoint = {pool.lower(): flag for pool, flag in POSITION_FLAGS.items()}
    flags_df = aggregate_membership_flags(
        position_lists, ["run_at", "player"], "endpoint", flag_by_endpoint
    )
    flagged_df = lookup_join(overall_df, flags_df, ["run_at", "player"]).fillna(
        0, list(flag_by_endpoint.values())
    )
    scored_df = match_and_score(flagged_df, stats.select(*ATTEMPT_COLUMNS))
    return scored_df.selectExpr(
        "run_at",
        "player",
        "team",
        *_PROJECTED_COLUMNS,
        *flag_by_endpoint.values(),
        SCORE_COLUMN,
    )


def pooled(player_rows: DataFrame) -> DataFrame:
    """Explode each player row into one row per `pool` it belongs to."""
    pool_conditions = {pool: col(flag) == 1 for pool, flag in POSITION_FLAGS.items()}
    return explode_pools(player_rows, {**pool_conditions, "ALL": lit(True)})


def benchmarks(
    player_rows: DataFrame, cutoffs: Mapping[str, int] = CUTOFFS
) -> DataFrame:
    """Compute the replacement level for each run and pool that has enough distinct scores."""
    levels = compute_replacement_levels(
        pooled(player_rows), ["run_at"], {SCORE_COLUMN: cutoffs}
    )
    return levels.withColumnsRenamed(
        {"pool": "pos", SCORE_COLUMN: REPLACEMENT_LEVEL_COLUMN}
    )


def valuations(
    player_rows: DataFrame,
    levels: DataFrame,
    history: DataFrame,
    days: Collection[date],
) -> DataFrame:
    """Compute each player's value over replacement and score deltas, given one run for each of `days`.

    A position's level applies only to players with that flag set. Runs without an ALL level produce no rows.
    """
    pivoted_levels_df = (
        levels.groupBy("run_at")
        .pivot("pos", list(CUTOFFS))
        .agg(F.max(REPLACEMENT_LEVEL_COLUMN))
    )
    with_levels_df = join_summary(
        player_rows, pivoted_levels_df.dropna(subset="ALL"), ["run_at"], "inner"
    )
    applicable_levels = {
        pool.lower(): when(col(flag) == 1, col(pool))
        for pool, flag in POSITION_FLAGS.items()
    }
    applicable_levels["all_pos"] = col("ALL")
    return with_deltas(
        with_snapshot_date(with_levels_df), history, "player", DELTAS, days
    ).select(
        DATE_COLUMN,
        "player",
        "team",
        *POSITION_FLAGS.values(),
        SCORE_COLUMN,
        *(
            level.alias(f"{name}_benchmark_pts")
            for name, level in applicable_levels.items()
        ),
        *(
            (col(SCORE_COLUMN) - level).alias(f"value_over_{name}")
            for name, level in applicable_levels.items()
        ),
        *DELTAS,
    )
