"""Basketball player reports: position ranks, scarcity, scoring variants and depth charts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    explode,
    lag,
    lit,
    map_from_arrays,
    when,
)

from draftmill.functions.numbers import (
    round_for_report,
    sum_or_zero,
    sum_columns,
    weighted_sum,
)
from draftmill.operators.joins import join_summary, lookup_join
from draftmill.operators.ordering import (
    OrderedGroups,
    dense_places,
    score_places,
    sum_before,
)
from draftmill.operators.scaling import with_standard_scores
from draftmill.operators.selection import first_per_key
from draftmill.plans.basketball import models
from draftmill.plans.basketball.models import (
    REPLACEMENT_LEVEL_COLUMN,
    SCORE_COLUMN,
    SCORING_WEIGHTS,
)
from draftmill.sources.scratch import materialize

# The nine category-league statistics: 1 if higher is better, -1 if lower is better.
CATEGORIES = {
    "pts": 1,
    "reb": 1,
    "ast": 1,
    "stl": 1,
    "blk": 1,
    "fg3m": 1,
    "fg_pct": 1,
    "ft_pct": 1,
    "tov": -1,
}

# Standard scoring, plus one variant per counting statistic with that weight set to zero.
SCORING_VARIANTS = {
    "standard": SCORING_WEIGHTS,
    **{
        f"no_{stat}": {**SCORING_WEIGHTS, f"proj_{stat}": 0}
        for stat in ("pts", "3pm", "reb", "ast", "stl", "blk", "tov")
    },
}


def _materialize_pool_members(players: DataFrame) -> DataFrame:
    """Materialize each run's distinct player, score and position flag rows for reuse across passes."""
    return materialize(
        players.select(
            "run_at", "player", SCORE_COLUMN, *models.POSITION_FLAGS.values()
        ).distinct()
    )


def compute_position_ranks(players: DataFrame) -> DataFrame:
    """Return each player's dense rank in every pool they belong to, with the pool's next lower score."""
    members = models.pooled(_materialize_pool_members(players))
    score_ranks = score_places(members, ["run_at", "pool"], SCORE_COLUMN)
    ranked = lookup_join(
        members, score_ranks, ["run_at", "pool", SCORE_COLUMN], nulls_match=True
    )
    return ranked.selectExpr(
        "run_at",
        "pool",
        "player",
        SCORE_COLUMN,
        "place AS pool_rank",
        "next_score AS next_pts",
    )


def compute_scarcity_trend(players: DataFrame) -> DataFrame:
    """Return each replacement level, the player count and points above it, and its change since the previous run."""
    members = _materialize_pool_members(players)
    scored = models.pooled(members.dropna(subset=SCORE_COLUMN)).withColumnRenamed(
        "pool", "pos"
    )
    surplus = when(
        col(SCORE_COLUMN) > col(REPLACEMENT_LEVEL_COLUMN),
        col(SCORE_COLUMN) - col(REPLACEMENT_LEVEL_COLUMN),
    )
    pool_stats = (
        join_summary(scored, models.benchmarks(members), ["run_at", "pos"], "inner")
        .groupBy("run_at", "pos", REPLACEMENT_LEVEL_COLUMN)
        .agg(
            count("*").alias("pool_size"),
            count(surplus).alias("above_count"),
            sum_or_zero(surplus).alias("surplus_pts"),
        )
    )
    position_window = Window.partitionBy("pos").orderBy("run_at")
    return pool_stats.withColumns(
        {
            "previous_run_at": lag("run_at").over(position_window),
            "level_change": col(REPLACEMENT_LEVEL_COLUMN)
            - lag(REPLACEMENT_LEVEL_COLUMN).over(position_window),
        }
    )


def evaluate_scoring_variants(
    players: DataFrame,
    variants: Mapping[str, Mapping[str, float]] = SCORING_VARIANTS,
    cutoff: int = models.CUTOFFS["ALL"],
) -> DataFrame:
    """Score, rank and value every player under each named set of weights, in one pass over the players."""
    max_scores = (
        players.dropna(subset=SCORE_COLUMN)
        .groupBy("run_at", "player")
        .agg(
            array(
                *(
                    round_for_report(F.max(weighted_sum(weights)))
                    for weights in variants.values()
                )
            ).alias("scores")
        )
    )
    score_by_variant = map_from_arrays(lit(list(variants)), "scores")
    scores = materialize(max_scores).select(
        "run_at", "player", explode(score_by_variant).alias("scoring", "score")
    )
    group_keys = ["run_at", "scoring"]
    score_ranks = dense_places(scores, group_keys, "score")
    replacement_levels = score_ranks.filter(col("place") == cutoff).select(
        *group_keys, col("score").alias("level")
    )
    ranked = lookup_join(
        scores,
        join_summary(score_ranks, replacement_levels, group_keys),
        [*group_keys, "score"],
    )
    return ranked.selectExpr(
        *group_keys,
        "player",
        "score",
        "place AS score_rank",
        "score - level AS value_over_level",
    )


def _get_first_row_per_player(projections: DataFrame, *columns: str) -> DataFrame:
    """Return each player's first row, by `row_id`, in each run's overall list."""
    first_rows = first_per_key(
        models.filter_overall_list(projections), ["run_at", "player"], ["row_id"]
    )
    return first_rows.select("run_at", "player", *columns)


def compute_category_values(projections: DataFrame) -> DataFrame:
    """Compute per-run z-scores for the nine categories. Missing values and zero-variance categories score 0."""
    signed_stats = {name: col(name) * sign for name, sign in CATEGORIES.items()}
    stat_lines = materialize(
        _get_first_row_per_player(projections, *CATEGORIES).withColumns(signed_stats)
    )
    z_scores = with_standard_scores(stat_lines, ["run_at"], list(CATEGORIES)).drop(
        *CATEGORIES
    )
    return z_scores.withColumn(
        "total_z", sum_columns(col(f"z_{name}") for name in CATEGORIES)
    )


def build_depth_charts(projections: DataFrame) -> DataFrame:
    """Rank each team's players by projected minutes and compute their shares of team minutes and points."""
    team_keys = ["run_at", "team"]
    rostered_players = _get_first_row_per_player(
        projections, "team", "mins", "pts"
    ).dropna(subset="team")
    ordered = OrderedGroups.of(
        rostered_players, team_keys, [desc_nulls_last("mins"), "player"]
    )
    team_totals = ordered.rows.groupBy(*team_keys).agg(
        F.sum("mins").alias("club_mins"), F.sum("pts").alias("club_pts")
    )
    ranked = ordered.add(
        players_ahead=sum_before(lit(1)), mins_ahead=sum_before(col("mins"))
    ).rows
    return join_summary(ranked, team_totals, team_keys).selectExpr(
        "run_at",
        "player",
        "team",
        "players_ahead + 1 AS depth",
        "try_divide(mins, club_mins) AS mins_share",
        "try_divide(pts, club_pts) AS pts_share",
        "mins_ahead",
    )
