"""Per-run reports on the football feeds: position ranks, rank correlation, coverage and percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from draftmill.functions.dates import in_runs
from draftmill.operators.ordering import with_ranks
from draftmill.operators.runs import list_runs
from draftmill.plans.football import models
from draftmill.plans.football.rankings import deduplicate_by_id
from draftmill.sources.scratch import materialize

PERCENTILES = (25, 50, 75, 90, 99)

# The rank error of an approximate percentile is at most the group size divided by this value.
PERCENTILE_ACCURACY = 10_000


def compute_position_ranks(players: DataFrame) -> DataFrame:
    """Compute each player's dense rank within their position and within FLEX, in both scoring formats."""
    pos = col("pos")
    score_columns = list(models.SCORES.values())
    pools = array(
        nullif(pos, lit("FLEX")), when(pos.isin(*models.FLEX_POSITIONS), "FLEX")
    )
    pool_members = players.select(
        "run_at",
        explode(pools).alias("pool"),
        "player_id",
        "player_name",
        *score_columns,
    )
    rank_exprs = {
        f"{scoring}_rank": col(score) for scoring, score in models.SCORES.items()
    }
    ranked_df = with_ranks(
        materialize(pool_members.dropna(subset="pool")),
        ["run_at", "pool"],
        rank_exprs,
        "dense",
    )
    return ranked_df.withColumn("rank_shift", col("half_ppr_rank") - col("ppr_rank"))


def compute_rank_correlation(rankings: DataFrame) -> DataFrame:
    """Compute Spearman's rank correlation between expert rankings and projected points."""
    group_keys = ["run_at", "pos"]
    players = materialize(
        deduplicate_by_id(rankings)
        .select(*group_keys, "rank_ecr", "ppr_projs")
        .dropna()
    )
    rank_exprs = {
        "by_experts": -col("rank_ecr").cast("double"),
        "by_points": col("ppr_projs"),
    }
    rank_gap = F.abs(col("by_experts") - col("by_points"))
    stddev_product = stddev_pop("by_experts") * stddev_pop("by_points")
    return (
        with_ranks(players, group_keys, rank_exprs, "mean")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("players"),
            try_divide(covar_pop("by_experts", "by_points"), stddev_product).alias(
                "rank_correlation"
            ),
            avg(rank_gap).alias("mean_rank_gap"),
            F.max(rank_gap).alias("max_rank_gap"),
        )
    )


def compute_feed_coverage(rankings: DataFrame, projections: DataFrame) -> DataFrame:
    """Report whether each name is in the stat projections, the rankings or both, for runs common to both feeds."""
    in_common_runs = in_runs(set(list_runs(rankings)) & set(list_runs(projections)))
    join_keys = ["run_at", "player_name"]

    def aggregate_by_name(df: DataFrame, feed_name: str, *columns: str) -> DataFrame:
        rows_with_name = (
            df.filter(in_common_runs)
            .dropna(subset="player_name")
            .select(*join_keys, "row_id", *columns)
            .distinct()
        )
        return rows_with_name.groupBy(*join_keys).agg(
            count("*").alias(f"{feed_name}_rows"),
            min_by(struct(*columns), "row_id").alias(feed_name),
        )

    joined_df = aggregate_by_name(projections, "projection", "player_team_id").join(
        aggregate_by_name(
            rankings, "ranking", "player_team_id", "player_id", "ppr_projs"
        ),
        join_keys,
        "full",
    )
    status = (
        when(col("ranking").isNull(), "projections_only")
        .when(col("projection").isNull(), "rankings_only")
        .otherwise("both")
    )
    return joined_df.withColumn("status", status).selectExpr(
        *join_keys,
        "status",
        "coalesce(projection_rows, 0) AS projection_rows",
        "coalesce(ranking_rows, 0) AS ranking_rows",
        "projection.player_team_id AS projection_team",
        "ranking.player_team_id AS ranking_team",
        "ranking.player_id",
        "ranking.ppr_projs",
        "projection.player_team_id = ranking.player_team_id AS same_team",
    )


def compute_projection_percentiles(
    rankings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate percentiles of projected points per run and position, using mergeable sketches to avoid a sort."""
    projections = rankings.selectExpr(
        "row_id", "run_at", "player_position_id AS pos", "ppr_projs"
    ).dropna()
    quantiles = [percentile / 100 for percentile in percentiles]
    percentiles_df = (
        projections.distinct()
        .groupBy("run_at", "pos")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("ppr_projs", quantiles, PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentile_pairs = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "percentile", "ppr_value"
    )
    return percentiles_df.select("*", percentile_pairs).select(
        "run_at", "pos", "percentile", "row_count", "ppr_value"
    )
