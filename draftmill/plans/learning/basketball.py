"""Models trained on the basketball feeds. Predictive models train on earlier data and score the latest data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    element_at,
    greatest,
    lag,
    lead,
    lit,
    sqrt,
    when,
)

from draftmill.functions.dates import is_run, run_day
from draftmill.functions.numbers import decimal_number, sum_columns
from draftmill.operators.estimators import (
    least_squares,
    with_class_probabilities,
    with_clusters,
)
from draftmill.operators.joins import join_summary, lookup_join
from draftmill.operators.neighbours import nearest_neighbours
from draftmill.operators.runs import get_latest_run
from draftmill.operators.scaling import with_standard_scores
from draftmill.operators.selection import first_per_key, filter_unique_keys
from draftmill.sources.scratch import materialize

# Per-game statistics used as playing style features.
STYLE_STATISTICS = ("pts", "trb", "ast", "stl", "blk", "fg3", "tov")

POSITION_LABELS = ("PG", "SG", "SF", "PF", "C")

_PEAK_AGE = 27


def _build_style_vectors(stats: DataFrame, group: Column) -> DataFrame:
    """Build a `vector` of z-scores within each `group`, dropping rows with a null style statistic."""
    stat_lines = stats.select(
        "row_id", "player", group.alias("group"), *STYLE_STATISTICS
    )
    stat_lines = materialize(stat_lines.dropna(subset=STYLE_STATISTICS).distinct())
    vector = array(*(f"z_{name}" for name in STYLE_STATISTICS)).alias("vector")
    return with_standard_scores(stat_lines, ["group"], STYLE_STATISTICS).select(
        "row_id", "player", "group", vector
    )


def find_similar_players(stats: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find the nearest neighbours of each complete stat line within its run, excluding the line itself."""
    vectors = _build_style_vectors(stats, col("run_at")).selectExpr(
        "group", "row_id AS id", "vector"
    )
    return nearest_neighbours(vectors, "group", num_neighbours).withColumnRenamed(
        "id", "row_id"
    )


def cluster_archetypes(stats: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster stat lines from all runs into archetypes and compute each line's distance to its centroid."""
    clustered = materialize(
        with_clusters(_build_style_vectors(stats, lit("all runs")), num_clusters)
    )
    dims = range(len(STYLE_STATISTICS))
    centroids = clustered.groupBy("cluster").agg(
        array(*(avg(col("vector")[i]) for i in dims)).alias("centre")
    )
    distance = sqrt(
        sum_columns((col("vector")[i] - col("centre")[i]) ** 2 for i in dims)
    )
    return join_summary(clustered, centroids, ["cluster"]).select(
        "row_id",
        "player",
        col("cluster").alias("archetype"),
        distance.alias("distance"),
    )


def estimate_shot_attempts(projections: DataFrame, stats: DataFrame) -> DataFrame:
    """Estimate the latest run's shot attempts per game from projections alone, training on earlier days."""
    targets = ["fga", "fta"]
    labels = filter_unique_keys(stats, ["run_at", "player"], targets, "row_id").dropna()
    features = {
        "constant": "1.0D",
        **{
            f"{name}_rate": f"coalesce({name} / gp, 0)"
            for name in ("pts", "fg3m", "reb", "ast")
        },
        # More accurate shooters need fewer attempts to score the same points.
        "fg_effect": "pts / gp * coalesce(fg_pct - 0.5, 0)",
        "ft_effect": "pts / gp * coalesce(ft_pct - 0.75, 0)",
    }
    features_df = projections.filter(
        "endpoint = 'overall' AND pts IS NOT NULL AND gp > 0"
    ).selectExpr(
        "row_id",
        "run_at",
        "player",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    examples = lookup_join(features_df.distinct(), labels, ["run_at", "player"])
    latest_run = get_latest_run(projections)
    models = least_squares(
        examples.filter(run_day() < latest_run.date()), list(features), targets
    )
    predictions = {
        name: models[name].prediction() if name in models else lit(0.0)
        for name in targets
    }
    return examples.filter(is_run(latest_run)).select(
        "row_id",
        "player",
        *(col(name).alias(f"actual_{name}") for name in targets),
        *(
            greatest(predictions[name], lit(0.0)).alias(f"predicted_{name}")
            for name in targets
        ),
    )


def forecast_season_points(seasons: DataFrame, target_season: int | None) -> DataFrame:
    """Forecast points per game in the target season from the two seasons before it and the player's age."""
    player_window = Window.partitionBy("player").orderBy("season")
    pts, season = col("pts"), col("season")
    age = decimal_number(col("age"))
    features = {
        "constant": lit(1.0),
        "previous_pts": pts,
        "earlier_pts": coalesce(lag(pts).over(player_window), pts),
        "ageing": when(age.between(15, 50), pts * (age - _PEAK_AGE)).otherwise(0.0),
    }
    next_pts = when(
        lead(season).over(player_window) == season + 1, lead(pts).over(player_window)
    )
    examples = first_per_key(seasons, ["season", "player"], ["row_id"]).select(
        "player",
        "season",
        next_pts.alias("actual_pts"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    examples = materialize(examples.dropna(subset="previous_pts"))
    model = least_squares(
        examples.filter(season + 1 < target_season), list(features), ["actual_pts"]
    ).get("actual_pts")
    forecast = greatest(model.prediction() if model else col("previous_pts"), lit(0.0))
    return examples.filter(season + 1 == target_season).select(
        "player", "previous_pts", "actual_pts", forecast.alias("predicted_pts")
    )


def predict_positions(seasons: DataFrame) -> DataFrame:
    """Predict the position for each stat line in the latest season from its per-minute statistics."""
    rate_cols = (
        "pts",
        "orb",
        "drb",
        "trb",
        "ast",
        "stl",
        "blk",
        "tov",
        "pf",
        "fg3a",
        "fg2a",
        "fta",
    )
    pct_cols = ("fg_pct", "fg3_pct", "ft_pct")
    stat_lines = materialize(
        seasons.select("row_id", "season", "player", "pos", "mp", *rate_cols, *pct_cols)
    )
    # A square root transform reduces the skew of the rates. Null or non-positive minutes default to half a game.
    minutes = when(col("mp") > 0, col("mp")).otherwise(24.0)
    features = [
        *(sqrt(greatest(col(name) / minutes, lit(0.0))) for name in rate_cols),
        *(coalesce(name, lit(0.0)) for name in pct_cols),
    ]
    labels = lit(list(POSITION_LABELS))
    latest_season = stat_lines.agg(F.max("season")).first()[0]
    train_df = stat_lines.filter(
        (col("season") < latest_season) & col("pos").isin(*POSITION_LABELS)
    )
    scored = with_class_probabilities(
        stat_lines.filter(col("season") == latest_season),
        train_df.withColumn("label", array_position(labels, col("pos")) - 1),
        features,
        prior=[1 / len(POSITION_LABELS)] * len(POSITION_LABELS),
    )
    argmax = array_position("probabilities", array_max("probabilities")).cast("int")
    return scored.select(
        "row_id",
        "player",
        col("pos").alias("listed_pos"),
        element_at(labels, argmax).alias("predicted_pos"),
    )
