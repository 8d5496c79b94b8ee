"""Models trained on the football rankings and stat projections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    percentile,
    rint,
    try_divide,
    when,
)

from draftmill.functions.literals import create_local_dataframe, create_named_map
from draftmill.functions.numbers import sum_columns
from draftmill.operators.estimators import least_squares, robust_least_squares
from draftmill.operators.runs import get_latest_run
from draftmill.operators.selection import filter_unique_keys
from draftmill.operators.snapshots import DATE_COLUMN
from draftmill.operators.tiers import with_tiers
from draftmill.plans.football.rankings import (
    get_latest_per_day,
    deduplicate_by_id,
    filter_startable,
)
from draftmill.schemas import FOOTBALL_STATISTICS
from draftmill.sources.scratch import materialize

SCORING_TARGETS = {"ppr": "ppr_projs", "half_ppr": "half_ppr_projs"}

# Changes beyond this many interquartile ranges usually reflect news, such as an injury, and are poor predictors
# of the next day. These outliers stay in the training data but are smoothly down-weighted.
_OUTLIER_SPREAD_MULTIPLIER = 2
_NUM_LAGGED_CHANGES = 3
_CHANGE_STEP = 0.0001


def fit_scoring_weights(rankings: DataFrame, projections: DataFrame) -> DataFrame:
    """Regress ranking points on projected statistics to estimate each statistic's weight per scoring format."""
    keys = ["run_at", "player_name"]
    targets = list(SCORING_TARGETS.values())
    statistics = filter_unique_keys(
        projections, keys, FOOTBALL_STATISTICS, "row_id"
    ).fillna(0.0)
    examples = materialize(
        statistics.join(
            filter_unique_keys(rankings, keys, targets, "row_id"), keys
        ).drop(*keys)
    )
    models = least_squares(examples, FOOTBALL_STATISTICS, targets)
    fitted_targets = {
        scoring: target
        for scoring, target in SCORING_TARGETS.items()
        if target in models
    }
    weights = create_local_dataframe(
        rankings.sparkSession,
        [
            (scoring, statistic, weight, models[target].examples)
            for scoring, target in fitted_targets.items()
            for statistic, weight in models[target].weights.items()
        ],
        "scoring string, statistic string, weight double, examples bigint",
    )
    errors = create_named_map(
        {
            scoring: col(target) - models[target].prediction()
            for scoring, target in fitted_targets.items()
        }
    )
    residuals = examples.select(
        explode(errors.cast("map<string, double>")).alias("scoring", "error")
    )
    return weights.join(
        residuals.groupBy("scoring").agg(expr("sqrt(avg(error * error)) AS rmse")),
        "scoring",
    )


def forecast_daily_projection(rankings: DataFrame) -> DataFrame:
    """Forecast the latest day's projections from the preceding days.

    Rest-of-season points decay at a steady daily rate, and deviations from that rate are partly
    mean-reverting noise. The relative change is therefore regressed on its most recent lags.
    """
    target_day = get_latest_run(rankings).date()
    player_window = Window.partitionBy("player_id").orderBy(DATE_COLUMN)
    ppr = col("ppr_projs")
    relative_change = try_divide(ppr, lag(ppr).over(player_window)) - 1
    daily_df = (
        get_latest_per_day(rankings)
        .dropna(subset="ppr_projs")
        .select(
            "player_id",
            DATE_COLUMN,
            ppr.alias("previous_ppr"),
            lead(ppr).over(player_window).alias("actual_ppr"),
            (
                relative_change
                / datediff(DATE_COLUMN, lag(DATE_COLUMN).over(player_window))
            ).alias("change"),
        )
    )
    lags = {
        f"change_{offset}": lag("change", offset).over(player_window)
        for offset in range(_NUM_LAGGED_CHANGES)
    }
    next_change = when(
        lead(DATE_COLUMN).over(player_window) < target_day,
        lead("change").over(player_window),
    )
    daily_df = materialize(daily_df.withColumns({**lags, "next_change": next_change}))

    forecast = col("previous_ppr") * (
        1 + _predict_change(daily_df.dropna(subset="next_change"), list(lags))
    )
    return daily_df.filter(date_add(DATE_COLUMN, 1) == target_day).select(
        "player_id", "previous_ppr", "actual_ppr", forecast.alias("predicted_ppr")
    )


def _predict_change(train_df: DataFrame, lag_cols: list[str]) -> Column:
    # Quantizing keeps memory use low for exact percentiles, which are deterministic, unlike an approximate sketch.
    quantized = (
        rint(greatest(least("next_change", lit(1.0)), lit(-1.0)) / _CHANGE_STEP)
        * _CHANGE_STEP
    )
    quartiles = train_df.agg(percentile(quantized, (0.25, 0.5, 0.75))).first()[0]
    if quartiles is None:
        return lit(0.0)
    q1, median, q3 = quartiles
    scale = _OUTLIER_SPREAD_MULTIPLIER * (q3 - q1 + _CHANGE_STEP)
    deviations = {
        name: coalesce((col(name) - median) / scale, lit(0.0)) for name in lag_cols
    }
    features = {
        "constant": lit(1.0),
        **{name: value / (1 + value**4) for name, value in deviations.items()},
    }
    examples = train_df.withColumns(
        {**features, "next_change": col("next_change") - median}
    )
    model = robust_least_squares(examples, list(features), "next_change", scale)
    return median + sum_columns(
        features[name] * weight for name, weight in model.weights.items()
    )


def assign_tiers(rankings: DataFrame, num_tiers: int = 6) -> DataFrame:
    """Group players into `num_tiers` tiers by projected points within each run and position."""
    players = materialize(
        filter_startable(deduplicate_by_id(rankings)).select(
            "run_at", "player_id", "pos", "ppr_projs"
        )
    )
    return with_tiers(players, ["run_at", "pos"], "ppr_projs", num_tiers)
