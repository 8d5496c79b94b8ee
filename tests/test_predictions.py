"""Test the ML models for holdout accuracy and absence of target leakage."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from draftmill.functions.dates import run_day
from draftmill.functions.literals import create_local_dataframe
from draftmill.plans.feeds.stat_lines import clean_seasons
from draftmill.plans.learning import basketball, football, queries
from draftmill.schemas import FOOTBALL_STATISTICS
from draftmill.sources.tables import read_table
from tests.support import make_input_df, run_reference_sql, sample_dir, values

TEAM_KEYS = ["league_id", "fantasy_team_name"]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet").drop_duplicates("row_id")


def filter_unique_keys(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return df.dropna(subset=keys).drop_duplicates(keys, keep=False)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_scoring_weights_minimize_rmse(spark, odd_dir):
    join_keys = ["run_at", "player_name"]
    inputs = [
        filter_unique_keys(table(odd_dir, name), join_keys)
        for name in ("football_projections", "football_rankings")
    ]
    weights = queries.learn_scoring_weights(spark, odd_dir).toPandas()
    for scoring, target in football.SCORING_TARGETS.items():
        examples = pd.merge(*inputs, on=join_keys).dropna(subset=target)
        features = examples[list(FOOTBALL_STATISTICS)].fillna(0)
        fit = weights[weights["scoring"] == scoring].set_index("statistic")
        min_rmse = rmse(
            features @ np.linalg.lstsq(features, examples[target])[0] - examples[target]
        )
        assert rmse(features @ fit["weight"] - examples[target]) == pytest.approx(
            min_rmse
        )
        assert np.allclose(fit["rmse"], min_rmse) and set(fit["examples"]) == {
            len(examples)
        }


def test_imputed_shot_attempts_meet_linear_baseline_within_tolerance(spark, odd_dir):
    join_keys = ["run_at", "player"]
    projections = (
        table(odd_dir, "basketball_projections")
        .query("endpoint == 'overall' and gp > 0")
        .dropna(subset="pts")
    )
    labels = filter_unique_keys(table(odd_dir, "basketball_stats"), join_keys)[
        [*join_keys, "fga", "fta"]
    ].dropna()
    df = (
        projections.assign(rate=projections["pts"] / projections["gp"])
        .merge(labels, on=join_keys, how="left")
        .set_index("row_id")
    )
    latest_run = df["run_at"].max()
    training = df[df["run_at"] < latest_run.normalize()].dropna(subset="fga")
    holdout = df[df["run_at"] == latest_run]
    imputed = (
        queries.impute_shot_attempts(spark, odd_dir).toPandas().set_index("row_id")
    )
    for target in ("fga", "fta"):
        assert (
            imputed[f"actual_{target}"]
            .sort_index()
            .equals(holdout[target].sort_index())
        )
        assert (imputed[f"predicted_{target}"] >= 0).all()
        baseline = np.polyval(
            np.polyfit(training["rate"], training[target], 1), holdout["rate"]
        )
        errors = (imputed[f"predicted_{target}"] - holdout[target]).dropna()
        assert rmse(errors) <= 1.02 * rmse((baseline - holdout[target]).dropna())


def test_next_day_forecast_beats_naive_baseline_without_leakage(spark):
    forecast = (
        queries.forecast_next_day_projection(spark, sample_dir())
        .toPandas()
        .set_index("player_id")
    )
    daily = run_reference_sql(sample_dir(), "rankings_by_day").to_pandas()
    ppr_by_day = daily.pivot(
        index="player_id", columns="projection_date", values="ppr_projs"
    )
    expected = ppr_by_day.iloc[:, -2:].dropna(subset=ppr_by_day.columns[-2])
    assert np.array_equal(forecast.sort_index().iloc[:, :2], expected, equal_nan=True)
    mae = (
        forecast[["predicted_ppr", "previous_ppr"]]
        .sub(forecast["actual_ppr"], axis=0)
        .abs()
        .mean()
    )
    assert mae["predicted_ppr"] < 0.9 * mae["previous_ppr"]

    masked_ppr = when(run_day() == ppr_by_day.columns[-1], 1.0).otherwise(
        col("ppr_projs")
    )
    rankings = read_table(spark, sample_dir(), "football_rankings").withColumn(
        "ppr_projs", masked_ppr
    )
    masked_forecast = (
        football.forecast_daily_projection(rankings).toPandas().set_index("player_id")
    )
    assert np.allclose(
        masked_forecast["predicted_ppr"][forecast.index],
        forecast["predicted_ppr"],
        rtol=1e-9,
    )


def test_next_season_forecast_beats_naive_baseline_without_leakage(spark):
    forecast = (
        queries.forecast_next_season(spark, sample_dir()).toPandas().set_index("player")
    )
    seasons = (
        run_reference_sql(sample_dir(), "season_stats_clean")
        .to_pandas()
        .sort_values("row_id")
    )
    points = seasons.drop_duplicates(["player", "season"]).pivot(
        index="player", columns="season", values="pts"
    )
    expected = points.iloc[:, -2:].dropna(subset=points.columns[-2])
    assert np.array_equal(forecast.sort_index().iloc[:, :2], expected, equal_nan=True)
    labelled = forecast.dropna()
    assert rmse(labelled["predicted_pts"] - labelled["actual_pts"]) < rmse(
        labelled["previous_pts"] - labelled["actual_pts"]
    )

    target_season = int(points.columns[-1])
    history = clean_seasons(read_table(spark, sample_dir(), "season_sheets")).where(
        col("season") < target_season
    )
    history_only_forecast = (
        basketball.forecast_season_points(history, target_season)
        .toPandas()
        .set_index("player")
    )
    assert np.allclose(
        history_only_forecast["predicted_pts"][forecast.index],
        forecast["predicted_pts"],
        rtol=1e-9,
    )


def test_position_accuracy_is_at_least_twice_majority_class_baseline(spark, odd_dir):
    predicted = queries.classify_player_position(spark, odd_dir).toPandas()
    seasons = run_reference_sql(odd_dir, "season_stats_clean").to_pandas()
    assert sorted(predicted["row_id"]) == sorted(
        seasons["row_id"][seasons["season"] == seasons["season"].max()]
    )
    assert predicted["predicted_pos"].isin(basketball.POSITION_LABELS).all()
    labelled = predicted[predicted["listed_pos"].isin(basketball.POSITION_LABELS)]
    baseline_accuracy = labelled["listed_pos"].value_counts(normalize=True).max()
    assert (
        labelled["listed_pos"] == labelled["predicted_pos"]
    ).mean() >= 2 * baseline_accuracy


def test_daily_forecast_learns_decay_despite_gaps_zeros_and_nulls(spark):
    points = {
        player: {day: 10.0 * player * 0.98**day for day in (1, 5, 6)}
        for player in range(1, 30)
    }
    points |= {
        30: {1: 0.0, 5: 0.0, 6: 0.0},
        31: {5: -4.0},
        32: {1: 9.0, 5: None, 6: 9.0},
        None: {5: 1.0},
    }
    rows = [
        {"run_at": datetime(2024, 2, day), "player_id": player, "ppr_projs": value}
        for player, points_by_day in points.items()
        for day, value in points_by_day.items()
    ]
    forecast = values(
        football.forecast_daily_projection(
            make_input_df(spark, "football_rankings", rows)
        )
    )
    assert [row[:3] for row in forecast] == [
        (p, points[p][5], points[p].get(6)) for p in range(1, 32)
    ]
    assert [row[3] for row in forecast] == pytest.approx(
        [0.98 * row[1] for row in forecast], rel=1e-3
    )


def test_season_forecast_falls_back_to_previous_season_without_training_data(spark):
    rows = [
        (0, 2023, "Ada", "0.0", 12.0),
        (1, 2023, "Ada", "25", 3.0),
        (2, 2023, "Bo", None, -1.0),
    ]
    rows += [
        (3, 2023, "Cy", "30", None),
        (4, 2024, "Ada", "26", 14.0),
        (5, 2021, "Dee", "22", 8.0),
    ]
    seasons = create_local_dataframe(
        spark, rows, "row_id bigint, season int, player string, age string, pts double"
    )
    assert values(basketball.forecast_season_points(seasons, 2024)) == [
        ("Ada", 12, 14, 12),
        ("Bo", -1, None, 0),
    ]


def test_imputation_keeps_duplicate_and_null_names_but_excludes_zero_games(spark):
    previous_run = datetime(2024, 2, 9)
    latest_run = datetime(2024, 2, 10)
    projected = [
        (previous_run, f"p{index}", 100.0 * index, 50.0) for index in range(1, 9)
    ]
    projected += [
        (latest_run, "twin", 500.0, 50.0),
        (latest_run, None, 300.0, 50.0),
        (latest_run, "idle", 1.0, 0.0),
    ]
    actuals = [(previous_run, f"p{index}", 1.0 * index) for index in range(1, 9)] + [
        (latest_run, "twin", 99.0)
    ] * 2
    projections = [
        dict(zip(("run_at", "player", "pts", "gp"), row), endpoint="overall")
        for row in projected
    ]
    stats = [dict(zip(("run_at", "player", "fga"), row), fta=2.0) for row in actuals]
    imputed = basketball.estimate_shot_attempts(
        make_input_df(spark, "basketball_projections", projections),
        make_input_df(spark, "basketball_stats", stats),
    )
    assert values(imputed.drop("row_id")) == [
        (None, None, None, pytest.approx(3), pytest.approx(2)),
        ("twin", None, None, pytest.approx(5), pytest.approx(2)),
    ]
