"""Test percentiles, nearest neighbours, tiers and clusters against exact results computed in NumPy."""

import numpy as np
import pandas as pd
import pytest

from draftmill.functions.literals import create_local_dataframe
from draftmill.operators.neighbours import nearest_neighbours
from draftmill.operators.tiers import with_tiers
from draftmill.plans.football.queries import approx_projection_percentiles
from draftmill.plans.learning import queries
from draftmill.plans.learning.basketball import STYLE_STATISTICS
from tests.support import run_reference_sql, sample_dir, values


def read_style_stats(data_dir: str) -> pd.DataFrame:
    stats_pdf = pd.read_parquet(f"{data_dir}/basketball_stats.parquet").dropna(
        subset=STYLE_STATISTICS
    )
    return stats_pdf.drop_duplicates("row_id").set_index("row_id")


def standardize(stats_pdf: pd.DataFrame) -> pd.DataFrame:
    features = stats_pdf[list(STYLE_STATISTICS)]
    return features / features.std(ddof=0)


def recall(
    result_pdf: pd.DataFrame, points: pd.DataFrame, query_ids: pd.Index
) -> float:
    """Validate the neighbours returned for each query point and return recall@5."""
    hits = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points.loc[query_id]) ** 2).sum(axis=1)).drop(
            query_id
        )
        neighbours = result_pdf.loc[[query_id]].sort_values("place")
        assert (
            list(neighbours["place"]) == [1, 2, 3, 4, 5]
            and neighbours["neighbor_id"].is_unique
        )
        assert neighbours["distance"].is_monotonic_increasing
        assert np.allclose(neighbours["distance"], distances[neighbours["neighbor_id"]])
        hits.extend(neighbours["distance"] <= distances.nsmallest(5).max() + 1e-9)
    return np.mean(hits)


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, odd_dir):
    rankings_pdf = pd.read_parquet(
        f"{odd_dir}/football_rankings.parquet"
    ).drop_duplicates("row_id")
    groups = rankings_pdf.dropna(subset="ppr_projs").groupby(
        ["run_at", "player_position_id"]
    )["ppr_projs"]
    estimates = values(approx_projection_percentiles(spark, odd_dir))
    assert len(estimates) == 5 * groups.ngroups
    for run_at, pos, percentile, row_count, value in estimates:
        points = groups.get_group((pd.Timestamp(run_at), pos)).to_numpy()
        assert row_count == len(points) and value in points
        assert (
            (points < value).mean() - 0.001
            <= percentile / 100
            <= (points <= value).mean() + 0.001
        )


def test_similar_players_are_exact_in_small_runs(spark, odd_dir):
    stats_pdf = read_style_stats(odd_dir)
    result_pdf = (
        queries.approx_similar_players(spark, odd_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert len(result_pdf) == 5 * len(stats_pdf)
    assert all(
        recall(result_pdf, standardize(run_pdf), run_pdf.index[::5]) == 1
        for _, run_pdf in stats_pdf.groupby("run_at")
    )


def test_nearest_neighbours_recall_on_uniform_and_duplicate_points(spark):
    uniform_points = np.random.default_rng(1).uniform(-2, 2, (20_000, 7))
    points = pd.DataFrame(np.vstack([uniform_points, np.zeros((10_000, 7))]))
    rows = [
        (1, index, vector) for index, vector in enumerate(points.to_numpy().tolist())
    ]
    df = create_local_dataframe(spark, rows, "run int, id bigint, vector array<double>")
    result_pdf = (
        nearest_neighbours(df, "run", 5)
        .toArrow()
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    assert len(result_pdf) == 5 * len(points)
    assert recall(result_pdf, points, points.index[:20_000:50]) >= 0.95
    assert recall(result_pdf, points, points.index[20_000::500]) == 1


def test_groups_smaller_than_k_return_all_available_neighbours(spark):
    rows = [(1, 1, [0.0]), (2, 2, [0.0]), (2, 3, [3.0])]
    df = create_local_dataframe(spark, rows, "run int, id bigint, vector array<double>")
    assert values(nearest_neighbours(df, "run", 5)) == [(2, 1, 3, 3.0), (3, 1, 2, 3.0)]


def min_squared_deviation(points: np.ndarray, num_clusters: int) -> float:
    points = np.sort(points)
    cost = np.full((len(points) + 1, len(points) + 1), np.inf)
    for start in range(len(points)):
        offsets = points[start:] - points[start]
        cost[start, start + 1 :] = np.cumsum(offsets**2) - np.cumsum(
            offsets
        ) ** 2 / np.arange(1, len(offsets) + 1)
    min_cost = cost[0]
    for _ in range(num_clusters - 1):
        min_cost = (min_cost[:, None] + cost).min(axis=0)
    return min_cost[-1]


def assert_good_tiers(group: pd.DataFrame, value_column: str, slack: float) -> None:
    points = group[value_column].to_numpy()
    means = group.groupby("tier")[value_column].mean()
    assert list(means.index) == list(
        range(1, min(6, group[value_column].nunique()) + 1)
    )
    assert means.is_monotonic_decreasing and np.allclose(
        group["tier_mean"], means[group["tier"]]
    )
    deviations = np.abs(points - group["tier_mean"])
    assert (
        deviations <= np.abs(points[:, None] - means.to_numpy()).min(axis=1) + 1e-7
    ).all()
    assert (deviations**2).sum() <= slack * min_squared_deviation(
        points, len(means)
    ) + 1e-9


def test_projection_tiers_are_optimal(spark, odd_dir):
    tiers_pdf = queries.projection_tiers(spark, odd_dir).toPandas()
    players_pdf = (
        run_reference_sql(odd_dir, "rankings_by_id")
        .to_pandas()
        .dropna(subset="ppr_projs")
    )
    assert len(tiers_pdf) == players_pdf["pos"].isin(["QB", "RB", "WR", "TE"]).sum()
    for _, group in tiers_pdf.groupby(["run_at", "pos"]):
        assert_good_tiers(group, "ppr_projs", slack=1.0001)


def test_coarse_bins_are_refined_until_tiers_converge(spark):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.lognormal(3, 1, 1500),
        "outliers": np.concatenate([rng.normal(0, 1, 500), [1e4, 1e7]]),
        "hot value": np.concatenate([np.full(500, 2.5), rng.uniform(-5, 5, 500)]),
        "few": np.array([1.0, 1.0, 1.0 + 1e-6, 7.0]),
        "one": np.array([3.0]),
    }
    df = create_local_dataframe(
        spark,
        [(name, x) for name in groups for x in groups[name]],
        "name string, x double",
    )
    tiers_pdf = with_tiers(df, ["name"], "x", 6, first_bins=16).toPandas()
    for name, points in groups.items():
        assert (tiers_pdf["name"] == name).sum() == len(points)
        assert_good_tiers(tiers_pdf[tiers_pdf["name"] == name], "x", slack=1.17)


def test_archetype_clusters_are_compact_and_converged(spark):
    points = standardize(read_style_stats(sample_dir()))
    archetypes_pdf = (
        queries.player_archetypes(spark, sample_dir()).toPandas().set_index("row_id")
    )
    assert len(archetypes_pdf) == len(points) and set(
        archetypes_pdf["archetype"]
    ) == set(range(8))
    archetypes_pdf = archetypes_pdf.loc[points.index]
    centroids = points.groupby(archetypes_pdf["archetype"]).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        archetypes_pdf["distance"],
        distances[np.arange(len(points)), archetypes_pdf["archetype"]],
    )
    assert (distances.argmin(axis=1) == archetypes_pdf["archetype"]).mean() >= 0.97
    assert (archetypes_pdf["distance"] ** 2).sum() <= 0.3 * points.size
