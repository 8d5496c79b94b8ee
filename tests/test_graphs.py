import random
from itertools import pairwise

import numpy as np
import pytest

from draftmill.functions.literals import create_local_dataframe
from draftmill.operators.graphs import connected_components, hub_pagerank
from draftmill.plans.leagues.queries import pickup_preference_rank
from draftmill.sources.scratch import materialize
from tests import brute_force
from tests.support import get_executed_plan, run_reference_sql, values


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain_nodes = rng.sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(300, 400)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(100)
    ]
    edges = [*pairwise(chain_nodes), *star_edges, *random_edges, (1000, 1000)]
    expected = [
        (node, component_id)
        for node, component_id in brute_force.components(edges).items()
        if node != component_id
    ]
    assert values(
        connected_components(create_local_dataframe(spark, edges, "a int, b int"))
    ) == sorted(expected)


def assert_is_pagerank(result_df, edges) -> None:
    """Assert that the result matches PageRank solved directly as a linear system over the explicit edges."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        weights[nodes.index(source), nodes.index(target)] += 1
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    rows = values(result_df)
    assert [row[:3] for row in rows] == list(
        zip(nodes, weights.sum(axis=0), weights.sum(axis=1))
    )
    assert [row[3] for row in rows] == pytest.approx(scores, rel=1e-7)


def test_pagerank_with_large_and_dangling_hubs(spark):
    hubs = {
        1: ("abcdefgh", "ijklmnop"),
        2: ("i", "a"),
        3: ("i", "a"),
        4: ("x", ""),
        5: ("", "y"),
        6: ("j", "qa"),
    }
    endpoints = [
        (hub, node, side == 1)
        for hub in hubs
        for side in (0, 1)
        for node in hubs[hub][side]
    ]
    ranked_df = hub_pagerank(
        create_local_dataframe(
            spark, endpoints, "hub int, node string, is_target boolean"
        ),
        ["hub"],
    )
    assert_is_pagerank(
        ranked_df,
        [
            (a, b)
            for sources, targets in hubs.values()
            for a in sources
            for b in targets
        ],
    )


def test_pagerank_does_not_broadcast_graph_or_scores(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    for module in ("operators.graphs", "sources.scratch"):
        monkeypatch.setattr(f"draftmill.{module}.materialize", materialize_spy)
    endpoints = [
        (1, "a", False),
        (1, "b", True),
        (1, "c", True),
        (2, "b", False),
        (2, "c", True),
    ]
    ranked_df = hub_pagerank(
        create_local_dataframe(
            spark, endpoints, "hub int, node string, is_target boolean"
        ),
        ["hub"],
    )
    assert_is_pagerank(ranked_df, [("a", "b"), ("a", "c"), ("b", "c")])
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_pickup_preference_rank(spark, odd_dir):
    moves = run_reference_sql(odd_dir, "roster_moves").to_pylist()
    edges = [
        (dropped["player_name"], added["player_name"])
        for team_moves in brute_force.group_rows(
            moves, "run_at", "league_id", "fantasy_team_name"
        ).values()
        for dropped in team_moves
        for added in team_moves
        if (dropped["move_type"], added["move_type"]) == ("drop", "add")
    ]
    assert_is_pagerank(pickup_preference_rank(spark, odd_dir), edges)
