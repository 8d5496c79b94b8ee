import math
from dataclasses import replace

import numpy as np
import pytest

from draftmill.llm.nearest import HashTables, VectorIndex, nearest_neighbours
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import values

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(
    points: np.ndarray, query_ids: range, k: int
) -> set[tuple[int, int]]:
    ranked_ids = {
        query: np.argsort(np.linalg.norm(points - points[query], axis=1), kind="stable")
        for query in query_ids
    }
    return {
        (query, vec_id)
        for query, vec_ids in ranked_ids.items()
        for vec_id in vec_ids[vec_ids != query][:k]
    }


def clustered(chance: np.random.Generator) -> np.ndarray:
    return (
        chance.normal(size=(60, 24))[chance.integers(0, 60, 2000)] * 100
        + chance.normal(size=(2000, 24)) * 20
    )


@pytest.mark.parametrize(
    "shape", [clustered, lambda chance: chance.normal(size=(2000, 24))]
)
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    points = shape(np.random.default_rng(6))
    vectors = documents(spark, enumerate(points.tolist()), SCHEMA)
    index = replace(VectorIndex.of(vectors), shard_values=150 * 32)
    actual = (
        index.search(vectors.filter("vec_id % 10 = 0"), 10, index.tune(10))
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = exact_neighbours(points, range(0, 2000, 10), 10)
    assert [row.rank for row in actual] == list(range(1, 11)) * 200
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.95 * len(
        expected
    )
    assert [row.score for row in actual] == pytest.approx(
        [math.dist(points[row[0]], points[row[2]]) for row in actual]
    )


def test_probes_scan_small_fraction_of_clustered_rows(spark):
    points = clustered(np.random.default_rng(7))
    tables = VectorIndex.of(documents(spark, enumerate(points.tolist()), SCHEMA)).tune(
        10
    )
    buckets = tables.buckets(points)
    assert (
        np.mean(
            [
                np.isin(buckets, tables.visits(query)).any(axis=1)
                for query in points[:50]
            ]
        )
        < 0.05
    )


def test_probes_are_distinct_and_ordered_by_hit_rate():
    rng = np.random.default_rng(8)
    tables = HashTables(16, width=12.0, probes=64)
    queries = rng.normal(size=(500, 16)) * 50
    neighbour_buckets = tables.buckets(queries + rng.normal(size=queries.shape))
    probes = np.array([tables.visits(query) for query in queries])
    assert (probes[:, :, 0] == tables.buckets(queries)).all() and len(
        np.unique(probes[0])
    ) == probes[0].size
    hit_rates = (probes == neighbour_buckets[:, :, None]).mean(axis=(0, 1))
    assert (
        hit_rates[0]
        > hit_rates[1:4].mean()
        > hit_rates[4:16].mean()
        > hit_rates[16:].mean()
        > 0
    )


def test_query_with_empty_buckets_falls_back_to_full_scan(spark):
    index = VectorIndex.of(
        documents(
            spark, [(vec_id, [float(vec_id), 1.0]) for vec_id in range(5)], SCHEMA
        )
    )
    neighbours = index.search(
        documents(spark, [(99, [1000.0, 1.0])], SCHEMA), 2, HashTables(2, width=0.01)
    )
    assert values(neighbours) == [(99, 1, 4, 996.0), (99, 2, 3, 997.0)]


def test_ties_in_hot_bucket_are_broken_by_smallest_id(spark):
    vectors = documents(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(500)], SCHEMA)
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id = 1"), k=3)
    assert values(neighbours) == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 10_000,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (1, [9.0, 9.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, 2),
    ]
    vectors = with_conflicting_columns(
        documents(spark, rows, SCHEMA), "vector", "score", "shard"
    )
    assert values(nearest_neighbours(vectors, vectors)) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )
