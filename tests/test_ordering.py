"""Test range-partitioned ranks and running aggregates against standard window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dense_rank, lit, rank, when

from draftmill.functions.literals import create_local_dataframe
from draftmill.operators import ordering
from tests.support import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    groups = ["hot"] * 12 + [None] * 5 + list("abc")
    scores = [None, 0.0, -0.0, *map(float, range(-20, 20))]
    records = [(index, rng.choice(groups), rng.choice(scores)) for index in range(600)]
    return create_local_dataframe(spark, records, "id int, team string, score double")


def test_running_aggregates_carry_across_slices(rows):
    ordered_groups = ordering.OrderedGroups.of(rows, ["team"], ["id"])
    assert (
        ordered_groups.sliced.filter("team IS NULL").select("_slice").distinct().count()
        > 1
    )
    window = Window.partitionBy("team").orderBy("id")
    preceding_window = window.rowsBetween(-1000, -1)
    following_window = window.rowsBetween(1, 1000)
    sparse_id = when(col("score") == 7, col("id"))
    expected_df = rows.withColumns(
        {
            "total": coalesce(F.sum("score").over(preceding_window), lit(0)),
            "earlier": F.max(sparse_id).over(preceding_window),
            "later": F.min(sparse_id).over(following_window),
        }
    )
    result = ordered_groups.add(
        total=ordering.sum_before(col("score")),
        earlier=ordering.last_before(sparse_id),
        later=ordering.first_after(sparse_id),
    )
    assert_same_rows(result.rows, expected_df)


@pytest.mark.parametrize("ties", ["dense", "competition", "mean"])
def test_ranks_match_window_functions(rows, ties):
    def compute_window_rank(score):
        window = Window.partitionBy("team").orderBy(score.desc_nulls_first())
        min_rank = rank().over(window)
        max_rank = count("*").over(window)
        return {
            "dense": dense_rank().over(window),
            "competition": min_rank,
            "mean": (min_rank + max_rank) / 2,
        }[ties]

    scores = {"down": col("score"), "up": -col("score")}
    expected_df = rows.withColumns(
        {name: compute_window_rank(score) for name, score in scores.items()}
    )
    assert_same_rows(ordering.with_ranks(rows, ["team"], scores, ties), expected_df)


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).selectExpr(
        "'hot' AS team", "id * 0 AS score"
    )
    ordered_groups = ordering.OrderedGroups.of(duplicates_df, ["team"], ["score"])
    assert (
        ordered_groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        <= 2000
    )
    numbered_df = ordering.with_row_number(duplicates_df, ["team"], ["score"], "place")
    assert values(numbered_df, "place") == [
        (row_number,) for row_number in range(1, 8001)
    ]
