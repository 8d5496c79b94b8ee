"""Replacement levels: the score at a given rank among the distinct scores of a pool."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_first,
    explode,
    try_element_at,
    when,
)

from draftmill.functions.literals import typed_literal, create_named_map
from draftmill.operators.selection import get_top_n_per_key

# The rank of the replacement level, keyed by score column and then by pool.
Cutoffs = Mapping[str, Mapping[str, int]]


def explode_pools(
    df: DataFrame, pools: Mapping[str, Column], pool_col: str = "pool"
) -> DataFrame:
    """Emit each row once for every pool whose condition it meets. Pools may overlap."""
    labels = array(*(when(condition, pool) for pool, condition in pools.items()))
    return df.withColumn(pool_col, explode(labels)).filter(col(pool_col).isNotNull())


def unpivot_scores(
    pooled_df: DataFrame, group: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the score columns to `pool`, `metric` and `score` rows so they can be ranked in one pass."""
    scores = create_named_map({metric: col(metric) for metric in metrics})
    return pooled_df.select(*group, "pool", explode(scores).alias("metric", "score"))


def leading_scores(
    scores: DataFrame, group: Sequence[str], cutoffs: Cutoffs
) -> DataFrame:
    """Return each pool's top distinct scores in long format, up to the largest cutoff, with their rank as `place`.

    Nulls rank first. Scores are deduplicated before ranking, so a very common score does not cause skew.
    Supports incremental updates: applying this to its own output plus new scores gives the overall top scores.
    """
    max_rank = max(
        rank for pool_ranks in cutoffs.values() for rank in pool_ranks.values()
    )
    distinct_scores = scores.select(*group, "pool", "metric", "score").distinct()
    return get_top_n_per_key(
        distinct_scores,
        [*group, "pool", "metric"],
        [desc_nulls_first("score")],
        max_rank,
    )


def compute_levels_from_top_scores(
    top_scores: DataFrame, group: Sequence[str], cutoffs: Cutoffs
) -> DataFrame:
    """Return one row per group and `pool`, with a level per score column. Omit pools too small to reach every cutoff."""
    cutoff_ranks = typed_literal(cutoffs, "map<string, map<string, int>>")
    cutoff_scores = top_scores.filter(
        col("place") == try_element_at(try_element_at(cutoff_ranks, "metric"), "pool")
    )
    levels = cutoff_scores.groupBy(*group, "pool").agg(
        count("*").alias("_levels"),
        *(
            F.max(when(col("metric") == metric, col("score"))).alias(metric)
            for metric in cutoffs
        ),
    )
    return levels.filter(col("_levels") == len(cutoffs)).drop("_levels")


def compute_replacement_levels(
    pooled_df: DataFrame, group: Sequence[str], cutoffs: Cutoffs
) -> DataFrame:
    """Compute the replacement levels for each group and `pool` from the output of `explode_pools`."""
    top_scores = leading_scores(
        unpivot_scores(pooled_df, group, list(cutoffs)), group, cutoffs
    )
    return compute_levels_from_top_scores(top_scores, group, cutoffs)
