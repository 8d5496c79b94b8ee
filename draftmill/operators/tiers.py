"""Cluster each group's values into tiers that minimize squared error (one-dimensional k-means).

Spark aggregates each group into a histogram, and a single task finds the optimal split of its bins. Bins
that could still affect the result, because they are wide or lie on a boundary, are then subdivided and the
pass is repeated. Each task therefore handles a few thousand bins, regardless of group size.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, try_divide, xxhash64
from pyspark.sql.types import StructType

from draftmill.operators.joins import join_summary
from draftmill.sources.scratch import materialize, stores_result

INITIAL_BINS = 4096
REFINEMENT_BINS = 64

# If within-bin error is at most this fraction of the split's error, the split is within 1.17x of optimal.
_WITHIN_BIN_ERROR_TOLERANCE = 0.005
_WIDE_BINS_PER_PASS = 32


@stores_result
def with_tiers(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    tiers: int,
    first_bins: int = INITIAL_BINS,
) -> DataFrame:
    """Add `tier` (1 for the highest values) and `tier_mean`. Each value belongs to the tier with the nearest mean.

    The input is read twice, so materialize it first if it is expensive to compute.
    """
    points = rows.select(
        *group, col(value).alias("value"), lit(0).cast("bigint").alias("bin")
    )
    bins_to_split = _build_histogram(points, group)
    num_sub_bins = first_bins
    schema = (
        StructType(list(bins_to_split.schema))
        .add("tier", "integer")
        .add("divide", "boolean")
    )
    while True:
        points = _subdivide_bins(points, bins_to_split, group, num_sub_bins)
        histograms = _build_histogram(points, group).groupBy(*group)
        bins = materialize(
            histograms.applyInPandas(
                lambda histogram: _assign_bin_tiers(histogram, tiers), schema
            )
        )
        bins_to_split = bins.where("divide")
        num_sub_bins = REFINEMENT_BINS
        if bins_to_split.isEmpty():
            break

    tier_ranges_df = bins.groupBy(*group, "tier").agg(
        F.min("low").alias("_low"),
        F.max("high").alias("_high"),
        (F.sum(col("mean") * col("weight")) / F.sum("weight")).alias("tier_mean"),
    )
    in_range = col(value).between(col("_low"), col("_high"))
    return (
        join_summary(rows, tier_ranges_df, group, "inner")
        .where(in_range)
        .drop("_low", "_high")
    )


def _build_histogram(points: DataFrame, group: Sequence[str]) -> DataFrame:
    return points.groupBy(*group, "bin").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        avg("value").alias("mean"),
        count("*").alias("weight"),
    )


def _subdivide_bins(
    points: DataFrame, bins: DataFrame, group: Sequence[str], num_sub_bins: int
) -> DataFrame:
    """Reassign the points in the given bins to equal-width sub-bins."""
    join_keys = [*group, "bin"]
    sub_bin = floor(
        try_divide(col("value") - col("low"), col("high") - col("low")) * num_sub_bins
    )
    with_bounds_df = join_summary(
        points, bins.select(*join_keys, "low", "high"), join_keys
    )
    return with_bounds_df.select(*group, "value", xxhash64("bin", sub_bin).alias("bin"))


def _assign_bin_tiers(histogram: pd.DataFrame, tiers: int) -> pd.DataFrame:
    """Assign a tier to each bin of one group and flag the bins to subdivide."""
    bins = histogram.sort_values("low")
    low, high, means, weights = (
        bins[name].to_numpy(float) for name in ("low", "high", "mean", "weight")
    )
    starts = find_optimal_breaks(means, weights, min(tiers, len(bins)))
    labels = np.searchsorted(starts, np.arange(len(bins)), side="right") - 1
    centroids = np.add.reduceat(means * weights, starts) / np.add.reduceat(
        weights, starts
    )

    should_split = np.zeros(len(bins), bool)
    bin_error_bounds = weights * (high - low) ** 2 / 4
    if (
        bin_error_bounds.sum()
        > _WITHIN_BIN_ERROR_TOLERANCE
        * (weights * (means - centroids[labels]) ** 2).sum()
    ):
        should_split[np.argsort(-bin_error_bounds)[:_WIDE_BINS_PER_PASS]] = True
    boundaries = starts[1:]
    midpoints = (centroids[:-1] + centroids[1:]) / 2
    if ((high[boundaries - 1] > midpoints) | (low[boundaries] < midpoints)).any():
        for boundary in boundaries:
            should_split[max(boundary - 2, 0) : boundary + 2] = True
    return bins.assign(tier=len(starts) - labels, divide=should_split & (low < high))


def find_optimal_breaks(
    values: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the cluster start indices that minimize squared error for sorted, weighted values.

    Uses dynamic programming with the divide-and-conquer optimization. The last cluster's optimal start is
    non-decreasing in its end index, so each search is bounded by the results for two already solved ends.
    """
    num_values = len(values)
    centred = values.astype(np.longdouble) - np.median(values)
    prefix_weights, prefix_sums = (
        np.concatenate([[0], np.cumsum(terms)])
        for terms in (weights, centred * weights)
    )

    def explained_sum_of_squares(
        start: np.ndarray | int, end: np.ndarray
    ) -> np.ndarray:
        return (prefix_sums[end] - prefix_sums[start]) ** 2 / (
            prefix_weights[end] - prefix_weights[start]
        )

    best_scores = np.concatenate(
        [[0], explained_sum_of_squares(0, np.arange(1, num_values + 1))]
    )
    backpointers = []
    for num_prior_clusters in range(1, num_clusters):
        stride = 1 << num_values.bit_length()
        start_by_end = np.where(
            np.arange(stride + 1) <= num_prior_clusters,
            num_prior_clusters,
            num_values - 1,
        )
        next_scores = np.zeros_like(best_scores)
        while stride := stride // 2:
            ends = np.arange(stride, num_values + 1, 2 * stride)
            ends = ends[ends > num_prior_clusters]
            min_starts = start_by_end[ends - stride]
            candidate_counts = (
                np.minimum(start_by_end[ends + stride], ends - 1) - min_starts + 1
            )
            offsets = np.cumsum(candidate_counts) - candidate_counts
            end = np.repeat(ends, candidate_counts)
            start = np.arange(candidate_counts.sum()) + np.repeat(
                min_starts - offsets, candidate_counts
            )
            candidate_scores = best_scores[start] + explained_sum_of_squares(start, end)
            best_indices = np.lexsort((-candidate_scores, end))[offsets]
            start_by_end[ends], next_scores[ends] = (
                start[best_indices],
                candidate_scores[best_indices],
            )
        best_scores = next_scores
        backpointers.append(start_by_end)

    starts = [num_values]
    for start_by_end in reversed(backpointers):
        starts.append(start_by_end[starts[-1]])
    return np.array([0, *starts[:0:-1]])
