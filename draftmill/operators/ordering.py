"""Ranks and running aggregates over groups of any size.

A standard window sorts an entire group in one task. This module first range-partitions the rows into evenly
sized slices, so a large group spans many tasks. Each slice is windowed independently, and the few groups
that cross a slice boundary are corrected with a carry-over aggregate from their other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from draftmill.functions.literals import create_named_map
from draftmill.operators.joins import broadcast_if_small, lookup_join
from draftmill.sources.scratch import materialize

_SLICE_COLUMN = "_slice"

# Rank expression for each tie-handling method, using the output columns of `score_places`.
_RANK_EXPRESSIONS = {
    "dense": "place",
    "competition": "rows_ahead + 1",
    "mean": "rows_ahead + (rows_tied + 1) / 2",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that strictly precede, or strictly follow, the current row.

    `within_slice` computes the local result from a column name and the slice's window. `summary` aggregates
    entire slices into a carry-over value, and `combine` merges the two.
    """

    value: Column
    within_slice: Callable[[str, WindowSpec], Column]
    summary: Callable[[str], Column]
    combine: Callable[[Column, Column], Column] = coalesce
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of the preceding non-null values, defaulting to 0."""
    return RunningAggregate(
        value,
        lambda name, window: F.sum(name).over(_preceding_rows_window(window)),
        F.sum,
        lambda local_sum, carry: coalesce(local_sum, lit(0)) + coalesce(carry, lit(0)),
    )


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the previous non-null value. Values must be non-decreasing in sort order."""
    return RunningAggregate(
        value,
        lambda name, window: expr(f"lag({name}) IGNORE NULLS").over(window),
        F.max,
    )


def first_after(value: Column) -> RunningAggregate:
    """Build an aggregate for the next non-null value. Values must be non-decreasing in sort order."""
    return RunningAggregate(
        value,
        lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
        F.min,
        looks_ahead=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame range-partitioned into slices by group and sort order."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition the rows and materialize them, since the boundaries are sampled and must stay fixed."""
        sliced_df = _range_partition(rows, group, order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return cls(materialize(sliced_df), group, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def add(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregates as named columns. All aggregates share one sort, even across calls."""
        keys = [_SLICE_COLUMN, *self.group]
        input_cols = {name: agg.value for name, agg in columns.items()}
        window = Window.partitionBy(*reversed(keys)).orderBy(*self.order)
        windowed_df = (
            self.sliced.repartition(*keys)
            .withColumns(input_cols)
            .withColumns(
                {name: agg.within_slice(name, window) for name, agg in columns.items()}
            )
        )
        # Only groups that span slices have carry-over rows, so there are at most two per shuffle partition.
        carries_df = broadcast(
            self._carries(self.sliced.withColumns(input_cols), columns)
        )
        joined_df = lookup_join(windowed_df, carries_df, keys, nulls_match=True)
        result_cols = (
            agg.combine(col(name), col(f"_carry_{name}")).alias(name)
            for name, agg in columns.items()
        )
        return replace(
            self, sliced=joined_df.select(*self.sliced.columns, *result_cols)
        )

    def _carries(
        self, df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the preceding or following slices for each slice of a multi-slice group."""
        summaries_df = df.groupBy(*self.group, _SLICE_COLUMN).agg(
            *(agg.summary(name).alias(name) for name, agg in columns.items())
        )
        group_window = Window.partitionBy(*self.group)
        carry_cols = {"_slices": count("*").over(group_window)}
        for name, agg in columns.items():
            carry_window = _preceding_rows_window(
                group_window.orderBy(
                    desc(_SLICE_COLUMN) if agg.looks_ahead else _SLICE_COLUMN
                )
            )
            carry_cols[f"_carry_{name}"] = agg.summary(name).over(carry_window)
        return (
            summaries_df.withColumns(carry_cols)
            .filter(col("_slices") > 1)
            .drop("_slices", *columns)
        )


def _range_partition(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Repartition by range, breaking ties by source partition ID so rows with equal sort keys can be split."""
    tagged_df = rows.withColumn("_source", spark_partition_id())
    return tagged_df.repartitionByRange(*group, *order, "_source").drop("_source")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, in the given order.

    Avoids a window over the rows: each sorted slice is numbered as it is materialized, then an offset is added.
    """
    sorted_df = _range_partition(rows, group, order).sortWithinPartitions(
        *group, *order
    )
    numbered_df = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    keys = [_SLICE_COLUMN, *group]
    slice_stats_df = numbered_df.groupBy(*keys).agg(
        count("*").alias("_rows"), F.min(output_col).alias("_first")
    )
    preceding_slices = _preceding_rows_window(
        Window.partitionBy(*group).orderBy(_SLICE_COLUMN)
    )
    rows_before = coalesce(F.sum("_rows").over(preceding_slices), lit(0))
    offsets_df = broadcast_if_small(
        slice_stats_df.select(
            *keys, (start + rows_before - col("_first")).alias("_shift")
        )
    )
    joined_df = lookup_join(numbered_df, offsets_df, keys, nulls_match=True)
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        _SLICE_COLUMN, "_shift"
    )


def dense_places(rows: DataFrame, group: Sequence[str], score: str) -> DataFrame:
    """Return each group's distinct scores with a 1-based dense rank in `place` (descending, nulls first)."""
    return with_row_number(
        rows.select(*group, score).distinct(), group, [desc_nulls_first(score)], "place"
    )


def score_places(rows: DataFrame, group: Sequence[str], score: str) -> DataFrame:
    """Rank distinct scores as in `dense_places`, with additional statistics per score.

    `rows_tied` and `rows_ahead` count the rows tied at and ranked above the score, and are used to derive
    competition and mean ranks. `next_score` is the next lower score.
    """
    score_counts_df = rows.groupBy(*group, score).agg(count("*").alias("rows_tied"))
    ranked_groups = OrderedGroups.of(
        score_counts_df, group, [desc_nulls_first(score)]
    ).add(
        place=sum_before(lit(1)),
        rows_ahead=sum_before(col("rows_tied")),
        next_score=first_after(-col(score)),
    )
    return ranked_groups.rows.withColumns(
        {
            "place": col("place") + 1,
            "next_score": when(col(score).isNotNull(), -col("next_score")),
        }
    )


def with_ranks(
    rows: DataFrame, group: Sequence[str], scores: Mapping[str, Column], tie_method: str
) -> DataFrame:
    """Add a 1-based descending rank for each named score. All scores are sorted in one pass.

    `tie_method` is `dense` (1, 2, 2, 3), `competition` (1, 2, 2, 4) or `mean` (1, 2.5, 2.5, 4). The input is
    read twice, so materialize it first if it is expensive to compute.
    """
    unpivoted_df = rows.select(
        *group, explode(create_named_map(scores)).alias("_rank", "_score")
    )
    ranked_scores_df = (dense_places if tie_method == "dense" else score_places)(
        unpivoted_df, [*group, "_rank"], "_score"
    )
    for name, score in scores.items():
        ranks_df = ranked_scores_df.filter(col("_rank") == name).selectExpr(
            *group, "_score", f"{_RANK_EXPRESSIONS[tie_method]} AS {name}"
        )
        rows = lookup_join(
            rows.withColumn("_score", score),
            ranks_df,
            [*group, "_score"],
            nulls_match=True,
        )
    return rows.drop("_score")
