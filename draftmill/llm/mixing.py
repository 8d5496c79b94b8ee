"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, in a new random order for every epoch. A document's virtual finish time is its
source's cumulative word count up to and including it, divided by the source's target. Sorting all documents by
finish time interleaves the sources so that every prefix of the mix is close to the target proportions. The result
is truncated at the total budget.

Only keys and sizes are sorted, using range partitioning, so the sort tolerates any skew between sources. The texts
are joined once, at the end.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from draftmill.functions.literals import create_local_dataframe
from draftmill.functions.numbers import sum_or_zero
from draftmill.llm.frames import row_key, get_unused_column_name, with_struct_fields
from draftmill.llm.text import NON_WHITESPACE_PATTERN
from draftmill.operators.joins import join_summary, lookup_join
from draftmill.operators.ordering import OrderedGroups, sum_before
from draftmill.sources.scratch import materialize, stores_result


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan for `docs`, held in three materialized tables. `identity` computes the join key for `docs`.

    `sizes` has one row per document, `targets` one per source and `schedule` one per sampled (document, epoch) pair.
    """

    docs: DataFrame
    identity: Column
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def rows(self, with_order: bool = True) -> DataFrame:
        """Return the mixed documents, with one row for each time a document is sampled.

        `with_order` adds the zero-based `epoch` and `position` in the mix, overwriting any existing columns
        with those names.
        """
        join_key = get_unused_column_name(self.docs, "_link")
        order_col = get_unused_column_name(self.docs, "_turn")
        schedule = self.schedule.select(
            col("row_key").alias(join_key), struct("epoch", "position").alias(order_col)
        )
        mixed = (
            self.docs.withColumn(join_key, self.identity)
            .dropDuplicates([join_key])
            .join(schedule, join_key)
        )
        return (
            with_struct_fields(mixed, col(order_col)) if with_order else mixed
        ).drop(join_key, order_col)

    def usage(self) -> DataFrame:
        """Return each document's `id`, `source`, `size`, `source_size`, `target` and sampled word count (`taken`)."""
        sampled_words = self.schedule.groupBy("row_key").agg(
            F.sum("size").alias("taken")
        )
        usage = (
            _with_targets(self.sizes, self.targets)
            .join(sampled_words, "row_key", "left")
            .fillna(0, "taken")
        )
        return usage.select("id", "source", "size", "source_size", "target", "taken")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of `budget_share` times the corpus word count, allocated by `weights` (source, weight).

    Each source is read at most `max_epochs` times; any shortfall is redistributed among the others by weight.
    Documents are never split, so each source ends within one document of its target, and the mix stays within
    budget. The plan depends on the seed but not on partitioning; ties in finish time are broken by a hash.

    Null sources and ids are treated as ordinary values. Sources without a positive weight and documents without
    words (null, empty or blank texts) are excluded. Rows with the same id, source and text count as one document.
    Empty input produces an empty mix.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_local_dataframe(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
    row_key_expr = row_key(id_col, source_col, text_col)
    word_count = regexp_count(
        coalesce(text_col, lit("")), lit(NON_WHITESPACE_PATTERN + "+")
    ).cast("long")
    row_sizes = docs.select(
        row_key_expr, id_col, col(source_col).cast("string"), word_count
    ).toDF("row_key", "id", "source", "size")
    sizes = materialize(row_sizes.distinct())
    targets = _compute_source_targets(
        sizes, weights.toDF("source", "weight"), budget_share, max_epochs
    )
    return MixPlan(
        docs,
        row_key_expr,
        sizes,
        targets,
        _build_fair_queue_schedule(sizes, targets, budget_share, max_epochs, seed),
    )


def _with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    return join_summary(sizes, targets, ["source"], nulls_match=True)


@stores_result
def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, raising the words per unit weight until no more sources are exhausted."""
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        lookup_join(sources, weights, ["source"], nulls_match=True).fillna(
            0.0, "weight"
        )
    )
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    rate = 0.0
    while True:
        is_exhausted = capacity <= weight * rate
        remaining_budget = sum_or_zero(col("source_size")) * budget_share - sum_or_zero(
            when(is_exhausted, capacity)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_exhausted, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.select(
                "source", "source_size", least(capacity, weight * rate).alias("target")
            )
        rate = next_rate


@stores_result
def _build_fair_queue_schedule(
    sizes: DataFrame,
    targets: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return the sampled (document, epoch) pairs with their `position` in the mix."""
    size = col("size")
    candidates = (
        _with_targets(sizes, targets)
        .filter("size > 0 AND target > 0")
        .select(
            "row_key",
            "source",
            "size",
            "target",
            explode(lit(list(range(max_epochs)))).alias("epoch"),
        )
        .withColumn("draw", xxhash64("row_key", "epoch", lit(seed)))
    )
    queues = (
        OrderedGroups.of(candidates, ["source"], ["epoch", "draw", "row_key"])
        .add(sent=sum_before(size))
        .rows
    )
    # Truncate each queue after the document that reaches the source's target.
    finish_times = materialize(
        queues.filter("sent < target").withColumn(
            "finish", (col("sent") + size) / col("target")
        )
    )
    merged = OrderedGroups.of(finish_times, [], ["finish", "draw", "row_key"])
    merged = merged.add(used=sum_before(size), position=sum_before(lit(1))).rows
    budget = budget_share * targets.agg(sum_or_zero(col("source_size"))).first()[0]
    return merged.filter(col("used") + size <= budget).select(
        "row_key", "size", "epoch", "position"
    )
