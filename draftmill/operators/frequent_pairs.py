"""Exact co-occurrence counts for item pairs that share a minimum number of baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from draftmill.operators.joins import lookup_join
from draftmill.operators.selection import union_by_name, get_top_n_per_key
from draftmill.sources.scratch import materialize

# Approximate number of items per block when generating pairs. Larger baskets are split into tiles.
TILE_SIZE = 128


def find_frequent_pairs(
    entries: DataFrame,
    scope_col: str,
    basket_cols: Sequence[str],
    min_baskets: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the `item` pairs `a` < `b` that co-occur in at least `min_baskets` baskets within each scope.

    `entries` must be deduplicated, and is scanned several times. The result has `baskets_both`, `baskets_a` and
    `baskets_b`. Three optimizations limit the quadratic cost of large baskets without losing any pairs:

    1. Items in fewer than `min_baskets` baskets are pruned first.
    2. Pair generation skips each item's `min_baskets` - 1 largest oversized baskets, since any frequent pair also
       occurs in a smaller one. These deferred baskets are counted afterwards with a lookup.
    3. The remaining items of each basket are split into tiles.
    """
    item_key = [scope_col, "item"]
    basket_key = [scope_col, *basket_cols]
    item_supports = entries.groupBy(*item_key).agg(count("*").alias("baskets"))
    item_supports = materialize(item_supports.filter(col("baskets") >= min_baskets))
    frequent_entries = lookup_join(entries, item_supports, item_key, "left_semi")
    oversized_baskets = materialize(
        entries.groupBy(*basket_key).count().filter(col("count") > tile_size)
    )

    if oversized_baskets.isEmpty():
        pairs = _count_pairs_in_tiles(
            frequent_entries.withColumn("blocks", lit(1)), basket_key
        )
    else:
        oversized_entries = lookup_join(
            frequent_entries, oversized_baskets, basket_key, "inner"
        )
        deferred_entries = get_top_n_per_key(
            oversized_entries, item_key, [desc("count"), *basket_cols], min_baskets - 1
        )
        deferred_entries = materialize(deferred_entries.select(*basket_key, "item"))
        entries_to_pair = materialize(
            frequent_entries.join(deferred_entries, [*basket_key, "item"], "left_anti")
        )
        block_counts = entries_to_pair.groupBy(*basket_key).agg(
            ceil(count("*") / tile_size).alias("blocks")
        )
        partial_counts = materialize(
            _count_pairs_in_tiles(
                lookup_join(entries_to_pair, block_counts, basket_key), basket_key
            )
        )
        pairs = _add_deferred_counts(
            partial_counts, deferred_entries, oversized_entries, basket_key
        )

    pairs = pairs.filter(col("baskets_both") >= min_baskets)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_supports.toDF(scope_col, side, f"baskets_{side}"),
            [scope_col, side],
        )
    return pairs


def _count_pairs_in_tiles(entries: DataFrame, basket_key: Sequence[str]) -> DataFrame:
    """Count item pairs by hashing each basket's items into `blocks` blocks, with one tile per pair of blocks."""
    scope_col = basket_key[0]
    replicated_entries = entries.withColumn(
        "block", pmod(xxhash64("item"), "blocks")
    ).withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
    low_block = least("block", "partner")
    high_block = greatest("block", "partner")
    tiles = replicated_entries.groupBy(
        *basket_key, low_block.alias("low"), high_block.alias("high")
    ).agg(
        collect_list(when(col("block") == low_block, col("item"))).alias("lows"),
        collect_list(when(col("block") == high_block, col("item"))).alias("highs"),
    )
    pairs = tiles.withColumn("x", explode("lows")).withColumn("y", explode("highs"))
    return (
        pairs.filter("low < high OR x < y")
        .groupBy(scope_col, least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(count("*").alias("baskets_both"))
    )


def _add_deferred_counts(
    partial_counts: DataFrame,
    deferred_entries: DataFrame,
    oversized_entries: DataFrame,
    basket_key: Sequence[str],
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were deferred for at least one of them."""
    scope_col = basket_key[0]
    pair_key = [scope_col, "a", "b"]
    candidates = union_by_name(
        partial_counts.join(
            deferred_entries.withColumnRenamed("item", side), [scope_col, side]
        ).select(*basket_key, "a", "b", col(other_side).alias("item"))
        for side, other_side in ("ab", "ba")
    )
    shared_baskets = (
        candidates.join(oversized_entries, [*basket_key, "item"], "left_semi")
        .drop("item")
        .distinct()
    )
    counts = partial_counts.union(shared_baskets.select(*pair_key, lit(1)))
    return counts.groupBy(*pair_key).agg(F.sum("baskets_both").alias("baskets_both"))
