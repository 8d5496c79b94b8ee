"""Exact similarity edges for sets in oversized buckets of the signature index, without enumerating all pairs.

Oversized buckets have two causes, each handled in linear time:

- Unrelated documents share a passage. Similar sets must share one of their *rarest* shingles (prefix filtering:
  Bayardo, Ma and Srikant, 2007; Xiao et al., 2008). Grouping by those shingles splits the bucket into candidate
  groups (`family`) and prunes the unrelated documents.
- One text has many near duplicates. Each group member is compared with the group's representative (`centre`), and
  those that match it (`settled`) are already connected.

The remaining members are compared with their entire group, in bounded-size tiles that return only spanning
edges. Only this last step is quadratic, in the number of near duplicates that just fail to match the representative.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from draftmill.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    contract_to_stars,
)
from draftmill.llm.minhash import SimilarityConfig
from draftmill.operators.joins import lookup_join
from draftmill.sources.scratch import materialize, stores_result

# Approximate number of shingles per block. Each set adds a fixed overhead, which also bounds the sets per block.
BLOCK_SHINGLES = 1 << 20
_SHINGLES_PER_SET = 768
_SHINGLES_PER_CHUNK = 2048


@stores_result
def crowd_links(
    sets: DataFrame, resemblance: SimilarityConfig, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return edges `(a, b)` with the same connectivity as all similar pairs of materialized `(node, shingles)` rows."""
    members_df = materialize(
        sets.join(_assign_candidate_groups(sets, resemblance), "node")
    )
    representatives_df = members_df.groupBy("family").agg(
        F.max(struct("centrality", "node", "shingles")).alias("centre")
    )
    is_matched = resemblance.holds(col("shingles"), col("centre.shingles")).alias(
        "settled"
    )
    members_df = lookup_join(members_df, representatives_df, ["family"], "inner")
    members_df = materialize(
        members_df.select(
            "family", "node", "shingles", col("centre.node").alias("centre"), is_matched
        )
    )
    tiles = _assign_tiles(members_df, block_shingles).groupBy("family", "low", "high")
    tile_edges_df = tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, resemblance), EDGE_SCHEMA
    )
    return tile_edges_df.union(members_df.filter("settled").select("node", "centre"))


def _assign_candidate_groups(
    sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return each candidate `node` with its group (`family`) and `centrality` in it. No edge crosses groups."""
    shingles_df = sets.select(
        "node",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_df = lookup_join(
        shingles_df,
        shingles_df.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    profiles_df = shared_df.groupBy("node", "size").agg(
        sort_array(collect_list(struct("count", "shingle")))["shingle"].alias("rarest"),
        (F.sum("count") / sqrt("size")).alias("centrality"),
    )
    # The overlap of two sets is bounded by the number of shingles remaining from their first common shingle onward.
    numerator, denominator = resemblance.ratio
    prefix_length = expr(
        f"size(rarest) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1"
    ).cast("int")
    profiles_df = profiles_df.filter(prefix_length > 0).withColumns(
        {"rest": size("rarest"), "rarest": F.slice("rarest", 1, prefix_length)}
    )
    profiles_df = materialize(profiles_df)

    prefixes_df = profiles_df.select(
        "node", "size", "rest", posexplode("rarest").alias("place", "shingle")
    )
    hubs_df = prefixes_df.groupBy("shingle").agg(
        F.min("node").alias("hub"), F.min("size").alias("least_size")
    )
    is_candidate = resemblance.reached(
        expr("bigint(rest - place)"), col("size") + col("least_size")
    )
    edges_df = lookup_join(prefixes_df, hubs_df, ["shingle"], "inner").filter(
        is_candidate
    )
    edges_df = materialize(edges_df.select("node", "hub").distinct())
    assigned_df = profiles_df.join(edges_df, "node", "left_semi").join(
        find_connected_components(edges_df.toDF("a", "b")), "node", "left"
    )
    return assigned_df.select(
        "node", coalesce("component", "node").alias("family"), "centrality"
    )


def _assign_tiles(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each member to every tile `(family, low, high)` of its `block`. No tile pairs two `settled` blocks."""
    is_matched = col("settled")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, size("shingles") + _SHINGLES_PER_SET))
            / block_shingles
        )

    block_counts_df = members_df.groupBy("family").agg(
        count_blocks(~is_matched).alias("open"),
        count_blocks(is_matched).alias("closed"),
    )
    hash_bucket = partial(pmod, xxhash64("node"))
    block = when(is_matched, col("open") + hash_bucket("closed")).otherwise(
        hash_bucket("open")
    )
    paired_blocks = sequence(
        lit(0), col("open") + when(is_matched, 0).otherwise(col("closed")) - 1
    )
    replicated_df = lookup_join(
        members_df, block_counts_df.filter("open > 0"), ["family"], "inner"
    ).select(
        "family",
        "node",
        "shingles",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    return replicated_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _find_tile_edges(tile: pa.Table, resemblance: SimilarityConfig) -> pa.Table:
    """Find spanning edges for a tile's two blocks, computing set overlaps by multiplying membership matrices."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, doc_freqs = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    shared_idx = shared_idx[np.argsort(shingle_ids[shared_idx])]
    rows = np.repeat(np.arange(len(nodes)), sizes)[shared_idx]
    columns = np.cumsum(doc_freqs > 1)[shingle_ids[shared_idx]] - 1

    overlaps = np.zeros((len(low_rows), len(high_rows)), np.int64)
    width = np.count_nonzero(doc_freqs > 1)
    for start in range(0, width, _SHINGLES_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_CHUNK]))
        membership = np.zeros(
            (len(nodes), min(_SHINGLES_PER_CHUNK, width - start)), np.float32
        )
        membership[rows[chunk], columns[chunk] - start] = 1
        overlaps += (membership[low_rows] @ membership[high_rows].T).astype(np.int64)
    low_idx, high_idx = np.nonzero(
        resemblance.reached(overlaps, sizes[low_rows, None] + sizes[high_rows])
    )
    return pa.Table.from_batches(
        [contract_to_stars(nodes[low_rows[low_idx]], nodes[high_rows[high_idx]])]
    )
