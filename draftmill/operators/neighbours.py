"""Approximate nearest-neighbour search for low-dimensional vectors, with cost linear in the row count.

Each group's points are sorted along several randomly rotated and shifted Z-order curves, then split into
equal-sized leaves. Nearby points usually share a leaf on at least one curve. Leaves are assigned by rank,
so dense regions and duplicate points cannot skew leaf sizes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    expr,
    flatten,
    posexplode,
    sort_array,
)
from pyspark.sql.types import StructType

from draftmill.operators.joins import join_summary
from draftmill.operators.ordering import with_row_number

# These defaults give about 95% recall on a million points in 7 dimensions.
NUM_CURVES = 6
LEAF_SIZE = 1024

# Number of points compared against their leaf at a time, so the distance matrix fits in the CPU cache.
_BLOCK_SIZE = 64

_SEARCH_RESULT_SCHEMA = (
    "id bigint, found array<struct<distance: double, neighbor_id: bigint>>"
)


def nearest_neighbours(
    points: DataFrame,
    group: str,
    k: int,
    num_curves: int = NUM_CURVES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find `k` neighbours in the same group for each `id` and `vector`, as `place`, `neighbor_id`, `distance`.

    Distances are exact. The search is also exact for groups with fewer than two leaves.
    """
    schema = (
        StructType(list(points.schema)).add("curve", "integer").add("z_key", "binary")
    )
    z_keys_df = points.mapInArrow(
        lambda batches: _compute_curve_positions(batches, num_curves), schema
    )
    ranked_df = with_row_number(
        z_keys_df, [group, "curve"], ["z_key", "id"], "rank", start=0
    )
    leaves_df = join_summary(ranked_df, points.groupBy(group).count(), [group]).select(
        group,
        "curve",
        "id",
        "vector",
        expr(f"rank * greatest(count DIV {leaf_size}, 1) DIV count AS leaf"),
    )
    candidates_df = leaves_df.groupBy(group, "curve", "leaf").applyInArrow(
        lambda leaf: _search_leaf(leaf, k), _SEARCH_RESULT_SCHEMA
    )
    top_k = F.slice(sort_array(array_distinct(flatten(collect_list("found")))), 1, k)
    neighbours_df = (
        candidates_df.groupBy("id")
        .agg(top_k.alias("best"))
        .select("id", posexplode("best"))
    )
    return neighbours_df.selectExpr(
        "id", "pos + 1 AS place", "col.neighbor_id", "col.distance"
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_curve_positions(
    batches: Iterator[pa.RecordBatch], num_curves: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = _to_matrix(batch["vector"])
        num_points, num_dims = vectors.shape
        for curve in range(num_curves):
            rng = np.random.default_rng(curve)
            rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
            shifted = vectors @ rotation + rng.uniform(1024, 3072, num_dims)
            quantized = np.clip(shifted * 2**20, 0, 2**32 - 1).astype(">u4")
            bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
                num_points, num_dims, 32
            )
            key_bytes = np.packbits(
                bits.transpose(0, 2, 1).reshape(num_points, -1), axis=1
            )
            z_keys = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(key_bytes.shape[1]),
                num_points,
                [None, pa.py_buffer(key_bytes.tobytes())],
            )
            curve_batch = batch.append_column(
                "curve", pa.array(np.full(num_points, curve, np.int32))
            )
            yield curve_batch.append_column("z_key", z_keys.cast(pa.binary()))


def _search_leaf(leaf: pa.Table, k: int) -> pa.Table:
    """Find each point's `k` nearest neighbours within one leaf by brute force."""
    leaf = leaf.sort_by("id")
    ids = leaf["id"].to_numpy()
    vectors = _to_matrix(leaf["vector"].combine_chunks())
    k = min(k, len(ids) - 1)
    centred = vectors - np.median(vectors, axis=0)
    squared_norms = (centred**2).sum(axis=1)
    scaled_transpose = np.ascontiguousarray(-2 * centred.T)
    neighbour_indices = np.empty((len(ids), k), int)
    for start in range(0, len(ids), _BLOCK_SIZE):
        partial_distances = centred[start : start + _BLOCK_SIZE] @ scaled_transpose
        partial_distances += squared_norms
        block_indices = np.arange(len(partial_distances))
        partial_distances[block_indices, start + block_indices] = np.inf
        for rank in range(k):
            neighbour_indices[start + block_indices, rank] = closest = (
                partial_distances.argmin(axis=1)
            )
            partial_distances[block_indices, closest] = np.inf
    distances = np.sqrt(
        ((vectors[neighbour_indices] - vectors[:, None]) ** 2).sum(axis=2)
    )
    pairs = pa.StructArray.from_arrays(
        [distances.ravel(), ids[neighbour_indices].ravel()], ["distance", "neighbor_id"]
    )
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * k
    return pa.table({"id": ids, "found": pa.ListArray.from_arrays(offsets, pairs)})
