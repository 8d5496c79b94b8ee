"""Connected components of a document graph."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from draftmill.operators.graphs import connected_components

EDGE_SCHEMA = "a long, b long"

# Number of Arrow batches of edges to contract at a time.
_BATCHES_PER_CONTRACTION = 100


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each `node` to its `component`, identified by its smallest node. Roots have no row.

    Each task first contracts its own edges locally, which saves most iterations of the distributed algorithm.
    """
    rebalanced_df = edges_df.selectExpr("greatest(a, b) a", "least(a, b) b").hint(
        "rebalance", "b"
    )
    # Sort for determinism, so that a retried task returns exactly the same edges.
    return connected_components(
        rebalanced_df.sortWithinPartitions("b", "a").mapInArrow(
            _contract_partition_edges, EDGE_SCHEMA
        )
    )


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return edges with the same connectivity, linking each node only to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        yield contract_to_stars(edges["a"].to_numpy(), edges["b"].to_numpy())
