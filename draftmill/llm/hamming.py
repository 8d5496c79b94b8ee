"""Hamming distance self-join of signatures using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Signatures are split into enough chunks that any pair within the radius has at least one chunk with no more than
the allowed number of mismatches. For each combination of mismatch positions in a chunk, the remaining symbols are
hashed into a bucket key. By the pigeonhole principle, every pair within the radius then shares a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, size, zip_with

from draftmill.llm.arrays import list_array_to_matrix
from draftmill.operators.joins import lookup_join
from draftmill.sources.scratch import materialize, release

_BUCKET_ENTRY_SCHEMA = "bucket long, node long"
_FLAGGED_ENTRY_SCHEMA = f"{_BUCKET_ENTRY_SCHEMA}, overfull boolean"


@dataclass(frozen=True)
class HammingJoin:
    """Join result: `pairs` holds every pair (a < b) within the radius, unless both nodes are in `crowded`.

    `crowded` holds the nodes with a bucket too large for pairwise comparison, as in a large cluster of near
    duplicates. They are returned separately so that the caller can link them without enumerating their pairs.
    """

    pairs: DataFrame
    crowded: DataFrame


@dataclass(frozen=True)
class MultiIndex:
    """Finds pairs of signatures of length `symbols` that differ in at most `radius` positions."""

    symbols: int
    radius: int
    chunk_errors: int = 1
    max_bucket: int = 16

    def masks(self) -> list[list[int]]:
        """Return the positions that must match, for each chunk and each combination of mismatches in it."""
        chunks = np.array_split(
            np.arange(self.symbols), self.radius // (self.chunk_errors + 1) + 1
        )
        return [
            list(mask)
            for chunk in chunks
            for mask in combinations(chunk, max(len(chunk) - self.chunk_errors, 0))
        ]

    def join(self, signatures: DataFrame) -> HammingJoin:
        """Self-join materialized `(node, signature)` rows. Nodes must be unique."""
        signatures = signatures.select("node", "signature")
        entries = signatures.mapInArrow(
            partial(_generate_bucket_entries, self.masks(), self.symbols),
            _BUCKET_ENTRY_SCHEMA,
        )
        # Adding the node to the partition key splits hot buckets. Nearly all entries are singletons, dropped here.
        sorted_entries = entries.repartitionByRange(
            "bucket", "node"
        ).sortWithinPartitions("bucket")
        entries = materialize(
            sorted_entries.mapInArrow(
                partial(_drop_singleton_buckets, self.max_bucket), _FLAGGED_ENTRY_SCHEMA
            )
        )

        # Flagged entries skip the joins, so an oversized bucket contributes only small fragments at batch boundaries.
        unflagged = entries.filter("NOT overfull").drop("overfull")
        oversized_buckets = (
            entries.groupBy("bucket").count().filter(col("count") > self.max_bucket)
        )
        fragments = lookup_join(unflagged, oversized_buckets, ["bucket"], "left_semi")
        crowded_nodes = materialize(
            entries.filter("overfull")
            .select("node")
            .union(fragments.select("node"))
            .distinct()
        )
        collisions = unflagged.join(crowded_nodes, "node", "left_anti").join(
            unflagged.toDF("bucket", "other"), "bucket"
        )
        pairs = (
            collisions.filter("node <> other")
            .selectExpr("least(node, other) a", "greatest(node, other) b")
            .distinct()
        )
        candidates = pairs.join(signatures.toDF("a", "first"), "a").join(
            signatures.toDF("b", "second"), "b"
        )
        distance = size(
            array_remove(zip_with("first", "second", lambda x, y: x == y), True)
        )
        pairs = materialize(candidates.filter(distance <= self.radius).select("a", "b"))
        release(entries)
        return HammingJoin(pairs, crowded_nodes)


def _generate_bucket_entries(
    masks: list[list[int]], symbols: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket key per node and mask, computed by hashing the mask and the symbols it selects."""
    coefficients = np.random.default_rng(0).integers(
        -(2**63), 2**63, (len(masks), symbols + 1)
    )
    for batch in batches:
        signatures = list_array_to_matrix(batch["signature"], symbols)
        for mask, mask_coeffs in zip(masks, coefficients):
            yield pa.record_batch(
                {
                    "bucket": signatures[:, mask] @ mask_coeffs[mask] + mask_coeffs[-1],
                    "node": batch["node"],
                }
            )


def _drop_singleton_buckets(
    max_bucket: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop single-entry buckets from input sorted by bucket, always keeping entries at batch boundaries.

    Entries are flagged `overfull` if their bucket has more than `max_bucket` entries in the current batch alone.
    """
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        same_bucket = np.ones(len(buckets) + 1, bool)
        same_bucket[1:-1] = buckets[1:] == buckets[:-1]
        bucket_sizes = np.diff(
            np.flatnonzero(~same_bucket), prepend=0, append=len(buckets)
        )
        is_oversized = np.repeat(bucket_sizes > max_bucket, bucket_sizes)
        flagged_batch = pa.record_batch(
            {"bucket": batch["bucket"], "node": batch["node"], "overfull": is_oversized}
        )
        yield flagged_batch.filter(same_bucket[:-1] | same_bucket[1:])
