"""Approximate nearest neighbour search with multi-probe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

Each hash table quantises several Gaussian projections into slots, which together identify a bucket. A neighbour
outside the query's bucket most likely lies across the slot boundaries closest to the query, so the search also
probes the buckets across those boundaries in order of probability. Candidates from all tables are merged and
ranked by exact distance.

Rows are hash-partitioned by id into index shards, and queries into blocks. Each task searches one shard for one
block, so large buckets are spread across all shards and need no size cap (Sundaram et al., 2013).
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from draftmill.llm.arrays import list_array_to_matrix, expand_ranges
from draftmill.operators.selection import get_top_n_per_key
from draftmill.sources.scratch import materialize, stores_result

SHARD_VALUES = 1 << 20
MAX_PROBES = 256

_SEARCH_RESULT_SCHEMA = "query_id long, id long, score double"
_INITIAL_BUCKET_WIDTH = 2.5
_HASH_BATCH_SIZE = 2048


@dataclass(frozen=True)
class HashTables:
    """LSH tables, each with `projections` projections of slot width `width`. Queries check `probes` buckets per table."""

    dimensions: int
    width: float
    probes: int = MAX_PROBES
    tables: int = 32
    projections: int = 16
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Bucket ids are distinct across tables."""
        batches = np.array_split(vectors, len(vectors) // _HASH_BATCH_SIZE + 1)
        return np.concatenate(
            [self._numbered(self._positions(batch)) for batch in batches]
        )

    def visits(self, query: np.ndarray) -> np.ndarray:
        """Return each table's probe sequence: bucket ids ordered by their probability of containing a neighbour."""
        positions = self._positions(query[None])
        fractions = positions[0] % 1
        multipliers = self._draws[2]
        boundary_order = np.argsort(np.hstack([fractions, 1 - fractions]), axis=1)
        bucket_deltas = np.take_along_axis(
            np.hstack([-multipliers, multipliers]), boundary_order, axis=1
        )
        return self._numbered(positions).T + bucket_deltas @ self.perturbations.T

    @cached_property
    def perturbations(self) -> np.ndarray:
        """A mask of the boundaries each probe crosses, with one row per probe and the nearest boundary first.

        Perturbation sets are popped from a min-heap keyed on their expected sum of squared distances, which is
        independent of the query. A probe never crosses both boundaries of the same slot.
        """
        slots = self.projections
        rank = np.arange(1, self.projections + 1)
        near_scores = rank * (rank + 1) / (4 * (slots + 1) * (slots + 2))
        expected_scores = np.concatenate(
            [near_scores, (1 - rank / (slots + 1) + near_scores)[::-1]]
        )
        probe_sets = [[]]
        heap = [(expected_scores[0], [0])]
        while heap and len(probe_sets) < self.probes:
            _, boundaries = heapq.heappop(heap)
            if not any(
                2 * slots - 1 - boundary in boundaries for boundary in boundaries
            ):
                probe_sets.append(boundaries)
            if (next_boundary := boundaries[-1] + 1) < 2 * slots:
                for successor in (
                    [*boundaries[:-1], next_boundary],
                    [*boundaries, next_boundary],
                ):
                    heapq.heappush(heap, (expected_scores[successor].sum(), successor))
        return np.array(
            [
                [boundary in boundaries for boundary in range(2 * slots)]
                for boundaries in probe_sets
            ],
            np.int64,
        )

    @cached_property
    def _draws(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The random projection directions, their offsets, and the multipliers that hash slots into a bucket id."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        directions = rng.normal(size=(self.dimensions, math.prod(shape)))
        return directions, rng.random(shape), rng.integers(-(2**63), 2**63, shape)

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        directions, offsets, _ = self._draws
        positions = (vectors @ directions / self.width).reshape(
            len(vectors), *offsets.shape
        ) + offsets
        return positions.clip(-(2.0**62), 2.0**62)

    def _numbered(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self._draws[2]).sum(
            axis=2
        ) + np.arange(self.tables)


@dataclass(frozen=True)
class VectorIndex:
    """A searchable index of materialized `(id, vector)` rows.

    Rows are excluded if the id is null, or if the vector is null, is all zeros, has a null or non-finite component
    or differs from the most common length. Duplicate ids keep the minimum vector. Other columns are ignored.
    """

    rows: DataFrame
    dimensions: int
    size: int
    shard_values: int = SHARD_VALUES

    @classmethod
    def of(
        cls, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding"
    ) -> VectorIndex:
        valid_df = materialize(_get_valid_vectors(vectors, key, vector))
        length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimensions, size = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        return cls(valid_df.filter(F.size("vector") == dimensions), dimensions, size)

    def tune(
        self, k: int, recall: float = 0.98, sample_size: int = 100, seed: int = 0
    ) -> HashTables:
        """Return hash tables with the fewest probes that reach the target recall@k on `sample_size` rows.

        Ground truth comes from an exact search over all rows. The slot width starts small and grows until the
        target is reached within `MAX_PROBES` probes.
        """
        sample_df = materialize(
            self.rows.orderBy(xxhash64("id", lit(seed)), "id").limit(sample_size)
        )
        ground_truth = self._nearest(sample_df, k, None).join(
            broadcast(sample_df.toDF("query_id", "query")), "query_id"
        )
        ground_truth = self.rows.join(broadcast(ground_truth), "id").toArrow()
        queries, neighbours = (
            list_array_to_matrix(ground_truth[name], self.dimensions)
            for name in ("query", "vector")
        )
        distances = ground_truth["score"].to_numpy()
        distances = distances[np.isfinite(distances) & (distances > 0)]
        if not len(distances):
            return HashTables(self.dimensions, 1.0, seed=seed)
        tables = HashTables(
            self.dimensions,
            _INITIAL_BUCKET_WIDTH * float(np.median(distances)),
            seed=seed,
        )
        for attempt in count(1):
            hits = [
                tables.visits(query) == buckets[:, None]
                for query, buckets in zip(queries, tables.buckets(neighbours))
            ]
            recall_by_probe = np.logical_or.accumulate(
                np.any(hits, axis=1), axis=1
            ).mean(axis=0)
            if recall_by_probe[-1] >= recall:
                return replace(
                    tables, probes=int(np.argmax(recall_by_probe >= recall)) + 1
                )
            tables = replace(tables, width=tables.width * 1.1**attempt)

    @stores_result
    def search(
        self,
        queries: DataFrame,
        k: int,
        tables: HashTables | None,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's `k` nearest candidates: `query_id`, 1-based `rank`, the id and the distance as `score`.

        The row with the query's own id is excluded, and ties go to the smaller id. Queries are validated and
        deduplicated like the indexed rows. A query with fewer than `k` candidates falls back to exact search, as do
        all queries if `tables` is None. An empty index or query set returns no rows.
        """
        queries = materialize(
            _get_valid_vectors(queries, key, vector).filter(
                F.size("vector") == self.dimensions
            )
        )
        results = materialize(self._nearest(queries, k, tables))
        complete_ids = results.filter(col("rank") == k).select("query_id")
        fallback_df = materialize(
            queries.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        if not fallback_df.isEmpty():
            results = results.join(complete_ids, "query_id", "left_semi").unionByName(
                self._nearest(fallback_df, k, None)
            )
        return results.select("query_id", "rank", col("id").alias(key), "score")

    def _nearest(
        self, queries: DataFrame, k: int, tables: HashTables | None
    ) -> DataFrame:
        dimensions = self.dimensions
        partition_size = max(self.shard_values // max(self.dimensions, 32), 1)
        num_partitions = {
            "shard": self.size // partition_size + 1,
            "block": queries.count() // partition_size + 1,
        }

        def partition_and_replicate(
            df: DataFrame, partition_col: str, replica_col: str
        ):
            partition_id = pmod(
                xxhash64("id"), lit(num_partitions[partition_col])
            ).cast("int")
            replica_id = explode(sequence(lit(0), lit(num_partitions[replica_col] - 1)))
            return (
                df.withColumn(partition_col, partition_id)
                .withColumn(replica_col, replica_id)
                .groupBy("shard", "block")
            )

        cogrouped = partition_and_replicate(self.rows, "shard", "block").cogroup(
            partition_and_replicate(queries, "block", "shard")
        )
        candidates = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, dimensions, k, tables),
            _SEARCH_RESULT_SCHEMA,
        )
        return get_top_n_per_key(candidates, ["query_id"], ["score", "id"], k, "rank")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Index all vectors, tune the hash tables and run the queries by Euclidean distance. See `VectorIndex`."""
    index = VectorIndex.of(vectors, key, vector)
    return index.search(queries, k, index.tune(k), key, vector)


def _get_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _search_shard(
    shard: pa.Table, block: pa.Table, dimensions: int, k: int, tables: HashTables | None
) -> pa.Table:
    """Return the `k` nearest candidates in a shard for each query in a block."""
    ids = shard["id"].to_numpy()
    vectors = list_array_to_matrix(shard["vector"], dimensions).astype(np.float64)
    if tables:
        buckets = tables.buckets(vectors).ravel()
        order = np.argsort(buckets)
        buckets = buckets[order]
        row_indices = order // tables.tables
    results = [(ids[:0], ids[:0], np.empty(0))]
    for query_id, query in zip(
        block["id"].to_numpy(),
        list_array_to_matrix(block["vector"], dimensions).astype(np.float64),
    ):
        is_candidate = np.full(len(ids), tables is None)
        if tables:
            probes = np.sort(tables.visits(query), axis=None)
            _, entries = expand_ranges(
                np.searchsorted(buckets, probes),
                np.searchsorted(buckets, probes, "right"),
            )
            is_candidate[row_indices[entries]] = True
        candidates = np.flatnonzero(is_candidate & (ids != query_id))
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        if len(candidates) > k:
            within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
            candidates = candidates[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort([ids[candidates], distances])[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "id", "score"],
    )
