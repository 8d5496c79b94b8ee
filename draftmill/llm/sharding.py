"""Stable, weighted sharding with rendezvous hashing (Thaler and Ravishankar, 1998).

Each record is scored against every shard and assigned to the highest-scoring one. A score depends only on the
record's key and the shard's index and weight. Adding a shard therefore only moves records into that shard, and
removing one only moves the records it held.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from draftmill.operators.ordering import with_row_number

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard `i` receives keys in proportion to `weights[i]`; weight 0 disables it.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is a valid key.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("shard weights must not be negative, and one must be positive")
    key_hash = xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key_hash, shard), 64 - _FRACTION_BITS)
        uniform = (hash_bits + 0.5) / 2**_FRACTION_BITS
        return struct((weight / -ln(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a consecutive 0-based row number within the shard, ordered by key.

    Rows are numbered in range partitions, so no single task has to sort a large shard or a hot key.

    Rows with equal or null keys share a shard and get consecutive slots, nulls first. Only the key affects the
    assignment. An empty input returns no rows, and existing `shard` or `slot` columns are replaced.
    """
    payload_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name in df.drop("shard", "slot").columns
    ]
    sharded_df = df.select(
        struct(*payload_cols).alias("row"),
        rendezvous_shard(col(key), weights).alias("shard"),
        col(key).alias("key"),
    )
    return with_row_number(sharded_df, ["shard"], ["key"], "slot", start=0).select(
        "row.*", "shard", "slot"
    )


def find_shard_moves(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows reassigned by a change in shard weights, with `from_shard` and `to_shard` columns."""
    shard_cols = {
        "from_shard": rendezvous_shard(col(key), old_weights),
        "to_shard": rendezvous_shard(col(key), new_weights),
    }
    return df.withColumns(shard_cols).filter("from_shard <> to_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet partitioned by `shard`, with one slot range per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
