"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from draftmill.sources.scratch import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 8 * 1024 * 1024

# Join keys with more matches per row than this are salted across several tasks.
PARTNERS_PER_TASK = 100


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a lookup table that grows with the data, typically one row per key, to rows that may have skewed keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. A
    lookup just aggregated by the join keys does not, which would leave each hot key in a single task. A null-safe
    comparison on the last key forces a separate shuffle for the join, so skew handling always applies.
    List the keys from coarse to fine. Rows are sorted by the last key first, which resolves most comparisons.
    """
    finest_key = keys[-1]
    if not nulls_match:
        lookup = lookup.filter(f"`{finest_key}` IS NOT NULL")
    key_aliases = {key: f"_lookup_{key}" for key in reversed(keys)}
    condition = " AND ".join(
        f"`{key}` {'<=>' if nulls_match or key == finest_key else '='} `{alias}`"
        for key, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def try_broadcast(rows: DataFrame) -> DataFrame | None:
    """Eagerly collect the rows and mark them for broadcast, or return None if they exceed the row or byte limit."""
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return None
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate a summary and mark it for broadcast if it is small; otherwise return it unchanged.

    Spark cannot tell at planning time that a per-run aggregate is tiny, and would first shuffle the large side
    on those low-cardinality keys.
    """
    return try_broadcast(rows) or rows


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a summary that is expected to be small, using a broadcast with a skew-aware shuffle join as fallback."""
    return lookup_join(rows, broadcast_if_small(summary), keys, how, nulls_match)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be duplicated on both sides, salting the hot keys.

    AQE detects skew by input size, so it misses keys with small input but high fan-out. These keys are found by
    counting first. Their right rows are salted, and their left rows are replicated for every salt value.
    """
    hot_keys = (
        right.groupBy(*keys).count().filter(col("count") > PARTNERS_PER_TASK).dropna()
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(col("count") / PARTNERS_PER_TASK), lit(num_partitions))
    hot_keys = broadcast_if_small(
        materialize(hot_keys.select(*keys, num_salts.alias("_parts")))
    )
    unsalted_matches = left.join(
        lookup_join(right, hot_keys, keys, "left_anti"), list(keys)
    )
    left, right = (lookup_join(side, hot_keys, keys, "inner") for side in (left, right))
    # Duplicate rows differ only by position, so materialize the salts to keep them stable across task retries.
    salted_right = materialize(
        right.withColumn(
            "_part", pmod(xxhash64(monotonically_increasing_id()), "_parts")
        )
    )
    replicated_left = left.withColumn(
        "_part", explode(sequence(lit(0), col("_parts") - 1))
    )
    # An explicit partition count stops AQE from coalescing the small inputs back into one task.
    replicated_left, salted_right = (
        side.drop("_parts").repartition(num_partitions, *keys, "_part")
        for side in (replicated_left, salted_right)
    )
    return unsalted_matches.union(
        replicated_left.join(salted_right, [*keys, "_part"]).drop("_part")
    )


def aggregate_membership_flags(
    rows: DataFrame, keys: Sequence[str], label_col: str, flags: dict[str, str]
) -> DataFrame:
    """Return one row per key, with a 0/1 membership column for each list. `flags` maps labels to column names.

    A single aggregation replaces one join per list, so duplicate keys in a list cannot cause fan-out.
    """
    matching_df = rows.filter(col(label_col).isin(*flags))
    return matching_df.groupBy(*keys).agg(
        *(
            F.max((col(label_col) == label).cast("int")).alias(flag_col)
            for label, flag_col in flags.items()
        )
    )
