"""Exact edit distance joins that use blocking keys to avoid a cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from draftmill.operators.selection import union_by_name
from draftmill.sources.scratch import materialize

# Texts up to this length are indexed by their deletion variants, whose count grows polynomially with length.
MAX_SHORT_TEXT_LENGTH = 48

# A segment is used as a join key only if at most this many indexed texts share it.
COMMON_SEGMENT_THRESHOLD = 16


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return every pair of a left `text` and a right `other` within `max_distance` edits, with its `distance`.

    Matching short texts become equal after at most `max_distance` deletions from each, which yields few false
    positives. Long texts are split into `max_distance` + 1 segments, at least one of which must be unedited.
    """
    pairs = generate_candidate_pairs(left, right, max_distance).withColumn(
        "distance", levenshtein("text", "other", max_distance)
    )
    return pairs.filter(col("distance") >= 0).distinct()


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return the candidate (`text`, `other`) pairs for `edit_distance_join` to verify, possibly with duplicates.

    Frequent segments, such as a common prefix, are not used directly as join keys. The edits must then be in the
    remaining text (`rest`), which is keyed in the same way until it is short or its segments are rare.
    """
    probes, index = (
        df.select(name, col(name).alias("rest"), lit(0).alias("key"))
        for df, name in ((left, "text"), (right, "other"))
    )
    length, join_inputs = F.length("rest"), []
    while True:
        short_probes = probes.filter(length <= MAX_SHORT_TEXT_LENGTH + max_distance)
        short_index = index.filter(length <= MAX_SHORT_TEXT_LENGTH)
        join_inputs.append(
            (
                _generate_deletion_keys(short_probes, max_distance),
                _generate_deletion_keys(short_index, max_distance),
            )
        )
        probes = _generate_segment_keys(
            probes.filter(length > MAX_SHORT_TEXT_LENGTH - max_distance),
            max_distance + 1,
            slack=max_distance,
        )
        index = _generate_segment_keys(
            index.filter(length > MAX_SHORT_TEXT_LENGTH), max_distance + 1, slack=0
        )
        hot_keys = materialize(
            index.groupBy("key")
            .count()
            .filter(col("count") > COMMON_SEGMENT_THRESHOLD)
            .select("key")
        )
        if hot_keys.isEmpty():
            join_inputs.append((probes, index))
            break
        join_inputs.append((probes, index.join(hot_keys, "key", "left_anti")))
        probes, index = (
            materialize(side.join(hot_keys, "key", "left_semi").distinct())
            for side in (probes, index)
        )
    probes, index = (
        union_by_name(df.drop("rest") for df in side) for side in zip(*join_inputs)
    )
    # Force a sort-merge join: the planner's size estimates ignore the explode, so it might broadcast a large side.
    return probes.hint("merge").join(index, "key").select("text", "other")


def _generate_deletion_keys(df: DataFrame, max_deletions: int) -> DataFrame:
    # Partitions are sized before the explode, so repartition to use every core even when the input is small.
    variants = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "rest"
    ).withColumn("at", lit(1))
    for _ in range(max_deletions):
        # Deletions are applied left to right. The position past the end means no further deletion.
        variants = variants.withColumn(
            "at", explode(sequence(col("at"), F.length("rest") + 1))
        )
        variants = variants.withColumn("rest", overlay("rest", lit(""), "at", 1))
    return variants.withColumn("key", xxhash64("key", "rest")).drop("at")


def _generate_segment_keys(df: DataFrame, num_segments: int, slack: int) -> DataFrame:
    """Hash each segment into `key` and remove it from `rest`, for length and position offsets up to `slack`."""
    offsets = sequence(lit(-slack), lit(slack))
    segments = (
        df.withColumn("growth", explode(offsets))
        .withColumn("shift", explode(offsets))
        .withColumn("piece", explode(lit(list(range(num_segments)))))
    )
    length = F.length("rest") + col("growth")
    width = floor(length / num_segments).cast("int")
    start = col("piece") * width + col("shift") + 1
    # At least one unedited segment has no more edits than segments before it, and likewise after it (Li et al., 2011).
    edits_before = F.abs("shift")
    edits_after = F.abs(col("shift") + col("growth"))
    segments = segments.filter(
        (edits_before <= col("piece"))
        & (edits_after <= num_segments - 1 - col("piece"))
    )
    key = xxhash64("key", length, "piece", substring("rest", start, width))
    return segments.withColumns(
        {"key": key, "rest": overlay("rest", lit(""), start, width)}
    ).select(df.columns)


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges `(a, b)` that connect two of the distinct texts if and only if a chain of single edits does.

    Texts that differ only at one position form a clique, so each is linked to a single representative: the text
    with that position deleted if it exists, otherwise the minimum. This keeps the edge count linear in the input.
    """
    variants = texts.withColumn("at", explode(sequence(lit(1), F.length("text") + 1)))
    variants = variants.withColumn(
        "rest", overlay("text", lit(""), "at", 1)
    ).repartition("rest")
    # Each window partition has at most one text per position and alphabet character, regardless of table size.
    deletion_match = F.max(when(col("text") == col("rest"), col("text"))).over(
        Window.partitionBy("rest")
    )
    min_text = F.min("text").over(Window.partitionBy("rest", "at"))
    return variants.select(
        col("text").alias("a"), coalesce(deletion_match, min_text).alias("b")
    ).filter("a <> b")
