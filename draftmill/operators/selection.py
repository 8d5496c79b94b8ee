"""Per-key row selection, deduplication and DataFrame unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from draftmill.operators.joins import try_broadcast, lookup_join
from draftmill.operators.ordering import with_row_number

# Up to this limit Spark prunes each group in every map task, before the shuffle.
GROUP_LIMIT_THRESHOLD = 1000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    For `n` up to `GROUP_LIMIT_THRESHOLD`, each map task shuffles at most `n` rows per key, regardless of skew.
    As in `lookup_join`, sorting is fastest with keys listed from coarsest to finest.
    """
    if n > GROUP_LIMIT_THRESHOLD:
        ranked_df = with_row_number(rows, keys, order, rank_col)
    else:
        window = Window.partitionBy(*reversed(keys)).orderBy(*order)
        ranked_df = rows.withColumn(rank_col, row_number().over(window))
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value."""
    return get_top_n_per_key(rows, keys, order, 1, "_first").drop("_first")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows with the maximum `version_col` for their key, without shuffling a whole key to one task."""
    latest_versions_df = rows.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return lookup_join(
        rows, latest_versions_df, [version_col, *keys], "left_semi", nulls_match=True
    )


def filter_unique_keys(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], source_id: str
) -> DataFrame:
    """Return the key and value columns for keys with exactly one row. Rows sharing a `source_id` count as one."""
    per_key_df = rows.groupBy(*keys).agg(
        (F.min(source_id) == F.max(source_id)).alias("_alone"),
        *(F.max(name).alias(name) for name in value_cols)
    )
    return per_key_df.filter("_alone").drop("_alone")


def deduplicate_by_source_id(rows: DataFrame, source_id: str) -> DataFrame:
    """Keep one row per `source_id`, avoiding a full shuffle of large rows when there are few duplicates.

    Duplicate IDs are found by reading only that column. Only their rows are shuffled, unless there are too
    many IDs to broadcast.
    """
    duplicate_ids_df = try_broadcast(
        rows.groupBy(source_id).count().filter("count > 1").drop("count")
    )
    if duplicate_ids_df is None:
        return rows.dropDuplicates([source_id])
    deduplicated_df = rows.join(
        duplicate_ids_df, source_id, "left_semi"
    ).dropDuplicates([source_id])
    return rows.join(duplicate_ids_df, source_id, "left_anti").union(deduplicated_df)
