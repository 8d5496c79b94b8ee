"""Basketball player name matching across sources: audits, fuzzy match suggestions and entity resolution."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    struct,
    when,
)

from draftmill.functions.names import ascii_fold, match_key, get_name_token, normal_name
from draftmill.operators.edit_distance import find_single_edit_edges, edit_distance_join
from draftmill.operators.graphs import connected_components
from draftmill.operators.joins import lookup_join
from draftmill.operators.selection import filter_unique_keys, union_by_name
from draftmill.plans.basketball.models import (
    SCORE_COLUMN,
    filter_overall_list,
    with_score,
)
from draftmill.sources.scratch import materialize

MAX_SUGGESTION_DISTANCE = 2


def fold_spellings_to_ascii(df: DataFrame) -> DataFrame:
    """Return each distinct player name with its ASCII form and the number of spellings that share that form."""
    names_df = (
        df.select("player")
        .dropna()
        .distinct()
        .withColumn("ascii_name", ascii_fold(col("player")))
    )
    counts_df = names_df.groupBy("ascii_name").agg(count("*").alias("spellings"))
    return lookup_join(names_df, counts_df, ["ascii_name"], nulls_match=True)


def audit_name_matches(projections: DataFrame, stats: DataFrame) -> DataFrame:
    """For each name on either side of the join, count the matching rows on the other side."""
    sides = {
        "projections": filter_overall_list(projections),
        "stats": stats.dropna(subset="player"),
    }
    combined_df = union_by_name(
        side_df.select("run_at", "player", "row_id", lit(side).alias("side"))
        for side, side_df in sides.items()
    )
    name_counts_df = (
        combined_df.distinct()
        .groupBy("run_at", "player")
        .agg(*(count_if(col("side") == side).alias(f"exact_{side}") for side in sides))
        .withColumns(
            {
                "token_1": get_name_token("player", 1),
                "token_2": get_name_token("player", 2),
            }
        )
    )
    join_keys = ["run_at", "token_1", "token_2"]
    match_counts_df = name_counts_df.groupBy(*join_keys).agg(
        *(F.sum(f"exact_{side}").alias(f"match_{side}") for side in sides)
    )
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"exact_{side}").alias("own_rows"),
            col(f"match_{other_side}").alias("match_count"),
            col(f"exact_{other_side}").alias("exact_count"),
        )
        for side, other_side in zip(sides, reversed(sides))
    ]
    match_count = col("match_count")
    return (
        lookup_join(name_counts_df, match_counts_df, join_keys, nulls_match=True)
        .select(*join_keys, "player", inline(array(*side_structs)))
        .filter(col("own_rows") > 0)
        .select(
            "run_at",
            "side",
            "player",
            "token_1",
            "token_2",
            "match_count",
            "exact_count",
        )
        .withColumn(
            "status",
            when(match_count == 0, "unmatched")
            .when(match_count == 1, "matched")
            .otherwise("ambiguous"),
        )
    )


def suggest_name_matches(
    projections: DataFrame,
    stats: DataFrame,
    max_distance: int = MAX_SUGGESTION_DISTANCE,
) -> DataFrame:
    """Suggest the closest statistics name within `max_distance` edits for each unmatched projection name."""
    stats_names_df = materialize(stats.select("player").dropna().distinct())
    projection_names_df = (
        filter_overall_list(projections)
        .select("player")
        .distinct()
        .withColumn("key", match_key("player"))
    )
    stats_keys_df = stats_names_df.select(match_key("player").alias("key")).distinct()
    unmatched_df = materialize(
        lookup_join(projection_names_df, stats_keys_df, ["key"], "left_anti").select(
            "player", lower("player").alias("text")
        )
    )
    spellings_df = stats_names_df.groupBy(lower("player").alias("other")).agg(
        F.min("player").alias("suggestion"), count("*").alias("spellings")
    )
    candidates_df = edit_distance_join(
        unmatched_df.select("text").distinct(),
        spellings_df.select("other"),
        max_distance,
    )
    best_matches_df = (
        lookup_join(candidates_df, spellings_df, ["other"])
        .groupBy("text")
        .agg(
            F.min(struct("distance", "suggestion")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return lookup_join(unmatched_df, best_matches_df, ["text"]).selectExpr(
        "player",
        "best.suggestion",
        "best.distance",
        "coalesce(candidates, 0) AS candidates",
    )


def recover_unmatched_players(projections: DataFrame, stats: DataFrame) -> DataFrame:
    """Score unmatched projections whose normalized name matches exactly one statistics row in the same run.

    Accents are stripped only from the statistics source, so accented names cause most of these mismatches.
    """
    stats_keys_df = stats.select("run_at", match_key("player").alias("key")).distinct()
    overall_df = filter_overall_list(projections).withColumn("key", match_key("player"))
    unmatched_df = lookup_join(
        overall_df, stats_keys_df, ["run_at", "key"], "left_anti"
    ).distinct()
    normalized_stats_df = stats.withColumns(
        {"normal_name": normal_name(col("player")), "stats_row_id": col("row_id")}
    )
    unique_stats_df = filter_unique_keys(
        normalized_stats_df,
        ["run_at", "normal_name"],
        ["stats_row_id", "fga", "fta"],
        "row_id",
    )
    recovered_df = lookup_join(
        unmatched_df.withColumn("normal_name", normal_name(col("player"))),
        unique_stats_df,
        ["run_at", "normal_name"],
        "inner",
    )
    return with_score(recovered_df).select(
        "run_at", "row_id", "stats_row_id", "player", "team", SCORE_COLUMN
    )


def cluster_identities(sources: Iterable[DataFrame]) -> DataFrame:
    """Cluster spellings into connected components, linking normalized names that are one edit apart."""
    names_df = (
        union_by_name(df.select(col("player").alias("spelling")) for df in sources)
        .dropna()
        .distinct()
    )
    spellings_df = materialize(
        names_df.withColumn("normal_name", normal_name(col("spelling")))
    )
    edges_df = find_single_edit_edges(
        spellings_df.select(col("normal_name").alias("text")).distinct()
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "normal_name"
    )
    members_df = lookup_join(spellings_df, components_df, ["normal_name"]).withColumn(
        "component", coalesce("component", "normal_name")
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("spelling").alias("cluster_name"), count("*").alias("cluster_size")
    )
    return lookup_join(members_df, clusters_df, ["component"], nulls_match=True).drop(
        "component"
    )
