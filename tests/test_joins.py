import pytest
from pyspark.sql.functions import col, desc, expr, lit, nullif, spark_partition_id

from draftmill.catalog import QUERIES
from draftmill.functions.literals import create_local_dataframe
from draftmill.operators import joins
from draftmill.operators.selection import (
    first_per_key,
    get_latest_per_key,
    filter_unique_keys,
    get_top_n_per_key,
)
from tests.support import assert_same_rows, get_executed_plan, run_reference_sql, values

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, configure):
    configure(SMALL_CLUSTER_CONF)
    df = spark.range(0, 90_000, 1, 8).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("count = 30000").count() == 30_000


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_many_to_many_join_distributes_high_fanout_key_across_tasks(
    spark, configure, broadcast_bytes
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 3000, 1, 1).selectExpr("if(id < 2000, 0, id) AS key", "id")
    joined_df = joins.many_to_many_join(df, df.select("key"), ["key"])
    partition_sizes = [
        size
        for _, size in joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 2000 + 1000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize("partners", [2, 100])
def test_salted_join_matches_plain_join(spark, monkeypatch, partners):
    monkeypatch.setattr(joins, "PARTNERS_PER_TASK", partners)
    keys = ["hot"] * 9 + [None] * 5 + ["twice"] * 2 + ["once"]
    left_df = create_local_dataframe(
        spark, enumerate([*keys, "left only"]), "a int, key string"
    )
    right_df = create_local_dataframe(
        spark, [(key, 1) for key in keys + ["right only"] * 4], "key string, b int"
    )
    assert_same_rows(
        joins.many_to_many_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize(
    "name", ["basketball_players", "basketball_valuations", "stream_basketball_scores"]
)
def test_queries_match_reference_when_all_duplicate_names_are_salted(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "PARTNERS_PER_TASK", 1)
    assert_same_rows(QUERIES[name](spark, odd_dir), run_reference_sql(odd_dir, name))


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = create_local_dataframe(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = create_local_dataframe(
        spark, [(None, 1), ("a", 2)], "key string, value int"
    )
    assert values(joins.lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 2),
    ]
    assert values(joins.lookup_join(df, lookup_df, ["key"], nulls_match=True)) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_summary_is_broadcast_only_within_row_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for row_count, is_broadcast in [(10, True), (11, False)]:
        joined_df = joins.join_summary(
            spark.range(100), spark.range(row_count), ["id"], "inner"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == row_count


def test_membership_flags_deduplicate_keys(spark):
    memberships_df = create_local_dataframe(
        spark,
        [("a", "x"), ("a", "x"), ("b", "y"), ("c", "z")],
        "key string, list string",
    )
    flags_df = joins.aggregate_membership_flags(
        memberships_df, ["key"], "list", {"x": "on_x", "y": "on_y"}
    )
    assert values(flags_df) == [("a", 1, 0), ("b", 0, 1)]


def test_first_per_key_prunes_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", nullif(col("id") % 2, lit(1)))
    first_rows_df = first_per_key(df, ["key"], [desc("id")])
    assert "row_number(), 1, Partial" in get_executed_plan(first_rows_df)
    assert values(first_rows_df) == [(98, 0), (99, None)]


def test_top_n_per_key_numbers_rows_across_partitions_for_large_n(
    spark, many_partitions
):
    top_df = get_top_n_per_key(
        spark.range(5000).withColumn("key", lit(1)), ["key"], ["id"], 2000
    )
    assert values(top_df, "id", "place") == [
        (index, index + 1) for index in range(2000)
    ]


def test_get_latest_per_key_and_filter_unique_keys(spark):
    rows = [
        (None, 1, "old"),
        (None, 2, "x"),
        (None, 2, "y"),
        ("a", 1, "copy"),
        ("a", 1, "copy"),
    ]
    df = create_local_dataframe(spark, rows, "key string, version int, value string")
    assert values(get_latest_per_key(df, ["key"], "version")) == rows[1:]
    assert values(filter_unique_keys(df, ["key"], ["value"], "version")) == [
        ("a", "copy")
    ]
