from collections import Counter

import pytest
from pyspark.sql.functions import array, array_distinct, col, collect_list, lit, size

from draftmill.llm.sharding import (
    assign_shards,
    rendezvous_shard,
    find_shard_moves,
    write_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import values

NUM_KEYS = 40_000


@pytest.fixture
def keys(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_keys_are_distributed_in_proportion_to_shard_weights(keys):
    counts = dict(
        keys.groupBy(rendezvous_shard(col("doc_id"), [1, 2, 0, 5])).count().collect()
    )
    assert counts == pytest.approx(
        {0: NUM_KEYS / 8, 1: NUM_KEYS / 4, 3: NUM_KEYS * 5 / 8}, rel=0.04
    )


def test_adding_shard_moves_only_its_share_of_keys(keys):
    moves = values(find_shard_moves(keys, [1] * 24, [1] * 25), "from_shard", "to_shard")
    assert {to_shard for _, to_shard in moves} == {24} and {
        from_shard for from_shard, _ in moves
    } == set(range(24))
    assert len(moves) == pytest.approx(NUM_KEYS / 25, rel=0.1)


def test_reweighting_shard_only_moves_keys_to_or_from_it(keys):
    assert set(values(find_shard_moves(keys, [1, 1, 1], [1, 0, 1]), "from_shard")) == {
        (1,)
    }
    assert set(values(find_shard_moves(keys, [1, 1, 1], [1, 3, 1]), "to_shard")) == {
        (1,)
    }


def test_shard_assignment_is_independent_of_key_type(keys):
    shards = [
        rendezvous_shard(col("doc_id").cast(data_type), [1] * 7)
        for data_type in ("int", "long", "string")
    ]
    assert keys.filter(size(array_distinct(array(*shards))) > 1).isEmpty()


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(lit(1), weights)


def test_slots_are_contiguous_with_skewed_null_and_duplicate_keys(
    spark, many_partitions
):
    rows = [(doc_id, "a") for doc_id in range(300)] + [(7, "a")] * 150
    rows += [(None, None), (None, "b" * 2_000_000), (8, "")]
    sharded = assign_shards(documents(spark, rows), [1, 1, 2]).collect()
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in sharded}) == 301
    for shard in range(3):
        assignments = sorted(
            (row.slot, -1 if row.doc_id is None else row.doc_id)
            for row in sharded
            if row.shard == shard
        )
        assert assignments == list(enumerate(sorted(key for _, key in assignments)))


def test_preserves_other_columns_and_overwrites_output_columns(spark):
    sharded = assign_shards(
        with_conflicting_columns(documents(spark, [(1, "a")]), "shard", "SLOT"), [0, 1]
    )
    assert_conflicting_columns_preserved(sharded)
    assert values(sharded, "shard", "slot") == [(1, 0)]


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), [1]).isEmpty()


def test_shards_round_trip_with_contiguous_slots_per_file(
    spark, tmp_path, many_partitions
):
    sharded = assign_shards(
        documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)]),
        [1, 1, 1],
    )
    write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert values(stored, *sharded.columns) == values(sharded)
    for _, slots in (
        stored.groupBy("_metadata.file_path").agg(collect_list("slot")).collect()
    ):
        assert slots == list(range(slots[0], slots[-1] + 1))
