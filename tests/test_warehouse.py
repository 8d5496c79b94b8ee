from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from draftmill.functions.literals import create_local_dataframe
from draftmill.sources import scratch
from draftmill.sources.warehouse import Warehouse
from tests.support import values

MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


def make_daily_df(spark, *rows):
    return create_local_dataframe(spark, rows, "day date, value int")


def test_replace_overwrites_entire_table_even_with_empty_input(spark, warehouse):
    table = warehouse.table("sport", "numbers")
    assert not table.exists()
    assert values(table.replace(spark.range(3)).replace(spark.range(5, 6)).read()) == [
        (5,)
    ]
    assert values(table.replace(spark.range(0)).read()) == []
    assert table.read().columns == ["id"]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("sport", "absent").read()


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("sport", "numbers").replace(spark.range(2))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "broken input").isNull()
    )
    with pytest.raises(Exception, match="broken input"):
        table.replace(failing_df)
    assert values(table.read()) == [(0,), (1,)]


def test_replace_with_empty_input_clears_only_target_partition(spark, warehouse):
    table = warehouse.partitioned_table("sport", "daily", "day")
    table.overwrite(make_daily_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.replace(make_daily_df(spark), [TUESDAY])
    assert values(table.read()) == [(MONDAY, 1)]


def test_merge_rewrites_only_target_partitions(spark, warehouse):
    table = warehouse.partitioned_table("sport", "daily", "day")
    table.overwrite(make_daily_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    monday_files = (table.location / f"day={MONDAY}").names()
    table.merge(
        make_daily_df(spark, (TUESDAY, 2), (TUESDAY, 3)),
        [TUESDAY],
        lambda df: df.distinct(),
    )
    assert values(table.read()) == [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3)]
    assert (table.location / f"day={MONDAY}").names() == monday_files


def test_namespace_is_trimmed_and_defaults_when_missing(warehouse):
    assert [warehouse.namespace(name) for name in (" football ", None, " ")] == [
        "football",
        *["analytics"] * 2,
    ]


@pytest.mark.parametrize("name", ["..", "../other", ""])
def test_table_rejects_path_traversal_and_empty_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table("staging", name)


def test_published_tables_reflect_latest_writes(spark, warehouse):
    unpartitioned = warehouse.table("published", "numbers")
    partitioned = warehouse.partitioned_table("published", "daily", "day")
    for row_count, day in enumerate([MONDAY, TUESDAY], 1):
        partitioned.overwrite(make_daily_df(spark, (day, row_count)))
        warehouse.publish(
            "published", "numbers", unpartitioned.replace(spark.range(row_count))
        )
        warehouse.publish("published", "daily", partitioned)
        assert (
            spark.table("published.numbers").count()
            == spark.table("published.daily").count()
            == row_count
        )


def test_republishing_updates_location_and_schema(spark, warehouse, tmp_path):
    original_table = warehouse.table("moved", "numbers").replace(spark.range(1))
    warehouse.publish("moved", "numbers", original_table)
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    for df in (spark.range(5), spark.range(5).withColumn("twice", col("id") * 2)):
        other_warehouse.publish(
            "moved", "numbers", other_warehouse.table("moved", "numbers").replace(df)
        )
        assert values(spark.table("moved.numbers")) == values(df)
    assert values(original_table.read()) == [(0,)]

    spark.range(2).write.saveAsTable("moved.managed")
    with pytest.raises(ValueError, match="managed"):
        warehouse.publish("moved", "managed", original_table)


def test_schema_mismatch_is_rejected_before_write(spark, warehouse):
    table = warehouse.partitioned_table("sport", "daily", "day")
    table.overwrite(make_daily_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    with pytest.raises(ValueError, match="holds struct"):
        table.overwrite(
            make_daily_df(spark, (TUESDAY, 3)).withColumnRenamed("value", "other")
        )
    assert values(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]


def test_operator_retains_only_final_result_in_checkpoint_dir(spark):
    @scratch.stores_result
    def increment_and_filter(df):
        for _ in range(3):
            previous_df, df = df, scratch.replace_checkpoint(
                df, df.selectExpr("id + 1 AS id")
            )
            assert not any(
                Path(path.removeprefix("file:")).exists()
                for path in previous_df.inputFiles()
            )
        return df.filter("id > 3")

    root = Path(scratch.get_checkpoint_root(spark).removeprefix("file:"))
    paths_before = set(root.iterdir())
    assert (
        values(increment_and_filter(spark.range(2))) == [(4,)]
        and len(set(root.iterdir()) - paths_before) == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    root = Path(scratch.get_checkpoint_root(spark).removeprefix("file:")).as_uri()
    assert values(materialized_df) == [(0,), (1,), (2,)]
    assert all(path.startswith(root) for path in materialized_df.inputFiles())


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        scratch.get_checkpoint_root(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/a"})
        )
        == "/a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
