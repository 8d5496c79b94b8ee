"""Replay stored tables through a streaming job in arrival order."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from draftmill.concurrency import run_concurrently
from draftmill.functions.dates import run_timestamp_literal
from draftmill.functions.numbers import sum_columns
from draftmill.operators.selection import union_by_name
from draftmill.schemas import TABLE_SCHEMAS
from draftmill.sources.locations import Location
from draftmill.sources.scratch import create_scratch_folder
from draftmill.sources.tables import read_table
from draftmill.sources.warehouse import open_warehouse

REPLAY_BATCHES = 3


def stream_table(
    spark: SparkSession, path: str, table_name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Recursively read the Parquet files under `path` as a stream, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_batch,
        maxFileAge="36500d",
    )
    return reader.parquet(path)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    job: Callable[..., DataFrame],
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Run `job(*streams, warehouse)` over the named tables, and return its final result.

    The tables are split by `arrived_at` into batches of roughly equal size. The job is restarted for
    each batch, so every batch but the first resumes from the checkpoint.
    """
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    arrival_times = union_by_name(df.select("arrived_at") for df in tables.values())
    percentiles = [
        (batch_index + 1) / num_batches for batch_index in range(num_batches)
    ]
    cutoffs = (
        arrival_times.agg(percentile_approx("arrived_at", percentiles)).first()[0] or []
    )
    batch_index_col = sum_columns(
        [
            lit(0),
            *(
                (col("arrived_at") > run_timestamp_literal(cutoff)).cast("int")
                for cutoff in cutoffs[:-1]
            ),
        ]
    )

    scratch_dir = Location(spark, create_scratch_folder(spark, "replay"))
    staging_dirs = {name: scratch_dir / f"waiting/{name}" for name in table_names}
    input_dirs = {name: scratch_dir / f"inbox/{name}" for name in table_names}

    def stage_batches(name: str) -> None:
        tables[name].withColumn("delivery", batch_index_col).write.parquet(
            staging_dirs[name].uri, partitionBy="delivery"
        )
        if not (staging_dirs[name] / "delivery=0").exists():
            tables[name].limit(0).write.parquet(f"{staging_dirs[name].uri}/delivery=0")

    run_concurrently(spark, [partial(stage_batches, name) for name in table_names])
    warehouse = open_warehouse(spark)
    for batch_index in range(num_batches):
        for name in table_names:
            if (
                partition_dir := staging_dirs[name] / f"delivery={batch_index}"
            ).exists():
                partition_dir.move_to(input_dirs[name] / str(batch_index))
        result = job(
            *(stream_table(spark, input_dirs[name].uri, name) for name in table_names),
            warehouse,
        )
    return result
